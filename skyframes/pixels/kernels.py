"""Per-frame pixel steps (NumPy). Images are RGB ``uint8[h, w, 3]`` unless noted.

Casts to 8 bits truncate, as the augmentation formulas specify.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

# Luma weights (R, G, B) of the illumination histogram, in ten-thousandths.
LUMA_WEIGHTS = (2125, 7154, 721)
LUMA_DIVISOR = 637500  # 255 * 10000 / 4: four equal bins over [0, 1]


def illumination(rgb: np.ndarray) -> tuple[list[float], int]:
    """Shares of the four luma bins and the fullest bin (lowest on a tie)."""
    r, g, b = (rgb[:, :, i].astype(np.int64) for i in range(3))
    bins = np.minimum((LUMA_WEIGHTS[0] * r + LUMA_WEIGHTS[1] * g + LUMA_WEIGHTS[2] * b) // LUMA_DIVISOR, 3)
    counts = np.bincount(bins.ravel(), minlength=4)
    shares = (counts / bins.size).tolist()
    return shares, int(np.argmax(counts))


def grey(rgb: np.ndarray) -> np.ndarray:
    """``round(0.299 R + 0.587 G + 0.114 B)`` as uint8."""
    g = 0.299 * rgb[:, :, 0] + 0.587 * rgb[:, :, 1] + 0.114 * rgb[:, :, 2]
    return np.clip(np.rint(g), 0, 255).astype(np.uint8)


def gaussian_kernel(size: int, sigma: float) -> np.ndarray:
    x = np.arange(size) - (size - 1) / 2.0
    k = np.exp(-(x ** 2) / (2 * sigma ** 2))
    return k / k.sum()


def convolve_separable(img: np.ndarray, kx: np.ndarray, ky: np.ndarray, dtype=np.float64) -> np.ndarray:
    """Separable filter with borders reflected without repeating the edge pixel."""
    a = np.asarray(img, dtype=dtype)
    kx = np.asarray(kx, dtype=dtype)
    ky = np.asarray(ky, dtype=dtype)
    rx, ry = len(kx) // 2, len(ky) // 2
    pad = [(ry, ry), (rx, rx)] + [(0, 0)] * (a.ndim - 2)
    p = np.pad(a, pad, mode="reflect")
    h, w = a.shape[:2]
    tmp = _weighted_sum(len(p), [(k, p[:, i:i + w]) for i, k in enumerate(kx)])
    return _weighted_sum(h, [(k, tmp[i:i + h]) for i, k in enumerate(ky)])


FILTER_BYTES = 1 << 18


def _weighted_sum(height: int, taps: list[tuple[float, np.ndarray]]) -> np.ndarray:
    """Sum of weighted images, some rows at a time, so that they stay in the processor's cache."""
    first = taps[0][1]
    out = np.empty((height, *first.shape[1:]), first.dtype)
    step = max(1, FILTER_BYTES // max(1, out[:1].nbytes))
    part = np.empty_like(out[:step])
    for top in range(0, height, step):
        total = out[top:top + step]
        np.multiply(first[top:top + step], taps[0][0], out=total)
        for weight, img in taps[1:]:
            total += np.multiply(img[top:top + step], weight, out=part[:len(total)])
    return out


def gaussian_blur(img: np.ndarray, size: int = 7, sigma: float = 1.1, dtype=np.float64) -> np.ndarray:
    k = gaussian_kernel(size, sigma)
    return convolve_separable(img, k, k, dtype)


BLUR_ROWS = 32


def blur_bytes(img: np.ndarray, size: int = 7, sigma: float = 1.1) -> np.ndarray:
    """:func:`gaussian_blur` of ``uint8[h, w]`` in float32, truncated; taps of equal weight are added first."""
    kernel, reach = gaussian_kernel(size, sigma).astype(np.float32), size // 2
    h, w = img.shape
    p, out = np.pad(img, reach, mode="reflect"), np.empty((h, w), np.uint8)

    def filtered(taps):
        total = taps[reach] * kernel[reach]
        for i in range(reach):
            pair = taps[i] + taps[-1 - i]
            pair *= kernel[i]
            total += pair
        return total

    for top in range(0, h, BLUR_ROWS):
        lines = p[top:top + BLUR_ROWS + 2 * reach].astype(np.float32)
        lines = filtered([lines[i:len(lines) - 2 * reach + i] for i in range(size)])
        out[top:top + BLUR_ROWS] = filtered([lines[:, i:w + i] for i in range(size)])
    return out


def smooth(img: np.ndarray, kernel: np.ndarray, block: int = 128) -> np.ndarray:
    """``img[h, w]`` filtered with a long ``kernel`` along both axes in float32; borders as in :func:`convolve_separable`.

    ``block`` rows (or columns) at once are one product with a matrix that holds the kernel on its diagonals.
    """
    (h, w), reach = img.shape, len(kernel) // 2
    band = np.zeros((block, block + 2 * reach), np.float32)
    for i, weight in enumerate(kernel):
        np.fill_diagonal(band[:, i:], weight)
    around = [np.pad(np.arange(n), reach, mode="reflect") for n in (h, w)]
    p, out = img[around[0]].astype(np.float32), np.empty((h, w), np.float32)
    for top in range(0, h, block):
        size = min(block, h - top)
        lines = (band[:size, :size + 2 * reach] @ p[top:top + size + 2 * reach]).take(around[1], 1)
        for left in range(0, w, block):
            wide = min(block, w - left)
            np.matmul(lines[:, left:left + wide + 2 * reach], band[:wide, :wide + 2 * reach].T, out=out[top:top + size, left:left + wide])
    return out


def otsu_threshold(grey_u8: np.ndarray) -> int:
    """Level t maximizing w0 w1 (mu0 - mu1)^2 for the split <= t / > t; lowest t on a tie."""
    flat = grey_u8.ravel()
    even = len(flat) // 2 * 2
    pairs = np.bincount(flat[:even].view(np.uint16), minlength=1 << 16).reshape(256, 256)  # two pixels at a time
    hist = (pairs.sum(0) + pairs.sum(1) + np.bincount(flat[even:], minlength=256)).astype(np.float64)
    total = hist.sum()
    levels = np.arange(256, dtype=np.float64)
    w0 = np.cumsum(hist)
    s0 = np.cumsum(hist * levels)
    w1 = total - w0
    s1 = s0[-1] - s0
    with np.errstate(divide="ignore", invalid="ignore"):
        mu0 = np.where(w0 > 0, s0 / w0, 0.0)
        mu1 = np.where(w1 > 0, s1 / w1, 0.0)
        between = (w0 / total) * (w1 / total) * (mu0 - mu1) ** 2
    between = np.where((w0 > 0) & (w1 > 0), between, -1.0)
    best = between.max()
    return int(np.flatnonzero(between >= best - 1e-12 * max(best, 1.0))[0])


def darken(rgb: np.ndarray, sat: float, val: float) -> np.ndarray:
    """Scale HSV saturation by ``sat`` and value by ``val``: c -> val * (V - sat * (V - c))."""
    v, c = np.arange(256.0)[:, None], np.arange(256.0)
    table = np.clip(val * (v - sat * (v - c)) + 1e-9, 0, 255).astype(np.uint8).ravel()
    brightest = np.maximum(np.maximum(rgb[:, :, 0], rgb[:, :, 1]), rgb[:, :, 2]).astype(np.intp) << 8
    return table.take(brightest[:, :, None] | rgb)


def straight_blur(img: np.ndarray, size: int) -> np.ndarray:
    """Horizontal box blur of ``size`` taps per channel (reflected borders), rounded."""
    k = np.full(size, 1.0 / size)
    out = convolve_separable(img, k, np.array([1.0]))
    return np.clip(np.floor(out + 0.5), 0, 255).astype(np.uint8)


def line_kernel(size: int, angle_deg: float) -> np.ndarray:
    """``size x size`` kernel: the middle row of ones rotated by ``angle_deg``, summing to 1."""
    k = np.zeros((size, size))
    c = (size - 1) / 2.0
    t = np.linspace(-c, c, 4 * size)
    a = np.radians(angle_deg)
    xs = np.clip(np.rint(c + t * np.cos(a)), 0, size - 1).astype(int)
    ys = np.clip(np.rint(c - t * np.sin(a)), 0, size - 1).astype(int)
    k[ys, xs] = 1.0
    return k / k.sum()


def convolve2d(img: np.ndarray, kernel: np.ndarray, dtype=np.float64, rows: slice = slice(None), columns: slice = slice(None)) -> np.ndarray:
    """Correlation with a small kernel, as a sum of shifted copies over its nonzero taps.

    Only the wanted ``rows`` and ``columns`` are worked out. In 8-bit images, up to 257 taps of equal weight are
    added as whole numbers.
    """
    a = np.asarray(img)
    kh, kw = kernel.shape
    ry, rx = kh // 2, kw // 2
    pad = [(ry, kh - 1 - ry), (rx, kw - 1 - rx)] + [(0, 0)] * (a.ndim - 2)
    (top, bottom, _), (left, right, _) = rows.indices(a.shape[0]), columns.indices(a.shape[1])
    p = np.pad(a, pad, mode="reflect")[top:bottom + kh - 1, left:right + kw - 1]
    h, w = bottom - top, right - left
    weights = kernel[kernel != 0]
    if a.dtype == np.uint8 and len(weights) <= 257 and (weights == weights[:1]).all():
        total = np.zeros((h, w, *a.shape[2:]), np.uint16)
        for y, x in zip(*np.nonzero(kernel)):
            total += p[y:y + h, x:x + w]
        return total / dtype(1 / weights[0])
    p = p.astype(dtype)
    return _weighted_sum(h, [(dtype(kernel[y, x]), p[y:y + h, x:x + w]) for y, x in zip(*np.nonzero(kernel))])


def screen(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Screen blend ``255 (1 - (1 - a/255)(1 - b/255))``, truncated; never darker than either input."""
    dark = (255 - a.astype(np.uint16)) * (255 - b.astype(np.uint16))
    return (255 - (dark + np.uint16(254)) // np.uint16(255)).astype(np.uint8)


def levels(img: np.ndarray, in_black: float, in_white: float, gamma: float = 1.0,
           out_black: float = 0.0, out_white: float = 255.0) -> np.ndarray:
    """Level adjustment; values below black and above white both become 0."""
    if img.dtype == np.uint8 and img.size > 256:
        return levels(np.arange(256), in_black, in_white, gamma, out_black, out_white).take(img)
    v = (img.astype(np.float64) - in_black) / max(in_white - in_black, 1e-9)
    v[(v < 0) | (v > 1)] = 0
    v = v ** (1.0 / gamma) * (out_white - out_black) + out_black
    return np.clip(v, 0, 255).astype(np.uint8)


def noise_layer(rng: np.random.Generator, h: int, w: int, sigma: float, p: float,
                window: tuple[slice, slice] = (slice(None), slice(None))) -> np.ndarray:
    """With probability p a pixel is clip(255 * Normal(0, sigma), 0, 255), else 0.

    Half of those values are negative and become 0, so only the others are drawn. Outside of ``window`` nothing is.
    """
    out = np.zeros((h, w), np.uint8)
    part = out[window]
    lit = rng.random(part.shape, dtype=np.float32) < p / 2
    values = np.abs(rng.standard_normal(np.count_nonzero(lit), dtype=np.float32)) * np.float32(255.0 * sigma)
    part[lit] = np.minimum(values, 255).astype(np.uint8)
    return out


ZOOM_ROWS = 32  # rows enlarged at once, so that they stay in the processor's cache


def _zoom_axis(n: int, r: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The two source pixels of each kept pixel along an axis, and the weight of the second."""
    big = int(n * r)
    pos = np.clip((np.arange(n) + int(big / 2 - n / 2) + 0.5) * n / big - 0.5, 0, n - 1)
    lo = np.floor(pos).astype(int)
    return lo, np.minimum(lo + 1, n - 1), (pos - lo).astype(np.float32)


def zoom_window(h: int, w: int, r: float, reach: int = 0) -> tuple[slice, slice]:
    """The rows and columns that :func:`zoom` reads, with ``reach`` more on each side for a filter before it."""
    ends = [(int(lo[0]), int(hi[-1])) for lo, hi, _ in (_zoom_axis(h, r), _zoom_axis(w, r))]
    return tuple(slice(max(0, first - reach), last + reach + 1) for first, last in ends)


def zoom(img: np.ndarray, r: float, blur: np.ndarray | None = None) -> np.ndarray:
    """Upscale ``img[h, w]`` by r and centre-crop back to the original size.

    Only the kept window is sampled, bilinearly and one axis at a time. With the kernel ``blur``, the image is filtered before, where it is read.
    """
    h, w = img.shape
    rows, columns = zoom_window(h, w, r)
    if blur is None:
        src = img[rows, columns].astype(np.float32)
    else:
        src = np.clip(convolve2d(img, blur, np.float32, rows, columns), 0, 255).astype(np.uint8).astype(np.float32)
    (y0, y1, fy), (x0, x1, fx) = _zoom_axis(h, r), _zoom_axis(w, r)
    x0, x1 = x0 - columns.start, x1 - columns.start
    shares = np.zeros((h, len(src)), np.float32)
    shares[np.arange(h), y0 - rows.start] = 1 - fy
    shares[np.arange(h), y1 - rows.start] += fy
    out = np.empty(img.shape, np.uint8)
    for top in range(0, h, ZOOM_ROWS):
        at, read = slice(top, top + ZOOM_ROWS), slice(y0[top] - rows.start, y1[top:top + ZOOM_ROWS][-1] - rows.start + 1)
        wide = src[read].take(x0, 1) * (1 - fx)
        wide += src[read].take(x1, 1) * fx
        out[at] = shares[at, read] @ wide
    return out


def crystallize(rng: np.random.Generator, img: np.ndarray, share: float) -> np.ndarray:
    """Each pixel copies its nearest of ``int(h*w*share)`` random seed pixels."""
    h, w = img.shape[:2]
    source = nearest_seeds(rng, h, w, share, np.arange(h * w))
    return img.reshape(h * w, *img.shape[2:])[source].reshape(img.shape)


def nearest_seeds(rng: np.random.Generator, h: int, w: int, share: float, wanted: np.ndarray) -> np.ndarray:
    """The nearest of ``int(h*w*share)`` random seed pixels for each ``wanted`` pixel; all are flat positions.

    Seeds are drawn with replacement. Offsets are tried nearest first, ring by ring,
    and each pass only touches the pixels still without a seed. Without any seed
    every pixel stands for itself.
    """
    n = int(h * w * share)
    if n <= 0:
        return wanted
    is_seed = np.zeros(h * w, dtype=bool)
    is_seed[rng.integers(0, h * w, size=n)] = True
    # The nearest offsets are tried on all pixels at once.
    near, edge = _ring(0) + _ring(1), 2
    framed, free, number = np.pad(is_seed.reshape(h, w), edge), ~is_seed.reshape(h, w), np.zeros((h, w), np.uint8)
    for k, (dy, dx) in enumerate(near, 1):
        hit = free & framed[edge + dy:edge + dy + h, edge + dx:edge + dx + w]
        number += hit.view(np.uint8) * np.uint8(k)
        free ^= hit
    source = wanted + np.array([0, *(dy * w + dx for dy, dx in near)]).take(number.ravel().take(wanted))
    places = np.flatnonzero(free.ravel().take(wanted))
    remaining = wanted[places]
    radius = edge
    while remaining.size:
        for dy, dx in _ring(radius):
            ry, rx = np.divmod(remaining, w)
            ny, nx = ry + dy, rx + dx
            inside = (ny >= 0) & (ny < h) & (nx >= 0) & (nx < w)
            cand = np.where(inside, ny * w + nx, 0)
            ok = inside & is_seed[cand]
            source[places[ok]] = cand[ok]
            places, remaining = places[~ok], remaining[~ok]
            if not remaining.size:
                break
        radius += 1
    return source


@lru_cache(maxsize=4096)
def _ring(radius: int) -> tuple[tuple[int, int], ...]:
    """Offsets (dy, dx) farther than ``radius`` and at most ``radius + 1`` away, nearest first."""
    r = np.arange(-radius - 1, radius + 2)
    dy, dx = (a.ravel() for a in np.meshgrid(r, r, indexing="ij"))
    far = dy * dy + dx * dx
    keep = (far > radius * radius) & (far <= (radius + 1) ** 2)
    order = np.lexsort((dx[keep], dy[keep], far[keep]))
    return tuple(zip(dy[keep][order].tolist(), dx[keep][order].tolist()))


def _fade(t):
    return t * t * t * (t * (t * 6 - 15) + 10)


# Directions of the noise's gradients: each has two of x, y and z, with either sign.
GRADIENTS = np.array([[1, -1, 1, -1, 1, -1, 1, -1, 0, 0, 0, 0, 1, 0, -1, 0],
                      [1, 1, -1, -1, 0, 0, 0, 0, 1, -1, 1, -1, 1, -1, 1, -1],
                      [0, 0, 0, 0, 1, 1, -1, -1, 1, 1, -1, -1, 0, 1, 0, -1]], np.float32)


def perlin3(x: np.ndarray, y: np.ndarray, z: np.ndarray, perm: np.ndarray) -> np.ndarray:
    """Gradient (Perlin) noise in 3-D, vectorized; values roughly in [-1, 1]."""
    xi, yi, zi = (np.floor(v).astype(np.int64) & 255 for v in (x, y, z))
    xf, yf, zf = ((v - np.floor(v)).astype(np.float32) for v in (x, y, z))
    u, v, w = _fade(xf), _fade(yf), _fade(zf)

    along_x, along_y, along_z = GRADIENTS[:, perm & 15]
    over = [[perm[perm[(xi + ox) & 255] + ((yi + oy) & 255)] for oy in (0, 1)] for ox in (0, 1)]
    deep = [(zi + oz) & 255 for oz in (0, 1)]

    def corner(ox, oy, oz):
        at = over[ox][oy] + deep[oz]
        out = along_x.take(at)
        out *= xf - ox
        for along, distance in ((along_y, yf - oy), (along_z, zf - oz)):
            part = along.take(at)
            part *= distance
            out += part
        return out

    def edge(oy, oz):
        near = corner(0, oy, oz)
        far = corner(1, oy, oz)
        far -= near
        far *= u
        far += near
        return far

    x00, x10, x01, x11 = edge(0, 0), edge(1, 0), edge(0, 1), edge(1, 1)
    y0 = x00 + v * (x10 - x00)
    y1 = x01 + v * (x11 - x01)
    return y0 + w * (y1 - y0)


NOISE_ROWS = 16  # rows worked on at once, so that they stay in the processor's cache


def fog_noise(depth: np.ndarray, seed: int) -> np.ndarray:
    """Three octaves of 8-bit Perlin noise over (x, y, depth), combined as (p1 + p2/2 + p3/4)/3.

    Rows below the fog, which :func:`fog` needs no noise for, are left at 0.
    """
    rng = np.random.default_rng(seed)
    perm = np.tile(rng.permutation(256), 2)
    h, w = depth.shape
    ys, xs = np.arange(h, dtype=np.float64)[:, None], np.arange(w, dtype=np.float64)[None, :]
    d = np.nan_to_num(depth.astype(np.float64))
    foggy = (_paths(d, _angles(h))[1] > HAZE_TOP).any(1)
    out = np.empty((h, w))
    for top in range(0, h, NOISE_ROWS):
        rows = slice(top, top + NOISE_ROWS)
        if not foggy[rows].any():
            out[rows] = 0
            continue
        octaves = []
        for scale, offset in ((1 / 130.0, 1.0), (1 / 60.0, 0.5), (1 / 10.0, 1.2)):
            v = perlin3(xs * scale, ys[rows] * scale, d[rows] * scale, perm)
            octaves.append(np.clip(np.floor((v + offset) * 128.0), 0, 255))
        out[rows] = (octaves[0] + octaves[1] / 2 + octaves[2] / 4) / 3
    return out


# Fog geometry: vertical field of view (degrees), camera height, haze and fog tops (m).
FOV_DEG = 60.0
CAMERA_ALTITUDE = 1.8
HAZE_TOP = 34.0
FOG_TOP = 70.0
MOLECULE_VISIBILITY = 12.0


def _angles(height: int) -> np.ndarray:
    """The angle of each row above the horizon."""
    return np.radians(-np.linspace(-FOV_DEG / 2, FOV_DEG / 2, height))[:, None]


def _paths(depth: np.ndarray, angle: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How far away and how high (m) each pixel's object is."""
    d = depth.astype(np.float64) / np.cos(angle)
    return d, CAMERA_ALTITUDE + d * np.sin(angle)


def fog(rgb: np.ndarray, depth: np.ndarray, visibility: float, colour: float,
        noise: np.ndarray | None) -> np.ndarray:
    """Fade pixels toward ``colour`` by their path through haze and fog layers."""
    angle = _angles(len(depth))
    out = np.empty(rgb.shape, np.uint8)
    for top in range(0, len(depth), NOISE_ROWS):
        rows = slice(top, top + NOISE_ROWS)
        t = _clearness(*_paths(depth[rows], angle[rows]), visibility, None if noise is None else noise[rows])
        tint = colour * (1 - t)
        for k in range(rgb.shape[2]):
            out[rows, :, k] = np.clip(rgb[rows, :, k] * t + tint, 0, 255)
    return out


def _clearness(d: np.ndarray, e: np.ndarray, visibility: float, noise: np.ndarray | None) -> np.ndarray:
    """The share of light that passes to objects ``d`` away and ``e`` high."""
    a_haze = 3.912 / visibility
    if not (e > HAZE_TOP).any():
        return np.exp(-a_haze * d)
    c = np.maximum(1 - e / (FOG_TOP + 0.00001), 0)
    a_fog = (3.912 / MOLECULE_VISIBILITY * c + (1 - c) * a_haze) * ((0 if noise is None else noise) / 255.0)
    rise = np.where(e > HAZE_TOP, e - CAMERA_ALTITUDE, 1)
    thick = np.where(e > HAZE_TOP, (np.minimum(e, FOG_TOP) - HAZE_TOP) * d / rise, 0)
    haze = np.where(e >= FOG_TOP, (HAZE_TOP - CAMERA_ALTITUDE) * d / rise, d - thick)
    return np.exp(-a_haze * haze - a_fog * thick)


def opacity(rgb: np.ndarray, illumination_class: int, sigma: float = 20.0) -> np.ndarray:
    """Blend weight from brightness: Gaussian of (1 - luma) by day, twice Gaussian of luma at night."""
    luma = rgb @ np.array([0.2125, 0.7154, 0.0721], np.float32) / np.float32(255.0)
    k = gaussian_kernel(int(2 * np.ceil(4 * sigma) + 1), sigma)
    if illumination_class > 0:
        return np.clip(smooth(1 - luma, k), 0, 1)
    return np.clip(2 * smooth(luma, k), 0, 1)
