"""Further per-frame steps: camera-shake kernels, low-light enhancement, rain from masks."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

import numpy as np

from skyframes.pixels import kernels
from skyframes.pixels.regions import label_regions, region_mask
from skyframes.pixels.resize import resize_bilinear


def shake_headings(rng: np.random.Generator, n: int, intensity: float) -> np.ndarray:
    """Directions (radians) of ``n`` steps of a shaky path."""
    m = rng.uniform(0, intensity * np.pi)
    first = rng.uniform(-m, m)
    flips = rng.random(n) < rng.beta(2, 20)
    flips[:1] = False
    side = (-1 if first < 0 else 1) * np.where(np.cumsum(flips) % 2, -1, 1)
    sizes = rng.triangular(0, intensity * m, m + 0.1, n)
    sizes[:1] = abs(first)
    return side * sizes


def camera_shake_kernel(rng: np.random.Generator, size: int = 15, intensity: float = 0.5) -> np.ndarray:
    """A random shaky-path blur kernel of ``size x size``, summing to 1.

    The path is drawn on a canvas twice the size: step lengths from
    Beta(1, 30) * (1.1 - i) * D up to a total of 0.75 * D * (U(0,1) + U(0, i^2));
    the first heading is U(-m, m) with m = U(0, i*pi). Every later heading is drawn
    anew from Triangular(0, i*m, m + 0.1) and keeps the side (sign) of the one
    before it, or changes side with probability Beta(2, 20).
    The path is centred, rotated by U(0, pi), drawn, smoothed and halved.
    """
    i = float(np.clip(intensity, 0.0, 1.0))
    canvas = 2 * size
    diag = np.hypot(canvas, canvas)
    total = 0.75 * diag * (rng.uniform() + rng.uniform(0, i * i))
    steps = []
    while sum(steps) < total:
        steps.append(max(rng.beta(1, 30) * (1.1 - i) * diag, 1e-3))
    angles = shake_headings(rng, len(steps), i)
    pts = np.r_[np.zeros((1, 2)), np.cumsum(np.array(steps)[:, None] * np.c_[np.cos(angles), np.sin(angles)], 0)]
    pts -= pts.mean(axis=0)
    rot = rng.uniform(0, np.pi)
    c, s = np.cos(rot), np.sin(rot)
    pts = pts @ np.array([[c, -s], [s, c]]).T
    span = max(np.abs(pts).max(), 1e-9)
    if span > canvas / 2 - 1:
        pts *= (canvas / 2 - 1) / span
    big = np.zeros((canvas, canvas))
    # Dense sampling along each segment so the path has no gaps.
    for a, b in zip(pts[:-1], pts[1:]):
        n = int(np.ceil(np.hypot(*(b - a)) * 2)) + 1
        seg = a + (b - a) * np.linspace(0, 1, n)[:, None]
        xs = np.clip(np.rint(seg[:, 0] + canvas / 2), 0, canvas - 1).astype(int)
        ys = np.clip(np.rint(seg[:, 1] + canvas / 2), 0, canvas - 1).astype(int)
        big[ys, xs] = 1.0
    if len(pts) == 1:
        big[canvas // 2, canvas // 2] = 1.0
    big = kernels.gaussian_blur(big, 3, 0.8)
    small = big.reshape(size, 2, size, 2).mean(axis=(1, 3))
    return small / small.sum()


def convolve_same(img: np.ndarray, kernel: np.ndarray) -> np.ndarray:
    """Each channel filtered with ``kernel`` at the input size (reflected borders)."""
    return kernels.convolve2d(img, kernel)


def _diff_v(x):
    return np.roll(x, -1, axis=0) - x


def _diff_h(x):
    return np.roll(x, -1, axis=1) - x


def _diff_v_t(x):
    return np.roll(x, 1, axis=0) - x


def _diff_h_t(x):
    return np.roll(x, 1, axis=1) - x


def _rescale(t: np.ndarray, lo: float = 0.001, hi: float = 1.0) -> np.ndarray:
    tmin, tmax = t.min(), t.max()
    if tmax - tmin < 1e-12:
        return np.full_like(t, hi)
    return lo + (t - tmin) * (hi - lo) / (tmax - tmin)


def illumination_map(rgb: np.ndarray, iterations: int = 25, alpha: float = 1.0, rho: float = 1.5,
                     gamma: float = 0.7, weighted: bool = True) -> np.ndarray:
    """Smoothed illumination map (Guo et al. 2017): ADMM rounds, each with an FFT solve."""
    light = rgb.astype(np.float64) / 255.0
    t_hat = light.max(axis=2)
    h, w = t_hat.shape
    if weighted:
        wv = 1.0 / (np.abs(_diff_v(t_hat)) + 1)
        wh = 1.0 / (np.abs(_diff_h(t_hat)) + 1)
    else:
        wv = wh = np.ones_like(t_hat)
    kv = np.zeros((h, w))
    kv[0, 0], kv[-1, 0] = -1, 1
    kh = np.zeros((h, w))
    kh[0, 0], kh[0, -1] = -1, 1
    denom_dd = np.abs(np.fft.fft2(kv)) ** 2 + np.abs(np.fft.fft2(kh)) ** 2
    t = np.zeros((h, w))
    gv, gh, zv, zh = (np.zeros((h, w)) for _ in range(4))
    u = 1.0
    for _ in range(iterations):
        xv, xh = gv - zv / u, gh - zh / u
        rhs = 2 * t_hat + u * (_diff_v_t(xv) + _diff_h_t(xh))
        t = _rescale(np.real(np.fft.ifft2(np.fft.fft2(rhs) / (2 + u * denom_dd))))
        dv, dh = _diff_v(t), _diff_h(t)
        yv, yh = dv + zv / u, dh + zh / u
        gv = np.sign(yv) * np.maximum(np.abs(yv) - alpha * wv / u, 0)
        gh = np.sign(yh) * np.maximum(np.abs(yh) - alpha * wh / u, 0)
        zv, zh = zv + u * (dv - gv), zh + u * (dh - gh)
        u *= rho
    return t ** gamma


def enhance_low_light(rgb: np.ndarray, **kwargs) -> np.ndarray:
    """Divide the image by its illumination map, clipped to 8 bits."""
    t = illumination_map(rgb, **kwargs)
    out = rgb.astype(np.float64) / 255.0 / t[:, :, None]
    return (np.clip(out, 0, 1) * 255).astype(np.uint8)


# Passes and streak areas per rain intensity: (far passes, far area, close passes, close area, gamma).
# Areas count in parts of the mask's largest streak, which stands for the upper limit of the close area.
RAIN_MASK_INTENSITY = {
    "high": ((40, 75), (5, 150), (15, 30), (150, 450), 1.0),
    "mod": ((15, 25), (75, 150), (4, 10), (150, 500), 2.0),
}


def _rotate_nearest(img: np.ndarray, angle_deg: float) -> np.ndarray:
    h, w = img.shape
    a = np.radians(angle_deg)
    cy, cx = (h - 1) / 2, (w - 1) / 2
    ys, xs = np.mgrid[0:h, 0:w]
    sy = np.rint(cy + (ys - cy) * np.cos(a) - (xs - cx) * np.sin(a)).astype(int)
    sx = np.rint(cx + (ys - cy) * np.sin(a) + (xs - cx) * np.cos(a)).astype(int)
    ok = (sy >= 0) & (sy < h) & (sx >= 0) & (sx < w)
    out = np.zeros_like(img)
    out[ok] = img[sy[ok], sx[ok]]
    return out


Streaks = Callable[[Any, tuple[int, int], int], np.ndarray]


def streaks_of_size(mask: np.ndarray, area: tuple[int, int], largest: int) -> np.ndarray:
    """The mask with only those streaks whose area is in ``area``, where the largest one counts as ``largest``."""
    bright = mask > kernels.otsu_threshold(np.clip(mask, 0, 255).astype(np.uint8))
    top = max((r["area"] for r in label_regions(bright)), default=0)
    return np.where(region_mask(bright, area[0] * top / largest, area[1] * top / largest), mask, 0)


def rain_layer_from_masks(rng: np.random.Generator, masks: list, height: int, width: int, far_passes: int,
                          close_passes: int, intensity: str = "mod", streaks_of: Streaks = streaks_of_size) -> np.ndarray:
    """A rain layer built from streak masks: far and close passes, filtered by size, summed, levelled.

    Each mask is enlarged to cover the frame, so masks of any size work. ``streaks_of`` gives a
    mask's streaks of a size; a caller that keeps them can then name its masks by number.
    """
    _fp, far_area, _cp, close_area, gamma = RAIN_MASK_INTENSITY[intensity]
    rotation = rng.uniform(-30, 30)

    def layer(passes, area, mask_iter):
        acc = np.zeros((height, width))
        for _ in range(passes):
            streaks = streaks_of(next(mask_iter), area, close_area[1])
            scale = max(height / streaks.shape[0], width / streaks.shape[1]) * rng.uniform(1.0, 1.5)
            big = resize_bilinear(streaks, max(height, int(streaks.shape[0] * scale)),
                                  max(width, int(streaks.shape[1] * scale)))
            big = _rotate_nearest(big, rotation)
            y, x = rng.integers(0, big.shape[0] - height + 1), rng.integers(0, big.shape[1] - width + 1)
            acc += big[y:y + height, x:x + width] * rng.uniform(0.25, 0.45)
        # Where streaks pile up they stay white: levels blacks out what is above its white point.
        return kernels.levels(np.clip(acc, 0, 100), 10, 100, gamma, 0, 200).astype(np.float64)

    it = iter(masks)
    far = layer(far_passes, far_area, it)
    close = layer(close_passes, close_area, it)
    return np.clip(far + close * rng.uniform(0.25, 0.45), 0, 255).astype(np.uint8)
