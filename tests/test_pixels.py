"""Per-frame measurements against brute-force versions written from their definitions."""

import numpy as np
import pytest
from skyframes.pixels import extra, kernels, png
from tests.helpers import duck


def _frames(root):
    rows = duck(root).sql("SELECT path, content FROM frame_files WHERE path LIKE '%.jpg'").fetchall()
    out = {}
    for path, content in rows:
        img = png.decode(bytes(content))
        if img is not None:
            seq = path.split("/")[-2]
            out[f"{seq}_{int(path.split('/')[-1][3:-4]):06d}"] = (seq, int(path.split("/")[-1][3:-4]),
                                                                   png.to_rgb(img))
    return out


def brute_otsu(g):
    hist = np.bincount(g.ravel(), minlength=256)
    best, best_t = -1.0, 0
    n = g.size
    for t in range(256):
        w0 = hist[:t + 1].sum()
        w1 = n - w0
        if w0 == 0 or w1 == 0:
            continue
        m0 = (hist[:t + 1] * np.arange(t + 1)).sum() / w0
        m1 = (hist[t + 1:] * np.arange(t + 1, 256)).sum() / w1
        v = (w0 / n) * (w1 / n) * (m0 - m1) ** 2
        if v > best + 1e-12:
            best, best_t = v, t
    return best_t


def reflect(i, n):
    while i < 0 or i >= n:
        i = -i if i < 0 else 2 * (n - 1) - i
    return i


def brute_blur(g, size=7, sigma=1.1):
    x = np.arange(size) - (size - 1) / 2
    k = np.exp(-x ** 2 / (2 * sigma ** 2))
    k /= k.sum()
    h, w = g.shape
    out = np.zeros((h, w))
    r = size // 2
    for y in range(h):
        for xx in range(w):
            s = 0.0
            for dy in range(size):
                for dx in range(size):
                    s += k[dy] * k[dx] * g[reflect(y + dy - r, h), reflect(xx + dx - r, w)]
            out[y, xx] = s
    return np.clip(np.rint(out), 0, 255).astype(np.uint8)


def brute_regions(mask):
    h, w = mask.shape
    seen = np.zeros_like(mask, dtype=bool)
    out = []
    for y in range(h):
        for x in range(w):
            if mask[y, x] and not seen[y, x]:
                stack, pix = [(y, x)], []
                seen[y, x] = True
                while stack:
                    cy, cx = stack.pop()
                    pix.append((cy, cx))
                    for dy in (-1, 0, 1):
                        for dx in (-1, 0, 1):
                            ny, nx = cy + dy, cx + dx
                            if 0 <= ny < h and 0 <= nx < w and mask[ny, nx] and not seen[ny, nx]:
                                seen[ny, nx] = True
                                stack.append((ny, nx))
                ys = [p[0] for p in pix]
                xs = [p[1] for p in pix]
                out.append((min(p[0] * w + p[1] for p in pix), len(pix), min(ys), max(ys), min(xs), max(xs)))
    return out


def test_camera_shake_kernels_sum_to_one():
    rng = np.random.default_rng(0)
    for i in (0.0, 0.3, 1.0):
        k = extra.camera_shake_kernel(rng, 15, i)
        assert k.shape == (15, 15) and abs(k.sum() - 1) < 1e-9 and (k >= 0).all()


def test_shake_headings_keep_their_bounds():
    for seed in range(20):
        rng = np.random.default_rng(seed)
        intensity = seed / 19
        # Each heading is drawn anew, so a long path never turns further than the greatest single draw.
        assert np.abs(extra.shake_headings(rng, 5000, intensity)).max() <= intensity * np.pi + 0.1


def test_crystallize_finds_the_nearest_seed_at_any_distance():
    img = np.arange(40 * 50).reshape(40, 50)
    out = kernels.crystallize(np.random.default_rng(1), img, 3 / img.size)
    seeds = np.argwhere(out == img)
    assert 1 <= len(seeds) <= 3
    ys, xs = np.mgrid[0:40, 0:50]
    far = (ys[..., None] - seeds[:, 0]) ** 2 + (xs[..., None] - seeds[:, 1]) ** 2
    sy, sx = np.divmod(out, 50)
    assert np.array_equal((ys - sy) ** 2 + (xs - sx) ** 2, far.min(2))


def test_noise_is_drawn_only_where_the_zoom_reads():
    for r in (1.0, 2.5, 6.0):
        window = kernels.zoom_window(300, 420, r, 4)
        noise = kernels.noise_layer(np.random.default_rng(9), 300, 420, 0.4, 0.3, window)
        outside = noise.copy()
        outside[window] = 0
        assert not outside.any() and abs((noise[window] > 0).mean() - 0.15) < 0.02
        other, (rows, columns) = noise.copy(), window
        other[:rows.start], other[rows.stop:], other[:, :columns.start], other[:, columns.stop:] = 9, 9, 9, 9
        line = kernels.line_kernel(9, 70)
        assert np.array_equal(kernels.zoom(noise, r, line), kernels.zoom(other, r, line))


def test_fast_filters_match_the_plain_ones():
    img = np.random.default_rng(10).integers(0, 256, (75, 140)).astype(np.uint8)
    blurred = kernels.gaussian_blur(img)
    assert np.all(np.abs(kernels.blur_bytes(img) - np.floor(blurred)) <= (np.abs(blurred - np.rint(blurred)) < 1e-3))
    k = kernels.gaussian_kernel(161, 20)
    assert np.allclose(kernels.smooth(img / 255, k), kernels.convolve_separable(img / 255, k, k), atol=1e-5)


def test_blurred_zoom_matches_the_separate_steps():
    img = np.random.default_rng(8).integers(0, 256, (90, 130)).astype(np.uint8)
    line = kernels.line_kernel(9, 70)
    blurred = np.clip(kernels.convolve2d(img, line, np.float32), 0, 255).astype(np.uint8)
    for r in (1.0, 1.3, 3.5):
        assert np.array_equal(kernels.zoom(img, r, line), kernels.zoom(blurred, r))
