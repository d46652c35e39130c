"""PNG decoding and encoding with zlib and NumPy.

Frames are stored as PNG bytes. Decoding supports 8- and 16-bit grey, grey with
alpha, RGB, RGBA and palette images, non-interlaced; anything else, and any
damaged or incomplete file, decodes to ``None``. Encoding writes 8-bit grey or
RGB, either as it is or as differences from row to row.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

SIGNATURE = b"\x89PNG\r\n\x1a\n"
_CHANNELS = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}


# Rows undone at once; bounds the memory of tall images.
BLOCK_ROWS = 1024


def _unfilter(raw: np.ndarray, height: int, stride: int, bpp: int) -> np.ndarray | None:
    """Undo the row filters.

    A pixel needs its left, upper and upper-left neighbours, so all pixels of one
    anti-diagonal can be undone together. Every filter is the Paeth predictor with some
    neighbours taken as zero, except the average.
    """
    rows = raw.reshape(height, stride + 1)
    kinds, data = rows[:, 0], rows[:, 1:]
    if not kinds.any():
        return data.copy()
    if (kinds == 2).all():
        return np.cumsum(data, axis=0, dtype=np.uint8)
    if kinds.max() > 4:
        return None
    data, width = data.reshape(height, -1, bpp), stride // bpp
    out = np.empty((height, width, bpp), np.uint8)
    above = np.zeros((width, bpp), np.int16)
    for top in range(0, height, BLOCK_ROWS):
        block, kind = data[top:top + BLOCK_ROWS], np.repeat(kinds[top:top + BLOCK_ROWS], bpp)
        n = len(block)
        use_left, use_up, use_both = ((np.isin(kind, k)).astype(np.int16) for k in ((1, 3, 4), (2, 3, 4), (4,)))
        average = kind == 3
        any_average = bool(average.any())
        # Row r (from 1) and column c stand at [r + c, r]; row 0 is the one above the block.
        row, column = np.arange(1, n + 1)[:, None], np.arange(width)
        skewed = np.zeros((width + n + 1, n + 1, bpp), np.int16)
        skewed[column, 0] = above
        skewed[row + column, row] = block
        flat = skewed.reshape(len(skewed), -1)
        for t in range(1, width + n):
            a, b = max(0, t - width) * bpp, min(n, t) * bpp  # rows that this diagonal crosses
            left = flat[t - 1, a + bpp:b + bpp] * use_left[a:b]
            up, corner = flat[t - 1, a:b] * use_up[a:b], flat[t - 2, a:b] * use_both[a:b]
            by_left, by_up = up - corner, left - corner
            to_corner = np.abs(by_left + by_up)
            by_left, by_up = np.abs(by_left), np.abs(by_up)
            guess = np.where((by_left <= by_up) & (by_left <= to_corner), left, np.where(by_up <= to_corner, up, corner))
            if any_average:
                guess = np.where(average[a:b], (left + up) >> 1, guess)
            flat[t, a + bpp:b + bpp] += guess
            flat[t, a + bpp:b + bpp] &= 0xFF
        out[top:top + n] = skewed[row + column, row]
        above = out[top + n - 1].astype(np.int16)
    return out.reshape(height, stride)


def decode(data: bytes | None) -> np.ndarray | None:
    """``uint8[h, w, c]`` (c = 1, 2, 3 or 4) or None when the bytes are not a complete PNG."""
    if not data or not data.startswith(SIGNATURE):
        return None
    try:
        pos = len(SIGNATURE)
        header = None
        palette = None
        idat = []
        ended = False
        while pos + 8 <= len(data):
            (length,) = struct.unpack(">I", data[pos:pos + 4])
            kind = data[pos + 4:pos + 8]
            body = data[pos + 8:pos + 8 + length]
            if len(body) != length or pos + 12 + length > len(data):
                return None
            pos += 12 + length
            if kind == b"IHDR":
                header = struct.unpack(">IIBBBBB", body)
            elif kind == b"PLTE":
                palette = np.frombuffer(body, dtype=np.uint8).reshape(-1, 3)
            elif kind == b"IDAT":
                idat.append(body)
            elif kind == b"IEND":
                ended = True
                break
        if header is None or not ended or not idat:
            return None
        width, height, depth, ctype, _comp, _filt, interlace = header
        if interlace != 0 or ctype not in _CHANNELS or depth not in (8, 16) or width == 0 or height == 0:
            return None
        if ctype == 3 and (palette is None or depth != 8):
            return None
        inflater = zlib.decompressobj()
        raw = inflater.decompress(b"".join(idat))
        if not inflater.eof:
            return None
        channels = _CHANNELS[ctype]
        bpp = channels * depth // 8
        stride = width * bpp
        if len(raw) != height * (stride + 1):
            return None
        pixels = _unfilter(np.frombuffer(raw, dtype=np.uint8), height, stride, bpp)
        if pixels is None:
            return None
        if depth == 16:
            pixels = pixels.reshape(height, width * channels, 2)[:, :, 0]
        img = pixels.reshape(height, width, channels)
        if ctype == 3:
            if int(img.max()) >= len(palette):
                return None
            img = palette[img[:, :, 0]]
        return np.ascontiguousarray(img)
    except (zlib.error, struct.error, ValueError):
        return None


def header_size(data: bytes | None) -> tuple[int, int] | None:
    """(height, width) from a PNG header without decoding the pixels."""
    if not data or len(data) < 24 or not data.startswith(SIGNATURE) or data[12:16] != b"IHDR":
        return None
    width, height = struct.unpack(">II", data[16:24])
    return height, width


def to_rgb(img: np.ndarray) -> np.ndarray:
    """Drop alpha and expand grey so the result is ``uint8[h, w, 3]``."""
    if img.shape[2] == 3:
        return img
    if img.shape[2] == 4:
        return np.ascontiguousarray(img[:, :, :3])
    grey = img[:, :, :1]
    return np.ascontiguousarray(np.repeat(grey, 3, axis=2))


def _chunk(kind: bytes, body: bytes) -> bytes:
    crc = zlib.crc32(kind + body) & 0xFFFFFFFF
    return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", crc)


def encode(img: np.ndarray, level: int = 1, smooth: bool = False) -> bytes:
    """PNG bytes of ``uint8[h, w]``, ``[h, w, 1]`` or ``[h, w, 3]``.

    A ``smooth`` image, such as an enlarged one, is stored as the differences between its
    rows: long runs of equal small numbers, which take about half the space.
    """
    arr = np.asarray(img, dtype=np.uint8)
    if arr.ndim == 2:
        arr = arr[:, :, None]
    height, width, channels = arr.shape
    ctype = {1: 0, 3: 2, 4: 6}[channels]
    rows = np.empty((height, 1 + width * channels), np.uint8)
    rows[:, 0] = 2 if smooth else 0
    rows[:, 1:] = arr.reshape(height, width * channels)
    if smooth:
        rows[1:, 1:] -= arr.reshape(height, width * channels)[:-1]
    packer = zlib.compressobj(level, strategy=zlib.Z_RLE if smooth else zlib.Z_DEFAULT_STRATEGY)
    header = struct.pack(">IIBBBBB", width, height, 8, ctype, 0, 0, 0)
    return (SIGNATURE + _chunk(b"IHDR", header) + _chunk(b"IDAT", packer.compress(rows) + packer.flush())
            + _chunk(b"IEND", b""))
