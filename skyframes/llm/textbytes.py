"""Texts as NumPy arrays: the UTF-8 bytes of an Arrow column, its words and their hashes.

Everything here works on a few megabytes of text at a time, whatever the batch or the
length of one text (a text longer than that is a piece of its own).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 2 << 20
WHITE = np.isin(np.arange(256), [32, *range(9, 14)])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = x.astype(np.uint64, copy=True)
    x += np.uint64(0x9E3779B97F4A7C15)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(32)
    return x


BYTE_CODES = mix(np.arange(256))
_BASE = np.uint64(0x5851F42D4C957F2D)
_BASE_INVERSE = np.uint64(pow(0x5851F42D4C957F2D, -1, 1 << 64))


def powers(base: np.uint64, n: int) -> np.ndarray:
    """1, base, base^2, ... modulo 2^64."""
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def pieces(batches: Iterator[pa.RecordBatch], text: str = "text",
           most: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds at most ``most`` bytes of text, or one row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False))
        at = 0
        while at < batch.num_rows:
            done = int(ends[at - 1]) if at else 0
            until = max(at + 1, int(np.searchsorted(ends, done + most, "right")))
            yield batch.slice(at, until - at)
            at = until


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts one after another, and the offsets of each; null counts as empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[at[0]:at[-1]], at - at[0]


def word_bounds(raw: np.ndarray, offsets: np.ndarray,
                white: np.ndarray = WHITE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word (a run without white space), and the first word of each text."""
    inside = np.zeros(len(raw) + 1, bool)
    np.logical_not(white[raw], out=inside[:-1])
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    stops = ~inside
    stops[1:] &= inside[:-1]
    stops[0] = False
    for cut in np.unique(offsets[1:-1]):
        if 0 < cut < len(raw) and inside[cut] and inside[cut - 1]:
            starts[cut] = stops[cut] = True
    begin, end = np.flatnonzero(starts), np.flatnonzero(stops)
    return begin, end, np.searchsorted(begin, offsets)


def span_sums(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Running sums from which :func:`hashes_from` gets the hash of any span of codes."""
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * powers(_BASE, len(codes)), out=sums[1:])
    return sums, powers(_BASE_INVERSE, len(codes) + 1)


def hashes_from(sums: tuple[np.ndarray, np.ndarray], begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span, equal for equal spans wherever they stand."""
    total, back = sums
    return mix((total[end] - total[begin]) * back[begin] + (end - begin).astype(np.uint64))


def word_hashes(raw: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    return hashes_from(span_sums(BYTE_CODES[raw]), begin, end)
