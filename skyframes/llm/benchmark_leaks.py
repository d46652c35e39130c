"""Benchmark decontamination: find benchmark passages in documents, also slightly changed ones.

A passage of n bytes that is changed in at most e places still shares n - q + 1 - q*e of its
q-grams with its source, all near one diagonal (place in the text minus place in the passage).
So shared q-grams are counted in overlapping bands of diagonals, regions with enough of them
are kept, and a banded alignment gives their true number of edits.

Case and the kind of white space don't matter. Passages of less than ``Q`` bytes are too
short to tell a leak from chance, and are not searched.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyframes.llm import tables, textbytes
from skyframes.session import ship_package

Q = 16
EDIT_SHARE = 0.05
BLOCK_BYTES = 8 << 20
_FOLD = textbytes.LOWER.copy()
_FOLD[textbytes.WHITE] = 32
_ODD = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F))
_FILTER_BITS = 22


class Passages(NamedTuple):
    """Benchmark texts with their q-grams, sorted by hash."""

    ids: list
    texts: list[np.ndarray]
    budgets: np.ndarray  # edits allowed
    needed: np.ndarray  # q-grams that a match shares at least
    grams: np.ndarray
    owner: np.ndarray
    place: np.ndarray
    seen: np.ndarray  # filter over the leading bits of the hashes


def gram_hashes(raw: np.ndarray) -> np.ndarray:
    """Hash of the 16 bytes from each place."""
    if len(raw) < Q:
        return np.zeros(0, np.uint64)
    eight = np.lib.stride_tricks.sliding_window_view(raw, 8).copy().view(np.uint64)[:, 0]
    mixed = (eight[:-8] * _ODD[0]) ^ (eight[8:] + _ODD[1])
    return (mixed ^ (mixed >> np.uint64(31))) * _ODD[1]


def index(ids: list, texts: list[str]) -> Passages:
    folded = [_FOLD[np.frombuffer(t.encode("utf-8", "surrogatepass"), np.uint8)] for t in texts]
    n = np.array([len(t) for t in folded])
    budgets = np.minimum((EDIT_SHARE * n).astype(int), n // Q - 1)
    hashes = [gram_hashes(t) for t in folded]
    sizes = [len(h) for h in hashes]
    grams = np.concatenate(hashes)
    order = np.argsort(grams, kind="stable")
    seen = np.zeros(1 << _FILTER_BITS, bool)
    seen[grams >> np.uint64(64 - _FILTER_BITS)] = True
    return Passages(ids, folded, budgets, n - Q + 1 - Q * budgets, grams[order], np.repeat(np.arange(len(ids)), sizes)[order],
                    np.concatenate([np.arange(s) for s in sizes])[order], seen)


def edits(passage: np.ndarray, text: np.ndarray, low: int, high: int) -> int:
    """Fewest edits that turn the passage into a part of the text on the diagonals low to high."""
    width = high - low + 1
    padded = np.zeros(len(passage) + width, np.int16) - 1
    a, b = max(0, low), min(len(text), low + len(padded))
    padded[a - low:b - low] = text[a:b]
    steps = np.arange(width)
    row = np.zeros(width, np.int64)
    for j, char in enumerate(passage):
        skip = np.append(row[1:], row[-1] + 1) + 1
        new = np.minimum(row + (padded[j:j + width] != char), skip)
        row = np.minimum.accumulate(new - steps) + steps
    return int(row.min())


def search(raw: np.ndarray, offsets: np.ndarray, known: Passages) -> list[tuple[int, int, int]]:
    """(text, passage, edits) for every passage that a text holds within its edit budget."""
    raw = _FOLD[raw]
    hashes = gram_hashes(raw)
    at = np.flatnonzero(known.seen[hashes >> np.uint64(64 - _FILTER_BITS)])
    first, last = (np.searchsorted(known.grams, hashes[at], side) for side in ("left", "right"))
    hit = last > first
    at, first, times = at[hit], first[hit], (last - first)[hit]
    if not len(at):
        return []
    entry = np.repeat(first - (np.cumsum(times) - times), times) + np.arange(times.sum())
    at = np.repeat(at, times)
    doc = np.searchsorted(offsets, at, "right") - 1
    inside = at + Q <= offsets[doc + 1]
    at, doc, entry = at[inside], doc[inside], entry[inside]
    item = known.owner[entry]
    diagonal = at - offsets[doc] - known.place[entry]
    step = known.budgets[item] + 1
    band = np.floor_divide(diagonal, step)
    found: dict[tuple[int, int], int] = {}
    keys = np.stack([np.r_[doc, doc], np.r_[item, item], np.r_[band, band - 1]])
    groups, counts = np.unique(keys, axis=1, return_counts=True)
    for d, i, b in groups[:, counts >= known.needed[groups[1]]].T.tolist():
        if found.get((d, i), 1):
            width = int(known.budgets[i]) + 1
            cost = edits(known.texts[i], raw[offsets[d]:offsets[d + 1]], b * width - width, (b + 3) * width)
            if cost <= known.budgets[i]:
                found[d, i] = min(cost, found.get((d, i), cost))
    return [(d, i, cost) for (d, i), cost in found.items()]


def _blocks(benchmark: DataFrame) -> Iterator[tuple[Passages, pa.DataType]]:
    """The benchmark in indexed blocks of bounded size, with the type of its ids."""
    items = benchmark.select("item_id", "text").where(F.octet_length("text") >= Q).distinct()
    blocks = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).toArrow()
        if len(own):
            yield index(own["item_id"].to_pylist(), own["text"].to_pylist()), own["item_id"].type


def find(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``key``, ``item_id`` and ``edits`` for every benchmark passage in a document.

    ``benchmark`` has item_id and text; it is searched for in blocks of bounded size, each
    against all whole documents. Null and empty texts hold nothing and are found nowhere.
    """
    ship_package(docs.sparkSession)
    schema = f"key {dict(docs.dtypes)['key']}, item_id {dict(benchmark.dtypes)['item_id']}, edits int"

    def searcher(known: Passages, kind: pa.DataType):
        def run(batches):
            for batch in textbytes.pieces(batches):
                rows = search(*textbytes.utf8(batch.column("text")), known)
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("key").take(pa.array([d for d, _, _ in rows])),
                         pa.array([known.ids[i] for _, i, _ in rows], kind), pa.array([c for *_, c in rows], pa.int32())],
                        ["key", "item_id", "edits"])
        return run

    parts = [docs.select("key", "text").mapInArrow(searcher(*block), schema) for block in _blocks(benchmark)]
    return reduce(DataFrame.unionByName, parts) if parts else docs.sparkSession.createDataFrame([], schema)


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text holds no benchmark passage, with all their columns.

    Every row is judged by its own text alone, so rows with a null or repeated id are safe next to a leaked one.
    """
    ship_package(docs.sparkSession)

    def keeper(known: Passages):
        def run(batches):
            for batch in textbytes.pieces(batches):
                clean = np.ones(batch.num_rows, bool)
                clean[[d for d, _, _ in search(*textbytes.utf8(batch.column("text")), known)]] = False
                yield batch.filter(pa.array(clean))
        return run

    for known, _ in _blocks(benchmark):
        docs = docs.mapInArrow(keeper(known), docs.schema)
    return docs


def leaked_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every document that holds a benchmark passage, with the passage and its number of edits."""
    docs = tables.read(spark, root, "documents").selectExpr("doc_id as key", "text")
    return find(docs, tables.read(spark, root, "benchmark")).withColumnRenamed("key", "doc_id")


def drop_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pipeline stage: drop the documents that hold a benchmark passage."""
    return without_leaks(docs, tables.read(spark, root, "benchmark"))
