"""Suffix-array dedup: remove every byte inside a 100-byte string that also stands earlier.

The index is a family of sparse suffix arrays. Each 100-byte window names one suffix inside
it by content alone (the one with the smallest hash), so equal windows name equal suffixes
and only about one position in 35 is indexed. A level holds these suffixes in the order of
their hashes, each with a hash of all text that its windows cover; of equal ones it keeps
the first.

Documents come in batches, in the order of their keys. A new batch gets its array, which is
merged with the arrays of the existing levels and scanned once. Where all covered text is
the same, all windows repeat. Where only the suffix is the same, its windows are compared
in groups by their distance to it: the windows of a group share 83 bytes, and only where
these stand elsewhere too does each window get a row of its own. The same pass writes the batch as a level, together with levels of equal size, so
there are never more levels than the logarithm of the number of batches.

Suffixes are compared by 128 bits of hash and windows by 96. Repeats inside one piece of
text are found where they are read, so text that repeats itself endlessly, or a passage
found everywhere, sends few rows to one place.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyframes.llm import tables, textbytes
from skyframes.session import ship_package

LENGTH = 100
GRAM = 32
INSIDE = LENGTH - GRAM + 1
CHUNK = 1 << 23
BATCHES = 3
LAST = (1 << 63) - 1
PLACE = "doc long, twin int, start int, windows int, known boolean"
SUFFIX = f"suffix long, cover long, {PLACE}"
WINDOW = f"window long, check int, {PLACE}"
GROUP = 18
GROUPED = f"core long, cover long, {PLACE}, hashes binary"
_PLACE = np.uint64((1 << 24) - 1)


def suffixes(raw: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """Hash of suffix and cover, first window and number of windows, for each run of windows naming one suffix.

    ``ends`` is the end of the text that each byte belongs to; windows never pass it.
    """
    if len(raw) < LENGTH:
        return (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64),) * 2
    sums = textbytes.span_sums(textbytes.BYTE_CODES[raw])
    at = np.arange(len(raw) - GRAM + 1)
    grams = textbytes.hashes_from(sums, at, at + GRAM)
    low = (grams & ~_PLACE) | at.astype(np.uint64)
    size = 1
    while 2 * size <= INSIDE:
        low = np.minimum(low[:-size], low[size:])
        size *= 2
    if size < INSIDE:
        low = np.minimum(low[:size - INSIDE], low[INSIDE - size:])
    windows = np.flatnonzero(np.arange(len(low)) + LENGTH <= ends[:len(low)])
    if not len(windows):
        return (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64),) * 2
    named = (low[windows] & _PLACE).astype(np.int64)
    first = np.flatnonzero(np.r_[True, (named[1:] != named[:-1]) | (np.diff(windows) != 1)])
    start, count, named = windows[first], np.diff(np.r_[first, len(windows)]), named[first]
    cover = textbytes.hashes_from(sums, start, start + count + LENGTH - 1)
    return grams[named], textbytes.mix(cover + (named - start).astype(np.uint64)), start, count


def _chunks(column: pa.Array):
    """Bytes, text index and place of each chunk; only texts above the chunk size are cut, with an overlap."""
    raw, offsets = textbytes.utf8(column)
    if len(raw) <= CHUNK:
        yield raw, offsets, 0, 0
        return
    for i, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
        for at in range(a, max(a + 1, b - LENGTH + 1), CHUNK):
            part = raw[at:min(b, at + CHUNK + LENGTH - 1)]
            yield part, np.array([0, len(part)]), i, at - a


def _first_rows(keys: list[np.ndarray], doc: np.ndarray, start: np.ndarray) -> np.ndarray:
    """For rows sorted by keys, doc and start: the row where the keys of each row first stand."""
    new = np.ones(len(doc), bool)
    new[1:] = np.logical_or.reduce([k[1:] != k[:-1] for k in keys])
    return np.maximum.accumulate(np.where(new, np.arange(len(doc)), 0))


def _batch(keys: list[np.ndarray], doc: np.ndarray, twin: np.ndarray, start: np.ndarray, windows: np.ndarray, schema: str,
           hashes: pa.Array | None = None) -> pa.RecordBatch:
    """Rows for a scan by ``keys``. Rows whose keys stand earlier among them are known to repeat.

    Known rows need not meet others any more, so they get keys of their own and spread evenly;
    known rows that follow each other in a text become one. ``hashes`` stay with the other rows.
    """
    order = np.lexsort((start, doc, *keys[::-1]))
    first = order[_first_rows([k[order] for k in keys], doc[order], start[order])]
    known = np.zeros(len(doc), bool)
    known[order] = (doc[order] != doc[first]) | (start[order] != start[first])
    follows = np.zeros(len(doc), bool)
    follows[1:] = (known[1:] & known[:-1] & (doc[1:] == doc[:-1]) & (twin[1:] == twin[:-1])
                   & (start[1:] == start[:-1] + windows[:-1]))
    rows = np.flatnonzero(~follows)
    windows = np.add.reduceat(windows, rows) if len(rows) else windows
    doc, twin, start, known = doc[rows], twin[rows], start[rows], known[rows]
    spread = textbytes.mix(doc.astype(np.uint64) * np.uint64(1 << 32) + start.astype(np.uint64)).view(np.int64)
    keys = [np.where(known, spread.astype(k.dtype), k[rows]) for k in keys]
    more = [] if hashes is None else [hashes.take(pa.array(rows, mask=known))]
    return pa.RecordBatch.from_arrays(
        [*map(pa.array, keys), pa.array(doc), pa.array(twin), pa.array(start.astype(np.int32)), pa.array(windows.astype(np.int32)), pa.array(known), *more],
        [f.split()[0] for f in schema.split(", ")])


def suffix_array(docs: DataFrame) -> DataFrame:
    """The sparse suffixes of (doc, twin, text)."""
    ship_package(docs.sparkSession)

    def run(batches):
        for batch in textbytes.pieces(batches):
            doc, twin = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("doc", "twin"))
            for raw, offsets, text, place in _chunks(batch.column("text")):
                suffix, cover, start, count = suffixes(raw, np.repeat(offsets[1:], np.diff(offsets)))
                own = np.searchsorted(offsets, start, "right") - 1
                yield _batch([suffix.view(np.int64), cover.view(np.int64)], doc[own + text], twin[own + text],
                             start - offsets[own] + place, count, SUFFIX)

    return docs.select("doc", "twin", "text").mapInArrow(run, SUFFIX)


def mark_repeats(rows: DataFrame, *keys: str) -> DataFrame:
    """Scan rows in the order of ``keys`` and place: mark as known what has its keys in an earlier place.

    ``shared`` marks rows not known to repeat whose first key also stands in another such row.
    A scan holds one batch of rows and remembers one row, however many share their keys.
    """
    columns = [c for c in rows.columns if c != "known"]

    def run(batches):
        held, seen = None, False
        for batch in batches:
            if not batch.num_rows:
                continue
            table = pa.Table.from_batches([batch] if held is None else [held, batch]).combine_chunks()
            values = {c: table.column(c).to_numpy() for c in (*keys, "doc", "start", "known")}
            doc, start = values["doc"], values["start"]
            first = _first_rows([values[k] for k in keys], doc, start)
            known = values["known"] | (doc != doc[first]) | (start != start[first])
            # The held row is the last one not known to repeat, so it stands for its keys.
            fresh = np.flatnonzero(~known)
            shared = np.zeros(len(known), bool)
            if len(fresh):
                lead = values[keys[0]][fresh]
                same = lead[1:] == lead[:-1]
                shared[fresh[1:]] = same
                shared[fresh[:-1]] |= same
                shared[fresh[0]] |= seen
            last = int(fresh[-1]) if len(fresh) else None
            out = table.select(columns).append_column("known", pa.array(known)).append_column("shared", pa.array(shared))
            if last is None:
                yield from out.to_batches()
                continue
            held, seen = table.slice(last, 1).to_batches()[0], bool(shared[last])
            yield from pa.concat_tables([out.slice(0, last), out.slice(last + 1)]).to_batches()
        if held is not None:
            yield pa.RecordBatch.from_arrays([*(held.column(c) for c in (*columns, "known")), pa.array([seen])], schema=out.schema)

    types = [f"{c} {dict(rows.dtypes)[c]}" for c in columns]
    return rows.repartition(keys[0]).sortWithinPartitions(*keys, "doc", "start").mapInArrow(
        run, ", ".join([*types, "known boolean", "shared boolean"]))


class SuffixIndex:
    """Levels of suffix arrays whose sizes (in batches) are different powers of two."""

    def __init__(self) -> None:
        self.levels: list[tuple[int, DataFrame]] = []
        self.files: list[DataFrame] = []

    def scan(self, batch: DataFrame, merging: int = 0) -> DataFrame:
        """The batch and all levels in the order of their suffixes, with repeats marked.

        ``merges`` marks the rows of the batch and of the newest ``merging`` levels.
        """
        rows = batch.withColumn("merges", F.lit(True))
        for i, (_, level) in enumerate(reversed(self.levels)):
            rows = rows.unionByName(level.withColumn("merges", F.lit(i < merging)))
        return mark_repeats(rows, "suffix", "cover")

    def add(self, batch: DataFrame) -> DataFrame:
        """Make the batch a level, merged with levels of equal size; returns its repeats.

        Its documents come after those of all earlier batches.
        """
        size, merging = 1, 0
        while merging < len(self.levels) and self.levels[-1 - merging][0] == size:
            size, merging = 2 * size, merging + 1
        scanned = tables.stored(self.scan(batch, merging).where("known or merges").drop("shared", "merges"), "suffixes")
        for _ in range(merging):
            tables.discard(self.files.pop())
            self.levels.pop()
        self.levels.append((size, scanned.where("not known")))
        self.files.append(scanned)
        return tables.stored(scanned.where("known").select("doc", "twin", "start", "windows"), "repeats")

    def close(self) -> None:
        """Remove all levels."""
        self.levels.clear()
        while self.files:
            tables.discard(self.files.pop())


def _named(sums: tuple[np.ndarray, np.ndarray], start: np.ndarray, windows: np.ndarray, suffix: np.ndarray) -> np.ndarray:
    """Where the suffix stands that each run of windows names: its first place inside all of them."""
    named = start + windows - 1
    left = np.arange(len(start))
    while len(left):
        at = named[left]
        left = left[(textbytes.hashes_from(sums, at, at + GRAM) != suffix[left]) & (at < start[left] + LENGTH - GRAM)]
        named[left] += 1
    return named


def _window_groups(docs: DataFrame, unsure: DataFrame) -> DataFrame:
    """The windows of the suffixes in ``unsure`` in groups, with the hash of what each group shares and of every window."""
    lists = unsure.groupBy("doc", "twin").agg(F.array_sort(F.collect_set(F.struct("start", "windows", "suffix"))).alias("runs"))

    def run(batches):
        for batch in textbytes.pieces(batches):
            raw, offsets = textbytes.utf8(batch.column("text"))
            doc, twin = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("doc", "twin"))
            lists = batch.column("runs")
            start, windows, suffix = (c.to_numpy(zero_copy_only=False) for c in lists.flatten().flatten())
            text = np.repeat(np.arange(len(doc)), lists.value_lengths().to_numpy(zero_copy_only=False))
            start = start + offsets[text]
            for low in range(0, len(raw), CHUNK):
                own = slice(*np.searchsorted(start, [low, low + CHUNK]))
                if own.start == own.stop:
                    continue
                sums = textbytes.span_sums(textbytes.BYTE_CODES[raw[low:low + CHUNK + 2 * LENGTH]])
                first, count = start[own] - low, windows[own].astype(np.int64)
                named = _named(sums, first, count, suffix[own].view(np.uint64))
                # One entry for each window: its run, its place and its group by the distance to the suffix.
                which = np.repeat(np.arange(len(first)), count)
                at = np.arange(len(which)) + np.repeat(first - np.cumsum(count) + count, count)
                group = (named[which] - at) // GROUP
                heads = np.flatnonzero(np.r_[True, (which[1:] != which[:-1]) | (group[1:] != group[:-1])])
                size = np.diff(np.r_[heads, len(which)])
                found = textbytes.hashes_from(sums, at, at + LENGTH)
                near, begin, of = named[which[heads]] - group[heads] * GROUP, at[heads], text[own][which[heads]]
                core = textbytes.hashes_from(sums, near, near + LENGTH - GROUP + 1)
                cover = textbytes.mix(textbytes.hashes_from(sums, begin, begin + size + LENGTH - 1) + (near - begin).astype(np.uint64))
                hashes = pa.Array.from_buffers(pa.binary(), len(heads), [
                    None, pa.py_buffer((np.r_[heads, len(which)] * 8).astype(np.int32)), pa.py_buffer(found)])
                yield _batch([core.view(np.int64), cover.view(np.int64)], doc[of], twin[of], begin + low - offsets[of], size, GROUPED, hashes)

    return docs.join(lists, ["doc", "twin"]).select("doc", "twin", "text", "runs").mapInArrow(run, GROUPED)


def _single_windows(groups: DataFrame) -> DataFrame:
    """A row for each window of the groups."""
    def run(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            core, doc, twin, start, windows = (batch.column(c).to_numpy() for c in ("core", "doc", "twin", "start", "windows"))
            which = np.repeat(np.arange(len(doc)), windows)
            at = np.arange(len(which)) + np.repeat(start - np.cumsum(windows) + windows, windows)
            found = np.frombuffer(b"".join(batch.column("hashes").to_pylist()), np.int64)
            yield _batch([found, core[which].astype(np.int32)], doc[which], twin[which], at, np.ones(len(which), np.int64), WINDOW)

    return groups.mapInArrow(run, WINDOW)


def _compare_windows(docs: DataFrame, unsure: DataFrame) -> list[DataFrame]:
    """Windows (doc, twin, start, windows) that also stand earlier, among those of the suffixes in ``unsure``."""
    places = ["doc", "twin", "start", "windows"]
    groups = tables.stored(mark_repeats(_window_groups(docs, unsure), "core", "cover").where("known or shared").drop("cover", "shared"), "window-groups")
    single = mark_repeats(_single_windows(groups.where("not known")), "window", "check")
    return [groups.where("known").select(places), tables.stored(single.where("known").select(places), "repeated-windows")]


def repeats(docs: DataFrame, batches: int = BATCHES) -> DataFrame:
    """Runs of windows (doc, twin, start, windows) that stand earlier too; ``docs`` has doc, twin and text."""
    cuts = docs.agg(F.percentile_approx("doc", [i / batches for i in range(1, batches)], 10_000).alias("at")).first()["at"] or []
    cuts = sorted({c for c in cuts if c is not None})
    index, found = SuffixIndex(), []
    for low, high in zip([None, *cuts], cuts):
        found.append(index.add(suffix_array(docs.where((F.lit(True) if low is None else F.col("doc") > low) & (F.col("doc") <= high)))))
    # Nothing follows the last batch, so it needs no level. Its scan meets the first place of every suffix.
    rest = suffix_array(docs.where(F.col("doc") > cuts[-1]) if cuts else docs)
    last = tables.stored(index.scan(rest).where("known or shared").drop("cover", "merges", "shared"), "repeats")
    index.close()
    places = ["doc", "twin", "start", "windows"]
    found += [last.where("known").select(places), *_compare_windows(docs, last.where("not known"))]
    return reduce(DataFrame.unionByName, found)


def remove_repeats(docs: DataFrame, batches: int = BATCHES) -> DataFrame:
    """``key``, kept bytes, number of bytes before, and number of removed bytes and runs, for every text.

    ``docs`` has key (an integer) and text. Null texts are empty. Rows without key come after
    all others. Rows that share a key count as one document: what stands in one at the same
    place as in the other is not earlier, so repeated rows get the same result.
    """
    own = docs.select("key", F.coalesce("key", F.lit(LAST)).alias("doc"), F.coalesce("text", F.lit("")).alias("text")).withColumn(
        "twin", F.hash("text"))
    runs = repeats(own.select("doc", "twin", "text"), batches).groupBy("doc", "twin").agg(
        F.collect_list(F.struct("start", "windows")).alias("runs"))

    def run(batches):
        for batch in textbytes.pieces(batches):
            rows = []
            for text, runs in zip(batch.column("text"), batch.column("runs")):
                raw = bytes(text.as_buffer())
                kept, spans, end = [], 0, 0
                for start, stop in sorted((r["start"], r["start"] + r["windows"] + LENGTH - 1) for r in runs.as_py() or ()):
                    if start > end or not spans:
                        kept.append(raw[end:start])
                        spans += 1
                    end = max(end, stop)
                kept.append(raw[end:])
                rows.append((b"".join(kept), len(raw), spans))
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.array([k for k, _, _ in rows], pa.binary()), pa.array([n for _, n, _ in rows], pa.int64()),
                 pa.array([n - len(k) for k, n, _ in rows], pa.int64()), pa.array([s for *_, s in rows], pa.int64())],
                ["key", "kept", "n_bytes", "n_removed", "n_spans"])

    return own.join(runs, ["doc", "twin"], "left").select("key", "text", "runs").mapInArrow(
        run, f"key {dict(docs.dtypes)['key']}, kept binary, n_bytes long, n_removed long, n_spans long")


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its bytes, the bytes and runs removed as repeats, and a digest of what is left."""
    docs = tables.read(spark, root, "documents").selectExpr("doc_id as key", "text")
    return remove_repeats(docs).select(
        F.col("key").alias("doc_id"), "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
