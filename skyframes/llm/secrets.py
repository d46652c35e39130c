"""Secret scans: known patterns, and a small convolutional network for everything else.

Three patterns find passwords and tokens that are assigned, access key ids, and long
hexadecimal strings. Every other long run of key characters with letters and digits is a
candidate: the network reads it with its surroundings, a long one in overlapping windows of
which the highest score counts, and decides. It is trained on all findings
of the patterns, also with their surroundings blanked, against all runs that no pattern names.
"""

from __future__ import annotations

import re
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyframes.llm import tables, textbytes
from skyframes.session import ship_package

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
RUN = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
DIGIT, LETTER = re.compile(r"[0-9]").search, re.compile(r"[A-Za-z]").search
KEYS = ("passw", "secret", "token", "api")  # what every assignment starts with, in lower case
KINDS = ("assign", "access", "hex", "model")
FILTERS, SIZE = 12, 5
PASSES = 12
PART_ROWS = 20_000  # examples that one task learns from
RECALL = 0.98
BEFORE, WIDTH = 24, 88
STEP = 32
SPANS = "array<struct<kind:string,start:int,end:int>>"

# Classes of characters that the network tells apart.
_CLASSES = np.full(256, 11, np.int8)
for _number, _chars in enumerate(("abcdef", "ghijklmnopqrstuvwxyz", "ABCDEF", "GHIJKLMNOPQRSTUVWXYZ", "0123456789", "+/_-",
                                  "=", ":", "\"'", " \t\n\r", ".,;!?"), 0):
    _CLASSES[[ord(_c) for _c in _chars]] = _number
NOTHING = 12


def patterns(text: str) -> list[tuple[str, int, int]]:
    """What the three patterns find; matches whose value is too short are passed over."""
    low, out = text.lower(), []
    if any(key in low for key in KEYS):
        out = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    out += [("access", *m.span()) for m in ACCESS.finditer(text)]
    return out + [("hex", *m.span()) for m in HEX.finditer(text)]


def candidates(text: str) -> list[tuple[int, int]]:
    """Long runs of key characters that hold both letters and digits."""
    return [m.span() for m in RUN.finditer(text) if DIGIT(m[0]) and LETTER(m[0])]


def places(start: int, end: int) -> range:
    """Where the windows over a candidate begin: every ``STEP`` characters, so that they reach past its end."""
    return range(start, max(start + 1, end - STEP), STEP)


def window(text: str, start: int, alone: bool = False) -> np.ndarray:
    """Character classes around a candidate; outside the text, and around it if ``alone``, there is nothing."""
    out = np.full(WIDTH, NOTHING, np.int8)
    at = start if alone else max(0, start - BEFORE)
    until = min(len(text), start - BEFORE + WIDTH)
    if alone:
        until = min(until, RUN.match(text, start).end())
    codes = np.frombuffer(text[at:until].encode("utf-32-le", "surrogatepass"), np.uint32)
    out[at - start + BEFORE:until - start + BEFORE] = _CLASSES[np.minimum(codes, 255)]
    return out


class CharNet(NamedTuple):
    """Convolution over character classes, the largest and the mean response, then a linear score."""

    kernel: np.ndarray  # place, class, filter
    bias: np.ndarray
    out: np.ndarray
    shift: float
    threshold: float

    def responses(self, x: np.ndarray) -> np.ndarray:
        k = len(self.kernel)
        return sum(self.kernel[i][x[:, i:x.shape[1] - k + 1 + i]] for i in range(k)) + self.bias

    def score(self, x: np.ndarray) -> np.ndarray:
        out = np.zeros(len(x))
        for at in range(0, len(x), 512):
            r = np.maximum(self.responses(x[at:at + 512]), 0)
            out[at:at + 512] = np.c_[r.max(1), r.mean(1)] @ self.out + self.shift
        return 1 / (1 + np.exp(-np.clip(out, -30, 30)))


SHAPES = ((SIZE, NOTHING + 1, FILTERS), (FILTERS,), (2 * FILTERS,), (1,))


def _parts(flat: np.ndarray) -> list[np.ndarray]:
    """Kernel, bias, weights and shift as views of one row of numbers."""
    ends = np.cumsum([np.prod(shape) for shape in SHAPES])
    return [part.reshape(shape) for part, shape in zip(np.split(flat, ends[:-1]), SHAPES)]


def _net(flat: np.ndarray, threshold: float = 0.5) -> CharNet:
    kernel, bias, out, shift = _parts(flat)
    return CharNet(kernel, bias, out, float(shift[0]), threshold)


def _start(seed: int = 3) -> np.ndarray:
    """Parameters before training, then Adam's running means of their gradients and of the squares."""
    state = np.zeros((3, sum(int(np.prod(shape)) for shape in SHAPES)))
    kernel, _, out, _ = _parts(state[0])
    draw = np.random.default_rng(seed)
    kernel[:], out[:] = draw.normal(0, 0.3, kernel.shape), draw.normal(0, 0.3, out.shape)
    return state


def _learn(state: np.ndarray, x: np.ndarray, y: np.ndarray, number: int) -> None:
    """Pass ``number`` over all rows with Adam; changes ``state``."""
    flat, mean, square = state
    order = np.random.default_rng(number).permutation(len(x))
    one_hot = np.eye(NOTHING + 1)
    for step, at in enumerate(range(0, len(x), 64), number * -(-len(x) // 64) + 1):
        rows = order[at:at + 64]
        net = _net(flat)
        raw = net.responses(x[rows])
        r = np.maximum(raw, 0)
        best, places = r.argmax(1), r.shape[1]
        pooled = np.c_[r.max(1), r.mean(1)]
        err = (1 / (1 + np.exp(-np.clip(pooled @ net.out + net.shift, -30, 30))) - y[rows]) / len(rows)
        dr = np.repeat((err[:, None] * net.out[FILTERS:] / places)[:, None], places, 1)
        i, f = np.meshgrid(np.arange(len(rows)), np.arange(FILTERS), indexing="ij")
        dr[i, best, f] += err[:, None] * net.out[:FILTERS]
        dr *= raw > 0
        seen = one_hot[x[rows]]
        dk = [seen[:, k:k + places].reshape(-1, NOTHING + 1).T @ dr.reshape(-1, FILTERS) for k in range(SIZE)]
        g = np.concatenate([np.ravel(dk), dr.sum((0, 1)), pooled.T @ err, err.sum(keepdims=True)])
        mean[:], square[:] = 0.9 * mean + 0.1 * g, 0.99 * square + 0.01 * g * g
        flat -= 0.01 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)


def _windows(column) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.int8).reshape(-1, WIDTH)


def _examples(batches):
    """Windows of findings (label 1) and of all other runs (0), once for each piece of text."""
    for batch in textbytes.pieces(batches):
        rows = set()
        for text in batch.column("text").to_pylist():
            found = patterns(text or "")
            for m in RUN.finditer(text or ""):
                known = any(s < m.end() and m.start() < e for _, s, e in found)
                rows |= {(int(known), window(text, m.start(), alone).tobytes()) for alone in (False, True)}
        if rows:
            labels, windows = zip(*rows)
            yield pa.RecordBatch.from_arrays([pa.array(labels, pa.int32()), pa.array(windows, pa.binary()),
                                              pa.array(map(crc32, windows), pa.int64())], ["label", "window", "place"])


def _fit(examples: DataFrame, parts: int) -> np.ndarray:
    """Parameters learned from all examples: every task passes over its own, and the mean of the results goes on."""
    shared = examples.repartition(parts, "place").sortWithinPartitions("place", "window", "label").persist()
    state, every = _start(), 1 if parts > 1 else PASSES
    for first in range(0, PASSES, every):
        def run(batches, state=state, first=first):
            rows = [b for b in batches if b.num_rows]
            if rows:
                table, own = pa.Table.from_batches(rows), state.copy()
                x, y = _windows(table["window"]), table["label"].to_numpy().astype(float)
                for number in range(first, first + every):
                    _learn(own, x, y, number)
                yield pa.RecordBatch.from_arrays([pa.array([len(x)], pa.int64()), pa.array([own.tobytes()], pa.binary())], ["n", "state"])

        done = sorted(shared.select("label", "window").mapInArrow(run, "n long, state binary").collect())
        if done:
            state = np.average([np.frombuffer(r["state"]).reshape(state.shape) for r in done], 0, [r["n"] for r in done])
    shared.unpersist()
    return state[0]


def _threshold(examples: DataFrame, net: CharNet) -> float:
    """From which score on a run is a secret, by the scores of all ``examples``, to four digits.

    It lies halfway between the highest score of a harmless run and the score that still finds
    the wanted share of known secrets, never above the latter unless that is under one half.
    """
    def run(batches):
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(net.score(_windows(batch.column("window"))))], ["label", "score"])

    scores = examples.select("label", "window").mapInArrow(run, "label int, score double")
    counts = scores.groupBy("label", F.floor(F.col("score") * 10_000).alias("score")).count().toPandas().sort_values("score")
    known, harmless = counts[counts["label"] == 1], counts[counts["label"] == 0]
    if not len(known):
        return net.threshold
    reached = known["count"].cumsum() > int((1 - RECALL) * known["count"].sum())
    found = known["score"][reached].iloc[0] / 10_000
    return float(max(0.5, min(found, (found + harmless["score"].max() / 10_000) / 2 if len(harmless) else found / 2)))


def train(docs: DataFrame) -> CharNet | None:
    """A network from all findings and all other runs, a fifth of which set the threshold; None without both."""
    ship_package(docs.sparkSession)
    found = docs.select("text").mapInArrow(_examples, "label int, window binary, place long").distinct()
    found = tables.stored(found, "secret-examples")
    counts = [r["count"] for r in found.groupBy("label").count().collect()]
    if len(counts) < 2:
        return None
    net = _net(_fit(found.where("place % 5 > 0"), -(-sum(counts) // PART_ROWS)))
    return net._replace(threshold=_threshold(found.where("place % 5 = 0"), net))


def scan(text: str, net: CharNet | None) -> list[tuple[str, int, int]]:
    """All secrets of a text by start, then kind: what the patterns find, and what the network adds."""
    found = patterns(text)
    if net is not None:
        rest = [(a, b) for a, b in candidates(text) if not any(s < b and a < e for _, s, e in found)]
        if rest:
            views = [(k, at) for k, span in enumerate(rest) for at in places(*span)]
            scores = net.score(np.stack([window(text, at) for _, at in views]))
            hits = {k for (k, _), score in zip(views, scores) if score >= net.threshold}
            found += [("model", *rest[k]) for k in sorted(hits)]
    return sorted(found, key=lambda f: (f[1], KINDS.index(f[0])))


def find(docs: DataFrame, net: CharNet | None) -> DataFrame:
    """``key`` and the spans of all secrets of every whole text, in code points; none for null or empty texts."""
    ship_package(docs.sparkSession)
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def run(batches):
        for batch in textbytes.pieces(batches):
            found = [[dict(zip(("kind", "start", "end"), f)) for f in scan(t or "", net)] for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(found, kind)], ["key", "spans"])

    return docs.select("key", "text").mapInArrow(run, f"key {dict(docs.dtypes)['key']}, spans {SPANS}")


def joined(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-separated."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Per document: the number of findings of each pattern, their digest, and all spans."""
    docs = tables.read(spark, root, "documents").selectExpr("doc_id as key", "text")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = joined(F.filter("spans", lambda s: s["kind"] != "model"))
    return find(docs, train(docs)).select(
        F.col("key").alias("doc_id"), *map(count, KINDS[:3]), F.sha2(base.cast("binary"), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"))


def blank_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pipeline stage: put ``[secret]`` in place of every secret; all documents stay."""
    net, schema = train(docs), docs.schema

    def run(batches):
        for batch in textbytes.pieces(batches):
            texts = []
            for text in batch.column("text").to_pylist():
                out, at = [], 0
                for _, start, end in scan(text or "", net):
                    if start >= at:
                        out += [text[at:start], "[secret]"]
                    at = max(at, end)
                texts.append("".join([*out, text[at:]]) if at else text)
            at = schema.names.index("text")
            yield pa.RecordBatch.from_arrays([*batch.columns[:at], pa.array(texts, pa.string()), *batch.columns[at + 1:]], schema.names)

    return docs.mapInArrow(run, schema)
