"""Quality classifier: attention over the passages of a document.

A document is a bag of passages of 64 words. Each passage is encoded; gated attention,
learned from document labels alone, says how much it counts; the weighted sum is scored.
So one bad part in a long text can decide, and every passage of the text is read.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyframes.llm import labelled, tables, textbytes
from skyframes.llm.quality_rules import STOP_WORDS
from skyframes.session import ship_package

TRAIN_PER_CLASS = 4000
PASSAGE_WORDS = 64
LOOK_BACK = 12
THRESHOLD = 0.3

_KINDS = np.zeros((256, 5), np.float32)  # upper-case, digits, symbols, other punctuation, letters
_KINDS[65:91, 0] = 1
_KINDS[48:58, 1] = 1
_KINDS[[ord(c) for c in "#*$%&|<>"], 2] = 1
_KINDS[[ord(c) for c in "!?.,;:\"'()[]{}=+-_/\\@^~`"], 3] = 1
_KINDS[[*range(65, 91), *range(97, 123), *range(128, 256)], 4] = 1


def _stop_hashes() -> np.ndarray:
    raw, at = textbytes.utf8(pa.array(STOP_WORDS))
    return np.unique(textbytes.word_hashes(raw, at[:-1], at[1:]))


STOP_HASHES = _stop_hashes()


def passages(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Features of each passage, and the number of passages of each text (at least one)."""
    raw, offsets = textbytes.utf8(column)
    begin, end, first = textbytes.word_bounds(raw, offsets)
    counts = np.diff(first)
    bags = np.maximum(1, -(-counts // PASSAGE_WORDS))
    out = np.zeros((int(bags.sum()), 10), np.float32)
    if not len(begin):
        return out, bags
    doc = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(begin)) - first[doc]
    passage = (np.cumsum(bags) - bags)[doc] + place // PASSAGE_WORDS
    starts = np.flatnonzero(np.r_[True, passage[1:] != passage[:-1]])
    rows, words = passage[starts], np.diff(np.r_[starts, len(begin)]).astype(np.float32)
    hashes = textbytes.word_hashes(textbytes.LOWER[raw], begin, end)
    exact = textbytes.word_hashes(raw, begin, end)
    repeats = np.zeros(len(begin), bool)
    for k in range(1, LOOK_BACK + 1):
        repeats[k:] |= (hashes[k:] == hashes[:-k]) & (place[k:] >= k)
    at = np.minimum(np.searchsorted(STOP_HASHES, exact), len(STOP_HASHES) - 1)
    size = (end - begin).astype(np.float32)
    per_word = [size, repeats, STOP_HASHES[at] == exact]
    letters = np.add.reduceat(size, starts)
    for k in range(5):
        sums = np.r_[0, np.cumsum(_KINDS[raw, k], dtype=np.float64)]
        out[rows, k] = np.add.reduceat(sums[end] - sums[begin], starts) / letters
    for k, values in enumerate(per_word, 5):
        out[rows, k] = np.add.reduceat(values.astype(np.float32), starts) / words
    out[rows, 8] = np.log1p(words)
    out[rows, 9] = 1
    return out, bags


class AttentionModel:
    """Passage encoder, gated attention and scorer; trained with Adam on whole bags."""

    def __init__(self, features: int, hidden: int = 16, seed: int = 7):
        draw = np.random.default_rng(seed)
        new = lambda *shape: draw.normal(0, 1 / np.sqrt(shape[0]), shape)
        self.mean, self.scale = np.zeros(features), np.ones(features)
        self.p = {"w": new(features, hidden), "v": new(hidden, hidden), "u": new(hidden, hidden),
                  "a": new(hidden), "c": new(hidden), "d": np.zeros(1)}

    def forward(self, x: np.ndarray, bags: np.ndarray) -> tuple:
        p, start = self.p, np.cumsum(bags) - bags
        x = (x - self.mean) / self.scale
        h = np.tanh(x @ p["w"])
        t, g = np.tanh(h @ p["v"]), 1 / (1 + np.exp(-h @ p["u"]))
        e = (t * g) @ p["a"]
        e = np.exp(e - np.repeat(np.maximum.reduceat(e, start), bags))
        a = e / np.repeat(np.add.reduceat(e, start), bags)
        z = np.add.reduceat(a[:, None] * h, start)
        return x, h, t, g, a, z, 1 / (1 + np.exp(-np.clip(z @ p["c"] + p["d"], -30, 30)))

    def fit(self, x: np.ndarray, bags: np.ndarray, y: np.ndarray, steps: int = 300, rate: float = 0.03) -> None:
        self.mean, self.scale = x.mean(0), x.std(0) + 1e-3
        m = {k: np.zeros_like(v) for k, v in self.p.items()}
        s = {k: np.zeros_like(v) for k, v in self.p.items()}
        start = np.cumsum(bags) - bags
        for step in range(1, steps + 1):
            p = self.p
            xs, h, t, g, a, z, score = self.forward(x, bags)
            err = (score - y) / len(y)
            dz = np.repeat(err[:, None] * p["c"], bags, 0)
            da = (dz * h).sum(1)
            de = a * (da - np.repeat(np.add.reduceat(a * da, start), bags))
            dt, dg = de[:, None] * p["a"] * g * (1 - t * t), de[:, None] * p["a"] * t * g * (1 - g)
            dh = (a[:, None] * dz + dt @ p["v"].T + dg @ p["u"].T) * (1 - h * h)
            grads = {"w": xs.T @ dh, "v": h.T @ dt, "u": h.T @ dg, "a": (t * g).T @ de, "c": z.T @ err, "d": err.sum(keepdims=True)}
            for k, grad in grads.items():
                grad = grad + 1e-5 * p[k]
                m[k] = 0.9 * m[k] + 0.1 * grad
                s[k] = 0.99 * s[k] + 0.01 * grad * grad
                p[k] = p[k] - rate * (m[k] / (1 - 0.9 ** step)) / (np.sqrt(s[k] / (1 - 0.99 ** step)) + 1e-8)

    def score(self, x: np.ndarray, bags: np.ndarray) -> np.ndarray:
        return self.forward(x, bags)[-1]


def _bags(batches):
    for batch in textbytes.pieces(batches):
        x, bags = passages(batch.column("text"))
        rows = [own.astype(np.float32).tobytes() for own in np.split(x, np.cumsum(bags)[:-1])]
        yield pa.RecordBatch.from_arrays([batch.column("label").cast(pa.int32()), pa.array(rows, pa.binary())], ["label", "bag"])


def train(sample: DataFrame) -> AttentionModel:
    """Fit on a bounded sample of (text, label); without rows of both labels the score stays near its start."""
    ship_package(sample.sparkSession)
    rows = sample.select("text", "label").mapInArrow(_bags, "label int, bag binary").toPandas().sort_values(["label", "bag"])
    model = AttentionModel(10)
    if len(rows):
        bags = [np.frombuffer(b, np.float32).reshape(-1, 10) for b in rows["bag"]]
        model.fit(np.concatenate(bags).astype(np.float64), np.array([len(b) for b in bags]), rows["label"].to_numpy(float))
    return model


def score(docs: DataFrame, model: AttentionModel) -> DataFrame:
    """``key`` and score of every whole text; a null or empty text is one empty passage."""
    ship_package(docs.sparkSession)

    def run(batches):
        for batch in textbytes.pieces(batches):
            found = model.score(*passages(batch.column("text")))
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(found, pa.float64())], ["key", "score"])

    return docs.select("key", "text").mapInArrow(run, f"key {dict(docs.dtypes)['key']}, score double")


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, from a model trained on the labels that are not held out."""
    model = train(labelled.sample(spark, root, "quality", TRAIN_PER_CLASS))
    docs = tables.read(spark, root, "documents").selectExpr("doc_id as key", "text")
    return score(docs, model).withColumnRenamed("key", "doc_id").select(
        "doc_id", labelled.held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
