"""Toxicity: many weak voters, a model of how far to trust them, and a linear classifier.

The voters are lexicons: a short list of insults, and word beginnings of each length that
labelled texts tie to toxicity (which finds inflected words in any language). A generative
label model estimates from the votes alone how each voter behaves in toxic and clean texts
and how voters go together. Its posterior labels train the classifier that scores texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyframes.llm import labelled, tables, textbytes
from skyframes.session import ship_package

TRAIN_TOXIC, TRAIN_CLEAN = 4000, 12000
LENGTHS = (3, 4, 5, 6, 7, 8, 10)  # bytes of the word beginnings
# A term counts if nearly all of its texts are toxic, or most are and it is common among toxic texts.
LEAST_TEXTS, NEARLY_ALL, MOST, COMMON = 6, 0.98, 0.85, 0.03
THRESHOLD = 0.5
# Common English insults.
INSULTS = "idiot moron loser scum clown stupid disgusting worthless pathetic trash".split()
NOT_WORD = np.array([not (chr(b).isalnum() or b >= 128) for b in range(256)])


def beginnings(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Voter number, hash and text index of every word beginning, and of every whole word (first voter)."""
    raw, offsets = textbytes.utf8(pc.utf8_lower(column))
    begin, end, first = textbytes.word_bounds(raw, offsets, NOT_WORD)
    doc = np.repeat(np.arange(len(column)), np.diff(first))
    codes = textbytes.BYTE_CODES[raw]
    sums = textbytes.span_sums(codes)
    parts = [(np.zeros(len(begin), np.int8), textbytes.hashes_from(sums, begin, end), doc)]
    for k, n in enumerate(LENGTHS, 1):
        long = np.flatnonzero(end - begin >= n)
        parts.append((np.full(len(long), k, np.int8), textbytes.hashes_from(sums, begin[long], begin[long] + n), doc[long]))
    return tuple(np.concatenate(p) for p in zip(*parts))


def _insult_hashes() -> np.ndarray:
    raw, at = textbytes.utf8(pa.array(INSULTS))
    return np.unique(textbytes.word_hashes(raw, at[:-1], at[1:]))


def _count_terms(batches):
    """Texts of each label with each term, for one piece of the sample."""
    for batch in textbytes.pieces(batches):
        voter, term, doc = beginnings(batch.column("text"))
        label = batch.column("label").to_numpy(zero_copy_only=False)[doc]
        order = np.lexsort((doc, term, voter))
        voter, term, doc, label = voter[order], term[order], doc[order], label[order]
        new = np.r_[True, (term[1:] != term[:-1]) | (doc[1:] != doc[:-1]) | (voter[1:] != voter[:-1])][:len(term)]
        voter, term, label = voter[new], term[new], label[new]
        at = np.flatnonzero(np.r_[True, (term[1:] != term[:-1]) | (voter[1:] != voter[:-1])][:len(term)])
        if len(at):
            toxic = np.add.reduceat(label.astype(np.int64), at)
            yield pa.RecordBatch.from_arrays(
                [pa.array(voter[at].astype(np.int32)), pa.array(term[at].view(np.int64)), pa.array(toxic),
                 pa.array(np.diff(np.r_[at, len(term)]) - toxic)], ["voter", "term", "toxic", "clean"])


def learn_lexicons(sample: DataFrame) -> list[np.ndarray]:
    """Sorted term hashes of each voter; the sample's size bounds them."""
    ship_package(sample.sparkSession)
    counts = sample.select("text", "label").mapInArrow(_count_terms, "voter int, term long, toxic long, clean long")
    toxic, texts = F.col("toxic"), F.col("toxic") + F.col("clean")
    common = max(2 * LEAST_TEXTS, COMMON * sample.where("label = 1").count())
    told = counts.groupBy("voter", "term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).where(
        (toxic >= LEAST_TEXTS) & (toxic >= NEARLY_ALL * texts) | (toxic >= common) & (toxic >= MOST * texts)).toPandas()
    learned = [np.sort(told["term"][told["voter"] == k].to_numpy(np.int64).view(np.uint64)) for k in range(len(LENGTHS) + 1)]
    return [_insult_hashes(), *learned]


def hits(column: pa.Array, lexicons: list[np.ndarray]) -> np.ndarray:
    """Words of each text that each voter knows."""
    voter, term, doc = beginnings(column)
    out = np.zeros((len(column), len(lexicons)))
    for k, lexicon in enumerate(lexicons):
        if len(lexicon):
            own = voter == max(0, k - 1)
            at = np.minimum(np.searchsorted(lexicon, term[own]), len(lexicon) - 1)
            out[:, k] = np.bincount(doc[own][lexicon[at] == term[own]], minlength=len(column))
    return out


def posterior(votes: np.ndarray, prior: float = 0.1, rounds: int = 30) -> np.ndarray:
    """Probability that each text is toxic, from the votes alone.

    Expectation maximization over two classes: each has its mean vote per voter (their
    accuracies), and both share the covariance of the votes (their correlations), so that
    voters that always agree do not count twice.
    """
    q = np.clip(votes.mean(1) * 2, 0.01, 0.99)
    for _ in range(rounds):
        share = np.clip(q.mean(), 0.01, 0.99)
        bad = (q[:, None] * votes).sum(0) / max(q.sum(), 1e-9)
        good = ((1 - q)[:, None] * votes).sum(0) / max((1 - q).sum(), 1e-9)
        d1, d0 = votes - bad, votes - good
        spread = (d1.T @ (q[:, None] * d1) + d0.T @ ((1 - q)[:, None] * d0)) / len(votes) + 0.02 * np.eye(votes.shape[1])
        weights = np.linalg.solve(spread, bad - good)
        q = 1 / (1 + np.exp(-np.clip((votes - (bad + good) / 2) @ weights + np.log(share / (1 - share)), -30, 30)))
    return q


def fit_linear(x: np.ndarray, q: np.ndarray, steps: int = 60) -> np.ndarray:
    """Logistic regression on probabilities, by Newton steps; the last weight is the constant."""
    x, w = np.c_[x, np.ones(len(x))], np.zeros(x.shape[1] + 1)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        grad = x.T @ (p - q) + 0.05 * w
        w = w - np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.05 * np.eye(len(w)) + 1e-6 * np.eye(len(w)), grad)
    return w


def train(sample: DataFrame) -> tuple[list[np.ndarray], np.ndarray]:
    """Lexicons and classifier weights from a bounded sample of (text, label)."""
    lexicons = learn_lexicons(sample)

    def run(batches):
        for batch in textbytes.pieces(batches):
            yield pa.RecordBatch.from_arrays([pa.array(list(hits(batch.column("text"), lexicons)), pa.list_(pa.float64()))], ["hits"])

    found = sample.select("text").mapInArrow(run, "hits array<double>").toPandas()["hits"]
    if not len(found):
        found = [np.zeros(len(lexicons)), np.ones(len(lexicons))]
    x = np.array(sorted(map(tuple, found)))
    return lexicons, fit_linear(np.log1p(x), posterior((x > 0).astype(float)))


def score(docs: DataFrame, lexicons: list[np.ndarray], weights: np.ndarray) -> DataFrame:
    """``key`` and score of every whole text; null and empty texts have no toxic word."""
    ship_package(docs.sparkSession)

    def run(batches):
        for batch in textbytes.pieces(batches):
            x = np.log1p(hits(batch.column("text"), lexicons))
            found = 1 / (1 + np.exp(-np.clip(x @ weights[:-1] + weights[-1], -30, 30)))
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(found)], ["key", "score"])

    return docs.select("key", "text").mapInArrow(run, f"key {dict(docs.dtypes)['key']}, score double")


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document, from voters learned on the labels that are not held out."""
    model = train(labelled.sample(spark, root, "toxic", TRAIN_TOXIC, TRAIN_CLEAN))
    docs = tables.read(spark, root, "documents").selectExpr("doc_id as key", "text")
    return score(docs, *model).withColumnRenamed("key", "doc_id").select(
        "doc_id", labelled.held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
