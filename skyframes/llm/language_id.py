"""Language identification with one piece model per language.

A word can be cut into pieces of a public vocabulary in many ways. Each language gives every
piece a probability, and a word's probability in a language is the sum over all of its
segmentations, found with the forward algorithm. The language under which the words of the whole text
are likeliest wins; the score is its share among the known languages, all equally likely
beforehand.

The piece probabilities are fitted by expectation maximization on the labelled texts: how
often each segmentation would use a piece, given the last estimate, is its next count.

Words are runs of letters in lower case, with a space in front as in the vocabulary. Runs over
``PART`` bytes are scored in parts. A null text, and one without a letter, is ``und`` with
score 0, and so is every text when there was nothing to learn from. On a tie, the first language by name wins.
"""

from __future__ import annotations

import base64
import os
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyframes.llm import tables, textbytes
from skyframes.session import ship_package

TRAIN_PER_LANGUAGE = 1000  # documents
ROUNDS = 3
LONGEST = 8  # bytes of a piece, so that it fits one 64-bit number
PART = 32
SMOOTHING = 0.1
WORKING_CELLS = 1 << 21
NO_LETTER = np.array([not (chr(b).isalpha() if b < 128 else True) for b in range(256)])
_FILTER_BITS = 20
_ODD = np.uint64(0x9E3779B97F4A7C15)


class Pieces:
    """Vocabulary pieces as sorted numbers; piece 0 stands for none."""

    def __init__(self, pieces: list[bytes]):
        self.keys = np.unique(np.array([int.from_bytes(p, "little") for p in pieces], np.uint64))
        self.seen = np.zeros(1 << _FILTER_BITS, bool)
        self.seen[self._slot(self.keys)] = True

    @staticmethod
    def _slot(keys: np.ndarray) -> np.ndarray:
        return keys * _ODD >> np.uint64(64 - _FILTER_BITS)

    def find(self, keys: np.ndarray) -> np.ndarray:
        out = np.zeros(keys.shape, np.int32)
        maybe = np.nonzero(self.seen[self._slot(keys)])
        wanted = keys[maybe]
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        out[maybe] = np.where(self.keys[at] == wanted, at + 1, 0)
        return out


def read_pieces(path: str) -> Pieces:
    """Pieces of a rank file (base64 and rank per line): runs of letters with or without a space in front, and all bytes."""
    with open(path, "rb") as file:
        known = [base64.b64decode(line.split()[0]) for line in file if line.strip()]
    letters = lambda p: not NO_LETTER[np.frombuffer(p, np.uint8)].any()
    return Pieces([bytes([b]) for b in range(1, 256)] + [p for p in known if 1 < len(p) <= LONGEST and letters(p.removeprefix(b" "))])


def words(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct words as rows of bytes (zeros after the end), and the word and text number of every word."""
    raw, offsets = textbytes.utf8(pc.utf8_lower(column))
    begin, end, first = textbytes.word_bounds(raw, offsets, NO_LETTER)
    doc = np.repeat(np.arange(len(column)), np.diff(first))
    parts = -(-(end - begin) // PART)
    place = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    begin, end, doc = np.repeat(begin, parts) + place * PART, np.repeat(end, parts), np.repeat(doc, parts)
    end = np.minimum(end, begin + PART)
    hashes = textbytes.word_hashes(raw, begin, end) ^ (place == 0)
    _, one, which = np.unique(hashes, return_index=True, return_inverse=True)
    width = np.arange(int((end - begin).max(initial=0)))
    at = begin[one, None] + width
    rows = np.where(at < end[one, None], raw[np.minimum(at, max(0, len(raw) - 1))] if len(raw) else 0, 0).astype(np.uint8)
    space = (place[one] == 0)[:, None]
    padded = np.c_[rows, np.zeros(len(rows), np.uint8)]
    return np.where(space, np.c_[np.full(len(rows), 32, np.uint8), rows], padded), which, doc


class Lattice(NamedTuple):
    """For words of similar length: the piece of each length that begins at each place, and where each word ends."""

    pieces: list[np.ndarray]
    ends: np.ndarray

    def forward(self, share: np.ndarray) -> list[np.ndarray]:
        """Probability of each beginning of the words, summed over its segmentations, per language."""
        total = [np.ones((len(self.ends), share.shape[1]))]
        for i in range(1, int(self.ends.max()) + 1):
            total.append(sum(total[i - n] * share[self.pieces[n - 1][:, i - n]] for n in range(1, min(i, LONGEST) + 1)))
        return total

    def expected(self, share: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """How often each language would use each piece in words that occur ``counts`` times in it."""
        ahead, last = self.forward(share), int(self.ends.max())
        whole = np.stack(ahead)[self.ends, np.arange(len(self.ends))]
        behind = [None] * (last + 1)
        used = np.zeros_like(share)
        for i in range(last, -1, -1):
            behind[i] = np.where((self.ends == i)[:, None], counts / whole, 0.0)
            for n in range(1, min(last - i, LONGEST) + 1):
                piece = self.pieces[n - 1][:, i]
                flow = share[piece] * behind[i + n]
                behind[i] += flow
                for k in range(share.shape[1]):
                    used[:, k] += np.bincount(piece, ahead[i][:, k] * flow[:, k], len(share))
        return used


def lattices(rows: np.ndarray, known: Pieces, languages: int):
    """Row numbers and lattice of the words, in groups of similar length and bounded size."""
    ends = (rows != 0).sum(1)
    order = np.argsort(ends, kind="stable")
    step = max(64, WORKING_CELLS // ((PART + 1) * max(LONGEST, languages)))
    for at in range(0, len(order), step):
        own = order[at:at + step]
        width = int(ends[own].max())
        text = np.zeros((len(own), width + LONGEST), np.uint64)
        text[:, :width] = rows[own, :width]
        keys, found = np.zeros((len(own), width), np.uint64), []
        for n in range(LONGEST):
            more = text[:, n:n + width]
            keys = keys | more << np.uint64(8 * n)
            found.append(np.where(more != 0, known.find(keys), 0))
        yield own, Lattice(found, ends[own])


class Model(NamedTuple):
    """Languages and the probability of each piece in each of them."""

    languages: list[str]
    known: Pieces
    share: np.ndarray

    def scores(self, column: pa.Array) -> np.ndarray:
        """Log-likelihood of every text in every language."""
        rows, which, doc = words(column)
        logs = np.zeros((len(rows), len(self.languages)))
        for own, lattice in lattices(rows, self.known, len(self.languages)):
            logs[own] = np.log(np.stack(lattice.forward(self.share))[lattice.ends, np.arange(len(own))])
        return np.stack([np.bincount(doc, column_logs[which], len(column)) for column_logs in logs.T], 1)


def _shares(used: np.ndarray) -> np.ndarray:
    used = used + SMOOTHING
    used[0] = 0
    return used / used.sum(0)


def train(sample: DataFrame, vocabulary: str) -> Model | None:
    """Fit on a bounded sample of (text, lang); None without rows. The driver holds its distinct words."""
    rows = sample.select("text", "lang").where("text is not null").toArrow().combine_chunks().sort_by([("lang", "ascending"), ("text", "ascending")])
    languages = sorted(set(rows["lang"].to_pylist()))
    if not languages:
        return None
    known = read_pieces(vocabulary)
    found, which, doc = words(rows["text"].combine_chunks())
    spoken = np.searchsorted(np.array(languages, object), np.array(rows["lang"].to_pylist(), object))[doc]
    counts = np.zeros((len(found), len(languages)))
    np.add.at(counts, (which, spoken), 1)
    share = _shares(np.ones((len(known.keys) + 1, len(languages))))
    for _ in range(ROUNDS):
        share = _shares(sum((lattice.expected(share, counts[own]) for own, lattice in lattices(found, known, len(languages))),
                            np.zeros_like(share)))
    return Model(languages, known, share)


def identify(docs: DataFrame, model: Model | None) -> DataFrame:
    """``key``, lang_pred and score of every whole text."""
    ship_package(docs.sparkSession)

    def run(batches):
        for batch in textbytes.pieces(batches):
            column = batch.column("text")
            lettered = pc.fill_null(pc.match_substring_regex(column, r"\p{L}"), False).to_numpy(zero_copy_only=False)
            if model is None:
                best, score, lettered = np.zeros(len(column), int), np.zeros(len(column)), lettered & False
            else:
                logs = model.scores(column)
                best = logs.argmax(1)
                score = 1 / np.exp(logs - logs.max(1, keepdims=True)).sum(1)
            names = np.array(model.languages if model else ["und"], object)[best]
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.array(np.where(lettered, names, "und"), pa.string()), pa.array(np.where(lettered, score, 0.0))],
                ["key", "lang_pred", "score"])

    return docs.select("key", "text").mapInArrow(run, f"key {dict(docs.dtypes)['key']}, lang_pred string, score double")


def held_out(doc_id: str = "doc_id") -> Column:
    """A third of the documents, by the CRC-32 of the id; nothing is learned from them."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def labelled_sample(docs: DataFrame, per_language: int = TRAIN_PER_LANGUAGE) -> DataFrame:
    """Text and language of at most so many documents per language, chosen by a hash of the id.

    Every task first leaves out most rows of common languages, by the number of documents of
    each, so that only a few times the sample is moved and ranked.
    """
    usable = docs.where(~held_out() & F.col("doc_id").isNotNull() & F.col("lang").isNotNull() & F.col("text").isNotNull())
    sizes = usable.groupBy("lang").agg(F.count(F.lit(1)).alias("size"))  # one row per language, as many as the model has
    place = F.xxhash64("doc_id")
    likely = F.pmod(place, F.lit(1 << 30)) * F.col("size") < (1 << 30) * (4 * per_language + 100)
    near = usable.select("doc_id", "lang", "text").join(F.broadcast(sizes), "lang").where(likely)
    order = Window.partitionBy("lang").orderBy(F.pmod(place, F.lit(1 << 30)), "doc_id", "text")
    return near.withColumn("place", F.row_number().over(order)).where(F.col("place") <= per_language).select("text", "lang")


def document_languages(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """Language of every document, learned from the labelled documents that are not held out.

    The vocabulary defaults to ``byte_bpe_multi_50k.tiktoken`` in the folder ``TOKENIZER_DIR``.
    """
    docs = tables.read(spark, root, "documents")
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    found = identify(docs.selectExpr("doc_id as key", "text"), train(labelled_sample(docs), path))
    return found.withColumnRenamed("key", "doc_id").select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
