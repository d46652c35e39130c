"""BPE encoding and decoding: propose tokens greedily, verify every neighbouring pair, merge only what fails.

A word's byte-pair encoding is the one token sequence in which no merge can cross the
border of two neighbours. So the longest-match tokens of a word are its encoding if every
neighbouring pair passes that test. The test runs on all pairs of a batch at once; words
with a failing pair are merged step by step. Words recur, so each worker remembers the
encodings of the latest ones.

Handles vocabularies in the ``tokenizers`` JSON format that mark word ends, lower-case
their input, and number tokens in merge order.
"""

from __future__ import annotations

import hashlib
import json
import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from skyframes.llm import tables, textbytes
from skyframes.session import ship_package

REMEMBERED_WORDS = 400_000
FIELDS = "n_tokens long, ids_sha256 string, decoded_sha256 string"


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spare = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


class WordBpe:
    """Encoder and decoder for one vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        self.end = model["end_of_word_suffix"]
        self.ids: dict[str, int] = model["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.names = {i: t for t, i in [*self.ids.items(), *self.special.items()]}
        self.numbers = {i: str(i) for i in self.names}
        split = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.words = regex.compile(split).findall
        self.separators = regex.compile("[\x1c-\x1f]").search  # white space for Python's split only
        self.cut = regex.compile("|".join(map(regex.escape, self.special)) or r"(?!)")
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        size = max(self.ids.values()) + 2
        self.left, self.right = np.arange(size), np.arange(size)
        merged = np.array([self.ids[a + b] for a, b in pairs], np.int64)
        a = np.array([self.ids[x] for x, _ in pairs], np.int64)
        b = np.array([self.ids[y] for _, y in pairs], np.int64)
        self.left[merged], self.right[merged] = a, b
        order = np.argsort(keys := a << 32 | b)
        self.pair_keys, self.pair_ids = keys[order], merged[order]
        self.reach: dict[str, int] = {}  # length of the longest token that begins with these three characters
        for token in self.ids:
            token = token.removesuffix(self.end)
            self.reach[token[:3]] = max(self.reach.get(token[:3], 2), len(token))
        self.symbols = str.maketrans({chr(b): s for b, s in enumerate(byte_symbols())})
        self.known: dict[str, tuple[str, str]] = {}
        self.encoded = self._marked()

    def _marked(self) -> dict[str, list[int]]:
        """Special tokens under names with a space in front, which no ordinary word can have."""
        return {" " + t: [i] for t, i in self.special.items()}

    def chunks(self, text: str) -> list[str]:
        """Normalized text between white space; special tokens, found in the text as it came, begin with a space."""
        if not self.cut.search(text):
            return self._plain(text)
        out, at = [], 0
        for m in self.cut.finditer(text):
            out += self._plain(text[at:m.start()])
            out.append(" " + m[0])
            at = m.end()
        return out + self._plain(text[at:])

    def _plain(self, text: str) -> list[str]:
        if not text.isascii():
            text = unicodedata.normalize("NFC", text)
        text = text.replace("Σ", "σ").lower()  # sigma has no special form at word ends
        return self.words(text) if self.separators(text) else text.split()

    def _propose(self, word: str) -> list[int]:
        """Longest known token at each place; the last one carries the word end."""
        ids, reach, out, at, n = self.ids, self.reach, [], 0, len(word)
        while at < n:
            to = at + reach.get(word[at:at + 3], 2)
            token = ids.get(word[at:] + self.end) if to >= n else None
            if token is not None:
                out.append(token)
                break
            to = min(to, n - 1)
            while (token := ids.get(word[at:to])) is None:
                to -= 1
            out.append(token)
            at = to
        return out

    def _merged(self, words: list[str]) -> list[list[int]]:
        """Exact encodings: in every word, join the pair with the earliest merge until none is left."""
        ids, end = self.ids, self.end
        parts = np.array([t for w in words for t in [*map(ids.__getitem__, w[:-1]), ids[w[-1] + end]]], np.int64)
        owner = np.repeat(np.arange(len(words)), [len(w) for w in words])
        never, out = len(self.left), [[] for _ in words]
        while len(parts):
            joins = np.full(len(parts), never)
            joins[:-1] = np.where(owner[1:] == owner[:-1], self._joined(parts[:-1], parts[1:]), never)
            first = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            sizes = np.diff(np.r_[first, len(parts)])
            best = np.repeat(np.minimum.reduceat(joins, first), sizes)
            done = best == never
            if done.any():
                for i, t in zip(owner[done].tolist(), parts[done].tolist()):
                    out[i].append(t)
            hit = (joins == best) & ~done
            at = np.flatnonzero(hit)
            run = np.flatnonzero(np.r_[True, np.diff(at) != 1][:len(at)])  # in a row like aaa, take every other
            hit[at[(np.arange(len(at)) - np.repeat(run, np.diff(np.r_[run, len(at)]))) % 2 == 1]] = False
            parts = np.where(hit, joins, parts)
            stay = ~done
            stay[1:] &= ~hit[:-1]
            parts, owner = parts[stay], owner[stay]
        return out

    def _joined(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The token that each pair merges into; the number after the last token for none."""
        keys = a << 32 | b
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_ids[at], len(self.left))

    def compatible(self, one: np.ndarray, two: np.ndarray) -> np.ndarray:
        """Whether no merge crosses the border of each pair of neighbouring tokens.

        Undo the merges on both sides, latest first. While two pieces face each other, a
        merge of the two would have happened if it comes before the next merge that uses
        either piece (on the left side also at the same step, as merges go left to right).
        """
        ok = np.ones(len(one), bool)
        live = np.arange(len(one))
        a, b = one.copy(), two.copy()
        until = np.full(len(one), len(self.left) * 2)  # two ticks a merge: left side first
        while len(live):
            joined = self._joined(a, b)
            joins = (joined < len(self.left)) & (2 * joined < until)
            ok[live[joins]] = False
            whole_a, whole_b = self.right[a] == a, self.left[b] == b
            go = ~joins & ~(whole_a & whole_b)
            live, a, b, whole_a, whole_b = live[go], a[go], b[go], whole_a[go], whole_b[go]
            undo_a = ~whole_a & (whole_b | (a > b))
            until = np.where(undo_a, 2 * a, 2 * b + 1)
            a, b = np.where(undo_a, self.right[a], a), np.where(undo_a, b, self.left[b])
        return ok

    def learn(self, words: list[str]) -> None:
        """Encode words not met before."""
        spelled = [w.encode("utf-8", "surrogatepass").decode("latin-1").translate(self.symbols) for w in words]
        tokens = [self._propose(s) for s in spelled]
        sizes = np.fromiter(map(len, tokens), np.int64, len(tokens))
        flat = np.fromiter(chain.from_iterable(tokens), np.int64, int(sizes.sum()))
        owner = np.repeat(np.arange(len(tokens)), sizes)
        inner = np.flatnonzero(owner[1:] == owner[:-1])
        failed = np.unique(owner[inner[~self.compatible(flat[inner], flat[inner + 1])]]).tolist()
        for i, exact in zip(failed, self._merged([spelled[i] for i in failed])):
            tokens[i] = exact
        self.encoded.update(zip(words, tokens))

    def lines(self, texts: list[str]) -> Iterator[tuple[str, str, int]]:
        """Per text: its token ids and its decoded text, both joined by spaces, and the number of tokens."""
        split = [self.chunks(t) for t in texts]
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
            self.encoded = self._marked()
        new = [c for c in set(chain.from_iterable(split)) if c not in self.known]
        inside = [[c] if c[0] == " " else self.words(c) for c in new]
        self.learn([w for w in set(chain.from_iterable(inside)) if w not in self.encoded])
        encoded, numbers, names = self.encoded, self.numbers, self.names
        for c, ws in zip(new, inside):
            ts = encoded[ws[0]] if len(ws) == 1 else [t for w in ws for t in encoded[w]]
            self.known[c] = (" ".join([numbers[t] for t in ts]), " ".join([names[t] for t in ts]))
        for chunks in split:
            found = [self.known[c] for c in chunks]
            ids = " ".join([f[0] for f in found])
            yield ids, " ".join([f[1] for f in found]), ids.count(" ") + 1 if ids else 0


@lru_cache(maxsize=2)
def load(path: str) -> WordBpe:
    return WordBpe(path)


def shipped(spark: SparkSession, path: str) -> str:
    """Send a vocabulary file to all executors; returns its name there."""
    spark.sparkContext.addFile(path)
    return path.rsplit("/", 1)[-1]


def encode(docs: DataFrame, vocabulary: str, text: str = "text") -> DataFrame:
    """Token ids and decoded text of every whole text, as columns ``key``, ``ids`` and ``decoded``.

    ``docs`` has ``key`` and the text. Null counts as the empty text, which has no tokens.
    """
    name = shipped(docs.sparkSession, vocabulary)
    ship_package(docs.sparkSession)

    def run(batches):
        bpe = load(SparkFiles.get(name))
        for batch in textbytes.pieces(batches, text):
            rows = list(bpe.lines([t or "" for t in batch.column(text).to_pylist()]))
            yield pa.RecordBatch.from_arrays([
                batch.column("key"), pa.array([np.array(i.split(), np.int32) for i, _, _ in rows], pa.list_(pa.int32())),
                pa.array([d for _, d, _ in rows], pa.string())], ["key", "ids", "decoded"])

    kind = dict(docs.dtypes)["key"]
    return docs.select("key", text).mapInArrow(run, f"key {kind}, ids array<int>, decoded string")


def digests(docs: DataFrame, vocabulary: str, text: str = "text") -> DataFrame:
    """Number of tokens and SHA-256 of ids and decoded text, made where the text is encoded.

    Sends back a few bytes per document where :func:`encode` sends all tokens.
    """
    name = shipped(docs.sparkSession, vocabulary)
    ship_package(docs.sparkSession)

    def run(batches):
        bpe = load(SparkFiles.get(name))
        sha = lambda s: hashlib.sha256(s.encode("utf-8", "surrogatepass")).hexdigest()
        for batch in textbytes.pieces(batches, text):
            rows = [(n, sha(i), sha(d)) for i, d, n in bpe.lines([t or "" for t in batch.column(text).to_pylist()])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), *(pa.array(list(c), t) for c, t in
                                        zip(zip(*rows), (pa.int64(), pa.string(), pa.string())))],
                ["key", "n_tokens", "ids_sha256", "decoded_sha256"])

    kind = dict(docs.dtypes)["key"]
    return docs.select("key", text).mapInArrow(run, f"key {kind}, {FIELDS}")


def document_tokens(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """Token count and digests of ids and decoded text for every document.

    The vocabulary file defaults to ``word_bpe_49k.json`` in the folder ``TOKENIZER_DIR``.
    """
    docs = tables.read(spark, root, "documents").selectExpr("doc_id as key", "text")
    return digests(docs, vocabulary or default_vocabulary()).withColumnRenamed("key", "doc_id")


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def add_tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pipeline stage: every document with its ``token_ids`` and their ``decoded`` text (replacing columns of these names)."""
    docs = docs.drop("token_ids", "decoded")
    name = shipped(spark, default_vocabulary())
    ship_package(spark)
    schema = StructType([*docs.schema, StructField("token_ids", ArrayType(IntegerType())), StructField("decoded", StringType())])

    def run(batches):
        bpe = load(SparkFiles.get(name))
        for batch in textbytes.pieces(batches):
            rows = list(bpe.lines([t or "" for t in batch.column("text").to_pylist()]))
            ids = pa.array([np.array(i.split(), np.int32) for i, _, _ in rows], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([*batch.columns, ids, pa.array([d for _, d, _ in rows], pa.string())],
                                             schema.names)

    return docs.mapInArrow(run, schema)
