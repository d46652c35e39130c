"""Filter audit, language identification and whitening against brute force on invented rows."""

import math
import os
import re
from collections import Counter
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from skyframes.llm import filter_audit, language_id, whitening
from tests.llm.rows import OTHER, PROSE, TEXTS, table

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def failed(text):
    words = WORDS.findall(text)
    return {f for f, bad in zip("ABCD", (
        len(words) < 100, 100 * len(set(words)) < 80 * len(words), 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
        re.search(r"[#$%&*|]", text))) if bad}


def test_every_step_of_every_filter_order(spark):
    long = " ".join(f"w{i}" for i in range(150))
    texts = TEXTS + [(20, long), (21, long), (22, long + " #"), (None, long), (None, long + " X"), (23, PROSE.upper())]
    rows = [(k, t, "ab"[i % 2] if i % 5 else None, "clash") for i, (k, t) in enumerate(texts)]
    docs = spark.createDataFrame(rows, "key long, text string, part string, failed string").repartition(3)
    labels = spark.createDataFrame([(1, True, False), (20, True, True), (20, False, None), (5, None, True), (99, True, True)],
                                   "key long, good boolean, toxic boolean")
    got = filter_audit.interactions(filter_audit.failure_counts(filter_audit.judge(docs), labels)).collect()

    rank = lambda key: math.inf if key is None else key
    first = {}
    for key, text, *_ in rows:
        first[text or ""] = min(first.get(text or "", math.inf), rank(key))
    parts = {}
    for key, text, part, _ in rows:
        fails = failed(text or "") | ({"E"} if first[text or ""] < rank(key) else set())
        parts.setdefault(part or "", []).append((fails, key in (1, 20), key in (20, 5)))
    want, removals = [], Counter()
    for part, docs_of in parts.items():
        for order in permutations("ABCDE"):
            left = docs_of
            for step, f in enumerate(order, 1):
                gone = [d for d in left if f in d[0]]
                left = [d for d in left if f not in d[0]]
                removals[part, f] += len(gone)
                want.append((part, "".join(order), step, len(left), len(gone), sum(f in d[0] for d in docs_of) - len(gone),
                             sum(d[0] == {f} for d in docs_of), sum(d[1] for d in gone), sum(d[2] for d in gone)))
    assert sorted(map(tuple, got)) == sorted((*w, removals[w[0], w[1][w[2] - 1]]) for w in want)
    nothing = filter_audit.failure_counts(filter_audit.judge(docs.limit(0)), labels)
    assert filter_audit.interactions(nothing).count() == 0


def test_a_word_counts_all_its_segmentations():
    known = language_id.read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    share = language_id._shares(np.random.default_rng(0).random((len(known.keys) + 1, 2)))
    place = {int(k): i + 1 for i, k in enumerate(known.keys)}

    def chance(word, language):
        total = [1.0]
        for i in range(1, len(word) + 1):
            total.append(sum(total[i - n] * share[place[p], language] for n in range(1, min(i, 8) + 1)
                             if (p := int.from_bytes(word[i - n:i], "little")) in place))
        return math.log(total[-1])

    texts = ["Hello, wörld über42 abc", "", None, "x" * 70 + " fin", "11 -- ?"]
    got = language_id.Model(["a", "b"], known, share).scores(pa.array(texts))
    for text, scores in zip(texts, got):
        found = [w.encode() for w in re.findall(r"[^\W\d_]+", (text or "").lower())]
        parts = [p for w in found for p in [b" " + w[:32], *(w[i:i + 32] for i in range(32, len(w), 32))]]
        assert np.allclose(scores, [sum(chance(p, k) for p in parts) for k in (0, 1)])


def test_languages_of_odd_texts(spark):
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    sample = spark.createDataFrame([(PROSE, "en"), (OTHER, "de"), (OTHER, "de"), ("", "en"), (None, "fr")], "text string, lang string")
    model = language_id.train(sample, vocabulary)
    rows = [(1, "the wind in the field"), (2, "der Regen auf dem Wasser"), (None, "der Steg"), (3, None), (4, ""), (5, "42 ?!"), (5, "the " * 300_000)]
    got = language_id.identify(table(spark, rows), model).collect()
    assert Counter((r["key"], r["lang_pred"]) for r in got) == Counter(
        [(1, "en"), (2, "de"), (None, "de"), (3, "und"), (4, "und"), (5, "und"), (5, "en")])
    assert all(0 <= r["score"] <= 1 and (r["score"] > 0.5) == (r["lang_pred"] != "und") for r in got)
    assert language_id.train(sample.limit(0), vocabulary) is None
    assert {r["lang_pred"] for r in language_id.identify(table(spark, rows), None).collect()} == {"und"}
    assert language_id.identify(table(spark).limit(0), model).count() == 0


def test_the_training_sample_is_bounded(spark):
    docs = spark.range(9000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 50 == 0, "b").otherwise("a").alias("lang"),
                                    F.col("id").cast("string").alias("text"))
    got = language_id.labelled_sample(docs, 200).groupBy("lang").count().collect()
    few = docs.where(~language_id.held_out() & (F.col("lang") == "b")).count()
    assert {r["lang"]: r["count"] for r in got} == {"a": 200, "b": few}


def test_held_out_languages(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    known = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "lang")
    right = language_id.document_languages(spark, root).join(known, "doc_id").where("held_out").agg(
        F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right >= 0.98


@pytest.mark.parametrize("reach", [0, 1, 300, 2**62])
def test_cross_products_are_exact(reach):
    x = np.random.default_rng(reach % 97).integers(-reach, reach, (130, 4), endpoint=True)
    assert (whitening.cross_products(x) == x.astype(object).T @ x.astype(object)).all()


def test_whitened_vectors(spark):
    draw = np.random.default_rng(3)
    vectors = (draw.normal(size=(300, 5)) * [3, 2, 1, 0.5, 0.1]).tolist()
    odd = [None, [], [1.0, None, 0.0, 0.0, 0.0], [1.0, float("nan"), 0.0, 0.0, 0.0], [float("-inf")] * 5, [1.0, 2.0]]
    rows = [(i, v) for i, v in enumerate(vectors)] + [(7, vectors[0])] * 400 + [(None, vectors[1])] + [(900, v) for v in odd]
    table_ = spark.createDataFrame([(k, v, 0) for k, v in rows], "key long, embedding array<double>, n int").repartition(5)
    got = whitening.whiten(table_).toPandas()
    x = np.floor(np.array(vectors) * 256).astype(np.int64)
    n, sums = len(np.unique(x, axis=0)), np.unique(x, axis=0).sum(0)
    covariance = np.cov(np.unique(x, axis=0).T, bias=True)
    values, directions = np.linalg.eigh(covariance)
    assert len(got) == 4 * 701 and set(got["n"]) == {n} and got["identity_error"].max() < 1e-9
    own = got[got["key"].isin(range(8, 300))].sort_values(["key", "component"])
    assert (own["deviation"].to_numpy().reshape(-1, 4) == ((n * x - sums) ** 2).sum(1)[8:, None]).all()
    want = (x - sums / n) @ directions[:, :0:-1] / np.sqrt(values[:0:-1])
    assert np.allclose(np.abs(own["whitened"].to_numpy().reshape(-1, 4)), np.abs(want[8:]))
    assert np.allclose(own["explained"].to_numpy()[:4], values[:0:-1] / values.sum())
    assert whitening.whiten(table_.where("key = 900")).count() == 2  # the vector with two numbers is the only usable one
    assert whitening.whiten(table_.limit(0)).count() == 0


def test_whitening_without_variance(spark):
    same = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "key long, embedding array<float>")
    assert {tuple(r)[1:] for r in whitening.whiten(same).collect()} == {(c, 1, 0, None, 0.0, 0.0) for c in (1, 2)}
    huge = spark.createDataFrame([(1, [3e15, 2.0]), (2, [1.0, 2.0])], "key long, embedding array<double>")
    assert {r["deviation"] for r in whitening.whiten(huge).collect()} == {None}
