"""What each document filter removes, in every order in which the filters could run.

Five filters judge whole texts: A too few words, B too few different words, C too many capital
letters, D symbols of markup or code, E a copy of an earlier document. A set of filters (a
coalition) removes the documents that fail at least one of them, so the removals of all 32
sets tell every step of all 120 orders: a step removes what its filter adds to the set before it.

The Shapley value of a filter is its average removal over all orders. It comes from the
potential of the removal game: the potential of a set is its removals plus the potentials of the
sets with one filter less, divided by its size. A filter's value is the potential of all filters
minus that of the others. Potentials are kept times the number of orders, as whole numbers.

Only counts per part and failed filters leave the documents. A null text counts as empty, a null
language as the part "". Without documents there are no parts. Documents with the same id
are not copies of each other; one without id is a copy of any equal text that has one.
"""

from __future__ import annotations

import hashlib
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyframes.llm import tables, textbytes
from skyframes.session import ship_package

FILTERS = "ABCDE"
LEAST_WORDS, LEAST_DISTINCT, MOST_CAPITALS = 100, 80, 10  # words, percent of words, percent of characters
COPY = 1 << FILTERS.index("E")
_BYTES = np.arange(256)
CAPITAL = (_BYTES >= 65) & (_BYTES <= 90)
CHARACTER = (_BYTES & 0xC0) != 0x80  # the first byte of each code point
SYMBOL = np.isin(_BYTES, [ord(c) for c in "#$%&*|"])


def failures(column: pa.Array) -> np.ndarray:
    """Bits of the filters A to D that each whole text fails."""
    raw, offsets = textbytes.utf8(column)
    begin, end, first = textbytes.word_bounds(raw, offsets)
    words = np.diff(first)
    doc = np.repeat(np.arange(len(words), dtype=np.uint64), words)
    bits = np.uint64(max(1, len(words)).bit_length())
    seen = np.sort(doc << (np.uint64(64) - bits) | textbytes.word_hashes(raw, begin, end) >> bits)
    new = seen[np.r_[True, seen[1:] != seen[:-1]][:len(seen)]]
    distinct = np.bincount((new >> (np.uint64(64) - bits)).astype(np.int64), minlength=len(words))

    def count(kind):
        return np.diff(np.r_[0, np.cumsum(kind[raw])][offsets])

    failed = (words < LEAST_WORDS, 100 * distinct < LEAST_DISTINCT * words,
              100 * count(CAPITAL) > MOST_CAPITALS * count(CHARACTER), count(SYMBOL) > 0)
    return sum(f.astype(np.int32) << k for k, f in enumerate(failed))


def judge(docs: DataFrame) -> DataFrame:
    """``key``, ``part``, the ``failed`` bits of A to D and the SHA-256 of the text, for every document."""
    ship_package(docs.sparkSession)

    def run(batches):
        for batch in textbytes.pieces(batches):
            raw, at = textbytes.utf8(batch.column("text"))
            data = memoryview(raw)
            digests = [hashlib.sha256(data[a:b]).digest() for a, b in zip(at[:-1], at[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), batch.column("part"), pa.array(failures(batch.column("text"))), pa.array(digests, pa.binary())],
                ["key", "part", "failed", "digest"])

    rows = docs.select("key", F.coalesce("part", F.lit("")).alias("part"), "text")
    return rows.mapInArrow(run, f"key {dict(docs.dtypes)['key']}, part string, failed int, digest binary")


def failure_counts(judged: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents, good ones and toxic ones per part and set of failed filters, copies now among them.

    ``labels`` has key, good and toxic. Equal texts are counted before the first one is looked
    for, so a text that a third of the documents share is a few rows by then.
    """
    group = ["digest", "failed", "part", "good", "toxic"]
    no = lambda c: F.coalesce(c, F.lit(False)).alias(c)
    known = labels.groupBy("key").agg(F.max("good").alias("good"), F.max("toxic").alias("toxic"))
    rows = judged.join(known, "key", "left").select("key", "digest", "failed", "part", no("good"), no("toxic"))
    texts = rows.groupBy("key", *group).count().groupBy(*group).agg(
        F.sum("count").alias("n"), F.min(F.struct(F.col("key").isNull().alias("last"), "key", "count")).alias("first"))
    earliest = texts.groupBy("digest").agg(F.min(F.struct("first.last", "first.key")).alias("earliest"))
    fresh = F.when(F.struct("first.last", "first.key").eqNullSafe(F.col("earliest")), F.col("first.count")).otherwise(0)
    cases = F.array(F.struct("failed", fresh.alias("n")), F.struct((F.col("failed") + COPY).alias("failed"), (F.col("n") - fresh).alias("n")))
    return texts.join(earliest, "digest").select("part", "good", "toxic", F.explode(cases).alias("case")).groupBy(
        "part", "case.failed").agg(F.sum("case.n").alias("n"), F.sum(F.when(F.col("good"), F.col("case.n")).otherwise(0)).alias("good"),
                                   F.sum(F.when(F.col("toxic"), F.col("case.n")).otherwise(0)).alias("toxic"))


def interactions(counts: DataFrame, filters: str = FILTERS) -> DataFrame:
    """Every step of every order of the filters, for each part.

    ``counts`` has part, failed (a bit per filter), n, good and toxic.
    """
    size, orders = len(filters), factorial(len(filters))
    removed = lambda c: F.sum(F.when(F.col("failed").bitwiseAND(F.col("s")) != 0, F.col(c)).otherwise(0))
    sets = counts.withColumn("s", F.explode(F.sequence(F.lit(0), F.lit((1 << size) - 1)))).groupBy("part", "s").agg(
        F.sum("n").alias("total"), removed("n").alias("n"), removed("good").alias("good"), removed("toxic").alias("toxic"))
    parts = sets.groupBy("part").agg(F.max("total").alias("total"), F.sort_array(F.collect_list(F.struct("s", "n", "good", "toxic"))).alias("v"))
    bits = ", ".join(str(1 << k) for k in range(size))
    parts = parts.withColumn("potential", F.expr(
        f"aggregate(sequence(1, {(1 << size) - 1}), array(0L), (p, s) -> array_append(p, ({orders} * v[s].n + "
        f"aggregate(filter(array({bits}), b -> (s & b) != 0), 0L, (sum, b) -> sum + p[s ^ b])) div bit_count(s)))"))
    names = " ".join(map("".join, permutations(filters)))
    steps = parts.withColumn("filter_order", F.explode(F.split(F.lit(names), " "))).withColumn(
        "step", F.explode(F.sequence(F.lit(1), F.lit(size))))
    earlier = F.expr("left(filter_order, step - 1)")
    before = sum((F.when(F.instr(earlier, f) > 0, 1 << k).otherwise(0) for k, f in enumerate(filters)), F.lit(0))
    own = F.expr(f"shiftleft(1, instr('{filters}', substring(filter_order, step, 1)) - 1)")
    steps = steps.withColumn("before", before).withColumn("own", own).withColumn("after", F.expr("before | own"))
    every = (1 << size) - 1
    return steps.select(
        "part", "filter_order", "step", F.expr("total - v[after].n").alias("kept"), F.expr("v[after].n - v[before].n").alias("removed"),
        F.expr("v[own].n + v[before].n - v[after].n").alias("redundant"), F.expr(f"v[{every}].n - v[{every} ^ own].n").alias("unique_fails"),
        F.expr("v[after].good - v[before].good").alias("good_lost"), F.expr("v[after].toxic - v[before].toxic").alias("toxic_lost"),
        F.expr(f"potential[{every}] - potential[{every} ^ own]").alias("shapley"))


def document_filters(spark: SparkSession, root: str) -> DataFrame:
    """The five filters over all documents, by language."""
    docs = tables.read(spark, root, "documents").selectExpr("doc_id as key", "lang as part", "text")
    labels = tables.read(spark, root, "labels").selectExpr("doc_id as key", "quality = 1 as good", "toxic = 1 as toxic")
    return interactions(failure_counts(judge(docs), labels))
