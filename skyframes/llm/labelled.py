"""Labelled documents to train on, and the split that keeps some of them for testing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyframes.llm import tables


def held_out(doc_id: str = "doc_id") -> Column:
    """A fifth of the documents, by the CRC-32 of the id; their labels are never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def sample(spark: SparkSession, root: str, label: str, per_class: int, zeros: int | None = None) -> DataFrame:
    """At most ``per_class`` documents of each label (``zeros`` of label 0), by hash of the id, as text and label."""
    labels = tables.read(spark, root, "labels").select("doc_id", F.col(label).alias("label")).where(
        ~held_out() & F.col("label").isNotNull() & F.col("doc_id").isNotNull())
    one = lambda y, n: labels.where(F.col("label") == y).orderBy(F.xxhash64("doc_id"), "doc_id").limit(n)
    chosen = one(0, zeros or per_class).unionByName(one(1, per_class)).dropDuplicates(["doc_id"])
    # Two rows of numbers per training document at most, so the broadcast has a fixed bound.
    return tables.read(spark, root, "documents").select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
