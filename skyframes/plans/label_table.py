"""A stored label table that is refreshed incrementally when annotation files change.

The table is a folder of versions, ``<table>/v=<n>/seq_id=<seq>/``. The first
build writes every sequence as version 0; each merge recomputes the labels of
the sequences touched by changed whole-sequence files and writes only those as
the next version. Nothing is ever deleted or rewritten in place: a reader takes,
for each sequence, its rows from the newest committed version that holds it (a
version counts once Spark has written its ``_SUCCESS`` marker). Each written
sequence also gets one marker row with a null frame_id, so a sequence whose
boxes all disappeared still shadows its older rows; readers drop the markers.
Running the same merge twice gives the same current table, and the result
equals a full rebuild from the new annotations.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyframes.operators import boxes
from skyframes.plans.labels import organise_labels
from skyframes.sources.annotations import WHOLE_SUFFIX

LABEL_TABLE_DDL = f"frame_id string, n_boxes int, boxes {boxes.BOX_STRUCT}, seq_id string"


def changed_files(old_lines: DataFrame, new_lines: DataFrame) -> DataFrame:
    """Files whose lines differ between two versions (as multisets), including added and removed files."""
    a = old_lines.groupBy("file_name", "line").agg(F.count(F.lit(1)).alias("n_old"))
    b = new_lines.groupBy("file_name", "line").agg(F.count(F.lit(1)).alias("n_new"))
    diff = a.join(b, ["file_name", "line"], "full").filter(
        F.coalesce("n_old", F.lit(0)) != F.coalesce("n_new", F.lit(0)))
    return diff.select("file_name").distinct()


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def _versions(spark: SparkSession, table: str) -> tuple[list[int], list[int]]:
    """(all version numbers present, committed version numbers) under ``table``."""
    fs, root = _fs(spark, table)
    if not fs.exists(root):
        return [], []
    present, committed = [], []
    for status in fs.listStatus(root):
        m = re.fullmatch(r"v=(\d+)", status.getPath().getName())
        if m and status.isDirectory():
            n = int(m.group(1))
            present.append(n)
            if fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                committed.append(n)
    return sorted(present), sorted(committed)


def _labels_with_seq(lines: DataFrame) -> DataFrame:
    labels = organise_labels(lines)["labels"]
    return labels.withColumn("seq_id", F.substring("frame_id", 1, 5))


def _with_markers(labels: DataFrame, seqs: DataFrame) -> DataFrame:
    markers = seqs.select(F.lit(None).cast("string").alias("frame_id"), F.lit(None).cast("int").alias("n_boxes"),
                          F.lit(None).cast(boxes.BOX_STRUCT).alias("boxes"), "seq_id")
    return labels.select("frame_id", "n_boxes", "boxes", "seq_id").unionByName(markers)


def _write_version(spark: SparkSession, rows: DataFrame, table: str) -> int:
    present, _committed = _versions(spark, table)
    version = (max(present) + 1) if present else 0
    rows.select("frame_id", "n_boxes", "boxes", "seq_id").write.mode("errorifexists") \
        .partitionBy("seq_id").parquet(f"{table.rstrip('/')}/v={version}")
    return version


def _whole_file_sequences(files: DataFrame) -> DataFrame:
    return files.filter(F.col("file_name").endswith(WHOLE_SUFFIX)) \
        .select(F.substring("file_name", 1, 5).alias("seq_id")).distinct()


def build_label_table(lines: DataFrame, table: str) -> int:
    """Write the labels of every sequence as the table's first version; returns its number."""
    seqs = _whole_file_sequences(lines.select("file_name"))
    return _write_version(lines.sparkSession, _with_markers(_labels_with_seq(lines), seqs), table)


def merge_labels(new_lines: DataFrame, changed: DataFrame, table: str) -> int:
    """Write a new version holding the sequences touched by ``changed`` files, from ``new_lines``."""
    seqs = _whole_file_sequences(changed)
    touched = new_lines.withColumn("seq_id", F.substring("file_name", 1, 5)) \
        .join(seqs, "seq_id", "left_semi").drop("seq_id")
    return _write_version(new_lines.sparkSession, _with_markers(_labels_with_seq(touched), seqs), table)


def read_label_table(spark: SparkSession, table: str) -> DataFrame:
    """Current labels: per sequence the newest committed version, one row per frame with a box."""
    _present, committed = _versions(spark, table)
    if not committed:
        return spark.createDataFrame([], "frame_id string, n_boxes int, boxes " + boxes.BOX_STRUCT)
    base = table.rstrip("/")
    rows = spark.read.option("basePath", base).schema(LABEL_TABLE_DDL + ", v int") \
        .parquet(*[f"{base}/v={n}" for n in committed])
    newest = rows.groupBy("seq_id").agg(F.max("v").alias("_newest"))
    current = rows.join(newest, "seq_id") \
        .filter(F.col("v") == F.col("_newest"))
    return current.filter(F.col("frame_id").isNotNull()).select("frame_id", "n_boxes", "boxes")


def label_drift(old_lines: DataFrame, new_lines: DataFrame) -> DataFrame:
    """Per sequence, what changed in the usable labels between two versions of the annotation files.

    Boxes are compared as multisets of (frame, class, normalized box): a box
    present more often in the new version counts as added, less often as
    removed. Frames are counted as added or removed when they gain their first or
    lose their last box, and as changed when their box multiset differs. Both
    sides are counted per distinct box first, so repeated lines never gather in
    one task. Only sequences with a difference get a row.
    """
    def boxes_of(lines: DataFrame, name: str) -> DataFrame:
        labels = organise_labels(lines)["labels"].select("frame_id", F.inline("boxes"))
        return labels.groupBy("frame_id", "class_id", "xc", "yc", "wn", "hn").agg(F.count(F.lit(1)).alias(name))

    keys = ["frame_id", "class_id", "xc", "yc", "wn", "hn"]
    both = boxes_of(old_lines, "n_old").join(boxes_of(new_lines, "n_new"), keys, "full") \
        .fillna({"n_old": 0, "n_new": 0})
    per_frame = both.groupBy("frame_id").agg(
        F.sum(F.greatest(F.col("n_new") - F.col("n_old"), F.lit(0))).alias("added"),
        F.sum(F.greatest(F.col("n_old") - F.col("n_new"), F.lit(0))).alias("removed"),
        F.sum("n_old").alias("old_total"), F.sum("n_new").alias("new_total"))
    changed = per_frame.filter((F.col("added") > 0) | (F.col("removed") > 0)) \
        .withColumn("seq_id", F.substring("frame_id", 1, 5))
    return changed.groupBy("seq_id").agg(
        F.count(F.lit(1)).alias("n_frames_changed"),
        F.count(F.when(F.col("old_total") == 0, 1)).alias("n_frames_added"),
        F.count(F.when(F.col("new_total") == 0, 1)).alias("n_frames_removed"),
        F.sum("added").alias("n_boxes_added"),
        F.sum("removed").alias("n_boxes_removed"))
