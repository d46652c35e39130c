"""Readers for data as it lies in folders: frame images, annotation texts, depth maps, logs.

Each reader returns the same columns as the corresponding stored table, so every
query in this package runs unchanged on either. Files are listed and read by
Spark's own sources (``binaryFile``, ``text``), in parallel across executors.
"""

from __future__ import annotations

import io

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyframes.operators.arrow import map_rows


def _relative(path_col, base: str):
    """Path relative to ``base``: the stored tables keep paths such as ``footage/M0101/img000001.jpg``."""
    prefix = base.rstrip("/").split("/")[-1]
    return F.concat(F.lit(prefix + "/"), F.regexp_extract(path_col, r"^.*?/" + prefix + r"/(.*)$", 1))


def read_frame_folder(spark: SparkSession, folder: str, glob: str | None = None) -> DataFrame:
    """Every file under ``folder`` as (path, modification_time, length, content).

    Paths are made relative to the folder's parent, e.g. ``footage/M0101/img000001.jpg``.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    files = reader.load(folder)
    return files.select(_relative(F.col("path"), folder).alias("path"),
                        F.col("modificationTime").alias("modification_time"), "length", "content")


def read_text_lines(spark: SparkSession, folder: str, glob: str | None = None) -> DataFrame:
    """Lines of the text files in ``folder`` with their file name: (file_name, line).

    Lines come back in no particular order; nothing here depends on it.
    """
    reader = spark.read.option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    lines = reader.text(folder)
    return lines.select(F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("line"))


def read_annotation_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Ground-truth text files as (file_name, line); readers keep only ``*gt_whole.txt`` files."""
    return read_text_lines(spark, folder, "*.txt")


def read_log_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Training logs (``*/results.csv``) as (path, line_no, line) with 1-based line numbers.

    Line numbers matter (a later line wins), and a text scan exposes none, so
    each file is read whole and split inside its task.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true") \
        .option("pathGlobFilter", "results.csv").load(folder)
    text = files.select(_relative(F.col("path"), folder).alias("path"),
                        F.split(F.decode("content", "UTF-8"), "\n").alias("lines"))
    return text.select("path", F.posexplode("lines").alias("pos", "line")) \
               .select("path", (F.col("pos") + 1).cast("int").alias("line_no"),
                       F.regexp_replace("line", "\r$", "").alias("line"))


def _npy_row(row: dict):
    name = row["path"].rsplit("/", 1)[-1]
    key = name[:-4] if name.endswith(".npy") else name
    try:
        arr = np.load(io.BytesIO(row["content"]), allow_pickle=False)
    except ValueError:
        return
    if arr.ndim != 2:
        return
    yield {"depth_key": key, "height": int(arr.shape[0]), "width": int(arr.shape[1]),
           "depth": arr.astype(np.float32).reshape(-1)}


def read_depth_folder(spark: SparkSession, folder: str) -> DataFrame:
    """``<key>.npy`` depth maps as (depth_key, height, width, depth); unreadable files are skipped."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true") \
        .option("pathGlobFilter", "*.npy").load(folder).select("path", "content")
    return map_rows(files, _npy_row, "depth_key string, height int, width int, depth array<float>")
