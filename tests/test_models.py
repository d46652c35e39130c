"""Model jobs with the classical baseline models: shapes, names and laws."""

import os
import uuid

import numpy as np
import pytest
from skyframes.pixels import png
from tests.helpers import duck


def _decodable(root):
    rows = duck(root).sql("SELECT path, content FROM frame_files WHERE path LIKE 'footage/%'").fetchall()
    out = {}
    for path, content in rows:
        img = png.decode(bytes(content))
        if img is not None:
            out[path] = img
    return out


def _iou(a, b):
    iw = max(min(a[2], b[2]) - max(a[0], b[0]), 0)
    ih = max(min(a[3], b[3]) - max(a[1], b[1]), 0)
    u = (a[2] - a[0]) * (a[3] - a[1]) + (b[2] - b[0]) * (b[3] - b[1]) - iw * ih
    return iw * ih / u if u > 0 else 0


def test_large_inputs_are_spread_over_more_partitions(spark, tmp_path):
    from skyframes.operators import arrow

    spark.range(100_000).write.parquet(str(tmp_path / "rows"))
    rows = spark.read.parquet(str(tmp_path / "rows"))
    few = arrow.spread(rows, "id").rdd.getNumPartitions()
    assert few == 3 * spark.sparkContext.defaultParallelism
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        assert arrow.spread(spark.read.parquet(str(tmp_path / "rows")), "id").rdd.getNumPartitions() > few
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert arrow.spread(spark.createDataFrame([(1,)], "id long"), "id").rdd.getNumPartitions() == few


def _counted_detector(folder):
    """One made-up box per frame; every call notes how many frames it got."""

    def one(rgb):
        return [{"class_id": 0, "score": 0.5 + rgb[0, 0, 0] / 1000, "x1": 0, "y1": 0, "x2": rgb.shape[1], "y2": 2}]

    def many(frames):
        with open(f"{folder}/{uuid.uuid4().hex}", "w") as file:
            file.write(str(len(frames)))
        return [one(rgb) for rgb in frames]

    class Spec:
        def cache_key(self):
            return f"counted:{folder}"

        def load(self):
            one.many = many
            return one

    return Spec()
