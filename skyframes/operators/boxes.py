"""Annotation boxes: normalization, auditing, filtering and per-frame label sets.

Boxes are given in pixels on a 1024 x 540 frame. Labels are centre-size boxes
normalized by the frame size, class ``category - 1`` (0 car, 1 truck, 2 bus).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyframes.functions.ids import frame_id
from skyframes.operators.ordering import top_k

FRAME_W = 1024
FRAME_H = 540
GIANT_DIVISOR = 6

LABEL_FIELDS = ["class_id", "xc", "yc", "wn", "hn"]
BOX_STRUCT = "array<struct<class_id:int,xc:double,yc:double,wn:double,hn:double>>"


def with_normalized(ann: DataFrame, width: int = FRAME_W, height: int = FRAME_H) -> DataFrame:
    """Add frame_id and the normalized label columns, keeping the pixel columns."""
    x, y, w, h = (F.col(c).cast("double") for c in ("x", "y", "w", "h"))
    return ann.select(
        "*",
        frame_id(F.col("seq_id"), F.col("frame_no")).alias("frame_id"),
        (F.col("category") - 1).alias("class_id"),
        ((x + w / 2) / width).alias("xc"),
        ((y + h / 2) / height).alias("yc"),
        (w / width).alias("wn"),
        (h / height).alias("hn"),
    )


def normalize_boxes(ann: DataFrame, width: int = FRAME_W, height: int = FRAME_H) -> DataFrame:
    """Pixel boxes to ``frame_id, class_id, xc, yc, wn, hn``; no clipping, repeats kept."""
    return with_normalized(ann, width, height).select("frame_id", *LABEL_FIELDS)


def audit_boxes(labels: DataFrame) -> DataFrame:
    """One warning row per normalized coordinate above 1 (negatives are not flagged)."""
    long = labels.select(
        "frame_id",
        F.explode(F.array(
            F.struct(F.lit("xc").alias("field"), F.col("xc").alias("value")),
            F.struct(F.lit("yc").alias("field"), F.col("yc").alias("value")),
            F.struct(F.lit("w").alias("field"), F.col("wn").alias("value")),
            F.struct(F.lit("h").alias("field"), F.col("hn").alias("value")),
        )).alias("c"))
    return long.select("frame_id", "c.field", "c.value").filter(F.col("value") > 1)


def is_giant(width: int = FRAME_W, height: int = FRAME_H, divisor: int = GIANT_DIVISOR):
    """Wrong annotations: boxes both wider than W/divisor and taller than H/divisor."""
    return (F.col("w") > width / divisor) & (F.col("h") > height / divisor)


def drop_oversize_boxes(ann: DataFrame, divisor: int = GIANT_DIVISOR,
                        width: int = FRAME_W, height: int = FRAME_H) -> DataFrame:
    """Drop giant boxes; boxes only wide or only tall stay."""
    return ann.filter(~is_giant(width, height, divisor))


def labels_per_frame(labels: DataFrame) -> DataFrame:
    """One row per frame: its boxes sorted by (class_id, xc, yc, wn, hn), duplicates kept."""
    grouped = labels.groupBy("frame_id").agg(
        F.sort_array(F.collect_list(F.struct(*LABEL_FIELDS))).alias("boxes"))
    return grouped.select("frame_id", F.size("boxes").cast("int").alias("n_boxes"), "boxes")


def label_file_text(per_frame: DataFrame) -> DataFrame:
    """Label file content per frame: one ``class xc yc w h`` line per box."""
    line = "b -> concat_ws(' ', CAST(b.class_id AS STRING), CAST(b.xc AS STRING), " \
           "CAST(b.yc AS STRING), CAST(b.wn AS STRING), CAST(b.hn AS STRING))"
    text = F.expr(f"concat(array_join(transform(boxes, {line}), '\\n'), '\\n')")
    return per_frame.select(
        F.concat("frame_id", F.lit(".txt")).alias("file_name"),
        F.size("boxes").cast("int").alias("n_lines"),
        F.when(F.size("boxes") > 0, text).otherwise("").alias("text"))


def vehicles_by_class(kept: DataFrame) -> DataFrame:
    """Boxes, distinct frames and the largest normalized area per (sequence, class)."""
    area = (F.col("w") / FRAME_W) * (F.col("h") / FRAME_H)
    return kept.groupBy("seq_id", (F.col("category") - 1).alias("class_id")).agg(
        F.count(F.lit(1)).alias("n_boxes"),
        F.count_distinct("frame_no").alias("n_frames"),
        F.max(area).alias("max_area"))


def crowded_frames(kept: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` frames of each sequence with the most boxes (ties: smaller frame_no)."""
    per_frame = kept.groupBy("seq_id", "frame_no").agg(
        F.count(F.lit(1)).alias("n_vehicles"),
        F.count(F.when(F.col("category").isin(2, 3), 1)).alias("n_trucks_buses"))
    ranked = top_k(per_frame, ["seq_id"], [F.col("n_vehicles").desc(), F.col("frame_no").asc()], k)
    return ranked.select("seq_id", "rank", "frame_no", "n_vehicles", "n_trucks_buses")


def box_size_quantiles(kept: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate area quartiles and 99th percentile per class (mergeable sketches)."""
    area = (F.col("w") * F.col("h")).cast("double")
    q = F.percentile_approx(area, [0.25, 0.5, 0.75, 0.99], accuracy)
    grouped = kept.groupBy((F.col("category") - 1).alias("class_id")).agg(
        F.count(F.lit(1)).alias("n_boxes"), q.alias("q"))
    return grouped.select("class_id", "n_boxes",
                          *[F.col("q")[i].alias(n) for i, n in enumerate(["q25", "q50", "q75", "q99"])])


def approx_distinct_targets(ann: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct target ids per sequence, with exact line counts."""
    return ann.groupBy("seq_id").agg(
        F.approx_count_distinct("target_id", rsd).alias("approx_targets"),
        F.count(F.lit(1)).alias("n_lines"))


def duplicate_keys(ann: DataFrame) -> DataFrame:
    """(seq, frame, target) keys seen more than once, with their number of distinct contents.

    Counting distinct contents as a second aggregation over pre-grouped rows keeps
    both steps partial-aggregated, so a hot key never gathers its raw rows.
    """
    keys = ["seq_id", "frame_no", "target_id"]
    contents = ann.groupBy(*keys, "x", "y", "w", "h", "category").agg(F.count(F.lit(1)).alias("n"))
    per_key = contents.groupBy(*keys).agg(F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"))
    return per_key.filter(F.col("n_rows") > 1)
