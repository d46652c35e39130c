"""Regions that annotators ignored, greyed out of full-size frames together with the boxes in them."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyframes.functions.ids import frame_id
from skyframes.operators import boxes
from skyframes.operators.arrow import map_rows
from skyframes.pixels import images, png
from skyframes.plans.labels import kept_boxes
from skyframes.plans.robustness import FULL_FRAME, full_frames
from skyframes.sources.annotations import parse_annotation_lines
from skyframes.sources.files import computed_once, write_named_files, write_reports
from skyframes.sources.images import decode_images
from skyframes.sources.tables import read_table

IGNORED_SUFFIX = "gt_ignore.txt"
GREY = 128


def ignored_regions(lines: DataFrame) -> DataFrame:
    """Distinct regions per frame, from the annotation files of ignored regions."""
    parsed = parse_annotation_lines(lines.filter(F.col("file_name").endswith(IGNORED_SUFFIX))).filter("valid")
    return parsed.groupBy(frame_id(F.col("seq_id"), F.col("frame_no")).alias("frame_id")).agg(
        F.collect_set(F.struct("x", "y", "w", "h")).alias("regions"))


def _inside(box: dict) -> tuple[slice, slice]:
    x, y = max(0, box["x"]), max(0, box["y"])
    return slice(y, max(y, box["y"] + box["h"])), slice(x, max(x, box["x"] + box["w"]))


def _mask_row(row: dict):
    rgb = png.to_rgb(images.decode(row["content"]))
    if rgb.shape[:2] != (boxes.FRAME_H, boxes.FRAME_W):
        return
    covered = np.zeros(rgb.shape[:2], bool)
    for region in row["regions"] or []:
        covered[_inside(region)] = True
    kept = [b for b in row["boxes"] or [] if 2 * int(covered[_inside(b)].sum()) <= b["w"] * b["h"]]
    masked = int(covered.sum())
    yield {"frame_id": row["frame_id"], "masked_px": masked, "boxes": [{k: b[k] for k in boxes.LABEL_FIELDS} for b in kept],
           "masked": images.encode_jpeg(np.where(covered[:, :, None], np.uint8(GREY), rgb)) if masked else None}


def mask_frames(frames: DataFrame, regions: DataFrame, annotations: DataFrame) -> DataFrame:
    """``masked_px``, remaining boxes and, where anything is covered, the new image of each frame (frame_id, content)."""
    per_frame = boxes.with_normalized(annotations).groupBy("frame_id").agg(
        F.sort_array(F.collect_list(F.struct(*boxes.LABEL_FIELDS, "x", "y", "w", "h"))).alias("boxes"))
    rows = frames.select("frame_id", "content").join(regions, "frame_id", "left").join(per_frame, "frame_id", "left")
    return map_rows(rows, _mask_row, f"frame_id string, masked_px bigint, boxes {boxes.BOX_STRUCT}, masked binary")


def mask_ignored_regions(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Full-size frames with ignored regions in grey, and their boxes without those mostly inside.

    A frame without such regions keeps its bytes. With ``output``, writes ``images/<frame_id>.jpg`` and
    ``labels/<frame_id>.txt``, and as ``reports`` the ``undecodable`` frames.
    """
    files, lines = full_frames(spark, root), read_table(spark, root, "gt_lines")
    decoded = decode_images(files).withColumn("frame_id", F.regexp_replace("path", FULL_FRAME, "$1_$2"))
    masked = mask_frames(decoded, ignored_regions(lines), kept_boxes(spark, root))
    rows = masked.join(files, "frame_id").select("frame_id", "masked_px", "boxes", F.coalesce("masked", "content").alias("content"))
    if output:
        rows = computed_once(rows, "masked-frames")
        write_named_files(rows.select(F.format_string("images/%s.jpg", "frame_id").alias("name"), "content"), output)
        write_named_files(boxes.label_file_text(rows).select(
            F.concat(F.lit("labels/"), "file_name").alias("name"), F.encode("text", "UTF-8").alias("content")), output)
        write_reports(output, {"undecodable": files.join(decoded, "path", "left_anti").select("path")})
    return rows
