"""Raw ground-truth annotation lines to typed rows.

A line holds comma-separated integers: frame, target, left, top, width, height,
then either (out_of_view, occlusion, category) or (occlusion, category). The
category is always the last field. Only files whose name ends ``gt_whole.txt``
carry whole-sequence boxes; ``*_gt.txt`` and ``*_gt_ignore.txt`` are other views.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WHOLE_SUFFIX = "gt_whole.txt"
INT_PATTERN = r"^[+-]?[0-9]+$"
# A line of 8 or 9 comma-separated integers, each optionally signed and padded with spaces or tabs.
LINE_PATTERN = r"^[ \t]*[+-]?[0-9]+[ \t]*(,[ \t]*[+-]?[0-9]+[ \t]*){7,8}$"

ANNOTATION_COLUMNS = ["seq_id", "frame_no", "target_id", "x", "y", "w", "h", "category"]


def parse_annotation_lines(lines: DataFrame) -> DataFrame:
    """Add ``valid``, ``reason`` and the typed columns to each line.

    Fields are split on commas and stripped of spaces and tabs. A line is valid
    with 8 or 9 fields that are all base-10 integers that fit an INT. The shape
    is checked with one regular expression over the line and each field with a
    cast, all plain (code-generated) expressions.
    """
    parts = F.split("line", ",")
    n = F.size(parts)
    ints = [F.trim(F.get(parts, i), F.lit(" \t")).try_cast("int") for i in range(9)]
    shaped = F.col("line").rlike(LINE_PATTERN)
    fits = reduce(lambda a, b: a & b, [c.isNotNull() for c in ints[:8]]) & ((n == 8) | ints[8].isNotNull())
    good_count = n.isin(8, 9)
    valid = good_count & shaped & fits
    parsed = lines.withColumn("valid", valid).withColumn(
        "reason",
        F.when(F.trim(F.col("line")) == "", F.lit("blank"))
         .when(~good_count, F.lit("field count"))
         .when(~(shaped & fits), F.lit("not an integer")))

    def field(i):
        return F.when(F.col("valid"), ints[i])

    return parsed.select(
        "*",
        F.substring("file_name", 1, 5).alias("seq_id"),
        field(0).alias("frame_no"),
        field(1).alias("target_id"),
        field(2).alias("x"),
        field(3).alias("y"),
        field(4).alias("w"),
        field(5).alias("h"),
        F.when(F.col("valid"), F.when(n == 9, ints[8]).otherwise(ints[7])).alias("category"),
    )


def whole_sequence_lines(gt_lines: DataFrame) -> DataFrame:
    """Lines of whole-sequence files only (name ends ``gt_whole.txt``, case matters)."""
    return gt_lines.filter(F.col("file_name").endswith(WHOLE_SUFFIX))


def read_annotations(gt_lines: DataFrame) -> DataFrame:
    """One typed row per valid line of the whole-sequence files; repeats kept."""
    parsed = parse_annotation_lines(whole_sequence_lines(gt_lines))
    return parsed.filter("valid").select(*ANNOTATION_COLUMNS)


def annotation_quarantine(gt_lines: DataFrame) -> DataFrame:
    """Lines of whole-sequence files that do not parse, with file name, text and reason."""
    parsed = parse_annotation_lines(whole_sequence_lines(gt_lines))
    return parsed.filter(~F.col("valid")).select("file_name", "line", "reason")
