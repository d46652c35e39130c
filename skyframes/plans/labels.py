"""Label preparation from raw ground-truth annotation files.

Raw annotation lines become typed boxes, then normalized labels, one label set
per frame. Giant boxes (wider than a sixth and taller than a sixth of the frame)
are annotation errors and are dropped; out-of-range coordinates are reported
but kept. Each ``*_SQL`` constant states the same result in DuckDB SQL over the
tables registered as views, and the tests compare the two.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyframes.operators import boxes, tracks
from skyframes.sources.annotations import (annotation_quarantine, parse_annotation_lines,
                                           read_annotations as _read_annotations,
                                           whole_sequence_lines)
from skyframes.sources.tables import read_table
from skyframes.sources.files import write_named_files, write_reports

# Valid lines of whole-sequence annotation files as typed boxes.
ANNOTATIONS_SQL = """
SELECT substr(file_name, 1, 5) AS seq_id,
       TRY_CAST(f[1] AS INTEGER) AS frame_no, TRY_CAST(f[2] AS INTEGER) AS target_id,
       TRY_CAST(f[3] AS INTEGER) AS x, TRY_CAST(f[4] AS INTEGER) AS y,
       TRY_CAST(f[5] AS INTEGER) AS w, TRY_CAST(f[6] AS INTEGER) AS h,
       TRY_CAST(f[len(f)] AS INTEGER) AS category
FROM (SELECT file_name, list_transform(string_split(line, ','), lambda v: trim(v, ' ' || chr(9))) AS f
      FROM gt_lines WHERE ends_with(file_name, 'gt_whole.txt'))
WHERE len(f) IN (8, 9)
  AND len(list_filter(f, lambda v: NOT coalesce(regexp_full_match(v, '[+-]?[0-9]+')
                                         AND TRY_CAST(v AS INTEGER) IS NOT NULL, false))) = 0
"""

READ_ANNOTATIONS_SQL = ANNOTATIONS_SQL

# Boxes kept after dropping giant ones.
KEPT_SQL = f"SELECT * FROM ({ANNOTATIONS_SQL}) WHERE NOT (w > 1024 / 6 AND h > 540 / 6)"

DROP_OVERSIZE_BOXES_SQL = KEPT_SQL

NORMALIZE_BOXES_SQL = f"""
SELECT printf('%s_%06d', seq_id, frame_no) AS frame_id, category - 1 AS class_id,
       (x + w / 2) / 1024 AS xc, (y + h / 2) / 540 AS yc, w / 1024 AS wn, h / 540 AS hn
FROM ({ANNOTATIONS_SQL})
"""

AUDIT_BOXES_SQL = f"""
SELECT frame_id, field, value FROM (
  SELECT frame_id, 'xc' AS field, xc AS value FROM ({NORMALIZE_BOXES_SQL})
  UNION ALL SELECT frame_id, 'yc', yc FROM ({NORMALIZE_BOXES_SQL})
  UNION ALL SELECT frame_id, 'w', wn FROM ({NORMALIZE_BOXES_SQL})
  UNION ALL SELECT frame_id, 'h', hn FROM ({NORMALIZE_BOXES_SQL}))
WHERE value > 1
"""

LABELS_PER_FRAME_SQL = f"""
SELECT frame_id, CAST(count(*) AS INTEGER) AS n_boxes,
       list({{'class_id': class_id, 'xc': xc, 'yc': yc, 'wn': wn, 'hn': hn}}
            ORDER BY class_id, xc, yc, wn, hn) AS boxes
FROM (SELECT printf('%s_%06d', seq_id, frame_no) AS frame_id, category - 1 AS class_id,
             (x + w / 2) / 1024 AS xc, (y + h / 2) / 540 AS yc, w / 1024 AS wn, h / 540 AS hn
      FROM ({KEPT_SQL}))
GROUP BY frame_id
"""

ORGANISE_LABELS_JOB_SQL = LABELS_PER_FRAME_SQL

VEHICLES_BY_CLASS_SQL = f"""
SELECT seq_id, category - 1 AS class_id, count(*) AS n_boxes,
       count(DISTINCT frame_no) AS n_frames, max((w / 1024) * (h / 540)) AS max_area
FROM ({KEPT_SQL})
GROUP BY seq_id, category
"""

TOP_CROWDED_FRAMES_SQL = f"""
SELECT seq_id, CAST(rank AS INTEGER) AS rank, frame_no, n_vehicles, n_trucks_buses FROM (
  SELECT seq_id, frame_no, n_vehicles, n_trucks_buses,
         row_number() OVER (PARTITION BY seq_id ORDER BY n_vehicles DESC, frame_no) AS rank
  FROM (SELECT seq_id, frame_no, count(*) AS n_vehicles,
               count(*) FILTER (WHERE category IN (2, 3)) AS n_trucks_buses
        FROM ({KEPT_SQL}) GROUP BY seq_id, frame_no))
WHERE rank <= 10
"""

DUPLICATE_ANNOTATION_REPORT_SQL = f"""
SELECT seq_id, frame_no, target_id, count(*) AS n_rows,
       count(DISTINCT (x, y, w, h, category)) AS n_distinct
FROM ({ANNOTATIONS_SQL})
GROUP BY seq_id, frame_no, target_id
HAVING count(*) > 1
"""

# Whole-sequence lines that do not parse, with the reason.
ANNOTATION_QUARANTINE_SQL = """
SELECT file_name, line,
       CASE WHEN trim(line) = '' THEN 'blank' WHEN len(f) NOT IN (8, 9) THEN 'field count'
            ELSE 'not an integer' END AS reason
FROM (SELECT file_name, line, list_transform(string_split(line, ','), lambda v: trim(v, ' ' || chr(9))) AS f
      FROM gt_lines WHERE ends_with(file_name, 'gt_whole.txt'))
WHERE NOT (len(f) IN (8, 9)
           AND len(list_filter(f, lambda v: NOT coalesce(regexp_full_match(v, '[+-]?[0-9]+')
                                                  AND TRY_CAST(v AS INTEGER) IS NOT NULL, false))) = 0)
"""

ANNOTATION_QUALITY_SUMMARY_SQL = """
WITH l AS (SELECT file_name, line, count(*) AS n FROM gt_lines
           WHERE ends_with(file_name, 'gt_whole.txt') GROUP BY file_name, line),
p AS (SELECT file_name, n, list_transform(string_split(line, ','), lambda v: trim(v, ' ' || chr(9))) AS f FROM l),
q AS (SELECT file_name, n, f,
             len(f) IN (8, 9) AND len(list_filter(f, lambda v: NOT coalesce(regexp_full_match(v, '[+-]?[0-9]+')
                                                  AND TRY_CAST(v AS INTEGER) IS NOT NULL, false))) = 0 AS valid
      FROM p),
r AS (SELECT file_name, n, valid,
             CASE WHEN valid THEN TRY_CAST(f[3] AS INTEGER) END AS x,
             CASE WHEN valid THEN TRY_CAST(f[4] AS INTEGER) END AS y,
             CASE WHEN valid THEN TRY_CAST(f[5] AS INTEGER) END AS w,
             CASE WHEN valid THEN TRY_CAST(f[6] AS INTEGER) END AS h,
             CASE WHEN valid THEN TRY_CAST(f[len(f)] AS INTEGER) END AS category
      FROM q)
SELECT file_name, sum(n) AS n_lines,
       sum(CASE WHEN NOT valid THEN n ELSE 0 END) AS n_invalid,
       sum(CASE WHEN valid AND w > 1024 / 6 AND h > 540 / 6 THEN n ELSE 0 END) AS n_dropped,
       sum(CASE WHEN valid AND ((x + w / 2) / 1024 > 1 OR (y + h / 2) / 540 > 1
                                OR w / 1024 > 1 OR h / 540 > 1) THEN n ELSE 0 END) AS n_flagged,
       sum(n - 1) AS n_repeated,
       sum(CASE WHEN valid AND category NOT IN (1, 2, 3) THEN n ELSE 0 END) AS n_unknown_class
FROM r GROUP BY file_name
"""

VEHICLE_TRACKS_SQL = f"""
WITH b AS (SELECT DISTINCT * FROM ({KEPT_SQL})),
p AS (SELECT seq_id, target_id, frame_no, avg(x + w / 2) AS cx, avg(y + h / 2) AS cy
      FROM b GROUP BY seq_id, target_id, frame_no),
m AS (SELECT *, sqrt(pow(cx - lag(cx) OVER t, 2) + pow(cy - lag(cy) OVER t, 2)) AS way
      FROM p WINDOW t AS (PARTITION BY seq_id, target_id ORDER BY frame_no)),
c AS (SELECT seq_id, target_id, category - 1 AS class_id FROM b GROUP BY seq_id, target_id, category
      QUALIFY row_number() OVER (PARTITION BY seq_id, target_id ORDER BY count(*) DESC, category) = 1)
SELECT m.seq_id, m.target_id, c.class_id, min(frame_no) AS first_frame, max(frame_no) AS last_frame,
       count(*) AS n_frames, (max(frame_no) - min(frame_no)) / 20 AS seconds,
       arg_max(cx, frame_no) - arg_min(cx, frame_no) AS move_x,
       arg_max(cy, frame_no) - arg_min(cy, frame_no) AS move_y, coalesce(sum(way), 0) AS path_px
FROM m JOIN c ON m.seq_id = c.seq_id AND m.target_id = c.target_id
GROUP BY ALL
"""


def _gt_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "gt_lines").select("file_name", "line")


def annotations(spark: SparkSession, root: str) -> DataFrame:
    return _read_annotations(_gt_lines(spark, root))


def kept_boxes(spark: SparkSession, root: str) -> DataFrame:
    """Valid boxes of whole-sequence files without the giant ones."""
    return boxes.drop_oversize_boxes(annotations(spark, root))


def read_annotations(spark: SparkSession, root: str) -> DataFrame:
    """Typed annotation rows of valid whole-sequence lines, repeats kept."""
    return annotations(spark, root)


def annotation_errors(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine: whole-sequence lines that do not parse, with file name, text and reason."""
    return annotation_quarantine(_gt_lines(spark, root))


def normalize_boxes(spark: SparkSession, root: str) -> DataFrame:
    """Valid boxes as normalized centre-size labels on the 1024 x 540 frame (no filtering, no clipping)."""
    return boxes.normalize_boxes(annotations(spark, root))


def audit_boxes(spark: SparkSession, root: str) -> DataFrame:
    """Warnings for normalized coordinates above 1, taken before giant boxes are dropped."""
    return boxes.audit_boxes(boxes.normalize_boxes(annotations(spark, root)))


def drop_oversize_boxes(spark: SparkSession, root: str) -> DataFrame:
    """Valid boxes without the giant ones (wider than W/6 and taller than H/6)."""
    return kept_boxes(spark, root)


def frame_labels(spark: SparkSession, root: str) -> DataFrame:
    """Per-frame label sets of the surviving boxes."""
    return boxes.labels_per_frame(boxes.normalize_boxes(kept_boxes(spark, root)))


def labels_per_frame(spark: SparkSession, root: str) -> DataFrame:
    """Each frame's surviving normalized boxes, sorted, duplicates kept."""
    return frame_labels(spark, root)


def label_file_text(spark: SparkSession, root: str) -> DataFrame:
    """Content of each frame's label file: one ``class xc yc w h`` line per box."""
    return boxes.label_file_text(frame_labels(spark, root))


def vehicles_by_class(spark: SparkSession, root: str) -> DataFrame:
    """Usable vehicles per sequence and class: boxes, frames and largest normalized area."""
    return boxes.vehicles_by_class(kept_boxes(spark, root))


def top_crowded_frames(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` frames with the most usable vehicles in each sequence."""
    return boxes.crowded_frames(kept_boxes(spark, root), k)


def box_size_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quartiles and 99th percentile of box area per class, for anchor sizes."""
    return boxes.box_size_quantiles(kept_boxes(spark, root))


def approx_distinct_targets(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct tracked vehicles per sequence, with exact valid line counts."""
    return boxes.approx_distinct_targets(annotations(spark, root))


def duplicate_annotation_report(spark: SparkSession, root: str) -> DataFrame:
    """Annotation keys (sequence, frame, target) seen more than once, with distinct contents."""
    return boxes.duplicate_keys(annotations(spark, root))


def vehicle_tracks(spark: SparkSession, root: str) -> DataFrame:
    """Each annotated vehicle's time in view and way through the picture."""
    return tracks.vehicle_tracks(kept_boxes(spark, root))


def quality_summary(lines: DataFrame) -> DataFrame:
    """Per whole-sequence file: all, invalid, dropped, flagged, repeated and unknown-class lines.

    Identical lines are grouped first and parsed once, weighted by their count;
    repeats fall out as ``count - 1`` per distinct line.
    """
    distinct = whole_sequence_lines(lines).groupBy("file_name", "line").agg(F.count(F.lit(1)).alias("n"))
    parsed = boxes.with_normalized(parse_annotation_lines(distinct).withColumn("seq_id", F.lit("")))
    valid = F.col("valid")
    flagged = valid & ((F.col("xc") > 1) | (F.col("yc") > 1) | (F.col("wn") > 1) | (F.col("hn") > 1))

    def weighted(cond):
        return F.sum(F.when(cond, F.col("n")).otherwise(F.lit(0)))

    return parsed.groupBy("file_name").agg(
        F.sum("n").alias("n_lines"),
        weighted(~valid).alias("n_invalid"),
        weighted(valid & boxes.is_giant()).alias("n_dropped"),
        weighted(flagged).alias("n_flagged"),
        F.sum(F.col("n") - 1).alias("n_repeated"),
        weighted(valid & ~F.col("category").isin(1, 2, 3)).alias("n_unknown_class"))


def annotation_quality_summary(spark: SparkSession, root: str) -> DataFrame:
    """Lines per whole-sequence file by outcome: invalid, dropped, flagged, repeated, unknown class."""
    return quality_summary(_gt_lines(spark, root))


def organise_labels(lines: DataFrame, output: str | None = None) -> dict[str, DataFrame]:
    """Raw annotation lines to per-frame label sets, with the job's side reports.

    Returns ``labels`` (one row per frame), ``quarantine`` (unparsable lines) and
    ``warnings`` (coordinates above 1, before dropping). With ``output``, writes
    one ``<frame_id>.txt`` per frame into ``output/labels`` (replacing older
    files of the same name, so a rerun never appends) and both reports as
    Parquet under a new ``output/reports/run=<id>`` folder per run.
    """
    ann = _read_annotations(lines)
    result = {
        "labels": boxes.labels_per_frame(boxes.normalize_boxes(boxes.drop_oversize_boxes(ann))),
        "quarantine": annotation_quarantine(lines),
        "warnings": boxes.audit_boxes(boxes.normalize_boxes(ann)),
    }
    if output:
        out = output.rstrip("/")
        texts = boxes.label_file_text(result["labels"])
        write_named_files(texts.select(F.col("file_name").alias("name"),
                                       F.encode("text", "UTF-8").alias("content")), f"{out}/labels")
        write_reports(out, {name: result[name] for name in ("quarantine", "warnings")})
    return result


def organise_labels_job(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Label conversion job: the per-frame label table (and its files when ``output`` is given)."""
    return organise_labels(_gt_lines(spark, root), output)["labels"]
