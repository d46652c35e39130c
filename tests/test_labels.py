"""Label preparation: Spark results against DuckDB statements of the same result."""

import pytest

from skyframes.plans import labels
from tests.helpers import data_root, diff_rows, duck, rows_of_duck, rows_of_spark, same_rows

CASES = [
    ("read_annotations", labels.READ_ANNOTATIONS_SQL),
    ("normalize_boxes", labels.NORMALIZE_BOXES_SQL),
    ("audit_boxes", labels.AUDIT_BOXES_SQL),
    ("drop_oversize_boxes", labels.DROP_OVERSIZE_BOXES_SQL),
    ("labels_per_frame", labels.LABELS_PER_FRAME_SQL),
    ("vehicles_by_class", labels.VEHICLES_BY_CLASS_SQL),
    ("top_crowded_frames", labels.TOP_CROWDED_FRAMES_SQL),
    ("duplicate_annotation_report", labels.DUPLICATE_ANNOTATION_REPORT_SQL),
    ("vehicle_tracks", labels.VEHICLE_TRACKS_SQL),
    ("annotation_quality_summary", labels.ANNOTATION_QUALITY_SUMMARY_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, scale, name, sql):
    root = data_root(scale)
    got = getattr(labels, name)(spark, root)
    left = rows_of_spark(got)
    right = rows_of_duck(duck(root), sql, got.columns)
    assert same_rows(left, right), diff_rows(left, right)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_quarantine_matches_sql(spark, scale):
    root = data_root(scale)
    got = labels.annotation_errors(spark, root)
    left = rows_of_spark(got)
    right = rows_of_duck(duck(root), labels.ANNOTATION_QUARANTINE_SQL, got.columns)
    assert same_rows(left, right), diff_rows(left, right)


def test_box_pipelines_have_no_python_stage(spark):
    root = data_root("sf0.001")
    for fn in (labels.vehicles_by_class, labels.labels_per_frame, labels.annotation_quality_summary,
               labels.top_crowded_frames, labels.audit_boxes):
        plan = fn(spark, root)._jdf.queryExecution().executedPlan().toString()
        assert "Python" not in plan and "ArrowEval" not in plan and "MapInArrow" not in plan


def test_scan_reads_only_needed_columns(spark):
    plan = labels.vehicles_by_class(spark, data_root("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<file_name:string,line:string>" in plan
    assert "StringEndsWith(file_name,gt_whole.txt)" in plan.split("PushedFilters:")[1].split("]")[0]


def test_top_k_limits_before_the_shuffle(spark):
    df = labels.top_crowded_frames(spark, data_root("sf0.001"))
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan
