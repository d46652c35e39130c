"""Edge cases on small rows built here, including malformed ones."""

import pytest
from pyspark.sql import functions as F

from skyframes.functions.ids import frame_id
from skyframes.functions.keys import counter_to_key, key_to_counter
from skyframes.operators import boxes, dataset
from skyframes.sources.annotations import annotation_quarantine, read_annotations
from skyframes.sources.training_log import log_quarantine, read_training_log


def _lines(spark, rows):
    return spark.createDataFrame(rows, "file_name string, line string")


def test_annotation_parsing_edge_cases(spark):
    # Annotation lines made up for the test; several are malformed on purpose.
    rows = [
        ("M1006_gt_whole.txt", "1089,20,461,207,21,31,1,1"),         # 8 fields
        ("M1006_gt_whole.txt", "1089,21,10,20,30,40,0,2,3"),         # 9 fields: class is the last
        ("M1006_gt_whole.txt", " 5 ,\t6, +7,-8 ,9,10,1,2 "),         # spaces, tabs, signs
        ("M1006_gt_whole.txt", ""),                                  # blank
        ("M1006_gt_whole.txt", "frame,target,x,y,w,h,occ,cat"),      # header
        ("M1006_gt_whole.txt", "1,2,3"),                             # truncated
        ("M1006_gt_whole.txt", "1,2,3,4,12.5,6,1,1"),                # not an integer
        ("M1006_gt_whole.txt", "1,2,3,4,5,6,1,99999999999"),         # does not fit an INT
        ("M1006_gt.txt", "1,2,3,4,5,6,1,1"),                         # not a whole-sequence file
        ("m1006_GT_WHOLE.TXT", "1,2,3,4,5,6,1,1"),                   # case matters
    ]
    got = sorted(tuple(r) for r in read_annotations(_lines(spark, rows)).collect())
    assert got == sorted([("M1006", 1089, 20, 461, 207, 21, 31, 1), ("M1006", 1089, 21, 10, 20, 30, 40, 3),
                          ("M1006", 5, 6, 7, -8, 9, 10, 2)])
    bad = {r["line"]: r["reason"] for r in annotation_quarantine(_lines(spark, rows)).collect()}
    assert bad == {"": "blank", "frame,target,x,y,w,h,occ,cat": "not an integer", "1,2,3": "field count",
                   "1,2,3,4,12.5,6,1,1": "not an integer", "1,2,3,4,5,6,1,99999999999": "not an integer"}


EXPECTED = [
    # x, y, w, h -> xc, yc, wn, hn, kept, flagged
    ((461, 207, 21, 31), (0.46044921875, 0.41203703703703703, 0.0205078125, 0.05740740740740741), True, False),
    ((0, 0, 170, 200), (0.0830078125, 0.18518518518518517, 0.166015625, 0.37037037037037035), True, False),
    ((0, 0, 171, 90), (0.08349609375, 0.08333333333333333, 0.1669921875, 0.16666666666666666), True, False),
    ((0, 0, 171, 91), None, False, False),
    ((1020, 10, 20, 20), (1.005859375, 0.037037037037037035, 0.01953125, 0.037037037037037035), True, True),
    ((-30, 10, 20, 20), (-0.01953125, 0.037037037037037035, 0.01953125, 0.037037037037037035), True, False),
]


def test_box_rules(spark):
    ann = spark.createDataFrame(
        [("M1006", i + 1, 1, x, y, w, h, 1) for i, ((x, y, w, h), _e, _k, _f) in enumerate(EXPECTED)],
        "seq_id string, frame_no int, target_id int, x int, y int, w int, h int, category int")
    kept = {r["frame_no"] for r in boxes.drop_oversize_boxes(ann).collect()}
    norm = {r["frame_id"]: (r["xc"], r["yc"], r["wn"], r["hn"]) for r in boxes.normalize_boxes(ann).collect()}
    flagged = {r["frame_id"] for r in boxes.audit_boxes(boxes.normalize_boxes(ann)).collect()}
    for i, (_box, expected, is_kept, is_flagged) in enumerate(EXPECTED):
        fid = f"M1006_{i + 1:06d}"
        assert ((i + 1) in kept) == is_kept
        if expected:
            assert norm[fid] == expected
        assert (fid in flagged) == is_flagged


def test_frame_ids_and_keys(spark):
    df = spark.createDataFrame([("M1006", 1089, 258), ("M1006", 1234567, 1), ("M0001", 0, 4294967295)],
                               "seq string, no int, k long")
    out = df.select(frame_id(F.col("seq"), F.col("no")).alias("fid"), counter_to_key(F.col("k")).alias("key")) \
        .withColumn("back", key_to_counter(F.col("key"))).collect()
    assert [r["fid"] for r in out] == ["M1006_001089", "M1006_1234567", "M0001_000000"]
    assert bytes(out[0]["key"]) == b"\x00\x00\x01\x02"
    assert [r["back"] for r in out] == [258, 1, 4294967295]
    nulls = spark.createDataFrame([(None,), (bytearray(),)], "key binary").select(key_to_counter(F.col("key")))
    assert [r[0] for r in nulls.collect()] == [None, None]


def test_numbering_is_by_name_not_number(spark):
    files = spark.createDataFrame([("footage/M0001/img2.jpg",), ("footage/M0001/img10.jpg",),
                                   ("footage/M0001/desktop.ini",), ("footage/M0002/img1.jpg",)], "path string")
    got = {(r["seq_id"], r["file_name"]): r["k"] for r in dataset.number_frames(files).collect()}
    assert got == {("M0001", "img10.jpg"): 1, ("M0001", "img2.jpg"): 2, ("M0002", "img1.jpg"): 1}


@pytest.mark.parametrize("n,train,test", [(40000, 30000, 5000), (32000, 30000, 5000), (100, 30000, 5000)])
def test_split_counts_examples(spark, n, train, test):
    ids = spark.range(n).select(F.format_string("M0001_%06d", "id").alias("frame_id"))
    counts = {r["split"]: r["n_frames"] for r in dataset.count_splits(dataset.exact_split(ids, train, test, 1)).collect()}
    want = {40000: (30000, 5000, 5000), 32000: (30000, 2000, 0), 100: (100, 0, 0)}[n]
    assert (counts["train"], counts["test"], counts["val"]) == want


def test_target_sizes(spark):
    df = spark.createDataFrame([("f", 540, 1024), ("g", 100, 1280)], "frame_id string, height int, width int")
    got = {(r["frame_id"], r["policy"]): (r["width"], r["height"]) for r in dataset.target_sizes(df).collect()}
    assert got[("f", "gan")] == (1280, 675) and got[("f", "content")] == (640, 337)
    assert got[("g", "gan")] == (1280, 224)


def test_training_log_lines(spark):
    header = ",".join(n.rjust(23) for n in ["epoch", "train/box_loss", "train/cls_loss", "train/dfl_loss",
                                             "metrics/precision(B)", "metrics/recall(B)", "metrics/mAP50(B)",
                                             "metrics/mAP50-95(B)", "val/box_loss", "val/cls_loss",
                                             "val/dfl_loss", "lr/pg0", "lr/pg1", "lr/pg2"])

    def line(epoch, loss):
        return ",".join(str(v).rjust(23) for v in [epoch, loss] + [0.5] * 12)

    # A training log made up for the test: a resumed run, a NaN loss and a half line.
    rows = [("runs/detect/train7/results.csv", 1, header), ("runs/detect/train7/results.csv", 2, line(1, 1.0)),
            ("runs/detect/train7/results.csv", 3, line(2, "nan")), ("runs/detect/train7/results.csv", 4, header),
            ("runs/detect/train7/results.csv", 5, line(2, 0.7)), ("runs/detect/train7/results.csv", 6, "   3, 0.5"),
            ("runs/detect/train7/results.csv", 7, "")]
    df = spark.createDataFrame(rows, "path string, line_no int, line string")
    got = {r["epoch"]: r["train_box_loss"] for r in read_training_log(df).collect()}
    assert got == {1: 1.0, 2: 0.7}
    assert [r["line_no"] for r in log_quarantine(df).collect()] == [6]


def test_label_drift_on_two_small_versions(spark):
    from skyframes.plans.label_table import label_drift

    # Two made-up versions of one sequence's annotations.
    old = [("M0001_gt_whole.txt", "1,1,10,10,20,20,1,1"), ("M0001_gt_whole.txt", "1,2,50,50,20,20,1,1"),
           ("M0001_gt_whole.txt", "2,1,10,10,20,20,1,2"), ("M0002_gt_whole.txt", "1,1,5,5,5,5,1,1")]
    new = [("M0001_gt_whole.txt", "1,1,10,10,20,20,1,1"), ("M0001_gt_whole.txt", "1,1,10,10,20,20,1,1"),
           ("M0001_gt_whole.txt", "3,1,10,10,20,20,1,3"), ("M0002_gt_whole.txt", "1,1,5,5,5,5,1,1")]
    got = [tuple(r) for r in label_drift(_lines(spark, old), _lines(spark, new)).collect()]
    # Frame 1 gains a copy and loses a box; frame 2 disappears; frame 3 appears.
    assert got == [("M0001", 3, 1, 1, 2, 2)]
