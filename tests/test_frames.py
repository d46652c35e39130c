"""Frame catalogue, dataset organisation and splits against DuckDB statements."""

import pytest
from pyspark.sql import functions as F

from skyframes.operators.ordering import rank_within
from skyframes.plans import dataset, frames
from tests.helpers import data_root, diff_rows, duck, rows_of_duck, rows_of_spark, same_rows

CASES = [
    (frames.number_frames, frames.NUMBER_FRAMES_SQL),
    (frames.organise_images_job, frames.ORGANISE_IMAGES_JOB_SQL),
    (frames.output_names, frames.OUTPUT_NAMES_SQL),
    (dataset.pair_images_labels, dataset.PAIR_IMAGES_LABELS_SQL),
    (dataset.orphan_labels, dataset.ORPHAN_LABELS_SQL),
    (dataset.split_dataset_job, dataset.SPLIT_DATASET_JOB_SQL),
    (dataset.split_counts, dataset.SPLIT_COUNTS_SQL),
    (dataset.split_by_sequence, dataset.SPLIT_BY_SEQUENCE_SQL),
    (dataset.prepare_training_set, dataset.PREPARE_TRAINING_SET_SQL),
    (dataset.weather_training_set, dataset.WEATHER_TRAINING_SET_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, scale, fn, sql):
    root = data_root(scale)
    got = fn(spark, root)
    left = rows_of_spark(got)
    right = rows_of_duck(duck(root), sql, got.columns)
    assert same_rows(left, right), diff_rows(left, right)


@pytest.mark.parametrize("train_n,test_n", [(50, 20), (5, 1000), (0, 0)])
def test_small_split_counts_are_exact(spark, train_n, test_n):
    root = data_root("sf0.001")
    got = dataset.split_dataset_job(spark, root, train_n=train_n, test_n=test_n, seed=7)
    left = rows_of_spark(got)
    right = rows_of_duck(duck(root), dataset.split_sql(train_n, test_n, 7), got.columns)
    assert same_rows(left, right)
    n = len(left)
    counts = {s: sum(1 for r in left if r[1] == s) for s in ("train", "test", "val")}
    assert counts["train"] == min(n, train_n)
    assert counts["test"] == min(n - counts["train"], test_n)
    assert len({r[0] for r in left}) == n


def test_split_is_independent_of_partitioning(spark):
    root = data_root("sf0.001")
    a = rows_of_spark(dataset.split_dataset_job(spark, root, train_n=40, test_n=10, seed=3))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = rows_of_spark(dataset.split_dataset_job(spark, root, train_n=40, test_n=10, seed=3))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert same_rows(a, b)


def test_sequence_split_keeps_sequences_whole(spark):
    root = data_root("sf0.01")
    rows = rows_of_spark(dataset.split_by_sequence(spark, root, seed=11))
    seen = {}
    for _fid, seq, split in rows:
        assert seen.setdefault(seq, split) == split
    assert len({r[0] for r in rows}) == len(rows)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("window", [0, 1, 5])
def test_split_leakage_matches_sql(spark, scale, window):
    root = data_root(scale)
    got = dataset.split_leakage_report(spark, root, window=window, seed=4)
    left = rows_of_spark(got)
    right = rows_of_duck(duck(root), dataset.split_leakage_sql(window=window, seed=4), got.columns)
    assert same_rows(left, right), diff_rows(left, right)
    if window == 0:
        assert all(r[3] == 0 for r in left)


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_ranks_hold_for_many_rows_with_a_carried_column(spark, reuse):
    rows = spark.range(400_000).select(
        F.when(F.col("id") % 3 == 0, "hot").otherwise((F.col("id") % 50).cast("string")).alias("g"),
        F.xxhash64("id").alias("o"), F.concat(F.lit("path/"), "id").alias("carried"))
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        got = rank_within(rows, ["g"], [F.col("o")], "k").toPandas()
    finally:
        spark.conf.set("spark.sql.exchange.reuse", "true")
    assert len(got) == 400_000
    assert (got["k"] == got.groupby("g")["o"].rank().astype(int)).all()


def test_clips_hold_their_own_frames(spark):
    root = data_root("sf0.1")
    number = {(r["seq_id"], r["file_name"]): r["k"] for r in frames.number_frames(spark, root).collect()}
    by_seq = {}
    for seq, name in number:
        by_seq.setdefault(seq, []).append(name)
    for seq, names in by_seq.items():
        assert [number[seq, n] for n in sorted(names)] == list(range(1, len(names) + 1))
    for clip in frames.assemble_clips(spark, root).collect():
        assert {(number[clip["seq_id"], n] - 1) // 100 for n in clip["file_names"]} == {clip["clip_no"] - 1} or \
            {(number[clip["seq_id"], n] - 1) // 100 for n in clip["file_names"]} == {clip["clip_no"]}


def test_weather_copies_keep_their_own_label_files(spark, tmp_path):
    root = data_root("sf0.001")
    out = tmp_path / "set"
    frame = dataset.candidates(spark, root).agg(F.min("frame_id")).first()[0]
    (tmp_path / "tables").mkdir()
    for name in ("gt_lines", "frame_files"):
        (tmp_path / "tables" / f"{name}.parquet").symlink_to(f"{root}/{name}.parquet")
    paths = [(f"out/rainy/{frame}_rgan.jpg", 5), (f"out/snowy/{frame}_rgan.jpg", 5), (f"out/fog/{frame}-fsyn.jpg", 0),
             (f"out/rain/{frame}_rgan.jpg", 5), (f"out/Snow/{frame}-ssyn.jpg", 5), ("out/snow/M9999_000001-ssyn.jpg", 5)]
    spark.createDataFrame(paths, "path string, length long").write.parquet(f"{tmp_path}/tables/finished_files.parquet")
    rows = dataset.weather_training_set(spark, str(tmp_path / "tables"), output=str(out)).filter(F.col("frame_id") == frame).collect()
    assert sorted(r["effect"] for r in rows) == ["clear", "rainy", "snowy"]
    assert len({(r["split"], str(r["boxes"])) for r in rows}) == 1
    texts = [(out / rows[0]["split"] / "labels" / name).read_text() for name in (
        f"clear/{frame}.txt", f"rainy/{frame}_rgan.txt", f"snowy/{frame}_rgan.txt")]
    assert len(set(texts)) == 1 and texts[0].count("\n") == len(rows[0]["boxes"])
    reports = lambda name: [r["path"] for r in spark.read.parquet(f"{out}/reports/run=*/{name}").collect()]
    assert reports("empty_copies") == [f"out/fog/{frame}-fsyn.jpg"]
    assert reports("copies_without_labels") == ["out/snow/M9999_000001-ssyn.jpg"]
