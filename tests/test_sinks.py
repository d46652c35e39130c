"""Jobs that write files: label files, split layout, consolidated images."""

import os

import pytest

from skyframes.plans import dataset, frames, labels
from skyframes.sources.files import safe_target, write_named_files
from tests.helpers import data_root, duck


def _parse(text):
    out = []
    for line in text.splitlines():
        c, *v = line.split(" ")
        out.append((int(c), *map(float, v)))
    return out


def test_label_files_are_replaced_on_rerun(spark, tmp_path):
    root = data_root("sf0.001")
    out = str(tmp_path / "job")
    expected = {r["frame_id"]: [(b["class_id"], b["xc"], b["yc"], b["wn"], b["hn"]) for b in r["boxes"]]
                for r in labels.labels_per_frame(spark, root).collect()}
    for _ in range(2):
        labels.organise_labels(spark.read.parquet(f"{root}/gt_lines.parquet"), out)
    files = os.listdir(os.path.join(out, "labels"))
    assert len(files) == len(expected)
    for fid, boxes in expected.items():
        text = open(os.path.join(out, "labels", f"{fid}.txt")).read()
        assert text.endswith("\n")
        got = _parse(text)
        assert len(got) == len(boxes)
        for g, b in zip(got, boxes):
            assert g[0] == b[0] and all(abs(x - y) <= 1e-12 * max(1, abs(y)) for x, y in zip(g[1:], b[1:]))
    runs = os.listdir(os.path.join(out, "reports"))
    assert len(runs) == 2 and all(os.path.isdir(os.path.join(out, "reports", r, "quarantine")) for r in runs)


def test_split_layout(spark, tmp_path):
    root = data_root("sf0.001")
    out = str(tmp_path / "split")
    parts = dataset.split_dataset(spark, root, train_n=30, test_n=10, seed=1, output=out)
    assignment = {r["frame_id"]: r["split"] for r in parts["assignment"].collect()}
    for split in ("train", "test", "val"):
        imgs = set(os.listdir(os.path.join(out, split, "images"))) if os.path.isdir(
            os.path.join(out, split, "images")) else set()
        lbls = set(os.listdir(os.path.join(out, split, "labels"))) if os.path.isdir(
            os.path.join(out, split, "labels")) else set()
        want = {f for f, s in assignment.items() if s == split}
        assert {i[:-4] for i in imgs} == want
        assert {label[:-4] for label in lbls} == want
    (run,) = os.listdir(os.path.join(out, "reports"))
    counts = spark.read.parquet(f"{out}/reports/{run}/counts").collect()
    assert {r["split"]: r["n_frames"] for r in counts} == {s: list(assignment.values()).count(s) for s in ("train", "test", "val")}
    assert _report(spark, out, "orphans") == sorted(r["frame_id"] for r in dataset.orphan_labels(spark, root).collect())


def _report(spark, out, name):
    (run,) = os.listdir(os.path.join(out, "reports"))
    return sorted(r[0] for r in spark.read.parquet(f"{out}/reports/{run}/{name}").collect())


def test_colliding_names_are_reported_and_not_written(spark, tmp_path):
    rows = [("a/S/x_img000001.jpg", 1, b"1"), ("a/S/y_img000001.jpg", 1, b"2"), ("a/S/img000002.jpg", 1, b"3")]
    files = spark.createDataFrame(rows, "path string, length long, content binary")
    out = str(tmp_path / "flat")
    frames.organise_images(files, out)
    assert set(os.listdir(out)) == {"S_000002.jpg", "reports"}
    assert _report(spark, out, "collisions") == ["S_000001.jpg"]


def test_unknown_storage_is_refused(spark):
    rows = spark.createDataFrame([("a", b"1")], "name string, content binary")
    with pytest.raises(Exception, match="nowhere"):
        write_named_files(rows, "nowhere://bucket/folder")


def test_consolidated_images_are_byte_copies(spark, tmp_path):
    root = data_root("sf0.001")
    out = str(tmp_path / "flat")
    frames.organise_images(spark.read.parquet(f"{root}/frame_files.parquet"), out)
    rows = duck(root).sql("SELECT path, content FROM frame_files").fetchall()
    for path, content in rows:
        folder, name = path.split("/")[-2:]
        flat = f"{folder}_{name[-10:]}"
        assert open(os.path.join(out, flat), "rb").read() == bytes(content)


@pytest.mark.parametrize("name", ["../x", "/abs", "a/../../b", "", "a//b"])
def test_names_cannot_escape(name):
    with pytest.raises(ValueError):
        safe_target("/tmp/out", name)
