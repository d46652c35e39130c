"""Weather augmentation: selection against SQL, pixels against the formulas and laws."""

import math

import numpy as np
import pytest

from skyframes.pixels import kernels, png
from skyframes.plans import augment
from tests.helpers import data_root, diff_rows, duck, rows_of_duck, rows_of_spark, same_rows


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("fn,sql", [(augment.select_by_manifest, augment.SELECT_BY_MANIFEST_SQL),
                                    (augment.pending_frames, augment.PENDING_FRAMES_SQL)],
                         ids=["select_by_manifest", "pending_frames"])
def test_matches_sql(spark, scale, fn, sql):
    root = data_root(scale)
    got = fn(spark, root)
    left = rows_of_spark(got)
    right = rows_of_duck(duck(root), sql, got.columns)
    assert same_rows(left, right), diff_rows(left, right)


@pytest.mark.parametrize("effect", ["fog", "rain", "snow", "rainy", "snowy"])
def test_pending_for_every_effect(spark, effect):
    root = data_root("sf0.01")
    got = augment.pending_frames(spark, root, effect)
    left = rows_of_spark(got)
    right = rows_of_duck(duck(root), augment.pending_sql(effect), got.columns)
    assert same_rows(left, right)


def _frames(root):
    con = duck(root)
    rows = con.sql("SELECT path, content FROM frame_files WHERE path LIKE '%.jpg'").fetchall()
    out = {}
    for path, content in rows:
        img = png.decode(bytes(content))
        if img is not None:
            seq = path.split("/")[-2]
            no = int(path.split("/")[-1][3:-4])
            out[f"{seq}_{no:06d}"] = png.to_rgb(img)
    return out


def test_illumination_matches_definition(spark):
    root = data_root("sf0.001")
    frames = _frames(root)
    got = rows_of_spark(augment.classify_illumination(spark, root))
    assert len(got) == len(frames)
    for fid, s0, s1, s2, s3, cls in got:
        rgb = frames[fid].astype(np.int64)
        bins = np.minimum((2125 * rgb[:, :, 0] + 7154 * rgb[:, :, 1] + 721 * rgb[:, :, 2]) // 637500, 3)
        shares = [float((bins == b).mean()) for b in range(4)]
        assert [s0, s1, s2, s3] == pytest.approx(shares)
        assert cls == int(np.argmax(shares))
        assert math.isclose(s0 + s1 + s2 + s3, 1.0)


def test_illumination_examples():
    black = np.zeros((4, 4, 3), np.uint8)
    white = np.full((4, 4, 3), 255, np.uint8)
    half = np.concatenate([black[:2], white[:2]])
    assert kernels.illumination(black)[1] == 0
    assert kernels.illumination(white)[1] == 3
    assert kernels.illumination(half)[1] == 0


def test_plan_weather_ranges(spark):
    root = data_root("sf0.01")
    rows = rows_of_spark(augment.plan_weather(spark, root, seed=5))
    stats = {k: v for k, v in duck(root).sql(
        "SELECT depth_key, list_max(list_filter(depth, lambda x: NOT isnan(x))) FROM depth_maps").fetchall()}
    assert rows
    for fid, weather, cls, darkness, vis, colour in rows:
        dmax = stats[fid]
        if cls == 0:
            assert darkness is None and colour == 75
            assert vis == (150 if weather == "fog" else pytest.approx(min(0.75 * dmax, 750), rel=1e-6))
        else:
            table = {"fog": (0.9, 0.8, 0.7), "rain": (0.95, 0.85, 0.8), "snow": (0.9, 0.8, 0.7)}
            assert darkness == table[weather][cls - 1]
            lo, hi = {"fog": (500, int(min(2000, dmax))), "rain": (1000, 2000), "snow": (1000, 2500)}[weather]
            assert vis == int(vis) and (lo <= vis <= max(lo, hi))
            assert (180 <= colour <= 200) if cls == 1 else (200 <= colour <= 240)


def test_levels_and_screen_examples():
    lv = kernels.levels(np.array([[40, 100, 150, 151]], dtype=np.uint8), 50, 150, 1.0, 0, 250)
    assert lv.tolist() == [[0, 125, 250, 0]]
    assert int(kernels.screen(np.array([100]), np.array([100]))[0]) == 160


@pytest.mark.parametrize("job,suffix", [(augment.fog_augmentation_job, "-fsyn.jpg"),
                                        (augment.rain_augmentation_job, "-rsyn.jpg"),
                                        (augment.snow_augmentation_job, "-ssyn.jpg")])
def test_jobs_select_manifest_frames_with_maps(spark, job, suffix, tmp_path):
    root = data_root("sf0.01")
    con = duck(root)
    names = {r[0] for r in con.sql("SELECT DISTINCT line FROM manifests WHERE trim(line) <> ''").fetchall()}
    frames = _frames(root)
    maps = {r[0] for r in con.sql("SELECT depth_key FROM depth_maps WHERE len(depth) = height * width").fetchall()}
    expected = {f"{fid}{suffix}" for fid in frames if f"{fid}.jpg" in names and fid in maps}
    out = job(spark, root, output=str(tmp_path))
    rows = out.collect()
    assert {r["output_name"] for r in rows} == expected
    for r in rows:
        img = png.decode(r["content"])
        assert img is not None and img.shape[:2] == (r["height"], r["width"])
        assert (tmp_path / r["output_name"]).exists()
