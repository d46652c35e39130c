"""Property tests: helpers against plain Python on generated inputs, including skewed groups."""

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from skyframes.functions.keys import counter_to_key, key_to_counter
from skyframes.operators import dataset
from skyframes.operators.ordering import max_before, rank_within, running_sums
from skyframes.pixels import kernels, png

SPARK_SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

# Groups where one key ("hot") may hold most rows.
rows_strategy = st.lists(
    st.tuples(st.sampled_from(["hot", "hot", "hot", "a", "b", None]), st.integers(-50, 50), st.integers(0, 10**6)),
    min_size=0, max_size=120)


@SPARK_SETTINGS
@given(rows=rows_strategy, chunks=st.integers(1, 7))
def test_rank_within_matches_sorting(spark, rows, chunks):
    rows = [(g, o, i) for i, (g, o, _v) in enumerate(rows)]
    df = spark.createDataFrame(rows, "g string, o int, id int")
    got = {r["id"]: r["k"] for r in rank_within(df, ["g"], [F.col("o"), F.col("id")], "k", chunks).collect()}
    want = {}
    for g in {r[0] for r in rows}:
        members = sorted((r for r in rows if r[0] == g), key=lambda r: (r[1], r[2]))
        want.update({r[2]: k for k, r in enumerate(members, 1)})
    assert got == want


@SPARK_SETTINGS
@given(rows=rows_strategy, chunks=st.integers(1, 7))
def test_max_before_and_running_sums(spark, rows, chunks):
    rows = [(g, o, v, i) for i, (g, o, v) in enumerate(rows)]
    df = spark.createDataFrame(rows, "g string, o int, v long, id int")
    order = [F.col("o"), F.col("id")]
    got_max = {r["id"]: r["m"] for r in max_before(df, ["g"], order, "v", "m", chunks).collect()}
    got_sum = {r["id"]: r["s"] for r in running_sums(df, ["g"], order, {"s": F.col("v")}, chunks).collect()}
    for g in {r[0] for r in rows}:
        members = sorted((r for r in rows if r[0] == g), key=lambda r: (r[1], r[3]))
        best, total = None, 0
        for r in members:
            assert got_max[r[3]] == best
            total += r[2]
            assert got_sum[r[3]] == total
            best = r[2] if best is None else max(best, r[2])


@SPARK_SETTINGS
@given(n=st.integers(0, 60), train=st.integers(0, 70), test=st.integers(0, 70), seed=st.integers(0, 99))
def test_exact_split_counts(spark, n, train, test, seed):
    df = spark.createDataFrame([(f"M0001_{i:06d}",) for i in range(n)], "frame_id string")
    got = dataset.exact_split(df, train, test, seed).collect()
    counts = {s: sum(1 for r in got if r["split"] == s) for s in ("train", "test", "val")}
    assert len(got) == n and len({r["frame_id"] for r in got}) == n
    assert counts["train"] == min(n, train)
    assert counts["test"] == min(n - counts["train"], test)


@SPARK_SETTINGS
@given(values=st.lists(st.integers(0, 2**32 - 1), min_size=1, max_size=30))
def test_keys_round_trip(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "k long")
    out = df.select("k", counter_to_key(F.col("k")).alias("key")).select(
        "k", "key", key_to_counter(F.col("key")).alias("back")).collect()
    for r in out:
        assert len(r["key"]) == 4 and r["back"] == r["k"]
        assert int.from_bytes(r["key"], "big") == r["k"]


@settings(max_examples=40, deadline=None)
@given(h=st.integers(1, 30), w=st.integers(1, 30), channels=st.sampled_from([1, 3]), seed=st.integers(0, 10**6))
def test_png_round_trip_and_truncation(h, w, channels, seed):
    img = np.random.default_rng(seed).integers(0, 256, (h, w, channels)).astype(np.uint8)
    data = png.encode(img)
    back = png.decode(data)
    assert back is not None and np.array_equal(back, img)
    assert png.header_size(data) == (h, w)
    assert png.decode(data[: len(data) // 2]) is None
    assert png.decode(b"") is None and png.decode(b"[view]\nmode=1") is None


@settings(max_examples=40, deadline=None)
@given(a=st.integers(0, 255), b=st.integers(0, 255))
def test_screen_never_darkens(a, b):
    out = int(kernels.screen(np.array([a]), np.array([b]))[0])
    assert out >= max(a, b) - 1 and out <= 255


@settings(max_examples=30, deadline=None)
@given(size=st.sampled_from([3, 5, 7, 9, 13, 23]), angle=st.floats(-90, 90))
def test_line_kernels_sum_to_one(size, angle):
    k = kernels.line_kernel(size, angle)
    assert k.shape == (size, size) and abs(k.sum() - 1) < 1e-9 and (k >= 0).all()


@settings(max_examples=30, deadline=None)
@given(seed=st.integers(0, 10**6), sat=st.floats(0.5, 1.0), val=st.floats(0.5, 1.0))
def test_darken_follows_hsv_formula(seed, sat, val):
    rgb = np.random.default_rng(seed).integers(0, 256, (5, 7, 3)).astype(np.uint8)
    out = kernels.darken(rgb, sat, val).astype(float)
    v = rgb.max(axis=2, keepdims=True).astype(float)
    exact = val * (v - sat * (v - rgb))
    assert np.all(np.abs(out - exact) <= 2)


@settings(max_examples=30, deadline=None)
@given(seed=st.integers(0, 10**6), vis=st.floats(60, 3000), colour=st.integers(0, 255))
def test_fog_lies_between_pixel_and_colour(seed, vis, colour):
    rng = np.random.default_rng(seed)
    rgb = rng.integers(0, 256, (9, 6, 3)).astype(np.uint8)
    depth = rng.uniform(1, 5000, (9, 6))
    out = kernels.fog(rgb, depth, vis, colour, kernels.fog_noise(depth, seed)).astype(int)
    lo = np.minimum(rgb.astype(int), colour) - 1
    hi = np.maximum(rgb.astype(int), colour) + 1
    assert np.all((out >= lo) & (out <= hi))


boxes_strategy = st.lists(
    st.tuples(st.sampled_from(["f1", "f2"]), st.integers(0, 2), st.floats(0.0, 1.0),
              st.integers(0, 40), st.integers(0, 40), st.integers(1, 15), st.integers(1, 15)),
    min_size=1, max_size=25)


@SPARK_SETTINGS
@given(sizes=st.lists(st.integers(1, 40), min_size=1, max_size=12), seed=st.integers(0, 50))
def test_sequence_split_laws(spark, sizes, seed):
    frames_ = [(f"S{i:04d}_{k:06d}", f"S{i:04d}") for i, n in enumerate(sizes) for k in range(n)]
    df = spark.createDataFrame(frames_, "frame_id string, seq_id string")
    got = dataset.sequence_split(df, 0.75, 0.125, seed).collect()
    assert sorted(r["frame_id"] for r in got) == sorted(f for f, _s in frames_)
    per_seq = {}
    for r in got:
        assert per_seq.setdefault(r["seq_id"], r["split"]) == r["split"]
    total = len(frames_)
    train = sum(1 for r in got if r["split"] == "train")
    assert train >= min(total, 0.75 * total)
