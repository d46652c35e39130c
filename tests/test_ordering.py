"""Ordered work over several chunks against brute force on invented rows."""

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from skyframes.operators import tracks
from skyframes.operators.ordering import previous, sessions, share_reached

START = dt.datetime(2026, 3, 2, 10, 0)


def seconds(*values):
    return [START + dt.timedelta(seconds=v) for v in values]


@pytest.mark.parametrize("chunks", [1, 3, 40])
def test_values_cross_chunk_borders(spark, chunks):
    draw = random.Random(chunks)
    rows = [(draw.choice(["hot", "hot", "hot", "b", None]), i, draw.choice([None, i])) for i in range(200)]
    got = previous(spark.createDataFrame(rows, "g string, i int, v int"), ["g"], [F.col("i")], F.col("v"), "was", chunks).collect()
    groups = defaultdict(list)
    for g, i, v in rows:
        groups[g].append((i, v))
    want = {i: (vs[k - 1][1] if k else None) for vs in groups.values() for k, (i, _) in enumerate(vs)}
    assert {r["i"]: r["was"] for r in got} == want


@pytest.mark.parametrize("chunks", [1, 2, 30])
def test_sessions(spark, chunks):
    draw = random.Random(chunks)
    rows = [(draw.choice("aab"), t) for t in seconds(*[draw.randrange(0, 4000) for _ in range(150)], 0, 0, 60, 60, 119.999999, 180)]
    got = sessions(spark.createDataFrame(rows, "g string, at timestamp"), ["g"], "at", 60, "n", chunks).collect()
    want = []
    for g in "ab":
        n, last = 0, None
        for t in sorted(t for k, t in rows if k == g):
            n += last is None or (t - last).total_seconds() >= 60
            want.append((g, t, n))
            last = t
    assert sorted(tuple(r) for r in got) == sorted(want)


def test_exact_share_of_a_hot_group(spark):
    rows = [("hot", i % 97) for i in range(1000)] + [("b", 5), ("c", 1), ("c", 2)]
    got = share_reached(spark.createDataFrame(rows, "g string, v int"), ["g"], "v", 95, "p").collect()
    hot = sorted(v for g, v in rows if g == "hot")
    assert {r["g"]: r["p"] for r in got} == {"hot": hot[949], "b": 5, "c": 2}


def test_tracks_with_several_boxes_in_one_frame(spark):
    rows = [("M1", 1, 7, 0, 0, 2, 2, 2), ("M1", 1, 7, 0, 0, 2, 2, 2), ("M1", 1, 7, 6, 0, 2, 2, 1), ("M1", 21, 7, 3, 4, 2, 2, 1),
            ("M1", 3, 7, 3, 0, 2, 2, 2), ("M1", 5, 8, 1, 1, 1, 1, 3)]
    got = tracks.vehicle_tracks(spark.createDataFrame(
        rows, "seq_id string, frame_no int, target_id int, x int, y int, w int, h int, category int")).collect()
    assert sorted(map(tuple, got)) == [("M1", 7, 0, 1, 21, 3, 1.0, 0.0, 4.0, 4.0), ("M1", 8, 2, 5, 5, 1, 0.0, 0.0, 0.0, 0.0)]
