"""Vehicles followed through the frames of a sequence."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyframes.operators.ordering import previous

FRAMES_PER_SECOND = 20


def vehicle_tracks(boxes: DataFrame, fps: int = FRAMES_PER_SECOND) -> DataFrame:
    """One row per annotated vehicle (seq_id, target_id): class, time in view and way through the picture.

    Equal rows count once. A vehicle's place in a frame is the mean centre of its boxes there.
    The way adds up the distances between successive frames that show it; it is summed over
    range-chunked rows, so one very long track is spread over many tasks.
    """
    track = ["seq_id", "target_id"]
    distinct = boxes.select(*track, "frame_no", "x", "y", "w", "h", "category").distinct()
    n, twice = F.count(F.lit(1)), lambda at, size: F.sum(2 * F.col(at).cast("bigint") + F.col(size))
    places = distinct.groupBy(*track, "frame_no").agg(
        F.struct((twice("x", "w") / (2 * n)).alias("x"), (twice("y", "h") / (2 * n)).alias("y")).alias("at"))
    moves = previous(places, track, [F.col("frame_no")], F.col("at"), "was")
    way = lambda a, b: F.sqrt(F.pow(F.col(f"{a}.x") - F.col(f"{b}.x"), 2) + F.pow(F.col(f"{a}.y") - F.col(f"{b}.y"), 2))
    ways = moves.groupBy(*track).agg(
        F.min("frame_no").alias("first_frame"), F.max("frame_no").alias("last_frame"), n.alias("n_frames"),
        F.min_by("at", "frame_no").alias("start"), F.max_by("at", "frame_no").alias("end"),
        F.coalesce(F.sum(way("at", "was")), F.lit(0.0)).alias("path"))
    classes = distinct.groupBy(*track, "category").agg(n.alias("n")).groupBy(*track).agg(
        F.max_by("category", F.struct("n", -F.col("category").cast("bigint"))).alias("category"))
    return ways.join(classes, track).select(
        *track, (F.col("category") - 1).alias("class_id"), "first_frame", "last_frame", "n_frames",
        ((F.col("last_frame").cast("double") - F.col("first_frame")) / fps).alias("seconds"),
        (F.col("end.x") - F.col("start.x")).alias("move_x"), (F.col("end.y") - F.col("start.y")).alias("move_y"),
        F.greatest("path", way("end", "start")).alias("path_px"))
