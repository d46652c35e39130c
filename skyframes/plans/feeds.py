"""Feed record reports over the stored feed history (batch)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyframes.operators import feeds
from skyframes.sources.files import write_named_files, write_reports
from skyframes.sources.tables import read_table
from skyframes.streaming.feeds import judged_deliveries

# Counter of a 4-byte big-endian key.
_COUNTER_SQL = "TRY_CAST('0x' || hex(key) AS UBIGINT)"

DECODE_FEED_KEYS_SQL = f"""
SELECT topic, "partition", "offset", counter,
       row_number() OVER (PARTITION BY topic ORDER BY counter NULLS LAST, "partition", "offset") AS order_in_topic
FROM (SELECT topic, "partition", "offset", CAST({_COUNTER_SQL} AS BIGINT) AS counter FROM feed_records)
"""

FEED_ARRIVAL_GAPS_SQL = f"""
SELECT topic, prev + 1 AS first_missing, counter - 1 AS last_missing, counter - prev - 1 AS n_missing
FROM (SELECT topic, counter, lag(counter) OVER (PARTITION BY topic ORDER BY counter) AS prev
      FROM (SELECT DISTINCT topic, CAST({_COUNTER_SQL} AS BIGINT) AS counter
            FROM feed_records WHERE key IS NOT NULL))
WHERE counter - prev > 1
"""

FEED_LATENESS_SQL = """
SELECT topic, "partition", count(*) AS n_records,
       count(*) FILTER (WHERE "timestamp" < seen) AS n_late,
       coalesce(max((epoch_us(seen) - epoch_us("timestamp")) / 1e6) FILTER (WHERE "timestamp" < seen), 0.0)
         AS max_lag_s,
       min("timestamp") AS first_ts, max("timestamp") AS last_ts
FROM (SELECT topic, "partition", "timestamp",
             max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
      FROM feed_records)
GROUP BY topic, "partition"
"""

FEED_LATENCY_SQL = """
WITH c AS (SELECT topic, "partition", "offset", min(committed_at) AS done FROM detection_commits GROUP BY ALL),
l AS (SELECT r.topic, date_trunc('minute', r."timestamp") AS minute,
             (epoch_us(c.done) - epoch_us(r."timestamp")) / 1e6 AS late
      FROM feed_records r LEFT JOIN c
        ON r.topic = c.topic AND r."partition" = c."partition" AND r."offset" = c."offset"
      WHERE r.topic IN (SELECT topic_in FROM routes))
SELECT topic, minute, count(*) AS n_records, count(late) AS n_committed, avg(late) AS avg_latency_s,
       quantile_disc(late, 0.95) AS p95_latency_s, max(late) AS max_latency_s
FROM l GROUP BY topic, minute
"""


def _records(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "feed_records")


def decode_feed_keys(spark: SparkSession, root: str) -> DataFrame:
    """Each record's frame counter and its order within the topic."""
    return feeds.decode_keys(_records(spark, root))


def feed_arrival_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Runs of frame counters missing from each feed."""
    return feeds.arrival_gaps(_records(spark, root))


def feed_lateness(spark: SparkSession, root: str) -> DataFrame:
    """Per feed partition: records arriving with a timestamp older than one already seen."""
    return feeds.lateness(_records(spark, root))


def approx_distinct_frames_per_topic(spark: SparkSession, root: str) -> DataFrame:
    """Cheap estimate of distinct frames per feed and hour."""
    return feeds.approx_frames_per_hour(_records(spark, root))


def feed_latency(spark: SparkSession, root: str) -> DataFrame:
    """How far each routed feed's detection output lags behind its camera, per minute."""
    routed = _records(spark, root).join(F.broadcast(read_table(spark, root, "routes").select(F.col("topic_in").alias("topic"))),
                                        "topic", "left_semi")
    return feeds.latency(routed, read_table(spark, root, "detection_commits"))


def archive_feed_footage(spark: SparkSession, root: str, gap_s: float = 60, output: str | None = None) -> DataFrame:
    """What the drones sent as footage files: a folder per flight, frames in order, repeated deliveries once.

    Only places and times are sorted; each frame's bytes are joined to its path at the end. With
    ``output``, writes them there, and the records that are no image as ``bad_records`` in its ``reports``.
    """
    records = _records(spark, root)
    frames, bad = feeds.footage_frames(judged_deliveries(records), gap_s)
    files = frames.join(records.select("topic", "partition", "offset", F.col("value").alias("content")), ["topic", "partition", "offset"]) \
        .select("path", "modification_time", F.length("content").cast("bigint").alias("length"), "content")
    if output:
        write_named_files(files.select(F.col("path").alias("name"), "content"), output)
        write_reports(output, {"bad_records": bad})
    return files
