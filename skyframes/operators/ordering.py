"""Ordered computations that stay balanced when one group is huge.

A plain ``row_number().over(Window.partitionBy(g).orderBy(o))`` sends every row
of a group to one task. When a single sequence or feed holds a large share of
all rows, that task becomes the job. The helpers here range-partition the rows
by ``(g, o)`` so a hot group is cut into several ordered chunks, compute the
ordered quantity inside each chunk, and add the contribution of the earlier
chunks of the same group from a small per-chunk summary table. The summary has
one row per (chunk, group) pair; adaptive execution broadcasts it when its
measured size is small and falls back to a shuffle join otherwise.

The chunked rows are written once, each with its chunk number, to the session's
shared work folder. The per-chunk work and the summary both read that table, so
they always agree on the chunks, whatever columns each of them needs and however
Spark plans the query. A lost executor only costs reading the files again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyframes.session import fresh_path

_CHUNK = "_chunk"


def _num_chunks(df: DataFrame, n: int | None) -> int:
    """Chunks for a ranged computation: the shuffle partition count, or more on a large cluster.

    At least two chunks per core keep every core busy and each chunk a small
    slice of the data; the per-chunk summary grows only with the chunk count.
    """
    if n:
        return n
    spark = df.sparkSession
    configured = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(configured, 2 * spark.sparkContext.defaultParallelism)


def _chunked(df: DataFrame, keys: list[str], order: list[Column], n: int | None) -> DataFrame:
    sort_cols = [F.col(k).asc_nulls_last() for k in keys] + list(order)
    rows = df.repartitionByRange(_num_chunks(df, n), *sort_cols).withColumn(_CHUNK, F.spark_partition_id())
    path = fresh_path(df.sparkSession, "chunks")
    rows.write.parquet(path)
    return df.sparkSession.read.schema(rows.schema).parquet(path)


def rank_within(df: DataFrame, keys: list[str], order: list[Column], name: str,
                chunks: int | None = None) -> DataFrame:
    """Add ``name`` = 1-based row number within ``keys`` by ``order`` (no gaps).

    ``order`` must be a total order within each group for a deterministic result.
    """
    r = _chunked(df, keys, order, chunks)
    local_w = Window.partitionBy(_CHUNK, *keys).orderBy(*order)
    r = r.withColumn("_local", F.row_number().over(local_w))
    sizes = r.groupBy(_CHUNK, *keys).agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy(*keys).orderBy(_CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(_CHUNK, *keys, F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    offsets = offsets.select(*[F.col(c).alias(f"_o{c}") for c in [_CHUNK, *keys]], "_offset")
    cond = reduce(lambda a, b: a & b,
                  [r[_CHUNK] == offsets[f"_o{_CHUNK}"]] + [r[k].eqNullSafe(offsets[f"_o{k}"]) for k in keys])
    out = r.join(offsets, cond, "inner")
    return (out.withColumn(name, (F.col("_offset") + F.col("_local")).cast("bigint"))
               .drop(_CHUNK, "_local", "_offset", *[f"_o{c}" for c in [_CHUNK, *keys]]))


def max_before(df: DataFrame, keys: list[str], order: list[Column], value: str, name: str,
               chunks: int | None = None) -> DataFrame:
    """Add ``name`` = greatest ``value`` over strictly earlier rows of the group (null if none)."""
    r = _chunked(df, keys, order, chunks)
    local_w = Window.partitionBy(_CHUNK, *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    r = r.withColumn("_local_max", F.max(value).over(local_w))
    tops = r.groupBy(_CHUNK, *keys).agg(F.max(value).alias("_chunk_max"))
    before = Window.partitionBy(*keys).orderBy(_CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    carry = tops.select(*[F.col(c).alias(f"_o{c}") for c in [_CHUNK, *keys]],
                        F.max("_chunk_max").over(before).alias("_carry"))
    cond = reduce(lambda a, b: a & b,
                  [r[_CHUNK] == carry[f"_o{_CHUNK}"]] + [r[k].eqNullSafe(carry[f"_o{k}"]) for k in keys])
    out = r.join(carry, cond, "inner")
    return (out.withColumn(name, F.greatest("_local_max", "_carry"))
               .drop(_CHUNK, "_local_max", "_carry", *[f"_o{c}" for c in [_CHUNK, *keys]]))


def top_k(df: DataFrame, keys: list[str], order: list[Column], k: int, name: str = "rank") -> DataFrame:
    """Keep the first ``k`` rows of each group by ``order``, numbered 1..k.

    Spark plans ``row_number() <= k`` with a partial group limit before the
    shuffle, so each map task forwards at most ``k`` rows per group and a hot
    group cannot flood one reducer.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).filter(F.col(name) <= k) \
             .withColumn(name, F.col(name).cast("int"))


def running_sums(df: DataFrame, keys: list[str], order: list[Column], sums: dict[str, Column],
                 chunks: int | None = None) -> DataFrame:
    """Add inclusive running sums within ``keys`` by ``order`` (one column per entry of ``sums``)."""
    r = _chunked(df, keys, order, chunks)
    local_w = Window.partitionBy(_CHUNK, *keys).orderBy(*order) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    for name, col in sums.items():
        r = r.withColumn(f"_l_{name}", F.sum(col).over(local_w))
    totals = r.groupBy(_CHUNK, *keys).agg(*[F.sum(col).alias(f"_t_{name}") for name, col in sums.items()])
    before = Window.partitionBy(*keys).orderBy(_CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(*[F.col(c).alias(f"_o{c}") for c in [_CHUNK, *keys]],
                          *[F.coalesce(F.sum(f"_t_{name}").over(before), F.lit(0)).alias(f"_c_{name}")
                            for name in sums])
    cond = reduce(lambda a, b: a & b,
                  [r[_CHUNK] == carry[f"_o{_CHUNK}"]] + [r[k].eqNullSafe(carry[f"_o{k}"]) for k in keys])
    out = r.join(carry, cond, "inner")
    for name in sums:
        out = out.withColumn(name, F.col(f"_l_{name}") + F.col(f"_c_{name}"))
    drop = [_CHUNK, *[f"_o{c}" for c in [_CHUNK, *keys]]]
    drop += [f"_l_{n}" for n in sums] + [f"_c_{n}" for n in sums]
    return out.drop(*drop)


def previous(df: DataFrame, keys: list[str], order: list[Column], value: Column, name: str,
             chunks: int | None = None) -> DataFrame:
    """Add ``name`` = ``value`` of the row before within ``keys`` by ``order`` (null for the first row)."""
    w = Window.partitionBy(_CHUNK, *keys).orderBy(*order)
    r = _chunked(df, keys, order, chunks).withColumn("_value", F.struct(value.alias("v")))
    last = r.withColumn("_more", F.lead(F.lit(True)).over(w)).filter(F.col("_more").isNull())
    before = Window.partitionBy(*keys).orderBy(_CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    carry = last.select(*[F.col(c).alias(f"_o{c}") for c in [_CHUNK, *keys]],
                        F.last("_value", ignorenulls=True).over(before).alias("_carry"))
    cond = reduce(lambda a, b: a & b,
                  [r[_CHUNK] == carry[f"_o{_CHUNK}"]] + [r[k].eqNullSafe(carry[f"_o{k}"]) for k in keys])
    out = r.withColumn("_local", F.lag("_value").over(w)).join(carry, cond, "inner")
    return (out.withColumn(name, F.coalesce("_local", "_carry")["v"])
               .drop(_CHUNK, "_value", "_local", "_carry", *[f"_o{c}" for c in [_CHUNK, *keys]]))


def sessions(df: DataFrame, keys: list[str], at: str, gap_s: float, name: str, chunks: int | None = None) -> DataFrame:
    """Add ``name`` = 1-based number of the session within ``keys``.

    A row whose time ``at`` is ``gap_s`` seconds or more after the one before begins a
    new session. Each chunk numbers its own sessions; whether its first one goes on from
    the chunk before follows from one row per chunk with its first and last time.
    """
    gap = int(gap_s * 1_000_000)
    w = Window.partitionBy(_CHUNK, *keys).orderBy(at)
    apart = F.unix_micros(at) - F.unix_micros(F.lag(at).over(w))
    r = _chunked(df, keys, [F.col(at)], chunks).withColumn("_new", F.coalesce((apart >= gap).cast("long"), F.lit(0)))
    r = r.withColumn("_inner", F.sum("_new").over(w))
    spans = r.groupBy(_CHUNK, *keys).agg(F.min(at).alias("_first"), F.max(at).alias("_last"), F.max("_inner").alias("_more"))
    in_order = Window.partitionBy(*keys).orderBy(_CHUNK)
    joins = F.unix_micros("_first") - F.unix_micros(F.lag("_last").over(in_order)) < gap
    spans = spans.withColumn("_opens", F.when(joins, F.lit(0)).otherwise(F.lit(1)))
    upto = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    spans = spans.select(*[F.col(c).alias(f"_o{c}") for c in [_CHUNK, *keys]],
                         (F.sum(F.col("_opens") + F.col("_more")).over(upto) - F.col("_more")).alias("_base"))
    cond = reduce(lambda a, b: a & b,
                  [r[_CHUNK] == spans[f"_o{_CHUNK}"]] + [r[k].eqNullSafe(spans[f"_o{k}"]) for k in keys])
    return r.join(spans, cond, "inner").withColumn(name, F.col("_base") + F.col("_inner")).drop(
        _CHUNK, "_new", "_inner", "_base", *[f"_o{c}" for c in [_CHUNK, *keys]])


def share_reached(values: DataFrame, keys: list[str], value: str, percent: int, name: str) -> DataFrame:
    """Per group, the smallest ``value`` that at least ``percent`` of its rows do not exceed.

    This is exact. Rows are counted per value first, and the counts are added up in chunks, so no
    task holds a whole group.
    """
    counts = values.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))
    totals = counts.groupBy(*[F.col(k).alias(f"_t{k}") for k in keys]).agg(F.sum("_n").alias("_all"))
    upto = running_sums(counts, keys, [F.col(value)], {"_upto": F.col("_n")})
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_t{k}")) for k in keys])
    return upto.join(totals, same).filter(F.col("_upto") * 100 >= F.col("_all") * percent) \
        .groupBy(*keys).agg(F.min(value).alias(name))
