"""Embedding whitening from exact integer cross-products.

Vectors become integers (256ths, rounded down). Every dimension is cut into its bits, and
the bits of 64 rows are packed into one word. The number of ones that two such words share,
weighted by the bits' places, adds up to the exact product of two dimensions over all rows.
So the covariance is centred in whole numbers, whatever the order in which Spark adds up,
and only the eigenvectors are found in floating point.

Equal vectors count once for the covariance, so a vector that half of the rows repeat does
not shape it. Rows whose vector is null, or holds a null or a number that is not finite, are
left out, and so are vectors shorter or longer than the most common length. Without any vector
there is no result; a direction in which nothing varies has no whitened value (null).
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyframes.llm import tables
from skyframes.session import ship_package

SCALE = 256
BLOCK_ROWS = 1 << 15
LIMB = 32  # bits of a total that travel in one row
MOST_SAFE = 2.0 ** 62


class Whitening(NamedTuple):
    """``n`` distinct vectors with their sums, and the directions with their variances."""

    n: int
    sums: list[int]
    directions: np.ndarray  # one column per component
    variances: np.ndarray
    trace: float


def integers(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """Usable rows with ``x``, the vector in whole 256ths."""
    value = F.col(column)
    finite = F.forall(value, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    usable = vectors.where(value.isNotNull() & (F.size(value) > 0) & finite)
    usable = usable.withColumn("x", F.transform(value, lambda c: F.floor(c.cast("double") * SCALE)))
    common = usable.groupBy(F.size(value).alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return usable.where(F.size("x") == (common["size"] if common else 0))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def cross_products(x: np.ndarray) -> np.ndarray:
    """Exact products of all pairs of columns, summed over the rows, as Python integers."""
    low = x.min(0)
    shifted = (x - low).view(np.uint64)  # a difference of two longs fits an unsigned one
    planes, owner, place = [], [], []
    for d in range(x.shape[1]):
        for bit in range(int(shifted[:, d].max()).bit_length()):
            planes.append(np.packbits((shifted[:, d] >> np.uint64(bit)).astype(np.uint8) & 1))
            owner.append(d)
            place.append(bit)
    size = x.shape[1]
    products = np.zeros((size, size), object)
    sums = np.zeros(size, object)
    if planes:
        words = np.zeros((len(planes), -(-len(planes[0]) // 8) * 8), np.uint8)
        words[:, :len(planes[0])] = planes
        words = words.view(np.uint64)
        owner, place = np.array(owner), np.array(place, object)
        starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
        weights = 2 ** place
        sums[owner[starts]] = np.add.reduceat(np.bitwise_count(words).sum(1, dtype=np.int64).astype(object) * weights, starts)
        for k, start in enumerate(starts):
            own = slice(start, starts[k + 1] if k + 1 < len(starts) else len(owner))
            total = sum(np.bitwise_count(words[j] & words[start:]).sum(1, dtype=np.int64).astype(object) * weights[j]
                        for j in range(own.start, own.stop))
            products[owner[start], owner[starts[k:]]] = np.add.reduceat(total * weights[start:], starts[k:] - start)
        products = np.triu(products) + np.triu(products, 1).T
    low = low.astype(object)
    return products + np.outer(low, sums) + np.outer(sums, low) + len(x) * np.outer(low, low)


def _totals(batches):
    """Every total of one task, in pieces of 32 bits so that Spark can add them up as longs."""
    total = 0
    for batch in batches:
        x = _matrix(batch.column("x"))
        for at in range(0, len(x), BLOCK_ROWS):
            block = x[at:at + BLOCK_ROWS]
            total = total + cross_products(np.c_[block, np.ones(len(block), np.int64)])
    if isinstance(total, int):
        return
    cell, limb = np.flatnonzero(np.triu(np.ones(total.shape))), 0
    value = total.ravel()[cell]
    while len(cell):
        last = np.array([-1 << 62 <= v < 1 << 62 for v in value])
        part = np.where(last, value, value & ((1 << LIMB) - 1)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(np.full(len(cell), limb, np.int32)), pa.array(part >> LIMB),
                                          pa.array(part & ((1 << LIMB) - 1))], ["cell", "limb", "high", "low"])
        cell, value, limb = cell[~last], value[~last] >> LIMB, limb + 1


def fit(distinct: DataFrame) -> Whitening | None:
    """The whitening of the vectors ``x``, which are all different; None without vectors.

    The driver gets one total per pair of dimensions, whatever the number of rows.
    """
    ship_package(distinct.sparkSession)
    totals = distinct.select("x").mapInArrow(_totals, "cell long, limb int, high long, low long").groupBy("cell", "limb").agg(
        F.sum("high").alias("high"), F.sum("low").alias("low")).collect()
    if not totals:
        return None
    cells: dict[int, int] = {}
    for r in totals:
        cells[r["cell"]] = cells.get(r["cell"], 0) + (((r["high"] << LIMB) + r["low"]) << (LIMB * r["limb"]))
    size = int(((8 * len(cells) + 1) ** 0.5 - 1) / 2)
    at = lambda i, j: cells[min(i, j) * size + max(i, j)]
    n, dims = at(size - 1, size - 1), range(size - 1)
    sums = [at(i, size - 1) for i in dims]
    covariance = np.array([[(n * at(i, j) - sums[i] * sums[j]) / n ** 2 for j in dims] for i in dims])
    variances, directions = np.linalg.eigh(covariance)
    return Whitening(n, sums, directions[:, ::-1], np.maximum(variances[::-1], 0), float(np.trace(covariance)))


def _whiten(x: np.ndarray, w: Whitening, components: int) -> np.ndarray:
    """Centred vectors on the first components, each scaled to variance 1."""
    mean = np.array([s / w.n for s in w.sums])
    spread = np.sqrt(w.variances[:components])
    return (x - mean) @ w.directions[:, :components] / np.where(spread > 0, spread, np.nan)


def _deviation(x: np.ndarray, w: Whitening) -> pa.Array:
    """Sum of squares of n * x - sums, exact; null beyond the range of a long."""
    sums = np.array(w.sums, object)
    reach = max(abs(int(x.min())), abs(int(x.max()))) * w.n + max(map(abs, w.sums))
    if x.shape[1] * float(reach) ** 2 < MOST_SAFE:
        apart = w.n * x - sums.astype(np.int64)
        return pa.array((apart * apart).sum(1))
    exact = ((w.n * x.astype(object) - sums) ** 2).sum(1)
    return pa.array([int(v) if v < 1 << 63 else None for v in exact], pa.int64())


def _error(distinct: DataFrame, w: Whitening, components: int) -> float:
    """Largest difference between the covariance of the whitened vectors and the identity."""
    def run(batches):
        for batch in batches:
            y = _whiten(_matrix(batch.column("x")), w, components)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(components ** 2)), pa.array((y.T @ y).ravel())], ["cell", "total"])

    rows = distinct.select("x").mapInArrow(run, "cell long, total double").groupBy("cell").agg(F.sum("total").alias("total")).collect()
    got = np.zeros(components ** 2)
    for r in rows:
        got[r["cell"]] = r["total"] / w.n
    apart = np.abs(got.reshape(components, components) - np.eye(components))
    varying = w.variances[:components] > 0
    return float(apart[np.ix_(varying, varying)].max(initial=0.0))


def whiten(vectors: DataFrame, components: int = 4, column: str = "embedding") -> DataFrame:
    """``key``, component, n, deviation, whitened, explained and identity_error for every usable vector.

    ``vectors`` has ``key`` and the embedding. See the module's text for odd rows.
    """
    kind = dict(vectors.dtypes)["key"]
    schema = f"key {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    usable = integers(vectors.select("key", column), column).select("key", "x")
    distinct = tables.stored(usable.select("x").distinct(), "distinct-vectors")
    w = fit(distinct)
    if w is None:
        return vectors.sparkSession.createDataFrame([], schema)
    shown = min(components, len(w.sums))
    error = _error(distinct, w, shown)
    explained = w.variances[:shown] / w.trace if w.trace > 0 else np.zeros(shown)

    def run(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _matrix(batch.column("x"))
            y = _whiten(x, w, shown).ravel()
            row = pa.array(np.repeat(np.arange(len(x)), shown))
            yield pa.RecordBatch.from_arrays([
                batch.column("key").take(row), pa.array(np.tile(np.arange(1, shown + 1, dtype=np.int32), len(x))),
                pa.array(np.full(len(y), w.n)), _deviation(x, w).take(row), pa.array(y, mask=np.isnan(y)),
                pa.array(np.tile(explained, len(x))), pa.array(np.full(len(y), error))],
                ["key", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return usable.mapInArrow(run, schema)


def embedding_whitening(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding on the four strongest whitened components."""
    vectors = tables.read(spark, root, "embeddings").selectExpr("vec_id as key", "embedding")
    return whiten(vectors).withColumnRenamed("key", "vec_id")
