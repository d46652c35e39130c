"""Running Python row logic on executors in Arrow batches.

``mapInArrow`` hands each task whole record batches; the row function sees plain dicts and
returns zero or more output dicts. Arrays of numbers, such as depth maps, are NumPy arrays on
the way in and out and never become Python lists. Only the columns the function needs are
selected before the call, so Catalyst prunes the scan, and nothing is collected to the driver.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyframes.pixels import images
from skyframes.session import ship_package

RowFn = Callable[[dict], Iterable[dict]]
StreamFn = Callable[[Iterator[dict]], Iterable[dict]]

# Output rows are handed back to the JVM in batches of at most this many rows and about
# this many bytes of binary values, so large images never pile up in the Python worker.
OUTPUT_BATCH_ROWS = 64
OUTPUT_BATCH_BYTES = 32 << 20


def _values(column: pa.Array) -> list:
    kind = column.type
    if pa.types.is_list(kind) and (pa.types.is_integer(kind.value_type) or pa.types.is_floating(kind.value_type)):
        return [v.values.to_numpy(zero_copy_only=False) if v.is_valid else None for v in column]
    return column.to_pylist()


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        # Columns are turned into Python values a few rows at a time, as one row may hold a large image.
        for at in range(0, batch.num_rows, OUTPUT_BATCH_ROWS):
            part = batch.slice(at, OUTPUT_BATCH_ROWS)
            for row in zip(*map(_values, part.columns)):
                yield dict(zip(part.schema.names, row))


class _BatchRunner:
    """Picklable batch function: applies ``fn`` to the rows of a task."""

    def __init__(self, fn: StreamFn, schema: StructType):
        self.fn = fn
        self.schema_json = schema.json()
        self.codec = images.current_codec()

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        images.use_codec(self.codec)
        schema = to_arrow_schema(StructType.fromJson(json.loads(self.schema_json)))
        out, size = [], 0
        for row in self.fn(_rows(batches)):
            out.append(row)
            size += sum(len(v) for v in row.values() if isinstance(v, bytes))
            if len(out) >= OUTPUT_BATCH_ROWS or size >= OUTPUT_BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(out, schema=schema)
                out, size = [], 0
        if out:
            yield pa.RecordBatch.from_pylist(out, schema=schema)


class _EachRow:
    def __init__(self, fn: RowFn):
        self.fn = fn

    def __call__(self, rows: Iterator[dict]) -> Iterator[dict]:
        for row in rows:
            yield from self.fn(row)


def _stored_bytes(df: DataFrame) -> int:
    """Bytes of the files that ``df`` reads, as Spark knows them; sources of unknown size count as nothing."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = [leaves.apply(i).stats().sizeInBytes() for i in range(leaves.size())]
    return sum(s for s in sizes if s < 1 << 60)


def spread(df: DataFrame, key: str, per_core: int = 3) -> DataFrame:
    """Hash-spread rows over several partitions per core before CPU-heavy Python work.

    File splits and adaptive coalescing size partitions by bytes; a table of
    small frames that each take a second of pixel work would otherwise run in
    one or two tasks. An input that the scan already cuts into that many partitions stays
    where it is, so the bytes of a large table are never shuffled for this.
    """
    spark = df.sparkSession
    least = max(spark.sparkContext.defaultParallelism * per_core, 1)
    split = spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
        spark.conf.get("spark.sql.files.maxPartitionBytes"))
    return df if _stored_bytes(df) >= least * split else df.repartition(least, key)


def map_stream(df: DataFrame, fn: StreamFn, schema: StructType | str, spread_by: str | None = None) -> DataFrame:
    """Apply a function from an iterator of rows to output rows on executors, once per task.

    ``schema`` describes the output rows; ``spread_by`` names a key to spread heavy work over all cores first.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    ship_package(df.sparkSession)
    if spread_by:
        df = spread(df, spread_by)
    return df.mapInArrow(_BatchRunner(fn, schema), schema)


def map_rows(df: DataFrame, fn: RowFn, schema: StructType | str, spread_by: str | None = None) -> DataFrame:
    """Apply a function of one row on executors (see :func:`map_stream`)."""
    return map_stream(df, _EachRow(fn), schema, spread_by)
