"""Reading the text tables and storing intermediate ones in the shared work folder."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from skyframes.session import fresh_path

_made: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write a table that several later steps read, and read it back.

    This cuts the lineage: a lost executor costs only the files' readers. Spark frees
    the shuffle files of the write as soon as it has ended.
    """
    spark = df.sparkSession
    path = fresh_path(spark, purpose)
    before = spark.conf.get(_FREE_SHUFFLES, "false")
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_FREE_SHUFFLES, before)
    table = spark.read.schema(df.schema).parquet(path)
    _made[table] = path
    return table


def discard(df: DataFrame) -> None:
    """Remove the files of a table that :func:`stored` returned, once nothing reads it any more."""
    storage, folder = fs.FileSystem.from_uri(_made.pop(df))
    storage.delete_dir(folder)
