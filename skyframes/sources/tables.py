"""Access to the stored Parquet tables.

Every table lives at ``<root>/<name>.parquet``. Reading goes through
``spark.read.parquet`` so that projections and filters applied later reach the
scan (``PushedFilters`` / ``ReadSchema`` in the plan).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table by name."""
    return spark.read.parquet(table_path(root, name))
