"""Joins that stay balanced when one key is hot."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def salted_join(big: DataFrame, small: DataFrame, keys: list[str], salts: int = 16,
                salt_from: str | None = None) -> DataFrame:
    """Inner join where each key of ``small`` has one row and ``big`` may have a hot key.

    ``big`` rows get a salt in [0, salts) (hashed from ``salt_from`` or from all
    its columns); ``small`` rows are repeated once per salt. A hot key is then
    spread over ``salts`` partitions instead of one, at the cost of repeating
    the small side ``salts`` times.
    """
    src = [F.col(salt_from)] if salt_from else [F.col(c) for c in big.columns]
    salted_big = big.withColumn("_salt", F.pmod(F.xxhash64(*src), F.lit(salts)).cast("int"))
    salted_small = small.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return salted_big.join(salted_small, [*keys, "_salt"]).drop("_salt")
