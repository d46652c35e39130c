"""Reproducible random draws as column expressions.

A draw is a function of (seed, purpose, row id) only, so task retries,
repartitioning and reruns give the same value. The 32 bits come from the first
eight hex digits of ``md5('<seed>:<purpose>:<id>')``; any engine with md5 can
recompute them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def hash32(seed: int, purpose: str, row_id: Column) -> Column:
    """Unsigned 32-bit hash of (seed, purpose, id) as a bigint."""
    text = F.concat(F.lit(f"{seed}:{purpose}:"), row_id.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def uniform(seed: int, purpose: str, row_id: Column) -> Column:
    """Real draw in [0, 1)."""
    return hash32(seed, purpose, row_id) / F.lit(TWO_POW_32)


def randint(seed: int, purpose: str, row_id: Column, lo: Column | int, hi: Column | int) -> Column:
    """Integer draw in [lo, hi], both ends included."""
    lo_c = lo if isinstance(lo, Column) else F.lit(lo)
    hi_c = hi if isinstance(hi, Column) else F.lit(hi)
    span = hi_c - lo_c + 1
    return (lo_c + F.floor(uniform(seed, purpose, row_id) * span)).cast("int")


def seed64(seed: int, purpose: str, row_id: Column) -> Column:
    """A per-row integer to seed a NumPy generator inside a task."""
    return hash32(seed, purpose, row_id)


def hash32_sql(seed: int, purpose: str, id_sql: str) -> str:
    """The same 32-bit hash written in DuckDB SQL."""
    return (f"('0x' || substr(md5('{seed}:{purpose}:' || CAST({id_sql} AS VARCHAR)), 1, 8))::BIGINT")
