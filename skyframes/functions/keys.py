"""Feed record keys: a frame counter as 4 bytes, big-endian."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def counter_to_key(counter: Column) -> Column:
    """4-byte big-endian key of a counter (258 becomes 00 00 01 02)."""
    return F.unhex(F.lpad(F.hex(counter.cast("bigint")), 8, "0"))


def key_to_counter(key: Column) -> Column:
    """Unsigned big-endian integer held in a binary key; null for a null key."""
    return F.when(key.isNull() | (F.length(key) == 0), F.lit(None).cast("bigint")).otherwise(
        F.conv(F.hex(key), 16, 10).cast("bigint"))
