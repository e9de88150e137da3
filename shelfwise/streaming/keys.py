"""Keys of streaming state that many customers or books share."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STATE_KEYS = 1 << 12


def shared_key(column: str, keys: int) -> Column:
    """One of ``keys`` numbers, always the same for a value of ``column``."""
    return F.pmod(F.xxhash64(column), F.lit(keys)).alias("state_key")
