"""Repeatable random values for synthetic rows.

A draw is a hash of (seed, a tag naming the column, the row's key), so a row
gets the same values on every run and under any partitioning, with no state
shared between tasks.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def uniform_int(seed: int, tag: str, key: Column, low: int, count: int) -> Column:
    """An integer drawn uniformly from low .. low + count - 1."""
    return (F.lit(low) + F.pmod(F.xxhash64(F.lit(seed), F.lit(tag), key), F.lit(count))).cast("int")
