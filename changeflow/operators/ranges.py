"""Reading a table as parallel key ranges.

The range predicates follow the JDBC partitioned-read rule: ``n`` ranges of
equal stride between the bounds, where the first range also takes keys below
the lower bound and nulls, and the last takes keys above the upper bound, so
every row falls in exactly one range whatever the bounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def range_predicates(column: str, lower: int, upper: int, n: int) -> list[str]:
    """SQL predicates of the ``n`` ranges, usable as JDBC ``predicates`` too."""
    if n < 1:
        raise ValueError("need at least one range")
    if n == 1 or upper <= lower:
        return ["1 = 1"]
    n = min(n, upper - lower)
    stride = (upper - lower) // n
    bounds = [lower + i * stride for i in range(1, n)]
    preds = [f"{column} < {bounds[0]} OR {column} IS NULL"]
    preds += [f"{column} >= {a} AND {column} < {b}" for a, b in zip(bounds, bounds[1:])]
    preds.append(f"{column} >= {bounds[-1]}")
    return preds


def scan_ranges(df: DataFrame, column: str, lower: int, upper: int, n: int) -> DataFrame:
    """The table read as ``n`` key ranges, each by a filter that reaches the scan.

    No rows are moved. Where the table's files are ordered by the key, a range
    reads its own part of them only; a JDBC source takes the same predicates.
    """
    out = None
    for predicate in range_predicates(column, lower, upper, n):
        part = df.where(predicate)
        out = part if out is None else out.unionByName(part)
    return out
