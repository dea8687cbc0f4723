"""Intervals of one key that overlap or touch, merged without a task for each key.

What a row needs of the rows before it is a running maximum. It is taken in two
steps: within segments of time, and over one summary row for each segment. So a
key that holds a third of all rows is spread over as many tasks as it has segments.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_max(rows: DataFrame, key: str, segment: str, order: str, value: Column, name: str, with_current: bool) -> DataFrame:
    """Add ``name``: the largest ``value`` of the key's rows so far in ``order``, nulls left out.

    With the current row come all that are equal to it in ``order``, which
    ``segment`` must have been cut from. Key and segment must not be null.
    """
    valued = rows.withColumn("_value", value)
    within = Window.partitionBy(key, segment).orderBy(order)
    within = within.rangeBetween(Window.unboundedPreceding, 0) if with_current else within.rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(key).orderBy(segment).rowsBetween(Window.unboundedPreceding, -1)
    tops = valued.groupBy(key, segment).agg(F.max("_value").alias("_top")).withColumn("_before", F.max("_top").over(earlier)).drop("_top")
    so_far = valued.withColumn("_within", F.max("_value").over(within)).join(tops, [key, segment])
    return so_far.withColumn(name, F.greatest("_within", "_before")).drop("_value", "_within", "_before")


def with_merged_start(rows: DataFrame, key: str, start: str, end: str, name: str, segment: str = "HOUR") -> DataFrame:
    """Add ``name``: when the merged interval that the row belongs to began.

    ``start`` and ``end`` are times without a null, and ``segment`` is a unit of
    time that holds few enough rows of one key for one task.
    """
    cut = rows.withColumn("_segment", F.date_trunc(segment, F.col(start)))
    reached = running_max(cut, key, "_segment", start, F.col(end), "_reached", with_current=False)
    opens = F.when(F.col("_reached").isNull() | (F.col(start) > F.col("_reached")), F.col(start))
    return running_max(reached, key, "_segment", start, opens, name, with_current=True).drop("_segment", "_reached")
