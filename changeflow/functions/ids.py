"""Dense consecutive ids in a given order, without a single-partition window.

A global ``row_number()`` window moves every row into one task. Instead the
rows are range-partitioned on the ordering key and sorted within each
partition; each partition's row count gives it an offset (a running sum over
one row per partition), and a row's id is its partition's offset plus its
position inside the partition. The sorted rows are checkpointed first so the
partitioning that the counts describe is the one the ids are assigned on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changeflow.session import shared_dir


def dense_ids(df: DataFrame, order: list[Column], start: Column | int, name: str = "id",
              num_partitions: int | None = None) -> DataFrame:
    """Add ``name`` = start + 1, start + 2, ... following ``order`` (which must be unique)."""
    spark = df.sparkSession
    shared_dir(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_mono", F.monotonically_increasing_id())
    )
    ranged = ranged.checkpoint(eager=True)
    per_part = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_mono").alias("_first"))
    # One row per partition: a bounded table, so the running sum and the
    # broadcast below stay small whatever the data size.
    w = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.withColumn("_before", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    start_col = start if isinstance(start, Column) else F.lit(start)
    joined = ranged.join(F.broadcast(offsets.select("_part", "_before", "_first")), "_part")
    return joined.withColumn(
        name, (start_col + F.col("_before") + (F.col("_mono") - F.col("_first")) + 1).cast("bigint")
    ).drop("_part", "_mono", "_before", "_first")
