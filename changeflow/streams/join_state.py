"""What the endless stream join holds in its state, read from a stopped job's checkpoint."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def held_images(spark: SparkSession, checkpoint: str) -> DataFrame:
    """A row for each image in the join's state: side (user or activity), user_id, copy and partition_id.

    The images of a user whose workouts are spread over several partitions are held
    once in each; ``copy`` is 0 for the first of them.
    """
    def side(name: str, which: str, key: str, copy: str) -> DataFrame:
        rows = spark.read.format("statestore").option("path", checkpoint).option("joinSide", which).load()
        copies = F.col(f"value.{copy}") if copy else F.lit(0)
        return rows.select(F.lit(name).alias("side"), F.col(f"value.{key}").alias("user_id"), copies.cast("bigint").alias("copy"), "partition_id")

    return side("activity", "left", "user_id", "").unionByName(side("user", "right", "_uid", "_key_salt"))


def images_per_user(held: DataFrame) -> DataFrame:
    """Per user id: how many user and workout images are held, copies left out."""
    count = lambda side: F.count_if((F.col("side") == side) & (F.col("copy") == 0)).alias(f"{side}_images")
    return held.where("user_id IS NOT NULL").groupBy("user_id").agg(count("user"), count("activity"))


def rows_per_partition(held: DataFrame) -> DataFrame:
    """Per state partition and side: the rows it holds, copies included."""
    return held.groupBy("partition_id", "side").agg(F.count(F.lit(1)).alias("rows"))
