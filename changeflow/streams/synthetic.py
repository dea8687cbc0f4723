"""An endless stream of stand-in workouts for load tests of the enrichment join.

Rows come from Spark's ``rate-micro-batch`` source (a fixed number of rows per
micro-batch); each row draws, by hashing its sequence number, an existing
user, a sport, an intensity of 0-4 and a duration of 15-134 minutes, and is
stamped with the source's wall-clock time. Users and sports are indexed once
(dense ids, no single-partition window) and joined to the stream as static
tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.functions.ids import dense_ids
from changeflow.functions.synth import uniform_int


def synthetic_activities(spark: SparkSession, users: DataFrame, sports: DataFrame, rows_per_batch: int,
                         seed: int = 42, first_id: int = 1) -> DataFrame:
    """Stream of workouts: id, user_id, activity_type, intensity, duration, datetime."""
    user_ix = dense_ids(users.where(F.col("id").isNotNull()).select("id").distinct(), [F.col("id")], 0, "_ix")
    sport_ix = dense_ids(
        sports.where(F.col("activity_type").isNotNull()).select("activity_type").distinct(),
        [F.col("activity_type")], 0, "_sx",
    )
    n_users = max(user_ix.count(), 1)
    n_sports = max(sport_ix.count(), 1)
    rate = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", str(rows_per_batch)).load()
    draws = rate.select(
        (F.col("value") + F.lit(first_id)).alias("id"),
        uniform_int(seed, "user", F.col("value"), 1, n_users).cast("bigint").alias("_ix"),
        uniform_int(seed, "sport", F.col("value"), 1, n_sports).cast("bigint").alias("_sx"),
        uniform_int(seed, "intensity", F.col("value"), 0, 5).alias("intensity"),
        uniform_int(seed, "duration", F.col("value"), 15, 120).alias("duration"),
        F.date_trunc("second", F.col("timestamp")).cast("timestamp_ntz").alias("datetime"),
    )
    with_user = draws.join(user_ix.select(F.col("id").alias("user_id"), "_ix"), "_ix")
    with_sport = with_user.join(sport_ix, "_sx")
    return with_sport.select("id", "user_id", "activity_type", "intensity", "duration", "datetime")
