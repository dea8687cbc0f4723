"""Workouts and minutes per sport and hour, kept right while workouts are corrected and deleted.

The state holds each workout's changes, with the time of the micro-batch that brought
them. So every micro-batch can tell which change counted before it and which one counts
now: it takes the one back and counts the other, in the same hour or another, however
old it is. An older change or a copy that arrives late does nothing. Each micro-batch
adds what it changed to the totals of the one before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from changeflow.operators.changelog import change_id, change_log
from changeflow.schemas import ACTIVITY_LOG_FIELDS, CHANGE_OPS, table_schema
from changeflow.sinks.versions import publish, published, read_version
from changeflow.streams.runner import start, use_rocksdb_state

TRENDS_SCHEMA = table_schema("hour timestamp_ntz, activity_type string, workouts bigint, minutes bigint")
#: A change in log order, with the time of its micro-batch and what it counts.
CHANGE = ["file", "pos", "row", "at", "workouts", "hour", "activity_type", "minutes"]


def workout_changes(records: DataFrame) -> DataFrame:
    """The changes of the workout topic with their log position and what they count."""
    log = change_log(records, ACTIVITY_LOG_FIELDS).where(F.col("op").isin(*CHANGE_OPS))
    return log.select(
        change_id(log).alias("id"), F.coalesce("source_file", F.lit("")).alias("file"), F.coalesce("source_pos", F.lit(-1)).cast("long").alias("pos"),
        F.coalesce("source_row", F.lit(-1)).cast("long").alias("row"), F.when(F.col("op") == "d", 0).otherwise(1).cast("long").alias("workouts"),
        F.date_trunc("HOUR", "after_datetime").cast("timestamp_ntz").alias("hour"), F.col("after_activity_type").alias("activity_type"), F.coalesce("after_duration", F.lit(0)).cast("long").alias("minutes"),
    ).where("id IS NOT NULL")


def count_anew(changes: DataFrame) -> DataFrame:
    """What each micro-batch adds to the totals and takes from them.

    A workout's state grows with the number of its changes.
    """
    seen = changes.withColumn("at", F.current_timestamp()).groupBy("id").agg(F.collect_set(F.struct(*CHANGE)).alias("changes"), F.max("at").alias("now"))
    before = F.array_max(F.filter("changes", lambda change: change["at"] < F.col("now")))
    counted = lambda change, sign: F.struct(F.lit(sign).alias("sign"), change.alias("change"))
    moved = seen.select(F.explode(F.array(counted(F.array_max("changes"), 1), counted(before, -1))).alias("c")).where("c.change.workouts > 0")
    return moved.select("c.change.hour", "c.change.activity_type", F.col("c.sign").cast("long").alias("workouts"), (F.col("c.sign") * F.col("c.change.minutes")).alias("minutes"))


def totals_writer(path: str):
    """foreachBatch function: the totals before the batch and its changes make the next version of the table.

    A batch that runs again starts from the same version as the first time.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark, name = batch.sparkSession, f"{batch_id:012d}"
        before = max((v for v in published(spark, path) if v < name), default=None)
        totals = batch
        if before:
            totals = totals.unionByName(read_version(spark, path, TRENDS_SCHEMA, before))
        summed = totals.groupBy("hour", "activity_type").agg(F.sum("workouts").alias("workouts"), F.sum("minutes").alias("minutes"))
        publish(summed.where("workouts <> 0 OR minutes <> 0"), path, name)

    return write


def sport_trends(records: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the totals at ``path`` up to date with the workout topic's records."""
    use_rocksdb_state(records.sparkSession)
    return start(count_anew(workout_changes(records)).writeStream.outputMode("update").foreachBatch(totals_writer(path)), checkpoint, trigger)
