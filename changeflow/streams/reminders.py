"""Reminders for users whose last workout is three days ago, kept right as records come late.

Time is cut into slots of three days. Of a user's workouts in one slot only the last can
be followed by three days without another, and whether it is shows in the first workout
of the next slot. So the first and last time of each user and slot are all that has to be
kept of the workouts, however many there are. Changes of users are kept by their time, to
tell whether a user exists when a reminder is due.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from changeflow.operators.changelog import change_id, change_log
from changeflow.schemas import ACTIVITY_LOG_FIELDS, CHANGE_OPS, USER_FIELDS
from changeflow.sinks.buckets import SOURCE, bucket_writer, read_part
from changeflow.streams.runner import start, use_rocksdb_state

HOURS = 72
SLOT = HOURS * 3_600_000_000  # microseconds
REMINDERS = "user_id long, last_workout_at timestamp, remind_at timestamp"
#: ``at`` is the number of the slot for workouts, and the microsecond for changes of users.
KEPT = "user_id long, workout boolean, at long, first timestamp, last timestamp, change struct<file: string, pos: long, row: long, op: string>"


def _slot(micros: Column) -> Column:
    return F.floor(micros / F.lit(SLOT)).cast("long")


def timed_changes(user_records: DataFrame, activity_records: DataFrame) -> DataFrame:
    """Logged workouts and all changes of users, with their source times."""
    users = change_log(user_records, USER_FIELDS).where(F.col("op").isin(*CHANGE_OPS))
    workouts = change_log(activity_records, ACTIVITY_LOG_FIELDS).where("op = 'c'")
    position = [F.coalesce("source_file", F.lit("")).alias("file"), F.coalesce("source_pos", F.lit(-1)).cast("long").alias("pos"),
                F.coalesce("source_row", F.lit(-1)).cast("long").alias("row"), F.col("op")]
    micros = F.unix_micros("source_ts")
    return users.select(change_id(users).alias("user_id"), F.lit(False).alias("workout"), micros.alias("at"), "source_ts", F.struct(*position).alias("change")).unionByName(
        workouts.select(F.col("after_user_id").alias("user_id"), F.lit(True).alias("workout"), _slot(micros).alias("at"), "source_ts", F.struct(*position).alias("change"))
    ).where("user_id IS NOT NULL AND source_ts IS NOT NULL")


def due_reminders(kept: DataFrame) -> DataFrame:
    """A reminder for each workout that three days without another follow, if its user exists then."""
    slots, changes = kept.where("workout"), kept.where("NOT workout")
    following = slots.select("user_id", (F.col("at") - 1).alias("at"), F.col("first").alias("next"))
    due = slots.select("user_id", "at", F.col("last").alias("last_workout_at"), (F.col("last") + F.expr(f"INTERVAL {HOURS} HOURS")).alias("remind_at"))
    due = due.join(following, ["user_id", "at"], "left").where("next IS NULL OR next > remind_at").select("user_id", (F.col("at") + 1).alias("due_slot"), "last_workout_at", "remind_at")
    changes = changes.select(F.col("user_id").alias("id"), _slot(F.col("at")).alias("slot"), F.col("first").alias("changed_at"), "change")
    # Of each slot before the reminder's, its last change is enough.
    whole = changes.groupBy("id", "slot").agg(F.max("change").alias("change"))
    earlier = due.join(whole, (F.col("user_id") == F.col("id")) & (F.col("slot") < F.col("due_slot")))
    same = due.join(changes, (F.col("user_id") == F.col("id")) & (F.col("slot") == F.col("due_slot")) & (F.col("changed_at") <= F.col("remind_at")))
    names = ["user_id", "last_workout_at", "remind_at"]
    state = earlier.select(*names, "change").unionByName(same.select(*names, "change")).groupBy(*names).agg(F.max("change").alias("change"))
    return state.where("change.op <> 'd'").select(*names, F.lit("reminders").alias("part"))


def training_reminders(user_records: DataFrame, activity_records: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Add and withdraw reminders at ``path`` after each micro-batch."""
    use_rocksdb_state(user_records.sparkSession)
    kept = timed_changes(user_records, activity_records).groupBy("user_id", "workout", "at").agg(
        F.min("source_ts").alias("first"), F.max("source_ts").alias("last"), F.max("change").alias("change"))
    writer = bucket_writer(path, KEPT, ["user_id", "workout", "at"], due_reminders)
    return start(kept.withColumn("present", F.lit(True)).writeStream.outputMode("update").foreachBatch(writer), checkpoint, trigger)


def read_reminders(spark: SparkSession, path: str) -> DataFrame:
    """The reminders that are due by the time of the latest workout of all users."""
    latest = read_part(spark, path, SOURCE, KEPT).where("workout").agg(F.max("last").alias("latest"))
    return read_part(spark, path, "reminders", REMINDERS).join(F.broadcast(latest), F.col("remind_at") <= F.col("latest")).drop("latest")
