"""The joined user_activity table, kept true to its source while users and workouts change.

Two steps follow each micro-batch:

* The state holds the last change of each user and workout and the users it has belonged
  to. What a micro-batch touches leaves the state as corrections: the row that the last
  user's part of the table has now, and that the others' parts have none. So copies and
  older changes alter nothing.
* The table lies in buckets of users, and those that have corrections are written anew
  (see ``sinks.buckets``).

Beside the joined rows, a bucket keeps its users and workouts, whether they have a
partner or not, and the joined rows that break the table's limits (the quarantine).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from changeflow.operators.changelog import change_id, change_log
from changeflow.operators.leaders import rejected_pairs, sink_accepts
from changeflow.schemas import ACTIVITY_FIELDS, CHANGE_OPS, USER_ACTIVITY_COLUMNS, USER_ACTIVITY_SCHEMA, USER_FIELDS
from changeflow.sinks.buckets import bucket_writer, read_part
from changeflow.streams.runner import start, use_rocksdb_state

VALUES = ["birth_year", "location", "gender", "activity_type", "intensity", "duration"]
STORED, REFUSED = "stored", "refused"


def corrections(changes: DataFrame) -> DataFrame:
    """The rows that the table has, or has no more, by the last change of each user and workout."""
    last = changes.groupBy("workout", "id").agg(F.max(F.struct("file", "pos", "row", "user_id", *VALUES)).alias("last"), F.collect_set("user_id").alias("users"))
    rows = last.select("workout", "id", "last", F.explode("users").alias("user_id"))
    present = F.col("user_id").eqNullSafe(F.col("last.user_id"))
    return rows.select(present.alias("present"), "user_id", F.when(F.col("workout"), F.col("id")).alias("activity_id"), *[F.col(f"last.{v}") for v in VALUES])


def source_changes(records: DataFrame, fields: list[tuple[str, str]], user: str, workout: bool) -> DataFrame:
    """A topic's changes: log position, the user they belong to (null after a delete) and their values."""
    log = change_log(records, fields).where(F.col("op").isin(*CHANGE_OPS))
    own = {name for name, _ in fields}
    value = lambda name: (F.col(f"after_{name}") if name in own else F.lit(None)).cast(USER_ACTIVITY_SCHEMA[name].dataType)
    return log.select(
        F.lit(workout).alias("workout"), change_id(log).alias("id"), F.coalesce("source_file", F.lit("")).alias("file"),
        F.coalesce("source_pos", F.lit(-1)).cast("long").alias("pos"), F.coalesce("source_row", F.lit(-1)).cast("long").alias("row"),
        F.when(F.col("op") != "d", F.col(f"after_{user}")).alias("user_id"), *[value(v).alias(v) for v in VALUES],
    ).where("id IS NOT NULL")


def joined_rows(rows: DataFrame) -> DataFrame:
    """The workouts joined to their users (rows without an activity_id), stored or refused."""
    users = rows.where("activity_id IS NULL").select("user_id", "birth_year", "location", "gender")
    workouts = rows.where("activity_id IS NOT NULL").drop("birth_year", "location", "gender")
    pairs = workouts.join(users, "user_id").select(*USER_ACTIVITY_COLUMNS)
    return pairs.withColumn("part", F.when(sink_accepts(pairs), STORED).otherwise(REFUSED))


def sync_user_activity(user_records: DataFrame, activity_records: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the table at ``path`` equal to the join of the current workouts and users."""
    use_rocksdb_state(user_records.sparkSession)
    changes = source_changes(user_records, USER_FIELDS, "id", False).unionByName(source_changes(activity_records, ACTIVITY_FIELDS, "user_id", True))
    corrected = corrections(changes).select("present", *USER_ACTIVITY_COLUMNS)
    writer = bucket_writer(path, USER_ACTIVITY_SCHEMA, ["user_id", "activity_id"], joined_rows)
    return start(corrected.writeStream.outputMode("update").foreachBatch(writer), checkpoint, trigger)


def read_synced(spark: SparkSession, path: str) -> DataFrame:
    """The user_activity rows as of the last finished micro-batch."""
    return read_part(spark, path, STORED, USER_ACTIVITY_SCHEMA)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """The joined rows that the table refuses at present, one for each rule they break."""
    return rejected_pairs(read_part(spark, path, REFUSED, USER_ACTIVITY_SCHEMA))
