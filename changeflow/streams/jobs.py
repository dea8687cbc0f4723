"""Jobs on streams, run to completion over landed topic records.

Each function reads the two topics' records of a data directory as file
streams (the offline stand-in for the Kafka topics), runs its job until the
streams are drained, in a fresh folder under the session's shared folder, and
returns what the job wrote. Pointed at Kafka sources and left running, the
same jobs serve production.
"""

from __future__ import annotations

import functools
import os

from pyspark.sql import DataFrame, SparkSession

from changeflow.operators import changelog as L
from changeflow.operators.enrich import hot_keys
from changeflow.session import file_names, path_exists, work_dir
from changeflow.schemas import ACTIVITY_LOG_FIELDS, CITY_STATS_SCHEMA, USER_ACTIVITY_COLUMNS, USER_ACTIVITY_SCHEMA, USER_FIELDS, table_schema
from changeflow.sinks.compaction import compact, read_compacted
from changeflow.sinks.tables import own_batches, read_batches, read_declared, write_table
from changeflow.sinks.versions import read_version
from changeflow.sources import tables
from changeflow.sources.tables import message_stream
from changeflow.streams import enrich as EN
from changeflow.streams import landing as LA
from changeflow.streams import join_state as ST
from changeflow.streams import reminders as RM
from changeflow.streams import sync as SY
from changeflow.streams import tables as TB
from changeflow.streams import trends as TR
from changeflow.streams.runner import start, state_partitions
from changeflow.streams.synthetic import synthetic_activities

DRAIN = {"availableNow": True}
REJECTS_SCHEMA = table_schema("topic string, partition int, offset bigint, reason string, raw binary")


def topic_paths(data_dir: str) -> list[str]:
    """The tables of landed user and activity records."""
    return [tables.table_path(data_dir, name) for name in (tables.USER_MESSAGES, tables.ACTIVITY_MESSAGES)]


def topic_streams(spark: SparkSession, data_dir: str, micro_batches: int | None = None) -> list[DataFrame]:
    """The user and activity record streams of a data directory, in at most so many micro-batches (default: one).

    A micro-batch has a cost for every state partition. As partitions grow with the
    landed records, the number of micro-batches must not.
    """
    files = lambda path: sum(not name.startswith(("_", ".")) for name in file_names(spark, path))
    return [message_stream(spark, path, max(1, -(-files(path) // micro_batches)) if micro_batches else None) for path in topic_paths(data_dir)]


def hot_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users whose landed workouts would fill a join-state partition by themselves.

    The joins of streams salt these users' workouts over several partitions; the
    set only tunes the layout, never the result.
    """
    records = tables.activity_messages(spark, data_dir)
    return hot_keys(L.decode_images(records, [("user_id", "bigint")]))


def _await(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def sized(job):
    """Run a whole job on streams with state partitions sized to its landed records."""

    @functools.wraps(job)
    def run(spark: SparkSession, data_dir: str, *args, **kwargs) -> DataFrame:
        with state_partitions(spark, *topic_paths(data_dir)):
            return job(spark, data_dir, *args, **kwargs)

    return run


@sized
def stream_user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pairs the unbounded stream-stream join emits, over all micro-batches."""
    work = work_dir(spark, "stream_user_activity")
    users, acts = topic_streams(spark, data_dir)
    _await(EN.to_files(users, acts, os.path.join(work, "pairs"), os.path.join(work, "checkpoint"), DRAIN,
                       hot_users(spark, data_dir)))
    return spark.read.schema(USER_ACTIVITY_SCHEMA).parquet(os.path.join(work, "pairs"))


def run_enrich_to_table(spark: SparkSession, user_records: DataFrame, activity_records: DataFrame,
                        work: str, trigger: dict | None = None, hot: DataFrame | None = None):
    """Start the enrichment job writing into ``work`` (table, quarantine, checkpoint)."""
    return EN.to_table(user_records, activity_records, os.path.join(work, "user_activity"),
                       os.path.join(work, "quarantine"), os.path.join(work, "checkpoint"), trigger or DRAIN, hot)


@sized
def store_user_activity(spark: SparkSession, data_dir: str, work: str) -> None:
    """Run the enrichment job into ``work`` until both streams are drained."""
    users, acts = topic_streams(spark, data_dir)
    _await(run_enrich_to_table(spark, users, acts, work, hot=hot_users(spark, data_dir)))


def enrich_changes_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user_activity table the enrichment job writes once both streams are drained."""
    work = work_dir(spark, "enrich_changes_to_table")
    store_user_activity(spark, data_dir, work)
    return read_batches(spark, os.path.join(work, "user_activity"), USER_ACTIVITY_SCHEMA).select(
        *USER_ACTIVITY_COLUMNS
    )


@sized
def compact_user_activity(spark: SparkSession, data_dir: str, upkeep_every: int = 3) -> DataFrame:
    """The user_activity table after its micro-batches were merged, during the stream and at its end."""
    work = work_dir(spark, "compact_user_activity")
    table = os.path.join(work, "user_activity")
    users, acts = topic_streams(spark, data_dir, micro_batches=8)

    def write(batch: DataFrame, batch_id: int) -> None:
        EN.table_writer(table, os.path.join(work, "quarantine"))(batch, batch_id)
        if batch_id % upkeep_every == upkeep_every - 1:  # the batch before this one is finished for good
            compact(spark, table, USER_ACTIVITY_SCHEMA, batch_id - 1)

    _await(EN.to_table(users, acts, table, "", os.path.join(work, "checkpoint"), DRAIN, hot_users(spark, data_dir), write))
    for _ in range(2):  # the second run removes what the first one merged
        compact(spark, table, USER_ACTIVITY_SCHEMA, max(own_batches(table), default=-1))
    return read_compacted(spark, table, USER_ACTIVITY_SCHEMA)


@sized
def enrich_changes_to_console(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row the console job printed, read back in full."""
    work = work_dir(spark, "enrich_changes_to_console")
    users, acts = topic_streams(spark, data_dir, micro_batches=4)
    capture = os.path.join(work, "printed")
    _await(EN.to_console(users, acts, os.path.join(work, "checkpoint"), DRAIN, capture, hot_users(spark, data_dir)))
    return read_batches(spark, capture, USER_ACTIVITY_SCHEMA).select(*USER_ACTIVITY_COLUMNS)


def city_stats_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """city_stats after a refresh run that starts once the enrichment job has drained both streams."""
    work = work_dir(spark, "city_stats_refresh")
    store_user_activity(spark, data_dir, work)
    target = os.path.join(work, "city_stats")
    TB.refresh_loop(spark, os.path.join(work, "user_activity"), target, runs=1)
    return read_declared(spark, target, CITY_STATS_SCHEMA)


@sized
def user_activity_stream_static(spark: SparkSession, data_dir: str) -> DataFrame:
    """The activity stream joined to the exported user table held static."""
    work = work_dir(spark, "user_activity_stream_static")
    _, acts = topic_streams(spark, data_dir)
    path = os.path.join(work, "pairs")
    _await(EN.stream_static(acts, tables.user_export(spark, data_dir), path, os.path.join(work, "checkpoint"), DRAIN))
    return spark.read.schema(USER_ACTIVITY_SCHEMA).parquet(path)


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    users, acts = topic_streams(spark, data_dir)
    return users.unionByName(acts)


@sized
def stream_change_log_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records landed in the change-log tables: topic, partition, offset, op."""
    work = work_dir(spark, "stream_change_log_landing")
    out = os.path.join(work, "tables")
    _await(LA.land(_records(spark, data_dir), out, os.path.join(work, "checkpoint"), trigger=DRAIN))
    landed = landed_tables(spark, out)
    logs = [
        landed[name].select("topic", "partition", "offset", "op") for name in ("user_log", "activity_log")
    ]
    return logs[0].unionByName(logs[1])


def landed_tables(spark: SparkSession, out: str) -> dict[str, DataFrame]:
    """The user and activity change-log tables and the quarantine of a landing folder."""
    schemas = {"user_log": L.log_schema(USER_FIELDS), "activity_log": L.log_schema(ACTIVITY_LOG_FIELDS), "quarantine": REJECTS_SCHEMA}
    return {name: read_batches(spark, os.path.join(out, name), schema) for name, schema in schemas.items()}


@sized
def stream_rejected_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantine the rejects stream fills, once both streams are drained."""
    work = work_dir(spark, "stream_rejected_messages")
    path = os.path.join(work, "quarantine")
    _await(LA.rejects(_records(spark, data_dir), path, os.path.join(work, "checkpoint"), trigger=DRAIN))
    return spark.read.schema(REJECTS_SCHEMA).parquet(path)


@sized
def stream_op_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The running counts per topic and kind, once both streams are drained."""
    work = work_dir(spark, "stream_op_counts")
    path = os.path.join(work, "op_counts")
    _await(LA.op_counts(_records(spark, data_dir), path, os.path.join(work, "checkpoint"), trigger=DRAIN))
    return read_declared(spark, path, LA.OP_COUNTS_SCHEMA)


@sized
def stream_dedupe_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The records the dedupe stream passes downstream, once both streams are drained."""
    work = work_dir(spark, "stream_dedupe_messages")
    path = os.path.join(work, "passed")
    _await(LA.dedupe(_records(spark, data_dir), path, os.path.join(work, "checkpoint"), trigger=DRAIN))
    return read_batches(spark, path, LA.PASSED_SCHEMA)


@sized
def stream_apply_user_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current user table kept by the user change stream, once drained."""
    work = work_dir(spark, "stream_apply_user_changes")
    table = os.path.join(work, "users")
    TB.init_user_table(tables.user_export(spark, data_dir), table)
    users, _ = topic_streams(spark, data_dir)
    _await(TB.apply_user_changes(users, table, os.path.join(work, "checkpoint"), DRAIN))
    return TB.read_user_table(spark, table)


@sized
def stream_city_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published city leaders after the joined stream is drained."""
    work = work_dir(spark, "stream_city_stats")
    users, acts = topic_streams(spark, data_dir)
    TB.city_stats_streams(users, acts, work, DRAIN, hot_users(spark, data_dir), wait=True)
    return read_declared(spark, os.path.join(work, "city_stats"), CITY_STATS_SCHEMA)


@sized
def stream_sport_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Workouts and minutes per hour and sport, each workout by its last change, once drained."""
    work = work_dir(spark, "stream_sport_trends")
    path = os.path.join(work, "trends")
    _await(TR.sport_trends(topic_streams(spark, data_dir)[1], path, os.path.join(work, "checkpoint"), DRAIN))
    return read_version(spark, path, TR.TRENDS_SCHEMA)


@sized
def sync_user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per current workout of a current user, with the latest values of both, once drained.

    Unlike the table of ``enrich_changes_to_table``, which gets a row for each pair of
    images, this one follows updates and deletes of either side.
    """
    work = work_dir(spark, "sync_user_activity")
    path = os.path.join(work, "user_activity")
    _await(SY.sync_user_activity(*topic_streams(spark, data_dir), path, os.path.join(work, "checkpoint"), DRAIN))
    return SY.read_synced(spark, path)


@sized
def stream_training_reminders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The users to remind, and when, because three days have passed since a workout, once drained."""
    work = work_dir(spark, "stream_training_reminders")
    path = os.path.join(work, "reminders")
    _await(RM.training_reminders(*topic_streams(spark, data_dir), path, os.path.join(work, "checkpoint"), DRAIN))
    return RM.read_reminders(spark, path)


@sized
def join_state_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many user and workout images the enrichment stream holds per user, from its stored state.

    The rows held per state partition and side are written beside the job's output.
    """
    work = work_dir(spark, "join_state_usage")
    users, acts = topic_streams(spark, data_dir)
    checkpoint = os.path.join(work, "checkpoint")
    _await(EN.to_files(users, acts, os.path.join(work, "pairs"), checkpoint, DRAIN, hot_users(spark, data_dir)))
    if not path_exists(spark, os.path.join(checkpoint, "state")):  # no micro-batch has run
        return spark.createDataFrame([], "user_id bigint, user_images bigint, activity_images bigint")
    held = ST.held_images(spark, checkpoint)
    write_table(ST.rows_per_partition(held), os.path.join(work, "state_partitions"))
    return ST.images_per_user(held)


def synthetic_activity_stream(spark: SparkSession, data_dir: str, batches: int = 3,
                              rows_per_second: int | None = None, seconds: float = 2.0) -> DataFrame:
    """``batches`` micro-batches of the synthetic workout stream for load tests.

    Workouts go to users of the exported user table, with sports seen in the
    exported workouts. A micro-batch starts every ``seconds`` with the rows of
    that time at the rate of ``rows_per_second``; by default a micro-batch has
    as many rows as there are exported workouts. The job takes as long as its
    micro-batches do.
    """
    work = work_dir(spark, "synthetic_activity_stream")
    users = tables.user_export(spark, data_dir)
    acts = tables.activity_export(spark, data_dir)
    n = max(1, round(rows_per_second * seconds)) if rows_per_second else max(1, acts.count())
    stream = synthetic_activities(spark, users, acts.select("activity_type"), rows_per_batch=n)
    path = os.path.join(work, "activity")
    q = start(stream.writeStream.format("parquet").option("path", path), os.path.join(work, "checkpoint"),
              {"processingTime": f"{round(1000 * seconds)} milliseconds"})
    try:
        while not q.awaitTermination(0.2):
            progress = q.lastProgress
            if progress and progress["batchId"] >= batches - 1:
                break
    finally:
        q.stop()
    return spark.read.parquet(path).select("id", "user_id", "activity_type", "intensity", "duration", "datetime")
