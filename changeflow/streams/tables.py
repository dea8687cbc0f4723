"""Tables kept up to date from the streams.

* **Current user table** (merge on read). The table is a base snapshot plus
  the changes each micro-batch upserts or deletes, stored per batch id. Reading
  it applies, per id, the last change in log order over the base row, so a
  replayed batch changes nothing (it overwrites its own partition with the
  same changes) and a change older than one already applied loses.
* **Running city counts**. Two chained streams: the joined stream's stored
  rows, then running counts in the aggregation state whose changes are folded
  into the leader table after each micro-batch (see below).
* **City stats refresh**. A loop rereads the whole stored user_activity table,
  recomputes the leaders and replaces city_stats, 10 seconds after each run.
"""

from __future__ import annotations

import os
import threading
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from changeflow.operators import changes as CH
from changeflow.operators import leaders as LD
from changeflow.operators.changelog import change_log, log_schema
from changeflow.schemas import CHANGE_OPS, CITY_STATS_SCHEMA, USER_ACTIVITY_SCHEMA, USER_FIELDS
from changeflow.session import make_dirs, path_exists, remove_own_folder
from changeflow.sinks.tables import read_batches, replace_table, write_batch, write_table
from changeflow.streams.enrich import enriched_stream, pinned_hot_users
from changeflow.streams.runner import start, use_rocksdb_state

USER_STATE_FIELDS = ["birth_year", "location", "gender"]
USER_CHANGES = log_schema(USER_FIELDS, "source_table string")


# Current user table ----------------------------------------------------------

def _state_path(table_dir: str, version: int) -> str:
    return os.path.join(table_dir, "state", f"v{version:012d}")


def latest_state_version(spark: SparkSession, table_dir: str, below: int | None = None) -> int:
    """Newest complete compaction (number of micro-batches it covers), optionally below a bound."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(os.path.join(table_dir, "state"))
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    best = -1
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if not name.startswith("v"):
            continue
        version = int(name[1:])
        done = fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))
        if done and (below is None or version < below) and version > best:
            best = version
    return best


def init_user_table(users: DataFrame, table_dir: str) -> None:
    """Write the starting state: the export, identical repeats collapsed, no changes yet."""
    write_table(CH.merged_state(users, None, USER_STATE_FIELDS), _state_path(table_dir, 0))


def user_change_writer(table_dir: str, compact_every: int = 10):
    """foreachBatch function: record the batch's changes under its batch id, and
    every ``compact_every`` batches fold the recorded changes into a new state."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        write_batch(batch, os.path.join(table_dir, "changes"), batch_id)
        if compact_every and (batch_id + 1) % compact_every == 0:
            version = batch_id + 1
            write_table(_fold(spark, table_dir, version), _state_path(table_dir, version))

    return write


def _fold(spark: SparkSession, table_dir: str, upto: int) -> DataFrame:
    """State covering batches below ``upto``: the newest older state plus later changes."""
    base = latest_state_version(spark, table_dir, below=upto)
    state = spark.read.parquet(_state_path(table_dir, base))
    changes = read_batches(spark, os.path.join(table_dir, "changes"), USER_CHANGES, with_batch=True)
    newer = changes.where((F.col("batch_id") >= base) & (F.col("batch_id") < upto)).drop("batch_id")
    return CH.merged_state(None, newer, USER_STATE_FIELDS, state)


def apply_user_changes(records: DataFrame, table_dir: str, checkpoint: str,
                       trigger: dict | None = None, compact_every: int = 10) -> StreamingQuery:
    """Upsert and delete the user changes of each micro-batch into the current user table."""
    log = change_log(records, USER_FIELDS, ["source_table"])
    changes = log.where(F.col("op").isin(*CHANGE_OPS))
    writer = changes.writeStream.foreachBatch(user_change_writer(table_dir, compact_every))
    return start(writer, checkpoint, trigger)


def read_user_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current user table: the newest compacted state with later changes folded in."""
    version = latest_state_version(spark, table_dir)
    state = spark.read.parquet(_state_path(table_dir, version))
    changes = read_batches(spark, os.path.join(table_dir, "changes"), USER_CHANGES, with_batch=True)
    newer = changes.where(F.col("batch_id") >= version).drop("batch_id")
    return CH.live_rows(CH.merged_state(None, newer, USER_STATE_FIELDS, state), USER_STATE_FIELDS).where(F.col("id").isNotNull())


# Running city counts -------------------------------------------------------
#
# Spark allows no aggregation after a stream-stream join (without watermarks),
# so the city leaders run as two chained streams. Stage one appends the joined
# stream's stored rows to a parquet folder through the file sink (exactly
# once). Stage two reads that folder as a stream and keeps the (city, sport)
# and (city, user) counts in the aggregation state; in update mode each
# micro-batch emits only the counts it changed. Counts only grow, so a city's
# leader after a batch is the best of its previous leader and the changed
# counts: the leader table is folded from those alone, and a batch costs what
# it touches, not the number of users.


def stored_rows_stream(user_records: DataFrame, activity_records: DataFrame, path: str, checkpoint: str,
                       trigger: dict | None = None, hot_users: DataFrame | None = None) -> StreamingQuery:
    """Stage one: append the stored rows of the enrichment stream to ``path``."""
    use_rocksdb_state(user_records.sparkSession)
    pairs = enriched_stream(user_records, activity_records, pinned_hot_users(user_records.sparkSession, hot_users, checkpoint))
    writer = LD.stored_rows(pairs).writeStream.format("parquet").option("path", path).outputMode("append")
    return start(writer, checkpoint, trigger)


def counted_items(rows: DataFrame) -> DataFrame:
    """Each stored row as its two counted items: (city, sport) and (city, user)."""
    sport = F.struct(F.lit("sport").alias("kind"), F.col("activity_type").alias("sport"),
                     F.lit(None).cast("bigint").alias("user"))
    person = F.struct(F.lit("user").alias("kind"), F.lit(None).cast("string").alias("sport"),
                      F.col("user_id").alias("user"))
    return rows.select("location", F.explode(F.array(sport, person)).alias("i")).select("location", "i.*")


def _leaders_path(leaders_dir: str, batch_id: int) -> str:
    return os.path.join(leaders_dir, f"v{batch_id:012d}")


def leaders_writer(leaders_dir: str, published_path: str):
    """foreachBatch function: fold the changed counts into the leader table and publish.

    The leader of a (city, kind) is the smallest (-count, item); with counts
    that only grow, the previous leaders plus the changed counts hold the new
    leaders. A replayed batch folds the same totals into the same previous
    version, so the result does not change.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        candidates = batch.select("location", "kind", "sport", "user", "n")
        if batch_id > 0:
            previous = _leaders_path(leaders_dir, batch_id - 1)
            if not path_exists(spark, previous):
                raise RuntimeError(f"leaders of batch {batch_id - 1} are missing at {previous}")
            candidates = candidates.unionByName(spark.read.parquet(previous))
        best = candidates.groupBy("location", "kind").agg(
            F.min(F.struct((-F.col("n")).alias("neg"), "sport", "user")).alias("b")
        )
        current = _leaders_path(leaders_dir, batch_id)
        write_table(best.select("location", "kind", "b.sport", "b.user", (-F.col("b.neg")).alias("n")), current)
        replace_table(publishable(spark.read.parquet(current)), published_path, CITY_STATS_SCHEMA)

    return write


def publishable(leaders: DataFrame) -> DataFrame:
    """The leader table (one row per city and kind) as city_stats rows."""
    sport = F.max(F.when(F.col("kind") == "sport", F.struct("sport", "n")))
    person = F.max(F.when(F.col("kind") == "user", F.struct("user", "n")))
    per_city = leaders.groupBy("location").agg(sport.alias("s"), person.alias("u"))
    return per_city.select(
        F.col("location").alias("city"), F.col("s.sport").alias("popular_sport"),
        F.col("s.n").alias("popular_sport_count"), F.col("u.user").alias("most_active_user"),
        F.col("u.n").alias("most_active_user_activity_count"),
    )


def city_counts_stream(stored_path: str, leaders_dir: str, published_path: str, checkpoint: str,
                       trigger: dict | None = None) -> StreamingQuery:
    """Stage two: running counts in the aggregation state, leaders published per micro-batch."""
    spark = SparkSession.getActiveSession()
    use_rocksdb_state(spark)
    make_dirs(spark, stored_path)
    rows = spark.readStream.schema(USER_ACTIVITY_SCHEMA).parquet(stored_path)
    counts = counted_items(rows).groupBy("location", "kind", "sport", "user").agg(F.count(F.lit(1)).alias("n"))
    writer = counts.writeStream.outputMode("update").foreachBatch(leaders_writer(leaders_dir, published_path))
    return start(writer, checkpoint, trigger)


def city_stats_streams(user_records: DataFrame, activity_records: DataFrame, out_dir: str,
                       trigger: dict | None = None, hot_users: DataFrame | None = None,
                       wait: bool = False) -> list[StreamingQuery]:
    """Start both stages under ``out_dir`` (stored rows, leaders, city_stats, checkpoints).

    With ``wait`` each stage runs to the end of its trigger before the next
    starts, as needed with ``availableNow`` so that stage two sees every row.
    """
    stored = os.path.join(out_dir, "stored")
    first = stored_rows_stream(user_records, activity_records, stored, os.path.join(out_dir, "checkpoint_join"),
                               trigger, hot_users)
    if wait:
        _finish(first)
    second = city_counts_stream(stored, os.path.join(out_dir, "leaders"), os.path.join(out_dir, "city_stats"),
                                os.path.join(out_dir, "checkpoint_counts"), trigger)
    if wait:
        _finish(second)
    return [first, second]


def _finish(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# Periodic refresh ------------------------------------------------------------

#: Earlier results that a refresh loop leaves to readers that began before the latest one.
KEPT_REFRESHES = 3

def refresh_once(spark: SparkSession, user_activity_path: str, city_stats_path: str, write=None) -> str | None:
    """Reread the whole stored table and replace city_stats with its leaders; returns the new rows' folder.

    ``write(df)`` replaces the target another way, e.g. a JDBC table through
    ``functools.partial(changeflow.sinks.jdbc.replace, url=..., table=..., properties=...)``
    (truncate, so the table keeps its DDL); by default a parquet table at
    ``city_stats_path`` is replaced with the declared column types.
    """
    # Before the first micro-batch lands the table is absent: read it as empty.
    rows = read_batches(spark, user_activity_path, USER_ACTIVITY_SCHEMA)
    leaders = LD.city_leaders(rows)
    if write is not None:
        write(leaders.select(*[F.col(f.name).cast(f.dataType) for f in CITY_STATS_SCHEMA.fields]))
        return None
    return replace_table(leaders, city_stats_path, CITY_STATS_SCHEMA)


def refresh_loop(spark: SparkSession, user_activity_path: str, city_stats_path: str, interval_s: float = 10.0,
                 runs: int | None = None, stop: threading.Event | None = None, write=None) -> int:
    """Refresh city_stats every ``interval_s`` seconds after the previous run ends,
    until ``stop`` is set or ``runs`` runs are done. Returns the runs made."""
    made, folders = 0, []
    while (runs is None or made < runs) and not (stop and stop.is_set()):
        folders.append(refresh_once(spark, user_activity_path, city_stats_path, write))
        made += 1
        if write is None and made > KEPT_REFRESHES:  # readers may still be at the one before
            remove_own_folder(spark, folders.pop(0))
        if runs is not None and made >= runs:
            break
        if stop:
            stop.wait(interval_s)
        else:
            time.sleep(interval_s)
    return made
