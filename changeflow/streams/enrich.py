"""The enrichment stream: decoded user images joined to decoded activity images.

Both topics are read from their earliest record. The join keeps both sides'
state for good (no watermark), so a workout whose user arrives later, however
much later, still matches; RocksDB holds that state. Each pair is emitted in
the micro-batch where its later half arrives.

Sinks:

* :func:`to_table` appends accepted pairs to the ``user_activity`` table and
  breaking pairs, with their rule, to a quarantine table. Each micro-batch is
  written into its own batch partition with a partition overwrite, so a batch
  replayed after a crash replaces its partial output: exactly once across
  restarts, given the checkpoint.
* :func:`to_console` prints the decoded input schemas, then every micro-batch.
* :func:`to_files` appends every pair to a parquet folder (the file sink's
  own log makes it exactly once).
"""

from __future__ import annotations

import lzma
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from changeflow.operators import leaders as LD
from changeflow.operators.changelog import decode_images
from changeflow.operators.enrich import enrich, salted_enrich
from changeflow.schemas import ACTIVITY_FIELDS, USER_FIELDS
from changeflow.session import path_exists
from changeflow.sinks.tables import write_batch, write_table
from changeflow.streams.runner import start, use_rocksdb_state

HOT_USERS = "hot_key bigint, salts bigint"


def decoded_streams(user_records: DataFrame, activity_records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed after-images of both topics' record streams."""
    return decode_images(user_records, USER_FIELDS), decode_images(activity_records, ACTIVITY_FIELDS)


def enriched_stream(user_records: DataFrame, activity_records: DataFrame, hot_users: DataFrame) -> DataFrame:
    """Stream of (user image, activity image) pairs; unbounded symmetric join state.

    The workouts of ``hot_users`` (see :func:`pinned_hot_users`) are spread over
    several join-state partitions.
    """
    users, activities = decoded_streams(user_records, activity_records)
    return salted_enrich(users, activities, hot_users)


def pinned_hot_users(spark: SparkSession, hot_users: DataFrame | None, checkpoint: str) -> DataFrame:
    """The hot users and salts that a checkpoint was started with.

    Salting shapes the join state, so a restarted job must salt exactly as
    before: what is given at the first start, be it nothing, is stored beside
    the checkpoint and read back on every restart, whatever is passed later.
    """
    path = checkpoint.rstrip("/") + "_hot_users"
    if not path_exists(spark, path):
        hot = hot_users.select("hot_key", "salts") if hot_users is not None else spark.createDataFrame([], HOT_USERS)
        write_table(hot, path)
    return spark.read.schema(HOT_USERS).parquet(path)


def table_writer(table_path: str, quarantine_path: str):
    """foreachBatch function: accepted pairs to the table, rejected pairs (one row
    per broken rule) to the quarantine, both idempotent by batch id."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            write_batch(LD.stored_rows(batch), table_path, batch_id)
            write_batch(LD.rejected_pairs(batch), quarantine_path, batch_id)
        finally:
            batch.unpersist()

    return write


def to_table(user_records: DataFrame, activity_records: DataFrame, table_path: str, quarantine_path: str,
             checkpoint: str, trigger: dict | None = None, hot_users: DataFrame | None = None, write=None) -> StreamingQuery:
    """Start the enrichment job that appends to the user_activity table.

    ``write(batch, batch_id)`` replaces :func:`table_writer`, e.g. to do upkeep between micro-batches.

    ``hot_users`` is pinned to the checkpoint at the first start (see
    :func:`pinned_hot_users`).
    """
    use_rocksdb_state(user_records.sparkSession)
    pairs = enriched_stream(user_records, activity_records, pinned_hot_users(user_records.sparkSession, hot_users, checkpoint))
    writer = pairs.writeStream.foreachBatch(write or table_writer(table_path, quarantine_path))
    return start(writer, checkpoint, trigger)


def to_files(user_records: DataFrame, activity_records: DataFrame, path: str, checkpoint: str,
             trigger: dict | None = None, hot_users: DataFrame | None = None) -> StreamingQuery:
    """Start the enrichment job appending every emitted pair to a parquet folder."""
    use_rocksdb_state(user_records.sparkSession)
    pairs = enriched_stream(user_records, activity_records, pinned_hot_users(user_records.sparkSession, hot_users, checkpoint))
    return start(pairs.writeStream.format("parquet").option("path", path).outputMode("append"), checkpoint, trigger)


def packed_lines(rows: DataFrame) -> DataFrame:
    """The rows as lines of text, thousands of them compressed into one value.

    Like rows lie together, so that a line takes few bytes on its way to where it is printed.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = "\n".join(batch.column(0).to_pylist())
            yield pa.RecordBatch.from_arrays([pa.array([lzma.compress(text.encode(), preset=1)], pa.binary())], ["lines"])

    values = [F.coalesce(F.col(c).cast("string"), F.lit("NULL")) for c in rows.columns]
    line = F.concat(F.lit("|"), F.concat_ws("|", *values), F.lit("|")).alias("line")
    return rows.sortWithinPartitions(*rows.columns).select(line).mapInArrow(pack, "lines binary")


def console_printer(capture_path: str | None = None, out=None):
    """foreachBatch function printing a whole micro-batch (every row, untruncated).

    Spark's driver holds the rows of one partition at a time, compressed. With
    ``capture_path`` the printed rows are also kept, per batch id, so a caller
    can read back exactly what was printed.
    """

    def show(batch: DataFrame, batch_id: int) -> None:
        stream = out or sys.stdout
        batch.persist()
        packed = packed_lines(batch).persist()
        try:
            packed.count()  # all partitions at once; printing asks for one after the other
            line = "-------------------------------------------"
            print(f"{line}\nBatch: {batch_id}\n{line}\n|{'|'.join(batch.columns)}|", file=stream)
            for some in packed.toLocalIterator():
                print(lzma.decompress(some.lines).decode(), file=stream)
            stream.flush()
            if capture_path:
                write_batch(batch, capture_path, batch_id)
        finally:
            packed.unpersist()
            batch.unpersist()

    return show


def to_console(user_records: DataFrame, activity_records: DataFrame, checkpoint: str,
               trigger: dict | None = None, capture_path: str | None = None,
               hot_users: DataFrame | None = None) -> StreamingQuery:
    """Print both decoded input schemas, then start printing every micro-batch of pairs."""
    use_rocksdb_state(user_records.sparkSession)
    users, activities = decoded_streams(user_records, activity_records)
    activities.printSchema()
    users.printSchema()
    pairs = enriched_stream(user_records, activity_records, pinned_hot_users(user_records.sparkSession, hot_users, checkpoint))
    return start(pairs.writeStream.foreachBatch(console_printer(capture_path)), checkpoint, trigger)


def stream_static(activity_records: DataFrame, users: DataFrame, path: str, checkpoint: str,
                  trigger: dict | None = None) -> StreamingQuery:
    """Join the activity stream to a static user table; no join state is kept,
    so a workout whose user is missing from the table never matches."""
    activities = decode_images(activity_records, ACTIVITY_FIELDS)
    pairs = enrich(users, activities)
    return start(pairs.writeStream.format("parquet").option("path", path).outputMode("append"), checkpoint, trigger)


def enrich_topics_to_table(spark, servers: str, user_topic: str, activity_topic: str, table_path: str,
                           quarantine_path: str, checkpoint: str, hot_users: DataFrame | None = None,
                           trigger: dict | None = None) -> StreamingQuery:
    """The enrichment job wired to Kafka: both topics from their earliest record
    into the user_activity table and its quarantine, exactly once."""
    from changeflow.sources.kafka import topic_stream

    users = topic_stream(spark, servers, user_topic)
    activities = topic_stream(spark, servers, activity_topic)
    return to_table(users, activities, table_path, quarantine_path, checkpoint, trigger, hot_users)
