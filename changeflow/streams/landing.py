"""Streams that land, audit and deduplicate the change topics.

The two topics' record streams share one layout, so jobs over both take their
union; each record is decoded with the fields of its own topic.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from changeflow.operators import changelog as L
from changeflow.operators.quality import rejected_records
from changeflow.schemas import ACTIVITY_LOG_FIELDS, ACTIVITY_TOPIC, CHANGE_OPS, USER_FIELDS, USER_TOPIC, table_schema
from changeflow.sinks.tables import replace_table, write_batch
from changeflow.streams.runner import start, use_rocksdb_state

OP_COUNTS_SCHEMA = table_schema("topic string, kind string, records bigint")
PASSED_SCHEMA = table_schema("topic string, partition int, offset bigint, op string, id bigint")


def topic_fields(user_topic: str = USER_TOPIC, activity_topic: str = ACTIVITY_TOPIC):
    """Topic name -> (table name, decoder fields) for both topics."""
    return {user_topic: ("user", USER_FIELDS), activity_topic: ("activity", ACTIVITY_LOG_FIELDS)}


def landing_writer(out_dir: str, topics: dict):
    """foreachBatch function: per topic, the typed change log and the quarantine,
    each written idempotently into the batch's partition. Between the writes only
    the typed columns are held, and the raw bytes of rejects."""

    def write(batch: DataFrame, batch_id: int) -> None:
        held = []
        try:
            rejected = None
            for topic, (name, fields) in topics.items():
                recs = L.classified_records(batch.where(F.col("topic") == topic), fields)
                recs = recs.withColumn("raw", F.when(F.col("reason").isNotNull(), F.col("raw"))).persist()
                held.append(recs)
                write_batch(recs.where(F.col("landed")).select(*L.log_columns(fields)),
                            os.path.join(out_dir, f"{name}_log"), batch_id)
                mine = recs.where(F.col("reason").isNotNull()).select("topic", "partition", "offset", "reason", "raw")
                rejected = mine if rejected is None else rejected.unionByName(mine)
            # One write for all topics: a second one would replace the batch's rows of the first.
            write_batch(rejected, os.path.join(out_dir, "quarantine"), batch_id)
        finally:
            for recs in held:
                recs.unpersist()

    return write


def land(records: DataFrame, out_dir: str, checkpoint: str, topics: dict | None = None,
         trigger: dict | None = None) -> StreamingQuery:
    """Continuously land both topics as typed change-log tables plus a quarantine."""
    topics = topics or topic_fields()
    return start(records.writeStream.foreachBatch(landing_writer(out_dir, topics)), checkpoint, trigger)


def rejects(records: DataFrame, path: str, checkpoint: str, topics: dict | None = None,
            trigger: dict | None = None) -> StreamingQuery:
    """Continuously append unusable records, with their reason, to a quarantine folder."""
    topics = topics or topic_fields()
    parts = [rejected_records(records.where(F.col("topic") == t), fields) for t, (_, fields) in topics.items()]
    stream = parts[0]
    for p in parts[1:]:
        stream = stream.unionByName(p)
    return start(stream.writeStream.format("parquet").option("path", path).outputMode("append"), checkpoint, trigger)


def op_counts(records: DataFrame, path: str, checkpoint: str, topics: dict | None = None,
              trigger: dict | None = None) -> StreamingQuery:
    """Running record counts per topic and kind; the counts table is replaced after
    each micro-batch from the aggregation state (one row per topic and kind)."""
    use_rocksdb_state(records.sparkSession)
    topics = topics or topic_fields()
    kinds = L.record_kinds(records.where(F.col("topic").isin(*topics))).select("topic", "kind")
    counts = kinds.groupBy("topic", "kind").agg(F.count(F.lit(1)).alias("records"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        replace_table(batch, path, OP_COUNTS_SCHEMA)

    return start(counts.writeStream.outputMode("complete").foreachBatch(publish), checkpoint, trigger)


def dedupe(records: DataFrame, path: str, checkpoint: str, topics: dict | None = None,
           trigger: dict | None = None) -> StreamingQuery:
    """Drop redelivered change records before downstream use.

    The state holds, per change identity and with no expiry, its first record
    and the times of the first and the latest micro-batch that had it: a replay
    after a connector outage can come any number of micro-batches later. An
    identity passes while both times are the same, so only in its first
    micro-batch; there the copy with the smallest (partition, offset) stands
    for all. A micro-batch keeps its time when it is run again.
    """
    use_rocksdb_state(records.sparkSession)
    topics = topics or topic_fields()
    identity = ["source_table", "id", "source_file", "source_pos", "source_row"]
    changes = None
    for t, (_, fields) in topics.items():
        log = L.change_log(records.where(F.col("topic") == t), fields, ["source_table"])
        part = log.where(F.col("op").isin(*CHANGE_OPS)).select(
            "topic", "partition", "offset", "op", L.change_id(log).alias("id"),
            "source_table", "source_file", "source_pos", "source_row")
        changes = part if changes is None else changes.unionByName(part)
    seen = changes.withColumn("at", F.current_timestamp()).groupBy(*identity).agg(
        F.min(F.struct("at", "partition", "offset", "topic", "op")).alias("first"), F.max("at").alias("latest"))
    passed = seen.where(F.col("first.at") == F.col("latest")).select(
        "first.topic", "first.partition", "first.offset", "first.op", "id")

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, path, batch_id)

    return start(passed.writeStream.outputMode("update").foreachBatch(write), checkpoint, trigger)
