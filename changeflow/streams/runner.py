"""Starting streams with a checkpoint, their state store and its partitions.

Stateful queries keep their state in RocksDB (off-heap, spilled to local disk
and checkpointed), because the join state of the enrichment stream is never
evicted and outgrows executor heaps.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from changeflow.session import stored_bytes

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Select the RocksDB state store unless a provider is already configured."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB_PROVIDER)


def start(writer: DataStreamWriter, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start a query on its checkpoint. ``trigger`` is passed to ``DataStreamWriter.trigger``;
    the default runs micro-batches continuously until stopped."""
    writer = writer.option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


#: Bytes of landed records whose join state one state partition holds.
STATE_BYTES = 32 << 20


@contextmanager
def state_partitions(spark: SparkSession, *paths: str):
    """Start streams inside this block with as many state partitions as their input needs.

    A stream fixes its state partitioning when it first starts on a checkpoint.
    A run over landed records knows how much will come, so it takes a partition
    for every :data:`STATE_BYTES` of ``paths``, and never fewer than the cluster
    has cores. An endless stream has no such bound: start it outside this block,
    with ``spark.sql.shuffle.partitions`` set for the state it is to hold.
    """
    key = "spark.sql.shuffle.partitions"
    old = spark.conf.get(key)
    size = sum(stored_bytes(spark, p) for p in paths)
    spark.conf.set(key, str(max(spark.sparkContext.defaultParallelism, -(-size // STATE_BYTES))))
    try:
        yield
    finally:
        spark.conf.set(key, old)
