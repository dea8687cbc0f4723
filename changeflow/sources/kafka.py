"""Kafka topics of change records.

Each source table has its own topic, ``<server prefix>.<database>.<table>``.
The readers start from the earliest retained record, so a fresh job replays
the whole topic; a job restarted on its checkpoint resumes where it stopped.
Requires the ``spark-sql-kafka-0-10`` package matching the Spark version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def topic_stream(
    spark: SparkSession,
    servers: str,
    topic: str,
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """Stream of one topic's records: key, value, topic, partition, offset, timestamp."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("failOnDataLoss", "true")
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load()
