"""Table rows -> change records (topic, key, value) that the decoders read back.

The value is a JSON envelope with op 'c', an explicit null before-image and
the row as after-image (nulls written explicitly). A zone-less workout time is
sent as epoch milliseconds of its wall-clock reading, computed without the
session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


_KEEP_NULLS = {"ignoreNullFields": "false"}


def encode_inserts(rows: DataFrame, topic: str, table: str, database: str, server_name: str,
                   image: list[Column]) -> DataFrame:
    """One insert change record per row: topic, key and value as UTF-8 JSON bytes."""
    key = F.to_json(F.struct(F.struct(F.col("id").alias("id")).alias("payload")))
    source = F.struct(
        F.lit(server_name).alias("name"),
        F.lit(database).alias("db"),
        F.lit(table).alias("table"),
        F.lit("false").alias("snapshot"),
    )
    envelope = F.struct(
        F.struct(
            F.lit(None).cast(T.StringType()).alias("before"),
            F.struct(*image).alias("after"),
            source.alias("source"),
            F.lit("c").alias("op"),
        ).alias("payload")
    )
    return rows.select(
        F.lit(topic).alias("topic"),
        key.cast("binary").alias("key"),
        F.to_json(envelope, _KEEP_NULLS).cast("binary").alias("value"),
    )
