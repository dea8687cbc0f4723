"""Parquet table writers.

A table is a folder of parquet files. Stream sinks write each micro-batch
into its own ``batch_id=<n>`` partition with a partition overwrite, so a batch
that is replayed after a failure replaces its earlier, possibly partial,
output instead of adding to it: the table holds every batch exactly once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeflow.session import path_exists
from changeflow.sinks.versions import publish, read_version

BATCH_COLUMN = "batch_id"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "overwrite") -> None:
    """Write a whole table; with ``partition_by``, an overwrite replaces only the
    partitions the data carries (dynamic partition overwrite)."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by).option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


_own: dict[str, set[int]] = {}


def own_batches(path: str) -> set[int]:
    """The micro-batches of a table that this process wrote."""
    return _own.setdefault(path, set())


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Idempotently write one micro-batch: rerunning a batch id replaces its rows."""
    own_batches(path).add(batch_id)
    (
        df.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH_COLUMN)
        .parquet(path)
    )


def read_batches(spark: SparkSession, path: str, schema=None, with_batch: bool = False) -> DataFrame:
    """A table written by :func:`write_batch`, without the batch column unless asked for.

    With a ``schema``, a table that isn't there yet is empty. A table that is
    there and can't be read is an error.
    """
    if schema is not None and not path_exists(spark, path):
        empty = spark.createDataFrame([], schema)
        return empty.withColumn(BATCH_COLUMN, F.lit(None).cast("bigint")) if with_batch else empty
    reader = spark.read
    if schema is not None:
        reader = reader.schema(T.StructType(list(schema.fields) + [T.StructField(BATCH_COLUMN, T.LongType())]))
    df = reader.parquet(path)
    return df if with_batch else df.drop(BATCH_COLUMN)


def replace_table(df: DataFrame, path: str, schema) -> str:
    """Replace a table whole, keeping its declared column types and NOT NULL columns.

    Readers see the old rows until the new ones are complete. A null where none
    may be is an error and leaves the old table as it was. Returns the folder of
    the new rows, so that a job can remove those of its own that it replaced.
    """
    def column(field: T.StructField) -> Column:
        value = F.col(field.name).cast(field.dataType)
        if not field.nullable:
            value = F.coalesce(value, F.raise_error(F.lit(f"null in the NOT NULL column {field.name}")).cast(field.dataType))
        return value.alias(field.name)

    return publish(df.select(*[column(f) for f in schema.fields]), path)


def read_declared(spark: SparkSession, path: str, schema) -> DataFrame:
    """A table of :func:`replace_table` (empty before the first run) with its NOT NULL columns declared as such.

    Parquet readers take every column as nullable; a default that is never used
    tells Spark otherwise.
    """
    df = read_version(spark, path, schema)
    default = lambda f: F.lit("" if isinstance(f.dataType, T.StringType) else 0).cast(f.dataType)
    return df.select(*[F.col(f.name) if f.nullable else F.coalesce(F.col(f.name), default(f)).alias(f.name) for f in schema.fields])


def reset_table(spark: SparkSession, path: str, schema) -> None:
    """Create, or empty, a table with the given column types."""
    spark.createDataFrame([], schema).write.mode("overwrite").parquet(path)
