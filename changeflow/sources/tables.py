"""Parquet tables of landed topic records and table exports.

A data directory holds one parquet file (or folder) per table, named
``<table>.parquet``: ``user_messages`` and ``activity_messages`` (topic records
as a Kafka source delivers them), ``user_export`` and ``activity_export``
(paged exports of the source tables) and ``workout_uploads``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from changeflow.schemas import MESSAGE_SCHEMA
from changeflow.session import is_folder, path_exists

USER_MESSAGES = "user_messages"
ACTIVITY_MESSAGES = "activity_messages"
USER_EXPORT = "user_export"
ACTIVITY_EXPORT = "activity_export"
WORKOUT_UPLOADS = "workout_uploads"


def table_path(base_dir: str, name: str) -> str:
    """Path of a table in a data directory."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table of a data directory; Catalyst prunes columns and pushes filters."""
    return spark.read.parquet(table_path(base_dir, name))


def read_messages(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Landed topic records with the Kafka record layout."""
    return spark.read.schema(MESSAGE_SCHEMA).parquet(table_path(base_dir, name))


def user_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed records of the user topic."""
    return read_messages(spark, base_dir, USER_MESSAGES)


def activity_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed records of the workout topic."""
    return read_messages(spark, base_dir, ACTIVITY_MESSAGES)


def user_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """The paged export of the user table."""
    return read_table(spark, base_dir, USER_EXPORT)


def activity_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """The paged export of the workout table."""
    return read_table(spark, base_dir, ACTIVITY_EXPORT)


def workout_uploads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Device uploads waiting to be inserted."""
    return read_table(spark, base_dir, WORKOUT_UPLOADS)


def message_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A table of landed topic records read as a stream: each new file is new records.

    ``path`` is the table's folder, or its only file. This is the offline
    stand-in for :func:`changeflow.sources.kafka.topic_stream`; both deliver the
    same columns, so every job on streams accepts either.
    """
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_folder(spark, path):
        return reader.parquet(path)
    if not path_exists(spark, path):
        raise FileNotFoundError(path)
    # Spark streams folders only: read the file's folder, with its name as the filter.
    folder, name = os.path.split(path)
    return reader.option("pathGlobFilter", name).parquet(folder)
