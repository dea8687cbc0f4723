"""Shared inputs of the query plans: decoded images, change logs, joined pairs.

Every plan takes a SparkSession and the directory holding the tables, reads
the tables it needs and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changeflow.functions.envelope import ALL_PARTS
from changeflow.operators import changelog as L
from changeflow.operators.enrich import enrich
from changeflow.session import work_dir
from changeflow.schemas import ACTIVITY_FIELDS, ACTIVITY_LOG_FIELDS, USER_FIELDS
from changeflow.sources import tables

USER_FIELD_NAMES = [n for n, _ in USER_FIELDS]
ACTIVITY_FIELD_NAMES = [n for n, _ in ACTIVITY_FIELDS]
ACTIVITY_LOG_FIELD_NAMES = [n for n, _ in ACTIVITY_LOG_FIELDS]


def user_images(spark: SparkSession, data_dir: str, keep: list[str] | None = None) -> DataFrame:
    """Decoded user after-images of a data directory."""
    return L.decode_images(tables.user_messages(spark, data_dir), USER_FIELDS, keep)


def activity_images(spark: SparkSession, data_dir: str, keep: list[str] | None = None) -> DataFrame:
    """Decoded workout after-images of a data directory."""
    return L.decode_images(tables.activity_messages(spark, data_dir), ACTIVITY_FIELDS, keep)


def user_log(spark: SparkSession, data_dir: str, extra: list[str] | None = None,
             parts: tuple[str, ...] = ALL_PARTS) -> DataFrame:
    """The user topic as a typed change log (only the payload ``parts`` parsed)."""
    return L.change_log(tables.user_messages(spark, data_dir), USER_FIELDS, extra, parts)


def activity_log(spark: SparkSession, data_dir: str, extra: list[str] | None = None,
                 parts: tuple[str, ...] = ALL_PARTS) -> DataFrame:
    """The workout topic as a typed change log (only the payload ``parts`` parsed)."""
    return L.change_log(tables.activity_messages(spark, data_dir), ACTIVITY_LOG_FIELDS, extra, parts)


def image_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every decoded user image joined to every decoded activity image of that user."""
    return enrich(user_images(spark, data_dir), activity_images(spark, data_dir))


def written(spark: SparkSession, df: DataFrame, path: str | None, name: str) -> DataFrame:
    """Write ``df`` as the table at ``path`` (by default a fresh folder under the
    shared folder) and return the table as written."""
    from changeflow.sinks.tables import write_table

    target = path or work_dir(spark, name)
    write_table(df, target)
    return spark.read.parquet(target)
