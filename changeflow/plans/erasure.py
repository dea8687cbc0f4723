"""Erasing the personal data of deleted users from all stored tables, with a receipt for each user."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from changeflow.operators.changelog import RECORD_COLUMNS, log_schema
from changeflow.plans import sqlparts as S
from changeflow.plans.delivery import land_change_log
from changeflow.schemas import ACTIVITY_LOG_FIELDS, CHANGE_OPS, USER_ACTIVITY_SCHEMA, USER_FIELDS, table_schema
from changeflow.session import work_dir
from changeflow.sinks.erasure import erase_rows
from changeflow.sinks.tables import read_batches
from changeflow.sinks.versions import publish, read_version
from changeflow.streams.jobs import store_user_activity
from changeflow.streams.tables import refresh_once

RECEIPTS = table_schema("user_id bigint, deleted_at timestamp, user_records bigint, activity_records bigint, stored_rows bigint")
REJECTED = table_schema("topic string, partition int, offset bigint, reason string, raw binary, capture_date date")


def deleted_users(user_log: DataFrame) -> DataFrame:
    """Users whose last change in log order is a delete: user_id, deleted_at."""
    position = F.struct("source_file", "source_pos", "source_row")
    last = user_log.where(F.col("op").isin(*CHANGE_OPS)).groupBy(F.when(F.col("op") == "d", F.col("before_id")).otherwise(F.col("after_id")).alias("user_id")).agg(
        F.max(F.struct(position.alias("position"), "op", "source_ts")).alias("last"))
    return last.where("user_id IS NOT NULL AND last.op = 'd'").select("user_id", F.col("last.source_ts").alias("deleted_at"))


def named_in(*columns: str) -> Column:
    """The ids in the given columns, each once."""
    return F.array_compact(F.array_distinct(F.array(*columns)))


def ids_in_text(raw: str, field: str) -> Column:
    """The numbers that a rejected record gives for a field, as far as it can be read at all."""
    found = F.regexp_extract_all(F.col(raw).cast("string"), F.lit(f'"{field}"\\\\s*:\\\\s*(-?[0-9]{{1,18}})(?![0-9])'), F.lit(1))
    return F.transform(F.coalesce(found, F.array().cast("array<string>")), lambda n: n.cast("bigint"))


def _records(rows: DataFrame, ids: Column, name: str) -> DataFrame:
    return rows.select(F.explode(ids).alias("user_id")).groupBy("user_id").agg(F.count(F.lit(1)).alias(name))


def erase_users(spark: SparkSession, log_dir: str, activity_dir: str) -> DataFrame:
    """Erase deleted users from the change logs in ``log_dir`` and the tables in ``activity_dir``.

    The receipts are stored before anything is erased, since the logs forget who was
    deleted. So a run after one that stopped midway goes on with the same users.
    City leaders are computed anew from the rows that stay. Returns all receipts.
    """
    logs = {name: os.path.join(log_dir, f"{name}_log") for name in ("user", "activity")}
    user_log, activity_log = (spark.read.schema(log_schema(fields)).parquet(path) for fields, path in zip((USER_FIELDS, ACTIVITY_LOG_FIELDS), logs.values()))
    stored = read_batches(spark, os.path.join(activity_dir, "user_activity"), USER_ACTIVITY_SCHEMA)
    book = os.path.join(log_dir, "erased_users")
    earlier = read_version(spark, book, RECEIPTS)
    counts = [
        _records(user_log, named_in("before_id", "after_id"), "user_records"), _records(activity_log, named_in("before_user_id", "after_user_id"), "activity_records"),
        _records(stored, F.array("user_id"), "stored_rows")]
    new = deleted_users(user_log).join(earlier, "user_id", "left_anti")
    for count in counts:
        new = new.join(count, "user_id", "left")
    new = new.select("user_id", "deleted_at", *[F.coalesce(c, F.lit(0)).alias(c) for c in RECEIPTS.names[2:]])
    publish(earlier.unionByName(new), book)
    receipts = read_version(spark, book, RECEIPTS)

    gone = receipts.select(F.col("user_id").alias("_user"))

    def by_column(*columns: str):
        """Rows that name an erased user in one of the columns, and the others."""
        def split(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
            joined = lambda left, column, how: left.join(gone, left[column] == gone["_user"], how)
            named = reduce(DataFrame.unionByName, [joined(rows, c, "left_semi") for c in columns])
            return named, reduce(lambda left, c: joined(left, c, "left_anti"), columns, rows)

        return split

    def by_text(field: str):
        """Rejected records that give an erased user's id for ``field``, and the others."""
        def split(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
            named = rows.select(*RECORD_COLUMNS, F.explode(ids_in_text("raw", field)).alias("_user")).join(gone, "_user").select(*RECORD_COLUMNS).distinct()
            return rows.join(named, RECORD_COLUMNS, "left_semi").select(*rows.columns), rows.join(named, RECORD_COLUMNS, "left_anti").select(*rows.columns)

        return split

    for name, fields, field in (("activity", ACTIVITY_LOG_FIELDS, "user_id"), ("user", USER_FIELDS, "id")):
        erase_rows(spark, os.path.join(log_dir, f"{name}_quarantine"), REJECTED, "capture_date", by_text(field))
        erase_rows(spark, logs[name], log_schema(fields, "capture_date date"), "capture_date", by_column(f"before_{field}", f"after_{field}"))
    for name, more in (("user_activity", []), ("quarantine", ["rule string"])):
        schema = StructType([*USER_ACTIVITY_SCHEMA, *table_schema(", ".join([*more, "batch_id bigint"]))])
        erase_rows(spark, os.path.join(activity_dir, name), schema, "batch_id", by_column("user_id"))
    refresh_once(spark, os.path.join(activity_dir, "user_activity"), os.path.join(activity_dir, "city_stats"))
    return receipts


def erase_deleted_users(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Land both topics, store the enriched workouts, then erase deleted users from all of it; their receipts."""
    work = work or work_dir(spark, "erase_deleted_users")
    land_change_log(spark, data_dir, os.path.join(work, "logs"))
    store_user_activity(spark, data_dir, work)
    return erase_users(spark, os.path.join(work, "logs"), work)


ERASE_DELETED_USERS_SQL = f"""
WITH l AS (SELECT *, CASE WHEN op = 'd' THEN before_id ELSE after_id END AS id FROM ({S.USER_LOG})),
last AS (SELECT id, op, source_ts, row_number() OVER (PARTITION BY id ORDER BY source_file DESC, source_pos DESC, source_row DESC) AS n FROM l WHERE op IN ('r', 'c', 'u', 'd') AND id IS NOT NULL),
u AS (SELECT id AS user_id, source_ts AS deleted_at FROM last WHERE n = 1 AND op = 'd')
SELECT user_id, deleted_at, (SELECT count(*) FROM l WHERE before_id = user_id OR after_id = user_id) AS user_records,
    (SELECT count(*) FROM ({S.ACTIVITY_LOG}) a WHERE before_user_id = u.user_id OR after_user_id = u.user_id) AS activity_records,
    (SELECT count(*) FROM ({S.STORED}) s WHERE s.user_id = u.user_id) AS stored_rows
FROM u
"""
