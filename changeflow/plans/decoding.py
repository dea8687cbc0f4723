"""Decoding plans: after-images, typed change logs and rejected records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changeflow.operators import changelog as L
from changeflow.operators.quality import rejected_records
from changeflow.plans import common as C
from changeflow.plans import sqlparts as S
from changeflow.schemas import ACTIVITY_LOG_FIELDS, USER_FIELDS
from changeflow.sources import tables


def decode_user_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed user after-images (id, birth_year, location, gender), one per usable record."""
    return C.user_images(spark, data_dir)


def decode_activity_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed activity after-images (id, user_id, activity_type, intensity, duration)."""
    return C.activity_images(spark, data_dir)


def user_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user topic as a typed log: both images, op, source position and times."""
    return C.user_log(spark, data_dir).select(*L.log_columns(USER_FIELDS))


def activity_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The activity topic as a typed log; the workout time is a zone-less timestamp."""
    return C.activity_log(spark, data_dir).select(*L.log_columns(ACTIVITY_LOG_FIELDS))


def rejected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of both topics that carry no usable change, with the reason."""
    users = rejected_records(tables.user_messages(spark, data_dir), USER_FIELDS)
    activities = rejected_records(tables.activity_messages(spark, data_dir), ACTIVITY_LOG_FIELDS)
    return users.unionByName(activities)


def rejected_messages(spark: SparkSession, data_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Write the records that carry no usable change, with the reason, to a quarantine table."""
    return C.written(spark, rejected(spark, data_dir), quarantine_path, "quarantine")


DECODE_USER_MESSAGES_SQL = S.USER_IMAGES
DECODE_ACTIVITY_MESSAGES_SQL = S.ACTIVITY_IMAGES
USER_CHANGE_LOG_SQL = (
    "SELECT " + ", ".join(f'"{c}"' for c in L.log_columns(USER_FIELDS)) + f" FROM ({S.USER_LOG})"
)
ACTIVITY_CHANGE_LOG_SQL = (
    "SELECT " + ", ".join(f'"{c}"' for c in L.log_columns(ACTIVITY_LOG_FIELDS)) + f" FROM ({S.ACTIVITY_LOG})"
)


def _fits(path: str, kind: str) -> str:
    t = f"json_type(j, '{path}')"
    if kind in ("bigint", "epoch_ms_ntz"):
        ok = f"({t} IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(j, '{path}') AS BIGINT) IS NOT NULL)"
    elif kind == "int":
        ok = f"({t} IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(j, '{path}') AS INTEGER) IS NOT NULL)"
    else:
        ok = f"({t} IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN'))"
    return f"({t} IS NULL OR {t} = 'NULL' OR {ok})"


def reason_sql(fields) -> str:
    """SQL CASE giving a parsed record's reject reason (null when usable or a tombstone)."""
    bad_field = " OR ".join(
        f"(json_type(j, '$.payload.{img}') = 'OBJECT' AND NOT {_fits(f'$.payload.{img}.{n}', k)})"
        for img in ("before", "after")
        for n, k in fields
    )
    op = "json_extract_string(j, '$.payload.op')"
    return (
        "CASE WHEN value IS NULL THEN NULL WHEN j IS NULL THEN 'unparsable' "
        "WHEN coalesce(json_type(j, '$.payload'), 'NULL') <> 'OBJECT' THEN 'no_payload' "
        f"WHEN {op} IS NULL OR {op} NOT IN ('r', 'c', 'u', 'd') "
        f"OR coalesce(json_type(j, CASE WHEN {op} = 'd' THEN '$.payload.before' ELSE '$.payload.after' END), 'NULL') <> 'OBJECT' "
        "THEN 'bad_envelope' "
        f"WHEN {bad_field} THEN 'bad_field' END"
    )


def _rejects_sql(table: str, fields) -> str:
    return (
        f"SELECT topic, \"partition\", \"offset\", reason, value AS raw FROM "
        f"(SELECT *, {reason_sql(fields)} AS reason FROM ({S.parsed(table)})) WHERE reason IS NOT NULL"
    )


REJECTED_MESSAGES_SQL = (
    f"{_rejects_sql('user_messages', USER_FIELDS)} UNION ALL {_rejects_sql('activity_messages', ACTIVITY_LOG_FIELDS)}"
)
