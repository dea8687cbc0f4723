"""State plans: current tables from exports plus change logs, versions, as-of joins.

The change capture never sends the deletes that a cascading foreign key
performs, so the current workout table also drops workouts of deleted users.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.operators import changes as CH
from changeflow.operators import leaders as LD
from changeflow.operators.changelog import first_copies
from changeflow.operators.enrich import hot_keys, salted_enrich
from changeflow.plans import common as C
from changeflow.plans import sqlparts as S
from changeflow.plans.enrichment import leaders_sql
from changeflow.sinks.tables import write_table
from changeflow.sources import tables

USER_STATE_FIELDS = ["birth_year", "location", "gender"]
ACTIVITY_STATE_FIELDS = ["user_id", "activity_type", "intensity", "duration", "datetime"]


def user_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user id: last logged change and export row (see ``merged_state``)."""
    return CH.merged_state(tables.user_export(spark, data_dir), C.user_log(spark, data_dir), USER_STATE_FIELDS)


def current_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current user table: the export with the user change log applied."""
    return CH.live_rows(user_state(spark, data_dir), USER_STATE_FIELDS)


def current_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current activity table (cascaded deletes not applied)."""
    export = tables.activity_export(spark, data_dir)
    return CH.current_rows(export, C.activity_log(spark, data_dir), ACTIVITY_STATE_FIELDS)


def live_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per live user after applying the change log to the export."""
    return current_users(spark, data_dir).where(F.col("id").isNotNull())


def live_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per live workout after applying the change log (cascades not applied)."""
    return current_activities(spark, data_dir).where(F.col("id").isNotNull())


def cascaded_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live workouts without those of users whose last change is a delete."""
    return CH.remove_referencing(live_activities(spark, data_dir), CH.deleted_from(user_state(spark, data_dir)),
                                 "user_id", hot_keys(tables.activity_export(spark, data_dir)))


def apply_user_changes(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Write the current user table (one row per live user) and return it."""
    return C.written(spark, live_users(spark, data_dir), table_path, "current_users")


def apply_activity_changes(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Write the current workout table (change log applied, cascades not) and return it."""
    return C.written(spark, live_activities(spark, data_dir), table_path, "current_activities")


def apply_deletes_cascade(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Write the current workout table with cascaded deletes applied and return it."""
    return C.written(spark, cascaded_activities(spark, data_dir), table_path, "current_activities_cascaded")


def user_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's versions in log order with their source-time validity interval."""
    v = CH.versions(first_copies(C.user_log(spark, data_dir, ["source_table"])), USER_STATE_FIELDS)
    return v.select("id", "version", *USER_STATE_FIELDS, "valid_from", "valid_to", "is_current")


def user_activity_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each inserted workout with the user version in effect when it was inserted."""
    vers = CH.versions(first_copies(C.user_log(spark, data_dir, ["source_table"])), USER_STATE_FIELDS)
    inserts = first_copies(
        C.activity_log(spark, data_dir, ["source_table"], ("after", "source", "op")).where(F.col("op") == "c")
    )
    events = inserts.where(F.col("after_user_id").isNotNull()).select(
        F.col("after_user_id").alias("user_id"),
        F.col("after_id").alias("activity_id"),
        F.col("after_activity_type").alias("activity_type"),
        F.col("after_intensity").alias("intensity"),
        F.col("after_duration").alias("duration"),
        F.struct(
            F.col("source_ts").alias("ts"), F.col("server_id").alias("server"),
            F.col("source_file").alias("file"), F.col("source_pos").alias("pos"), F.col("source_row").alias("row"),
        ).alias("_at"),
    )
    joined = CH.as_of_join(events, vers, "user_id", "_at", USER_STATE_FIELDS)
    return joined.select(
        "user_id", "activity_id", F.col("_v_birth_year").alias("birth_year"),
        F.col("_v_location").alias("location"), F.col("_v_gender").alias("gender"),
        "activity_type", "intensity", "duration", "version",
    )


def user_activity_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live workouts joined to their users' current profiles.

    The inner join with the current users already drops workouts of deleted
    users (a deleted user is not current), which is the cascade; so the user
    change log is parsed and shuffled once. The users arrive grouped by id,
    which keeps Spark from splitting a user with many workouts, so the users
    that own many exported workouts are salted.
    """
    hot = hot_keys(tables.activity_export(spark, data_dir))
    return salted_enrich(live_users(spark, data_dir), live_activities(spark, data_dir), hot, ["datetime"])


def city_stats_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """City leaders over the current state: each live workout once, latest profiles."""
    rows = user_activity_current(spark, data_dir).where(
        F.col("location").isNotNull() & F.col("activity_type").isNotNull()
    )
    return LD.city_leaders(rows)


def daily_city_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city and workout day (wall-clock date): workouts, distinct active users and
    minutes trained, over the current workouts with their users' current profiles.

    Workouts without a time or a city are left out. The distinct count is
    planned as a two-level aggregation, so a busy city-day is never one task.
    """
    rows = user_activity_current(spark, data_dir).where(
        F.col("location").isNotNull() & F.col("datetime").isNotNull()
    )
    return rows.groupBy(F.col("location").alias("city"), F.to_date("datetime").alias("day")).agg(
        F.count(F.lit(1)).alias("workouts"),
        F.count_distinct("user_id").alias("active_users"),
        F.sum("duration").cast("bigint").alias("minutes"),
    )


def cascade_delete_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Exported users and workouts left after the logged user deletes, cascaded."""
    log = C.user_log(spark, data_dir)
    keys = log.where((F.col("op") == "d") & F.col("before_id").isNotNull()).select(F.col("before_id").alias("id"))
    users = CH.remove_referencing(tables.user_export(spark, data_dir), keys, "id")
    acts = CH.remove_referencing(tables.activity_export(spark, data_dir), keys, "user_id")
    return users, acts


def cascade_delete(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the remaining user and activity tables and return their rows, tagged.

    ``out_dir`` receives ``user`` and ``activity`` tables; by default a fresh
    folder under the session's shared folder.
    """
    out_dir = out_dir or C.work_dir(spark, "cascade_delete")
    users, acts = cascade_delete_tables(spark, data_dir)
    write_table(users, os.path.join(out_dir, "user"))
    write_table(acts, os.path.join(out_dir, "activity"))
    u = spark.read.parquet(os.path.join(out_dir, "user"))
    a = spark.read.parquet(os.path.join(out_dir, "activity"))
    return u.select(F.lit("user").alias("table_name"), "id", F.lit(None).cast("bigint").alias("user_id")).unionByName(
        a.select(F.lit("activity").alias("table_name"), "id", "user_id")
    )


# Reference SQL -------------------------------------------------------------

_USER_CHANGES = S.first_changes(S.USER_LOG)
_ACT_CHANGES = S.first_changes(S.ACTIVITY_LOG)


def _current_sql(changes_sql: str, export: str, fields: list[str]) -> str:
    after = ", ".join(f"after_{f} AS {f}" for f in fields)
    plain = ", ".join(fields)
    order = ", ".join(f"{f} NULLS LAST" for f in fields)
    return (
        f"WITH last AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY source_file DESC, "
        f"source_pos DESC, source_row DESC, \"partition\", \"offset\") AS rk FROM ({changes_sql})) WHERE rk = 1), "
        f"kept AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY {order}) AS rk "
        f"FROM {export}) WHERE rk = 1) "
        f"SELECT id, {after} FROM last WHERE op <> 'd' AND id IS NOT NULL "
        f"UNION ALL SELECT id, {plain} FROM kept k WHERE NOT EXISTS (SELECT 1 FROM last l WHERE l.id = k.id)"
    )


APPLY_USER_CHANGES_SQL = _current_sql(_USER_CHANGES, "user_export", USER_STATE_FIELDS)
APPLY_ACTIVITY_CHANGES_SQL = _current_sql(_ACT_CHANGES, "activity_export", ACTIVITY_STATE_FIELDS)
_DELETED_SQL = (
    f"SELECT id FROM (SELECT id, op, row_number() OVER (PARTITION BY id ORDER BY source_file DESC, source_pos DESC, "
    f"source_row DESC) AS rk FROM ({_USER_CHANGES})) WHERE rk = 1 AND op = 'd' AND id IS NOT NULL"
)
APPLY_DELETES_CASCADE_SQL = (
    f"SELECT * FROM ({APPLY_ACTIVITY_CHANGES_SQL}) a WHERE a.user_id IS NULL "
    f"OR NOT EXISTS (SELECT 1 FROM ({_DELETED_SQL}) d WHERE d.id = a.user_id)"
)
_VERSIONS_SQL = (
    f"SELECT * FROM (SELECT id, op, after_birth_year AS birth_year, after_location AS location, after_gender AS gender, "
    f"source_ts AS valid_from, lead(source_ts) OVER w AS valid_to, lead(1) OVER w IS NULL AS is_current, "
    f"CAST(sum(CASE WHEN op <> 'd' THEN 1 ELSE 0 END) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) "
    f"AS INTEGER) AS version, source_ts AS o_ts, server_id AS o_server, source_file AS o_file, "
    f"source_pos AS o_pos, source_row AS o_row, lead(source_ts) OVER w AS c_ts, lead(server_id) OVER w AS c_server, "
    f"lead(source_file) OVER w AS c_file, lead(source_pos) OVER w AS c_pos, lead(source_row) OVER w AS c_row, "
    f"lead(1) OVER w AS has_next "
    f"FROM ({_USER_CHANGES}) WINDOW w AS (PARTITION BY id ORDER BY source_file, source_pos, source_row)) "
    f"WHERE op <> 'd'"
)
USER_VERSIONS_SQL = (
    f"SELECT id, version, birth_year, location, gender, valid_from, valid_to, is_current FROM ({_VERSIONS_SQL})"
)


def _precedes_sql(c: str, e: str) -> str:
    log_before = (
        f"({c}_file < {e}_file OR ({c}_file = {e}_file AND ({c}_pos < {e}_pos OR "
        f"({c}_pos = {e}_pos AND {c}_row < {e}_row))))"
    )
    return (
        f"({c}_ts < {e}_ts OR ({c}_ts = {e}_ts AND (NOT coalesce({c}_server = {e}_server, false) OR {log_before})))"
    )


USER_ACTIVITY_AS_OF_SQL = (
    f"WITH w AS (SELECT after_user_id AS user_id, after_id AS activity_id, after_activity_type AS activity_type, "
    f"after_intensity AS intensity, after_duration AS duration, source_ts AS e_ts, server_id AS e_server, "
    f"source_file AS e_file, source_pos AS e_pos, source_row AS e_row FROM ({_ACT_CHANGES}) "
    f"WHERE op = 'c' AND after_user_id IS NOT NULL), v AS ({_VERSIONS_SQL}) "
    f"SELECT w.user_id, w.activity_id, v.birth_year, v.location, v.gender, w.activity_type, w.intensity, "
    f"w.duration, v.version FROM w JOIN v ON v.id = w.user_id AND {_precedes_sql('v.o', 'w.e')} "
    f"AND (v.has_next IS NULL OR NOT coalesce({_precedes_sql('v.c', 'w.e')}, false))"
)
USER_ACTIVITY_CURRENT_SQL = (
    f"SELECT a.user_id, a.id AS activity_id, u.birth_year, u.location, u.gender, a.activity_type, a.intensity, "
    f"a.duration, a.datetime FROM ({APPLY_DELETES_CASCADE_SQL}) a JOIN ({APPLY_USER_CHANGES_SQL}) u ON a.user_id = u.id"
)
CITY_STATS_CURRENT_SQL = leaders_sql(
    f"SELECT * FROM ({USER_ACTIVITY_CURRENT_SQL}) WHERE location IS NOT NULL AND activity_type IS NOT NULL"
)
_DELETE_KEYS_SQL = f"SELECT DISTINCT before_id AS id FROM ({S.USER_LOG}) WHERE op = 'd' AND before_id IS NOT NULL"
CASCADE_DELETE_SQL = (
    f"SELECT 'user' AS table_name, id, CAST(NULL AS BIGINT) AS user_id FROM user_export u "
    f"WHERE NOT EXISTS (SELECT 1 FROM ({_DELETE_KEYS_SQL}) k WHERE k.id = u.id) "
    f"UNION ALL SELECT 'activity', id, user_id FROM activity_export a WHERE a.user_id IS NULL "
    f"OR NOT EXISTS (SELECT 1 FROM ({_DELETE_KEYS_SQL}) k WHERE k.id = a.user_id)"
)
DAILY_CITY_ACTIVITY_SQL = (
    f"SELECT location AS city, CAST(datetime AS DATE) AS day, count(*) AS workouts, count(DISTINCT user_id) "
    f"AS active_users, CAST(sum(duration) AS BIGINT) AS minutes FROM ({USER_ACTIVITY_CURRENT_SQL}) "
    f"WHERE location IS NOT NULL AND datetime IS NOT NULL GROUP BY location, CAST(datetime AS DATE)"
)
