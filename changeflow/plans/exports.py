"""Plans over the table exports: counts, constraint checks, profiles, id
assignment, range scans, spelling variants and change-record encoding."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.functions.clock import ntz_to_epoch_ms, wall_clock_text
from changeflow.functions.encode import encode_inserts
from changeflow.functions.ids import dense_ids
from changeflow.operators import quality as Q
from changeflow.operators.enrich import hot_keys
from changeflow.operators.synthetic import synthetic_activities, synthetic_users
from changeflow.operators.ranges import scan_ranges
from changeflow.plans import common as C
from changeflow.plans import sqlparts as S
from changeflow.schemas import (
    ACTIVITY_SOURCE_MAX_LENGTH,
    ACTIVITY_TOPIC,
    USER_SOURCE_MAX_LENGTH,
    USER_TOPIC,
)
from changeflow.sinks.tables import write_table
from changeflow.sources import tables

def user_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct exported users and exported rows."""
    return tables.user_export(spark, data_dir).agg(
        F.count_distinct("id").alias("users"), F.count(F.lit(1)).alias("rows")
    )


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exported rows breaking the source tables' primary key or VARCHAR limits, one row per rule."""
    users = Q.constraint_violations(tables.user_export(spark, data_dir), "user", USER_SOURCE_MAX_LENGTH)
    acts = Q.constraint_violations(tables.activity_export(spark, data_dir), "activity", ACTIVITY_SOURCE_MAX_LENGTH)
    return users.unionByName(acts)


def orphan_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exported workouts whose non-null user_id matches no exported user."""
    return Q.orphans(tables.activity_export(spark, data_dir), tables.user_export(spark, data_dir), "user_id")


def new_activities(uploads: DataFrame, activities: DataFrame) -> DataFrame:
    """Queued uploads as new activities with ids max(id) + 1, + 2, ... .

    Retries of an upload collapse to its earliest receipt; ids follow that
    receipt time, then the upload id, and are assigned without a global window.
    """
    firsts = uploads.groupBy("upload_id").agg(
        F.min(F.struct("received_at", "user_id", "activity_type", "intensity", "duration", "datetime")).alias("f")
    ).select("upload_id", "f.*")
    top = activities.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_m"))
    numbered = dense_ids(firsts, [F.col("received_at"), F.col("upload_id")], 0, "_seq")
    return numbered.crossJoin(F.broadcast(top)).select(
        (F.col("_m") + F.col("_seq")).alias("id"), "upload_id", "user_id", "activity_type", "intensity",
        "duration", "datetime",
    )


def append_with_ids(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Append queued uploads to the activity table with consecutive new ids; return the new rows.

    ``table_dir`` is the activity table to append to; by default a copy of the
    export in a fresh folder under the session's shared folder.
    """
    acts = tables.activity_export(spark, data_dir)
    added = new_activities(tables.workout_uploads(spark, data_dir), acts)
    if table_dir is None:
        table_dir = C.work_dir(spark, "activity_table")
        write_table(acts, table_dir)
    out = os.path.join(C.work_dir(spark, "append_with_ids"), "new")
    write_table(added, out)
    new_rows = spark.read.parquet(out)
    write_table(new_rows.drop("upload_id"), table_dir, mode="append")
    return new_rows


def partitioned_table_scan(spark: SparkSession, data_dir: str, ranges: int | None = None,
                           lower: int | None = None, upper: int | None = None) -> DataFrame:
    """The whole activity table read as id ranges, each a filter on the scan.

    Without bounds, the id range is taken from the table, and without a number
    of ranges there is one for every million rows, but no more than the cluster has
    cores (one small aggregate); any choice gives the same rows and only changes how
    the work splits.
    """
    acts = tables.activity_export(spark, data_dir)
    if ranges is None or lower is None or upper is None:
        rows, lo, hi = acts.agg(F.count(F.lit(1)), F.min("id"), F.max("id")).first()
        ranges = ranges or min(1 + rows // 1_000_000, spark.sparkContext.defaultParallelism)
        lower = lo if lower is None else lower
        upper = hi if upper is None else upper
    return scan_ranges(acts, "id", lower or 0, upper or 0, ranges)


def user_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per exported user column: rows, nulls, distinct values, minimum and maximum."""
    return Q.column_profile(tables.user_export(spark, data_dir), ["id", "birth_year", "location", "gender"])


def activity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per exported workout column: rows, nulls, distinct values, minimum and maximum."""
    return Q.column_profile(
        tables.activity_export(spark, data_dir),
        ["id", "user_id", "activity_type", "intensity", "duration", "datetime"],
        {"datetime": wall_clock_text},
    )


def activity_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Workout times as zone-less 'yyyy-MM-dd HH:mm:ss' text."""
    acts = tables.activity_export(spark, data_dir)
    return acts.select("id", wall_clock_text(F.col("datetime")).alias("datetime_text"))


def location_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored city spellings that collide once case, surrounding white space and Unicode
    composition are ignored, from the user export and the decoded user images."""
    exported = tables.user_export(spark, data_dir).select("id", "location")
    decoded = C.user_images(spark, data_dir).select("id", "location")
    return Q.location_variants(exported.unionByName(decoded))


def encode_user_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exported users as insert change records (topic, key, value) that the decoder reads back."""
    users = tables.user_export(spark, data_dir)
    image = [F.col(c) for c in ["id", "birth_year", "location", "gender"]]
    return encode_inserts(users, USER_TOPIC, "user", "workouts", "fitcdc", image)


def encode_activity_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exported workouts as insert change records, the workout time as epoch milliseconds."""
    acts = tables.activity_export(spark, data_dir)
    image = [F.col(c) for c in ["id", "user_id", "activity_type", "intensity", "duration"]] + [
        ntz_to_epoch_ms(F.col("datetime")).alias("datetime")
    ]
    return encode_inserts(acts, ACTIVITY_TOPIC, "activity", "workouts", "fitcdc", image)


# Reference SQL -------------------------------------------------------------

USER_COUNT_SQL = "SELECT count(DISTINCT id) AS users, count(*) AS rows FROM user_export"
CONSTRAINT_VIOLATIONS_SQL = (
    "SELECT 'user' AS table_name, id, 'duplicate_id' AS rule, CAST(NULL AS VARCHAR) AS value FROM user_export "
    "WHERE id IN (SELECT id FROM user_export GROUP BY id HAVING count(*) > 1) "
    "UNION ALL SELECT 'user', id, 'long_location', location FROM user_export WHERE length(location) > 100 "
    "UNION ALL SELECT 'user', id, 'long_gender', gender FROM user_export WHERE length(gender) > 10 "
    "UNION ALL SELECT 'activity', id, 'duplicate_id', NULL FROM activity_export "
    "WHERE id IN (SELECT id FROM activity_export GROUP BY id HAVING count(*) > 1) "
    "UNION ALL SELECT 'activity', id, 'long_activity_type', activity_type FROM activity_export "
    "WHERE length(activity_type) > 50"
)
ORPHAN_ACTIVITY_SQL = (
    "SELECT * FROM activity_export a WHERE user_id IS NOT NULL "
    "AND NOT EXISTS (SELECT 1 FROM user_export u WHERE u.id = a.user_id)"
)
APPEND_WITH_IDS_SQL = (
    "WITH f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY upload_id ORDER BY received_at, user_id, "
    "activity_type, intensity, duration, datetime) AS rn FROM workout_uploads) WHERE rn = 1) "
    "SELECT (SELECT coalesce(max(id), 0) FROM activity_export) + row_number() OVER (ORDER BY received_at, upload_id) "
    "AS id, upload_id, user_id, activity_type, intensity, duration, datetime FROM f"
)
PARTITIONED_TABLE_SCAN_SQL = "SELECT * FROM activity_export"


def _profile_sql(table: str, columns: list[tuple[str, str]]) -> str:
    parts = []
    for c, fmt in columns:
        text = (lambda x: f"strftime({x}, '%Y-%m-%d %H:%M:%S')") if fmt else (lambda x: f"CAST({x} AS VARCHAR)")
        parts.append(
            f"SELECT '{c}' AS column_name, count(*) AS rows, count(*) - count({c}) AS nulls, "
            f"count(DISTINCT {c}) AS distinct_values, {text(f'min({c})')} AS min_value, "
            f"{text(f'max({c})')} AS max_value FROM {table}"
        )
    return " UNION ALL ".join(parts)


USER_PROFILE_SQL = _profile_sql("user_export", [("id", ""), ("birth_year", ""), ("location", ""), ("gender", "")])
ACTIVITY_PROFILE_SQL = _profile_sql(
    "activity_export",
    [("id", ""), ("user_id", ""), ("activity_type", ""), ("intensity", ""), ("duration", ""), ("datetime", "ts")],
)
ACTIVITY_TIMESTAMPS_SQL = "SELECT id, strftime(datetime, '%Y-%m-%d %H:%M:%S') AS datetime_text FROM activity_export"
LOCATION_VARIANTS_SQL = (
    "WITH v AS (SELECT id, location FROM user_export WHERE location IS NOT NULL UNION ALL "
    f"SELECT id, location FROM ({S.USER_IMAGES}) WHERE location IS NOT NULL), "
    "d AS (SELECT location, count(DISTINCT id) AS users, lower(trim(nfc_normalize(location))) AS normal "
    "FROM v GROUP BY location), n AS (SELECT normal, count(*) AS variants FROM d GROUP BY normal) "
    "SELECT d.location, d.normal, n.variants, d.users FROM d JOIN n USING (normal) WHERE n.variants >= 2"
)


def synthetic_user_table(spark: SparkSession, data_dir: str, seed: int = 7) -> DataFrame:
    """As many synthetic users as the export has ids, with its cities and genders."""
    users = tables.user_export(spark, data_dir)
    n = users.agg(F.count_distinct("id")).first()[0]
    return synthetic_users(spark, n, users.select("location"), users.select("gender"), seed)


def synthetic_activity_table(spark: SparkSession, data_dir: str, seed: int = 7) -> DataFrame:
    """As many synthetic workouts as the export has rows, by exported users, with
    exported sports, timed within the exported workouts' time span."""
    acts = tables.activity_export(spark, data_dir)
    n, lo, hi = acts.agg(F.count(F.lit(1)), F.min("datetime"), F.max("datetime")).first()
    span = int((hi - lo).total_seconds()) + 1 if lo is not None and hi is not None else 1
    start = lo if lo is not None else F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")
    return synthetic_activities(spark, n, tables.user_export(spark, data_dir), acts.select("activity_type"),
                                start, span, seed)


def synthetic_user_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column profile of the synthetic user table, to check its ranges."""
    return Q.column_profile(synthetic_user_table(spark, data_dir), ["id", "birth_year", "location", "gender"])


def synthetic_activity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column profile of the synthetic workout table, to check its ranges."""
    return Q.column_profile(
        synthetic_activity_table(spark, data_dir),
        ["id", "user_id", "activity_type", "intensity", "duration", "datetime"],
        {"datetime": wall_clock_text},
    )


def hot_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users owning at least 1% of the exported workouts, with their share.

    Joins spread such users over several tasks; at most 100 users can qualify.
    """
    acts = tables.activity_export(spark, data_dir)
    total = acts.agg(F.count(F.lit(1)).alias("_total"))
    return hot_keys(acts, share=0.01).crossJoin(F.broadcast(total)).select(
        F.col("hot_key").alias("user_id"), F.col("rows").alias("workouts"), (F.col("rows") / F.col("_total")).alias("share")
    )


HOT_USERS_SQL = (
    "SELECT user_id, count(*) AS workouts, count(*) / (SELECT count(*) FROM activity_export) AS share "
    "FROM activity_export WHERE user_id IS NOT NULL GROUP BY user_id "
    "HAVING count(*) >= 0.01 * (SELECT count(*) FROM activity_export)"
)
