"""Enrichment plans: the user-activity join, its sink rules and the city leaderboards."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.operators import leaders as LD
from changeflow.operators.enrich import enrich
from changeflow.operators.quality import orphans
from changeflow.plans import common as C
from changeflow.session import remove_own_folder, work_dir
from changeflow.sinks.tables import write_table
from changeflow.plans import sqlparts as S
from changeflow.schemas import ACTIVITY_FIELDS, USER_FIELDS
from changeflow.sources import tables


def user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every decoded user image paired with every decoded activity image of that user."""
    return C.image_pairs(spark, data_dir)


def stored_user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pairs the user_activity table accepts (NOT NULL and length limits)."""
    return LD.stored_rows(C.image_pairs(spark, data_dir))


def sink_not_null_quarantine(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write accepted pairs to the user_activity table and rejected pairs, one row per
    broken rule, to a quarantine table; return the quarantine.

    The join runs once into a staging table with each pair's broken rules; both
    tables are column-pruned reads of it, and the staging table is removed.
    """
    out_dir = out_dir or work_dir(spark, "sink_not_null_quarantine")
    staging = work_dir(spark, "sink_staging")
    pairs = C.image_pairs(spark, data_dir)
    write_table(pairs.withColumn("_rules", LD.sink_rules(pairs)), staging)
    staged = spark.read.parquet(staging)
    write_table(staged.where(F.size("_rules") == 0).drop("_rules"), os.path.join(out_dir, "user_activity"))
    write_table(staged.select(*[c for c in staged.columns if c != "_rules"], F.explode("_rules").alias("rule")),
                os.path.join(out_dir, "quarantine"))
    remove_own_folder(spark, staging)
    return spark.read.parquet(os.path.join(out_dir, "quarantine"))


def city_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city: most popular sport and most active user, with their counts."""
    return LD.city_leaders(stored_user_activity(spark, data_dir))


def sport_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored user_activity rows per (city, sport), repeats included."""
    return LD.sport_counts(stored_user_activity(spark, data_dir))


def user_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored user_activity rows per (city, user): activity is the number of workouts."""
    return LD.user_counts(stored_user_activity(spark, data_dir))


def sport_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sports ranked within each city by row count, ties by sport name."""
    return LD.sport_ranks(stored_user_activity(spark, data_dir))


def popular_sport(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most frequent sport per city, one row per city even on ties (smallest name wins)."""
    return LD.popular_sport(stored_user_activity(spark, data_dir))


def most_active_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user with the most workouts per city over all sports (smallest id wins ties)."""
    return LD.most_active_user(stored_user_activity(spark, data_dir))


def approx_city_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """City leaders from frequent-item sketches: within 1% of a city's rows of the true leaders."""
    return LD.approx_city_leaders(stored_user_activity(spark, data_dir))


def approx_distinct_users_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct active users per city."""
    return LD.approx_distinct_users(stored_user_activity(spark, data_dir))


def user_activity_from_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exported workouts joined to exported user profiles, with the workout time."""
    return enrich(tables.user_export(spark, data_dir), tables.activity_export(spark, data_dir), ["datetime"])


def user_activity_deduped(spark: SparkSession, data_dir: str) -> DataFrame:
    """The join with redelivered copies removed: one image per change identity and side."""
    users = _first_images(C.user_log(spark, data_dir, ["source_table", "_after_is_obj"]), USER_FIELDS)
    activities = _first_images(C.activity_log(spark, data_dir, ["source_table", "_after_is_obj"]), ACTIVITY_FIELDS)
    return enrich(users, activities)


def _first_images(log: DataFrame, fields) -> DataFrame:
    """After-images of a change log, one per change identity (its first delivery)."""
    imgs = log.where(F.col("_after_is_obj"))
    after = [F.col(f"after_{n}") for n, _ in fields]
    firsts = imgs.groupBy("source_table", "after_id", "source_file", "source_pos", "source_row").agg(
        F.min(F.struct("partition", "offset", *after)).alias("f")
    )
    return firsts.select(*[F.col(f"f.after_{n}").alias(n) for n, _ in fields])


def unmatched_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Workout images whose user id never appears among the decoded user images."""
    acts = C.activity_images(spark, data_dir, keep=["partition", "offset"])
    users = C.user_images(spark, data_dir).select("id")
    return orphans(acts, users, "user_id").select(
        "partition", "offset", F.col("id").alias("activity_id"), "user_id"
    )


def late_user_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joined pairs whose user record reached the broker after the workout record."""
    users = C.user_images(spark, data_dir, keep=["partition", "offset", "timestamp"]).select(
        F.col("id").alias("_uid"), F.col("partition").alias("user_partition"),
        F.col("offset").alias("user_offset"), F.col("timestamp").alias("_uts"),
    )
    acts = C.activity_images(spark, data_dir, keep=["partition", "offset", "timestamp"]).select(
        "user_id", F.col("id").alias("activity_id"), F.col("partition").alias("activity_partition"),
        F.col("offset").alias("activity_offset"), F.col("timestamp").alias("_ats"),
    )
    pairs = acts.join(users, (acts["user_id"] == users["_uid"]) & (users["_uts"] > acts["_ats"]), "inner")
    delay = (F.unix_micros(F.col("_uts")) - F.unix_micros(F.col("_ats"))) / 1000
    return pairs.select(
        "user_id", "activity_id", "user_partition", "user_offset", "activity_partition", "activity_offset",
        F.floor(delay).cast("bigint").alias("delay_ms"),
    )


USER_ACTIVITY_SQL = S.PAIRS
SINK_NOT_NULL_QUARANTINE_SQL = (
    "SELECT p.*, r.rule FROM (" + S.PAIRS + ") p, LATERAL (SELECT unnest(list_filter(["
    "CASE WHEN p.user_id IS NULL THEN 'null_user_id' END, CASE WHEN p.activity_id IS NULL THEN 'null_activity_id' END, "
    "CASE WHEN p.birth_year IS NULL THEN 'null_birth_year' END, CASE WHEN p.location IS NULL THEN 'null_location' END, "
    "CASE WHEN p.gender IS NULL THEN 'null_gender' END, CASE WHEN p.activity_type IS NULL THEN 'null_activity_type' END, "
    "CASE WHEN length(p.location) > 100 THEN 'long_location' END, CASE WHEN length(p.gender) > 10 THEN 'long_gender' END, "
    "CASE WHEN length(p.activity_type) > 100 THEN 'long_activity_type' END], lambda x: x IS NOT NULL)) AS rule) r"
)
SPORT_COUNTS_SQL = f"SELECT location, activity_type, count(*) AS count FROM ({S.STORED}) GROUP BY location, activity_type"
USER_COUNTS_SQL = f"SELECT location, user_id, count(*) AS count FROM ({S.STORED}) GROUP BY location, user_id"
SPORT_RANKS_SQL = (
    f"SELECT location, activity_type, count, CAST(row_number() OVER (PARTITION BY location "
    f"ORDER BY count DESC, activity_type) AS INTEGER) AS rank FROM ({SPORT_COUNTS_SQL})"
)
POPULAR_SPORT_SQL = (
    f"SELECT location, activity_type AS popular_sport, count AS popular_sport_count FROM ({SPORT_RANKS_SQL}) WHERE rank = 1"
)
MOST_ACTIVE_USER_SQL = (
    f"SELECT location AS city, user_id AS most_active_user, count AS most_active_user_activity_count FROM "
    f"(SELECT *, row_number() OVER (PARTITION BY location ORDER BY count DESC, user_id) AS rn FROM ({USER_COUNTS_SQL})) "
    f"WHERE rn = 1"
)


def leaders_sql(rows_sql: str) -> str:
    """City leaders over a row set, as the two rankings joined on the city."""
    return (
        f"WITH r AS ({rows_sql}), "
        f"s AS (SELECT location, activity_type, count(*) AS n, row_number() OVER (PARTITION BY location "
        f"ORDER BY count(*) DESC, activity_type) AS rn FROM r WHERE location IS NOT NULL GROUP BY location, activity_type), "
        f"p AS (SELECT location, user_id, count(*) AS n, row_number() OVER (PARTITION BY location "
        f"ORDER BY count(*) DESC, user_id) AS rn FROM r WHERE location IS NOT NULL GROUP BY location, user_id) "
        f"SELECT s.location AS city, s.activity_type AS popular_sport, s.n AS popular_sport_count, "
        f"p.user_id AS most_active_user, p.n AS most_active_user_activity_count "
        f"FROM s JOIN p ON s.location = p.location WHERE s.rn = 1 AND p.rn = 1"
    )


CITY_STATS_SQL = leaders_sql(S.STORED)
USER_ACTIVITY_FROM_EXPORTS_SQL = (
    "SELECT a.user_id, a.id AS activity_id, u.birth_year, u.location, u.gender, a.activity_type, "
    "a.intensity, a.duration, a.datetime FROM user_export u JOIN activity_export a ON u.id = a.user_id"
)
_FIRST_USERS = S.first_images(S.USER_LOG)
_FIRST_ACTS = S.first_images(S.ACTIVITY_LOG)
USER_ACTIVITY_DEDUPED_SQL = (
    f"SELECT a.after_user_id AS user_id, a.after_id AS activity_id, u.after_birth_year AS birth_year, "
    f"u.after_location AS location, u.after_gender AS gender, a.after_activity_type AS activity_type, "
    f"a.after_intensity AS intensity, a.after_duration AS duration "
    f"FROM ({_FIRST_USERS}) u JOIN ({_FIRST_ACTS}) a ON u.after_id = a.after_user_id"
)
UNMATCHED_ACTIVITY_SQL = (
    f"SELECT \"partition\", \"offset\", id AS activity_id, user_id FROM "
    f"({S.images('activity_messages', ACTIVITY_FIELDS, keep='\"partition\", \"offset\"')}) a "
    f"WHERE user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM ({S.USER_IMAGES}) u WHERE u.id = a.user_id)"
)
LATE_USER_MATCHES_SQL = (
    f"SELECT a.user_id, a.id AS activity_id, u.\"partition\" AS user_partition, u.\"offset\" AS user_offset, "
    f"a.\"partition\" AS activity_partition, a.\"offset\" AS activity_offset, "
    f"CAST(floor((epoch_us(u.\"timestamp\") - epoch_us(a.\"timestamp\")) / 1000) AS BIGINT) AS delay_ms "
    f"FROM ({S.images('user_messages', USER_FIELDS, keep='\"partition\", \"offset\", \"timestamp\"')}) u "
    f"JOIN ({S.images('activity_messages', ACTIVITY_FIELDS, keep='\"partition\", \"offset\", \"timestamp\"')}) a "
    f"ON u.id = a.user_id WHERE u.\"timestamp\" > a.\"timestamp\""
)
STORED_USER_ACTIVITY_SQL = S.STORED
USER_ACTIVITY_STREAM_STATIC_SQL = (
    f"SELECT a.user_id, a.id AS activity_id, u.birth_year, u.location, u.gender, a.activity_type, a.intensity, "
    f"a.duration FROM user_export u JOIN ({S.ACTIVITY_IMAGES}) a ON u.id = a.user_id"
)

SYNC_USER_ACTIVITY_SQL = S.accepted(
    f"SELECT after_user_id AS user_id, a.id AS activity_id, u.after_birth_year AS birth_year, u.after_location AS location, "
    f"u.after_gender AS gender, after_activity_type AS activity_type, after_intensity AS intensity, after_duration AS duration "
    f"FROM ({S.last_images(S.ACTIVITY_LOG)}) a JOIN ({S.last_images(S.USER_LOG)}) u ON after_user_id = u.id"
)

JOIN_STATE_USAGE_SQL = f"""
SELECT coalesce(u.id, a.user_id) AS user_id, coalesce(u.n, 0) AS user_images, coalesce(a.n, 0) AS activity_images
FROM (SELECT id, count(*) AS n FROM ({S.USER_IMAGES}) WHERE id IS NOT NULL GROUP BY id) u
FULL JOIN (SELECT user_id, count(*) AS n FROM ({S.ACTIVITY_IMAGES}) WHERE user_id IS NOT NULL GROUP BY user_id) a ON u.id = a.user_id
"""
