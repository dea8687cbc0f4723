"""Repeatable synthetic user and workout tables with the source app's value ranges.

Every value is a hash draw of (seed, column, row id) (see
:mod:`changeflow.functions.synth`), so a table is the same on every run and
under any partitioning. Rows come from ``spark.range``, split across tasks;
the lists a draw picks from (cities, genders, sports, users) are indexed with
dense ids and joined, never collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.functions.ids import dense_ids
from changeflow.functions.synth import uniform_int

# Value ranges of the source app's generator: birth years 1960-2009,
# intensity 0-4, duration 15-134 minutes.
BIRTH_YEAR_FIRST, BIRTH_YEARS = 1960, 50
INTENSITY_FIRST, INTENSITIES = 0, 5
DURATION_FIRST, DURATIONS = 15, 120


def _indexed(values: DataFrame, column: str, index: str) -> tuple[DataFrame, int]:
    distinct = values.where(F.col(column).isNotNull()).select(column).distinct()
    table = dense_ids(distinct, [F.col(column)], 0, index)
    return table, table.count()


def synthetic_users(spark: SparkSession, n: int, cities: DataFrame, genders: DataFrame, seed: int = 7,
                    first_id: int = 1) -> DataFrame:
    """``n`` users: id, birth_year, location (one of ``cities.location``), gender
    (one of ``genders.gender``), each drawn uniformly."""
    city_ix, n_cities = _indexed(cities, "location", "_cx")
    gender_ix, n_genders = _indexed(genders, "gender", "_gx")
    ids = spark.range(first_id, first_id + n).select(F.col("id"))
    draws = ids.select(
        "id",
        uniform_int(seed, "birth_year", F.col("id"), BIRTH_YEAR_FIRST, BIRTH_YEARS).alias("birth_year"),
        uniform_int(seed, "location", F.col("id"), 1, max(n_cities, 1)).cast("bigint").alias("_cx"),
        uniform_int(seed, "gender", F.col("id"), 1, max(n_genders, 1)).cast("bigint").alias("_gx"),
    )
    out = draws.join(city_ix, "_cx", "left").join(gender_ix, "_gx", "left")
    return out.select("id", "birth_year", "location", "gender")


def synthetic_activities(spark: SparkSession, n: int, users: DataFrame, sports: DataFrame, start, span_seconds: int,
                         seed: int = 7, first_id: int = 1) -> DataFrame:
    """``n`` workouts: id, user_id (an existing ``users.id``), activity_type (one of
    ``sports.activity_type``), intensity, duration and a whole-second datetime
    in [start, start + span_seconds)."""
    user_ix, n_users = _indexed(users.select("id"), "id", "_ux")
    sport_ix, n_sports = _indexed(sports, "activity_type", "_sx")
    ids = spark.range(first_id, first_id + n).select(F.col("id"))
    draws = ids.select(
        "id",
        uniform_int(seed, "user", F.col("id"), 1, max(n_users, 1)).cast("bigint").alias("_ux"),
        uniform_int(seed, "sport", F.col("id"), 1, max(n_sports, 1)).cast("bigint").alias("_sx"),
        uniform_int(seed, "intensity", F.col("id"), INTENSITY_FIRST, INTENSITIES).alias("intensity"),
        uniform_int(seed, "duration", F.col("id"), DURATION_FIRST, DURATIONS).alias("duration"),
        F.timestamp_add(
            "SECOND", uniform_int(seed, "datetime", F.col("id"), 0, max(span_seconds, 1)), F.lit(start)
        ).alias("datetime"),
    )
    users_b = user_ix.select(F.col("id").alias("user_id"), "_ux")
    out = draws.join(users_b, "_ux", "left").join(sport_ix, "_sx", "left")
    return out.select("id", "user_id", "activity_type", "intensity", "duration", "datetime")
