"""Synthetic tables: value ranges, membership in the source lists, repeatability."""

import datetime as dt

from pyspark.sql import functions as F

from changeflow.operators.synthetic import synthetic_activities, synthetic_users
from changeflow.plans import exports
from tests.helpers import sf_dir, spark_rows


def test_synthetic_users_ranges_and_repeatability(spark):
    d = sf_dir("sf0.01")
    users = exports.synthetic_user_table(spark, d)
    export = spark.read.parquet(f"{d}/user_export.parquet")
    rows = users.collect()
    assert len(rows) == export.select("id").distinct().count()
    assert sorted(r.id for r in rows) == list(range(1, len(rows) + 1))
    assert all(1960 <= r.birth_year <= 2009 for r in rows)
    cities = {r.location for r in export.select("location").distinct().collect()} - {None}
    genders = {r.gender for r in export.select("gender").distinct().collect()} - {None}
    assert {r.location for r in rows} <= cities and {r.gender for r in rows} <= genders
    assert len({r.location for r in rows}) > len(cities) // 2
    again = synthetic_users(spark, len(rows), export.select("location").repartition(7), export.select("gender"))
    assert spark_rows(again) == spark_rows(users)


def test_synthetic_activities_ranges(spark):
    users = spark.createDataFrame([(5,), (9,), (11,)], "id bigint")
    sports = spark.createDataFrame([("yoga",), ("run",), (None,)], "activity_type string")
    start = dt.datetime(2026, 3, 2)
    acts = synthetic_activities(spark, 2000, users, sports, start, 3600).collect()
    assert len(acts) == 2000 and len({a.id for a in acts}) == 2000
    assert {a.user_id for a in acts} == {5, 9, 11}
    assert {a.activity_type for a in acts} == {"yoga", "run"}
    assert {a.intensity for a in acts} == set(range(5))
    assert min(a.duration for a in acts) >= 15 and max(a.duration for a in acts) <= 134
    assert all(start <= a.datetime < start + dt.timedelta(hours=1) for a in acts)
    assert all(a.datetime.microsecond == 0 for a in acts)


def test_synthetic_profiles_registered(spark):
    d = sf_dir("sf0.01")
    prof = {r.column_name: r for r in exports.synthetic_activity_profile(spark, d).collect()}
    assert prof["intensity"].min_value == "0" and prof["intensity"].max_value == "4"
    assert int(prof["duration"].min_value) >= 15 and int(prof["duration"].max_value) <= 134
    assert prof["id"].distinct_values == prof["id"].rows
    assert exports.synthetic_user_profile(spark, d).where(F.col("nulls") > 0).count() == 0
