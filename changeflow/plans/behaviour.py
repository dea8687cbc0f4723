"""How users train: sessions, and whether new users stay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.functions.clock import utc_date
from changeflow.operators.changelog import change_log
from changeflow.operators.intervals import with_merged_start
from changeflow.plans import sqlparts as S
from changeflow.sources import tables

INSERTS = ("after", "source", "op")


def training_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's exported workouts merged into sessions: workouts that overlap or touch are one.

    Time that was logged twice counts once in the session's span; repeated rows of
    a workout count once in its minutes.
    """
    timed = tables.activity_export(spark, data_dir).where("user_id IS NOT NULL AND datetime IS NOT NULL AND duration >= 1")
    end = F.timestamp_add("MINUTE", F.col("duration"), F.col("datetime")).alias("end")
    workouts = timed.select("user_id", "id", "datetime", "duration", end).distinct()
    return with_merged_start(workouts, "user_id", "datetime", "end", "session_start").groupBy("user_id", "session_start").agg(
        F.max("end").alias("session_end"), F.count_distinct("id").alias("workouts"), F.sum("duration").alias("logged_minutes"))


def signup_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per signup day and number of days since, the share of new users who logged a workout.

    The grid is complete: a day on which nobody of a cohort was active has a row with
    0. It ends with the latest day that has a logged workout.
    """
    day = utc_date(F.col("source_ts"))
    signups = change_log(tables.user_messages(spark, data_dir), [("id", "bigint")], parts=INSERTS).where("op = 'c' AND after_id IS NOT NULL")
    signups = signups.groupBy(F.col("after_id").alias("user_id")).agg(F.min(day).alias("signup_day")).where("signup_day IS NOT NULL")
    logged = change_log(tables.activity_messages(spark, data_dir), [("user_id", "bigint")], parts=INSERTS).where("op = 'c'")
    logged = logged.select(F.col("after_user_id").alias("user_id"), day.alias("day")).distinct()

    cohorts = signups.groupBy("signup_day").agg(F.count(F.lit(1)).alias("cohort_users"))
    latest = logged.agg(F.max("day").alias("latest"))  # one row
    numbers = F.explode(F.sequence(F.lit(0), F.date_diff("latest", "signup_day")))
    grid = cohorts.crossJoin(F.broadcast(latest)).where("signup_day <= latest").select("signup_day", "cohort_users", numbers.alias("day_number"))
    active = logged.join(signups, "user_id").groupBy("signup_day", F.date_diff("day", "signup_day").alias("day_number")).agg(F.count(F.lit(1)).alias("active"))
    active_users = F.coalesce("active", F.lit(0)).cast("bigint")
    return grid.join(active, ["signup_day", "day_number"], "left").select(
        "signup_day", "day_number", "cohort_users", active_users.alias("active_users"), (active_users / F.col("cohort_users")).alias("retention"))


# Reference SQL -------------------------------------------------------------

TRAINING_SESSIONS_SQL = """
WITH w AS (
    SELECT DISTINCT user_id, id, datetime AS t, duration, datetime + to_minutes(duration) AS e
    FROM activity_export WHERE user_id IS NOT NULL AND datetime IS NOT NULL AND duration >= 1),
r AS (SELECT *, max(e) OVER (PARTITION BY user_id ORDER BY t, e, id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached FROM w),
s AS (SELECT *, sum(CASE WHEN reached IS NULL OR t > reached THEN 1 ELSE 0 END) OVER (PARTITION BY user_id ORDER BY t, e, id ROWS UNBOUNDED PRECEDING) AS n FROM r)
SELECT user_id, min(t) AS session_start, max(e) AS session_end, count(DISTINCT id) AS workouts, sum(duration)::BIGINT AS logged_minutes
FROM s GROUP BY user_id, n
"""

SIGNUP_RETENTION_SQL = f"""
WITH u AS (
    SELECT after_id AS user_id, min(timezone('UTC', source_ts)::DATE) AS signup_day FROM ({S.USER_LOG})
    WHERE op = 'c' AND after_id IS NOT NULL AND source_ts IS NOT NULL GROUP BY after_id),
a AS (SELECT DISTINCT after_user_id AS user_id, timezone('UTC', source_ts)::DATE AS day FROM ({S.ACTIVITY_LOG}) WHERE op = 'c'),
grid AS (
    SELECT signup_day, n::INTEGER AS day_number
    FROM (SELECT DISTINCT signup_day FROM u), range(0, 100000) r(n) WHERE signup_day + n::INTEGER <= (SELECT max(day) FROM a))
SELECT g.signup_day, g.day_number, count(DISTINCT u.user_id) AS cohort_users, count(DISTINCT a.user_id) AS active_users,
    count(DISTINCT a.user_id) / count(DISTINCT u.user_id) AS retention
FROM grid g JOIN u USING (signup_day) LEFT JOIN a ON a.user_id = u.user_id AND a.day = g.signup_day + g.day_number
GROUP BY g.signup_day, g.day_number
"""

SPORT_TRENDS_SQL = f"""
WITH c AS (
    SELECT *, CASE WHEN op = 'd' THEN before_id ELSE after_id END AS id FROM ({S.ACTIVITY_LOG}) WHERE op IN ('r', 'c', 'u', 'd')),
last AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY source_file DESC, source_pos DESC, source_row DESC) AS n FROM c WHERE id IS NOT NULL)
SELECT date_trunc('hour', after_datetime) AS hour, after_activity_type AS activity_type, count(*) AS workouts, sum(coalesce(after_duration, 0))::BIGINT AS minutes
FROM last WHERE n = 1 AND op <> 'd' GROUP BY 1, 2
"""
TRAINING_REMINDERS_SQL = f"""
WITH w AS (SELECT DISTINCT after_user_id AS user_id, source_ts AS t FROM ({S.ACTIVITY_LOG}) WHERE op = 'c' AND after_user_id IS NOT NULL AND source_ts IS NOT NULL),
due AS (
    SELECT user_id, t, t + INTERVAL 72 HOUR AS remind_at FROM (SELECT *, lead(t) OVER (PARTITION BY user_id ORDER BY t) AS next FROM w)
    WHERE (next IS NULL OR next > t + INTERVAL 72 HOUR) AND t + INTERVAL 72 HOUR <= (SELECT max(t) FROM w)),
c AS (SELECT *, CASE WHEN op = 'd' THEN before_id ELSE after_id END AS id FROM ({S.USER_LOG}) WHERE op IN ('r', 'c', 'u', 'd')),
known AS (
    SELECT due.*, op, row_number() OVER (PARTITION BY user_id, t ORDER BY source_file DESC, source_pos DESC, source_row DESC) AS n
    FROM due JOIN c ON c.id = user_id AND c.source_ts <= remind_at)
SELECT user_id, t AS last_workout_at, remind_at FROM known WHERE n = 1 AND op <> 'd'
"""
