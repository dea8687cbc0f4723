"""City leaders as they were day by day, and who does which sport."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changeflow.functions.clock import utc_date
from changeflow.operators.changes import current_rows
from changeflow.operators.enrich import hot_keys, salted_enrich
from changeflow.operators.leaders import stored_rows
from changeflow.plans import common as C
from changeflow.plans import sqlparts as S
from changeflow.schemas import ACTIVITY_EXPORT_SCHEMA, USER_EXPORT_SCHEMA, table_schema
from changeflow.session import work_dir
from changeflow.sinks.versions import publish, published

HISTORY = table_schema("as_of date, city string, popular_sport string, popular_sport_count bigint, most_active_user bigint, most_active_user_activity_count bigint")


def dated_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored user and workout pairs with the UTC date on which the later record arrived."""
    users = C.user_images(spark, data_dir, ["timestamp"]).withColumnsRenamed({"id": "_uid", "timestamp": "_user_at"})
    workouts = C.activity_images(spark, data_dir, ["timestamp"]).withColumnRenamed("id", "activity_id")
    pairs = workouts.join(users, F.col("user_id") == F.col("_uid"))
    return stored_rows(pairs).select("location", "activity_type", "user_id", utc_date(F.greatest("timestamp", "_user_at")).alias("as_of"))


def leaders_by_day(pairs: DataFrame) -> DataFrame:
    """Each city's leaders over all pairs up to each date that has a pair.

    Counts only grow, so a day's leader is the best of all totals reached so far;
    only the days on which a total changed are looked at. Ties go to the smallest
    sport and user.
    """
    item = F.explode(F.array(F.struct(F.col("activity_type").alias("sport"), F.lit(None).cast("bigint").alias("user")), F.struct(F.lit(None).cast("string").alias("sport"), F.col("user_id").alias("user"))))
    items = pairs.select("as_of", "location", item.alias("item")).select("as_of", "location", "item.sport", "item.user")
    daily = items.groupBy("as_of", "location", "sport", "user").agg(F.count(F.lit(1)).alias("n"))
    reached = daily.withColumn("neg", -F.sum("n").over(Window.partitionBy("location", "sport", "user").orderBy("as_of")))
    of = lambda kind: F.min(F.when(F.col(kind).isNotNull(), F.struct("neg", F.col(kind).alias("item")))).alias(f"best_{kind}")
    best = reached.groupBy("location", "as_of").agg(of("sport"), of("user"))
    so_far = Window.partitionBy("location").orderBy("as_of")
    best = best.select("location", "as_of", *[F.min(f"best_{k}").over(so_far).alias(k) for k in ("sport", "user")], F.lead("as_of").over(so_far).alias("until"))
    days = pairs.agg(F.collect_set("as_of").alias("days"))  # one row, a date for each day of the table
    valid = F.filter("days", lambda d: (d >= F.col("as_of")) & (F.col("until").isNull() | (d < F.col("until"))))
    return best.crossJoin(F.broadcast(days)).select(
        F.explode(valid).alias("as_of"), F.col("location").alias("city"), F.col("sport.item").alias("popular_sport"), (-F.col("sport.neg")).alias("popular_sport_count"),
        F.col("user.item").alias("most_active_user"), (-F.col("user.neg")).alias("most_active_user_activity_count"))


def city_stats_history(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Publish the city leaders of each day as a version of the table at ``path``; all versions together.

    A reader sees a version whole or not at all. A rerun replaces versions, and
    earlier ones stay readable by their date.
    """
    path = path or work_dir(spark, "city_stats_history")
    leaders = C.written(spark, leaders_by_day(dated_pairs(spark, data_dir)), None, "leaders_by_day")
    for day in sorted(r[0] for r in leaders.select("as_of").distinct().collect()):
        publish(leaders.where(F.col("as_of") == F.lit(day)), path, str(day))
    folders = published(spark, path).values()
    return spark.read.schema(HISTORY).parquet(*folders) if folders else spark.createDataFrame([], HISTORY)


def sport_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active users, workouts, minutes and mean intensity per sport, gender and birth decade, with every subtotal.

    Each workout counts once by its last change, with its user's last profile;
    workouts of deleted users don't count. Null stands for all values.
    """
    state = lambda schema, log: current_rows(spark.createDataFrame([], schema), log, [n for n in schema.names if n != "id"]).where("id IS NOT NULL")
    users, workouts = state(USER_EXPORT_SCHEMA, C.user_log(spark, data_dir)), state(ACTIVITY_EXPORT_SCHEMA, C.activity_log(spark, data_dir))
    rows = stored_rows(salted_enrich(users, workouts, hot_keys(C.activity_images(spark, data_dir))))
    by = ["activity_type", "gender", "birth_decade"]
    rows = rows.withColumn("birth_decade", (F.floor(F.col("birth_year") / 10) * 10).cast("int"))
    each = rows.groupBy(*by, "user_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.coalesce("duration", F.lit(0))).alias("minutes"), F.sum("intensity").alias("intensity"), F.count("intensity").alias("rated"))
    return each.cube(*by).agg(
        F.count_distinct("user_id").alias("active_users"), F.sum("n").alias("workouts"), F.sum("minutes").alias("minutes"),
        F.try_divide(F.sum("intensity"), F.sum("rated")).alias("mean_intensity"))


CITY_STATS_HISTORY_SQL = f"""
WITH p AS (
    SELECT u.location, a.activity_type, a.user_id, timezone('UTC', greatest(u."timestamp", a."timestamp"))::DATE AS day
    FROM ({S.images("user_messages", C.USER_FIELDS, '"timestamp"')}) u JOIN ({S.images("activity_messages", C.ACTIVITY_FIELDS, '"timestamp"')}) a ON u.id = a.user_id
    WHERE a.id IS NOT NULL AND u.birth_year IS NOT NULL AND u.location IS NOT NULL AND u.gender IS NOT NULL AND a.activity_type IS NOT NULL
        AND length(u.location) <= 100 AND length(u.gender) <= 10 AND length(a.activity_type) <= 100),
d AS (SELECT DISTINCT day AS as_of FROM p),
s AS (SELECT as_of, location, activity_type, count(*) AS n, row_number() OVER (PARTITION BY as_of, location ORDER BY count(*) DESC, activity_type) AS r
    FROM d JOIN p ON day <= as_of GROUP BY as_of, location, activity_type),
m AS (SELECT as_of, location, user_id, count(*) AS n, row_number() OVER (PARTITION BY as_of, location ORDER BY count(*) DESC, user_id) AS r
    FROM d JOIN p ON day <= as_of GROUP BY as_of, location, user_id)
SELECT s.as_of, s.location AS city, activity_type AS popular_sport, s.n AS popular_sport_count, user_id AS most_active_user, m.n AS most_active_user_activity_count
FROM s JOIN m ON s.as_of = m.as_of AND s.location = m.location WHERE s.r = 1 AND m.r = 1
"""


def _last_sql(log_sql: str) -> str:
    return (
        "SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY CASE WHEN op = 'd' THEN before_id ELSE after_id END "
        f"ORDER BY source_file DESC, source_pos DESC, source_row DESC) AS r FROM ({log_sql}) WHERE op IN ('r', 'c', 'u', 'd')) WHERE r = 1 AND op <> 'd'"
    )


SPORT_DEMOGRAPHICS_SQL = f"""
WITH w AS (
    SELECT a.after_activity_type AS activity_type, u.after_gender AS gender, (floor(u.after_birth_year / 10) * 10)::INTEGER AS birth_decade,
        u.after_id AS user_id, a.after_duration AS duration, a.after_intensity AS intensity
    FROM ({_last_sql(S.USER_LOG)}) u JOIN ({_last_sql(S.ACTIVITY_LOG)}) a ON u.after_id = a.after_user_id
    WHERE a.after_id IS NOT NULL AND u.after_birth_year IS NOT NULL AND length(u.after_location) <= 100 AND length(u.after_gender) <= 10 AND length(a.after_activity_type) <= 100)
SELECT activity_type, gender, birth_decade, count(DISTINCT user_id) AS active_users, count(*) AS workouts, sum(coalesce(duration, 0))::BIGINT AS minutes,
    avg(intensity) AS mean_intensity
FROM w GROUP BY CUBE (activity_type, gender, birth_decade) HAVING count(*) > 0
"""
