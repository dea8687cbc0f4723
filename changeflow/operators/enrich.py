"""Enrich workouts with user profiles.

``enrich`` is the equi-join of user row images to activity row images on
``users.id = activities.user_id``. On two streams Spark plans it as a
symmetric hash join whose state is never evicted, so a user arriving after its
workouts still matches; on batch inputs it is a shuffle (or AQE-chosen
broadcast) join whose skewed partitions AQE splits. Null keys never match and
repeated images multiply rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeflow.schemas import USER_ACTIVITY_COLUMNS


def enrich(users: DataFrame, activities: DataFrame, extra_activity_columns: list[str] | None = None) -> DataFrame:
    """Pair every user image with every activity image of that user.

    users: id, birth_year, location, gender; activities: id, user_id,
    activity_type, intensity, duration (plus ``extra_activity_columns``).
    Returns user_id, activity_id, birth_year, location, gender, activity_type,
    intensity, duration[, extras].
    """
    extra = extra_activity_columns or []
    u = users.select(F.col("id").alias("_uid"), "birth_year", "location", "gender")
    a = activities.select(
        F.col("id").alias("activity_id"), "user_id", "activity_type", "intensity", "duration", *extra
    )
    joined = a.join(u, a["user_id"] == u["_uid"], "inner")
    return joined.select(*USER_ACTIVITY_COLUMNS, *extra)


def hot_keys(activities: DataFrame, key: str = "user_id", share: float | None = None) -> DataFrame:
    """Keys holding at least ``share`` of all rows (nulls excluded): hot_key, rows, salts.

    By default a key is hot when it fills a shuffle partition by itself, and
    ``salts`` is how many partitions its rows would fill. At most ``1 / share``
    keys can qualify, so the result has a proven size bound and may be
    broadcast. Counting is a partially aggregated group-by.
    """
    share = share or 1 / int(activities.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = activities.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
    total = counts.agg(F.sum("rows").alias("_total"))
    # Nulls are left out after the join: so both sides are the same aggregation, and Spark reads the workouts once.
    filled = F.when(F.col(key).isNotNull(), F.col("rows"))
    return counts.crossJoin(F.broadcast(total)).where(filled >= F.col("_total") * share).select(
        F.col(key).alias("hot_key"), "rows", F.ceil(F.col("rows") / (F.col("_total") * share)).cast("bigint").alias("salts")
    )


def salted(rows: DataFrame, key: str, spread_by: str, hot: DataFrame) -> DataFrame:
    """Add ``_salt``: a hot key's rows are spread over its salts by a hash of ``spread_by``.

    The same row gets the same salt on every replay; other keys have salt 0.
    """
    h = F.broadcast(hot.select(F.col("hot_key").alias("_hot"), F.col("salts").alias("_salts")))
    salt = F.coalesce(F.pmod(F.xxhash64(spread_by), F.col("_salts")), F.lit(0)).cast("bigint")
    return rows.join(h, F.col(key) == F.col("_hot"), "left").withColumn("_salt", salt).drop("_hot", "_salts")


def salted_copies(keys: DataFrame, key: str, hot: DataFrame) -> DataFrame:
    """Repeat each row of a hot key once for each of its salts, in ``_key_salt``."""
    h = F.broadcast(hot.select(F.col("hot_key").alias("_hot"), F.col("salts").alias("_salts")))
    salts = F.explode(F.sequence(F.lit(0).cast("bigint"), F.coalesce(F.col("_salts"), F.lit(1)) - 1))
    return keys.join(h, F.col(key) == F.col("_hot"), "left").withColumn("_key_salt", salts).drop("_hot", "_salts")


def salted_enrich(users: DataFrame, activities: DataFrame, hot: DataFrame,
                  extra_activity_columns: list[str] | None = None) -> DataFrame:
    """:func:`enrich` with each hot user's workouts spread over several join keys.

    ``hot`` comes from :func:`hot_keys`. A hot user's images are repeated once
    per salt, so every pair still meets exactly once, but a user holding a large
    share of all workouts no longer sits in one join (or join-state) partition.
    """
    extra = extra_activity_columns or []
    a = salted(activities.select(
        F.col("id").alias("activity_id"), "user_id", "activity_type", "intensity", "duration", *extra
    ), "user_id", "activity_id", hot)
    u = salted_copies(users.select(F.col("id").alias("_uid"), "birth_year", "location", "gender"), "_uid", hot)
    joined = a.join(u, (a["user_id"] == u["_uid"]) & (a["_salt"] == u["_key_salt"]), "inner")
    return joined.select(*USER_ACTIVITY_COLUMNS, *extra)
