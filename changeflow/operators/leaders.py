"""Per-city leaderboards over the stored user_activity rows.

The most popular sport and the most active user of a city are both
"most frequent item per group" with ties going to the smallest item. The
leaders are taken with ``min(struct(-count, item))`` per group, a plain
aggregate with map-side partial aggregation, so a city holding a large share
of all rows never lands whole in one task. ``city_leaders`` computes both
winners from one scan with grouping sets instead of two scans and a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changeflow.schemas import (
    CITY_STATS_COLUMNS,
    USER_ACTIVITY_MAX_LENGTH,
    USER_ACTIVITY_NOT_NULL,
)


def sink_rules(df: DataFrame) -> Column:
    """Array of the user_activity table rules a pair breaks (empty when stored).

    'null_<column>' for each NOT NULL column that is null; 'long_<column>' for
    a VARCHAR column over its length in code points.
    """
    checks = [F.when(df[c].isNull(), F.lit(f"null_{c}")) for c in USER_ACTIVITY_NOT_NULL]
    checks += [
        F.when(F.char_length(df[c]) > n, F.lit(f"long_{c}")) for c, n in USER_ACTIVITY_MAX_LENGTH.items()
    ]
    return F.filter(F.array(*checks), lambda x: x.isNotNull())


def sink_accepts(df: DataFrame) -> Column:
    """True for pairs the user_activity table stores."""
    cond = None
    for c in USER_ACTIVITY_NOT_NULL:
        term = df[c].isNotNull()
        cond = term if cond is None else cond & term
    for c, n in USER_ACTIVITY_MAX_LENGTH.items():
        cond = cond & (F.char_length(df[c]) <= n)
    return cond


def stored_rows(pairs: DataFrame) -> DataFrame:
    """The pairs that pass the user_activity table's NOT NULL and length limits."""
    return pairs.where(sink_accepts(pairs))


def rejected_pairs(pairs: DataFrame) -> DataFrame:
    """One row per pair and broken sink rule, with the rule's name."""
    return pairs.select(*pairs.columns, F.explode(sink_rules(pairs)).alias("rule"))


def sport_counts(rows: DataFrame) -> DataFrame:
    """Rows per (location, activity_type), repeats included."""
    return rows.groupBy("location", "activity_type").agg(F.count(F.lit(1)).alias("count"))


def user_counts(rows: DataFrame) -> DataFrame:
    """Rows per (location, user_id): activity is the number of workouts."""
    return rows.groupBy("location", "user_id").agg(F.count(F.lit(1)).alias("count"))


def sport_ranks(rows: DataFrame) -> DataFrame:
    """Dense-free ranks 1, 2, ... of sports within a city by count, ties by name."""
    counts = sport_counts(rows)
    w = Window.partitionBy("location").orderBy(F.col("count").desc(), F.col("activity_type").asc_nulls_last())
    return counts.withColumn("rank", F.row_number().over(w))


def most_frequent(counts: DataFrame, group: str, item: str, count: str = "count") -> DataFrame:
    """Per group, the item with the largest count; ties go to the smallest item."""
    best = F.min(F.struct((-F.col(count)).alias("neg"), F.col(item).alias("item")))
    return counts.groupBy(group).agg(best.alias("_b")).select(
        group, F.col("_b.item").alias(item), (-F.col("_b.neg")).alias(count)
    )


def popular_sport(rows: DataFrame) -> DataFrame:
    """location, popular_sport, popular_sport_count."""
    top = most_frequent(sport_counts(rows), "location", "activity_type")
    return top.select(
        "location",
        F.col("activity_type").alias("popular_sport"),
        F.col("count").alias("popular_sport_count"),
    )


def most_active_user(rows: DataFrame) -> DataFrame:
    """city, most_active_user, most_active_user_activity_count."""
    top = most_frequent(user_counts(rows), "location", "user_id")
    return top.select(
        F.col("location").alias("city"),
        F.col("user_id").alias("most_active_user"),
        F.col("count").alias("most_active_user_activity_count"),
    )


def city_leaders(rows: DataFrame) -> DataFrame:
    """Per city the most popular sport and the most active user, from one scan.

    Grouping sets count (location, activity_type) and (location, user_id) in
    one aggregation (Expand runs map-side before the partial aggregate); a
    second aggregation per location picks both winners. Rows with a null
    location are left out, as an inner join of the two winners would do.
    """
    rows = rows.where(F.col("location").isNotNull())
    counted = rows.groupingSets(
        [["location", "activity_type"], ["location", "user_id"]], "location", "activity_type", "user_id"
    ).agg(F.count(F.lit(1)).alias("n"), F.grouping_id().alias("gid"))
    # grouping_id bit order follows the grouping columns: location, activity_type, user_id.
    by_sport = F.col("gid") == 1
    by_user = F.col("gid") == 2
    best_sport = F.min(F.when(by_sport, F.struct((-F.col("n")).alias("neg"), F.col("activity_type").alias("item"))))
    best_user = F.min(F.when(by_user, F.struct((-F.col("n")).alias("neg"), F.col("user_id").alias("item"))))
    leaders = counted.groupBy("location").agg(best_sport.alias("s"), best_user.alias("u"))
    return leaders.select(
        F.col("location").alias("city"),
        F.col("s.item").alias("popular_sport"),
        (-F.col("s.neg")).alias("popular_sport_count"),
        F.col("u.item").alias("most_active_user"),
        (-F.col("u.neg")).alias("most_active_user_activity_count"),
    ).select(*CITY_STATS_COLUMNS)


def city_leaders_joined(rows: DataFrame) -> DataFrame:
    """The same leaders as two separate rankings joined on the city (the
    classic formulation; kept to cross-check :func:`city_leaders`)."""
    sport = popular_sport(rows)
    user = most_active_user(rows)
    joined = sport.join(user, sport["location"] == user["city"], "inner")
    return joined.select(*CITY_STATS_COLUMNS)


def approx_city_leaders(rows: DataFrame, max_items_tracked: int = 10000) -> DataFrame:
    """Approximate leaders from frequent-item sketches, one aggregation per city.

    ``approx_top_k`` keeps a bounded sketch per city and merges partial
    sketches, so no (city, user) shuffle is needed. With ``max_items_tracked``
    items the count error stays well below 1% of a city's rows. Where nothing
    stands out, the sketch names no item; then any item is within the error,
    and the smallest is reported with the count 1.
    """
    def top(column: str) -> Column:
        found = F.get(F.expr(f"approx_top_k({column}, 1, {max_items_tracked})"), F.lit(0))
        return F.coalesce(found, F.struct(F.min(column).alias("item"), F.lit(1).cast("bigint").alias("count")))

    agg = rows.where(F.col("location").isNotNull()).groupBy("location").agg(
        top("activity_type").alias("s"), top("user_id").alias("u")
    )
    return agg.select(
        F.col("location").alias("city"),
        F.col("s.item").alias("popular_sport"),
        F.col("s.count").cast("bigint").alias("popular_sport_count"),
        F.col("u.item").cast("bigint").alias("most_active_user"),
        F.col("u.count").cast("bigint").alias("most_active_user_activity_count"),
    )


def approx_distinct_users(rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct users per location (relative sd ``rsd``)."""
    return rows.groupBy("location").agg(F.approx_count_distinct("user_id", rsd).alias("approx_users"))
