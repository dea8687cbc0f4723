"""Approximate queries stay within their stated error bounds (checked against exact counts)."""

from pyspark.sql import functions as F

from changeflow.operators import leaders as LD
from changeflow.plans import delivery, enrichment
from tests.helpers import sf_dir


def test_approx_distinct_users(spark):
    rows = enrichment.stored_user_activity(spark, sf_dir("sf0.1"))
    exact = {r.location: r.n for r in rows.groupBy("location").agg(F.count_distinct("user_id").alias("n")).collect()}
    approx = {r.location: r.approx_users for r in LD.approx_distinct_users(rows).collect()}
    assert approx.keys() == exact.keys()
    for loc, n in exact.items():
        assert abs(approx[loc] - n) <= 0.05 * n + 1


def test_approx_city_leaders(spark):
    rows = enrichment.stored_user_activity(spark, sf_dir("sf0.1"))
    sports = {(r.location, r.activity_type): r["count"] for r in LD.sport_counts(rows).collect()}
    users = {(r.location, r.user_id): r["count"] for r in LD.user_counts(rows).collect()}
    totals = {r.location: r.n for r in rows.groupBy("location").agg(F.count(F.lit(1)).alias("n")).collect()}
    for r in LD.approx_city_leaders(rows).collect():
        n = totals[r.city]
        best_sport = max(v for (c, _), v in sports.items() if c == r.city)
        best_user = max(v for (c, _), v in users.items() if c == r.city)
        true_sport = sports[(r.city, r.popular_sport)]
        true_user = users[(r.city, r.most_active_user)]
        assert true_sport >= best_sport - 0.01 * n and abs(r.popular_sport_count - true_sport) <= 0.01 * n
        assert true_user >= best_user - 0.01 * n and abs(r.most_active_user_activity_count - true_user) <= 0.01 * n


def test_approx_lag_quantiles_rank_error(spark):
    d = sf_dir("sf0.1")
    log = delivery.both_logs(spark, d, ["source_ms", "capture_ms"])
    lag = log.select("topic", F.to_date("source_ts").alias("source_date"),
                     (F.col("capture_ms") - F.col("source_ms")).alias("lag")).collect()
    groups = {}
    for r in lag:
        groups.setdefault((r.topic, r.source_date), []).append(r.lag)
    for r in delivery.capture_lag_quantiles_approx(spark, d).collect():
        values = sorted(groups[(r.topic, r.source_date)])
        n = len(values)
        assert r.changes == n
        for q, got in [(0.5, r.p50_lag_ms), (0.99, r.p99_lag_ms)]:
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_leaders_of_a_city_where_nobody_stands_out(spark):
    rows = spark.range(100_000).select(F.lit("Ulm").alias("location"), F.col("id").cast("string").alias("activity_type"), F.col("id").alias("user_id"))
    [r] = LD.approx_city_leaders(rows).collect()
    assert r.city == "Ulm" and r.popular_sport is not None and r.popular_sport_count <= 1000
    assert r.most_active_user is not None and r.most_active_user_activity_count <= 1000
