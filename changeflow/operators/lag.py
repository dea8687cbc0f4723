"""Capture lag: connector capture time minus source commit time, per change."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changeflow.functions.clock import utc_date


def with_lag(log: DataFrame) -> DataFrame:
    """Add lag_ms and source_date (UTC date of the source commit time).

    ``log`` carries source_ms and capture_ms (epoch milliseconds).
    """
    return log.withColumn("lag_ms", F.col("capture_ms") - F.col("source_ms")).withColumn(
        "source_date", utc_date(F.col("source_ts"))
    )


#: Lags are summed in ranges of so many milliseconds, so that a day with any number of lags fits its tasks.
LAG_RANGE_MS = 60_000


def lag_stats(log: DataFrame) -> DataFrame:
    """Per topic and source date: changes, min, max, mean and exact p50 / p99 lag.

    The percentiles are discrete (the smallest lag with at least that share of
    rows at or below it). Rows are counted per lag, and the counts added up in
    two steps: over the ranges of a day, then over the lags within each range.
    """
    day, whole = ["topic", "source_date"], ["topic", "source_date", "_range"]
    lagged = with_lag(log).where(F.col("lag_ms").isNotNull())
    counts = lagged.groupBy(*day, "lag_ms").agg(F.count(F.lit(1)).alias("_n")).withColumn("_range", F.floor(F.col("lag_ms") / LAG_RANGE_MS))
    earlier = Window.partitionBy(*day).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    per_range = counts.groupBy(*whole).agg(F.sum("_n").alias("_rows")).select(
        *whole, F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"),
        F.sum("_rows").over(Window.partitionBy(*day)).alias("_total"))
    up_to = F.sum("_n").over(Window.partitionBy(*whole).orderBy("lag_ms"))
    c, r = counts.withColumn("_up_to", up_to).alias("c"), per_range.alias("r")
    same = (F.col("c.topic").eqNullSafe(F.col("r.topic")) & F.col("c.source_date").eqNullSafe(F.col("r.source_date"))
            & (F.col("c._range") == F.col("r._range")))
    reached = F.col("_before") + F.col("_up_to")
    quantiles = c.join(r, same).groupBy("c.topic", "c.source_date").agg(*[
        F.min(F.when(reached * 100 >= F.col("_total") * q, F.col("lag_ms"))).alias(f"p{q}_lag_ms") for q in (50, 99)]).alias("q")
    stats = with_lag(log).groupBy(*day).agg(
        F.count(F.lit(1)).alias("changes"), F.min("lag_ms").alias("min_lag_ms"), F.max("lag_ms").alias("max_lag_ms"), F.avg("lag_ms").alias("avg_lag_ms")).alias("s")
    of_day = F.col("s.topic").eqNullSafe(F.col("q.topic")) & F.col("s.source_date").eqNullSafe(F.col("q.source_date"))
    return stats.join(quantiles, of_day, "left").select("s.*", "p50_lag_ms", "p99_lag_ms")


def lag_quantiles_approx(log: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per topic and source date: exact count, approximate p50 / p99 lag.

    ``percentile_approx`` keeps a fixed-size sketch per group, so the memory
    per group does not grow with the data; its rank error is about
    n / ``accuracy``.
    """
    lagged = with_lag(log)
    q = F.percentile_approx("lag_ms", [0.5, 0.99], accuracy)
    return lagged.groupBy("topic", "source_date").agg(F.count(F.lit(1)).alias("changes"), q.alias("_q")).select(
        "topic", "source_date", "changes",
        F.col("_q")[0].cast("bigint").alias("p50_lag_ms"),
        F.col("_q")[1].cast("bigint").alias("p99_lag_ms"),
    )
