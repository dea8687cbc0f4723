"""Dense id assignment and parallel range scans, against brute force."""

import pytest
from pyspark.sql import functions as F

from changeflow.functions.ids import dense_ids
from changeflow.operators.ranges import range_predicates, scan_ranges
from changeflow.plans import exports
from changeflow.session import shared_dir
from tests.helpers import sf_dir, spark_rows


def test_dense_ids_follow_order(spark):
    shared_dir(spark)
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5003).alias("k"), F.col("id").alias("v"))
    out = dense_ids(df, [F.col("k")], 100, "seq", num_partitions=6).collect()
    by_key = sorted(out, key=lambda r: r.k)
    assert [r.seq for r in by_key] == list(range(101, 101 + 5000))


def test_append_with_ids(spark):
    d = sf_dir("sf0.01")
    new = exports.append_with_ids(spark, d).collect()
    acts = spark.read.parquet(f"{d}/activity_export.parquet")
    top = acts.agg(F.max("id")).first()[0]
    ups = spark.read.parquet(f"{d}/workout_uploads.parquet").collect()
    first = {}
    for u in ups:
        if u.upload_id not in first or u.received_at < first[u.upload_id].received_at:
            first[u.upload_id] = u
    order = sorted(first.values(), key=lambda u: (u.received_at, u.upload_id))
    assert sorted((r.id, r.upload_id) for r in new) == [(top + i + 1, u.upload_id) for i, u in enumerate(order)]


@pytest.mark.parametrize("n,lo,hi", [(1, 0, 0), (3, 1, 100), (8, 500, 600), (5, -10, 10 ** 9), (16, 2000, 1000)])
def test_range_scan_returns_every_row_once(spark, n, lo, hi):
    # made-up rows with repeated ids, nulls and ids outside the bounds
    rows = [(i % 97 if i % 11 else None, i) for i in range(3000)] + [(5, 1), (5, 1), (10 ** 10, 2), (-3, 3)]
    df = spark.createDataFrame(rows, "id bigint, v int")
    assert spark_rows(scan_ranges(df, "id", lo, hi, n)) == spark_rows(df)
    preds = range_predicates("id", lo, hi, n)
    union = None
    for p in preds:
        part = df.where(F.expr(p))
        union = part if union is None else union.unionAll(part)
    assert spark_rows(union) == spark_rows(df)


def test_partitioned_table_scan(spark):
    d = sf_dir("sf0.01")
    acts = spark.read.parquet(f"{d}/activity_export.parquet")
    for n in (1, 4, 13):
        assert spark_rows(exports.partitioned_table_scan(spark, d, ranges=n)) == spark_rows(acts)
