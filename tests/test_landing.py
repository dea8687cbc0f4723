"""Landing the topics as change-log tables: reruns replace, staging is removed."""

import os

from changeflow.plans import delivery
from changeflow.session import work_dir
from tests.helpers import sf_dir, spark_rows


def test_rerun_leaves_tables_unchanged(spark):
    d = sf_dir("sf0.01")
    out = work_dir(spark, "landing-test")
    first = spark_rows(delivery.land_change_log(spark, d, out))
    tables = {n: spark_rows(spark.read.parquet(os.path.join(out, n)))
              for n in ("user_log", "activity_log", "user_quarantine", "activity_quarantine")}
    again = spark_rows(delivery.land_change_log(spark, d, out))
    assert again == first
    for n, rows in tables.items():
        assert spark_rows(spark.read.parquet(os.path.join(out, n))) == rows, n
    parent = os.path.dirname(out.replace("file:", ""))
    assert not [f for f in os.listdir(parent) if f.startswith("land_change_log_staging")]


def test_sink_job_writes_accepted_and_quarantined_pairs(spark):
    from changeflow.plans import enrichment

    d = sf_dir("sf0.01")
    out = work_dir(spark, "sink-test")
    quarantine = enrichment.sink_not_null_quarantine(spark, d, out)
    accepted = spark.read.parquet(os.path.join(out, "user_activity"))
    assert spark_rows(accepted) == spark_rows(enrichment.stored_user_activity(spark, d))
    assert quarantine.count() > 0
    parent = os.path.dirname(out.replace("file:", ""))
    assert not [f for f in os.listdir(parent) if f.startswith("sink_staging")]


def test_current_tables_are_written(spark):
    from changeflow.plans import state

    d = sf_dir("sf0.01")
    path = work_dir(spark, "current-users-test")
    back = state.apply_user_changes(spark, d, path)
    assert spark_rows(spark.read.parquet(path)) == spark_rows(back) == spark_rows(state.live_users(spark, d))
