"""The jobs on streams, run to completion over the landed tables, equal their batch results."""

import pytest

from changeflow.plans import behaviour, decoding, delivery, enrichment, state
from changeflow.streams import jobs
from tests.helpers import assert_same, duck, sf_dir

CASES = [
    ("stream_user_activity", enrichment.USER_ACTIVITY_SQL),
    ("enrich_changes_to_table", enrichment.STORED_USER_ACTIVITY_SQL),
    ("compact_user_activity", enrichment.STORED_USER_ACTIVITY_SQL),
    ("enrich_changes_to_console", enrichment.USER_ACTIVITY_SQL),
    ("city_stats_refresh", enrichment.CITY_STATS_SQL),
    ("user_activity_stream_static", enrichment.USER_ACTIVITY_STREAM_STATIC_SQL),
    ("stream_change_log_landing", delivery.LANDED_RECORDS_SQL),
    ("stream_rejected_messages", decoding.REJECTED_MESSAGES_SQL),
    ("stream_op_counts", delivery.OP_COUNTS_SQL),
    ("stream_dedupe_messages", delivery.PASSED_RECORDS_SQL),
    ("stream_apply_user_changes", state.APPLY_USER_CHANGES_SQL),
    ("stream_city_stats", enrichment.CITY_STATS_SQL),
    ("stream_sport_trends", behaviour.SPORT_TRENDS_SQL),
    ("sync_user_activity", enrichment.SYNC_USER_ACTIVITY_SQL),
    ("stream_training_reminders", behaviour.TRAINING_REMINDERS_SQL),
    ("join_state_usage", enrichment.JOIN_STATE_USAGE_SQL),
]


@pytest.fixture(scope="module")
def data():
    d = sf_dir("sf0.01")
    return d, duck(d)


@pytest.mark.parametrize("name,sql", CASES, ids=[n for n, _ in CASES])
def test_stream_job_matches_batch_result(spark, data, name, sql):
    d, con = data
    assert_same(getattr(jobs, name)(spark, d), con, sql)


@pytest.mark.parametrize("name", ["sync_user_activity", "stream_training_reminders"])
def test_corrected_tables_on_odd_records(spark, name):
    d = sf_dir("odd")
    assert_same(getattr(jobs, name)(spark, d), duck(d), dict(CASES)[name])


def test_synthetic_stream_draws_existing_users(spark, data):
    d, _ = data
    rows = jobs.synthetic_activity_stream(spark, d, batches=2, rows_per_second=500, seconds=1.0)
    users = {r.id for r in spark.read.parquet(f"{d}/user_export.parquet").select("id").collect()}
    got = rows.collect()
    assert len(got) >= 1000 and len(got) % 500 == 0 and {r.user_id for r in got} <= users


@pytest.mark.parametrize("name", ["enrich_changes_to_table", "stream_rejected_messages"])
def test_tables_of_many_files_stream_whole(spark, data, name, tmp_path):
    d, con = data
    for table in ("user_messages", "activity_messages"):
        spark.read.parquet(f"{d}/{table}.parquet").repartition(5).write.parquet(str(tmp_path / f"{table}.parquet"))
    assert_same(getattr(jobs, name)(spark, str(tmp_path)), con, dict(CASES)[name])


def test_micro_batches_do_not_grow_with_the_files(spark, tmp_path):
    for table in ("user_messages", "activity_messages"):
        spark.read.parquet(f"{sf_dir('sf0.001')}/{table}.parquet").repartition(20).write.parquet(str(tmp_path / f"{table}.parquet"))
    for stream in jobs.topic_streams(spark, str(tmp_path), micro_batches=4):
        query = stream.writeStream.format("noop").trigger(availableNow=True).start()
        query.awaitTermination()
        assert len(query.recentProgress) == 4 and sum(p.numInputRows for p in query.recentProgress) > 0


def test_empty_topics(spark, tmp_path):
    for table in ("user_messages", "activity_messages", "user_export", "activity_export"):
        spark.read.parquet(f"{sf_dir('sf0.001')}/{table}.parquet").limit(0).write.parquet(str(tmp_path / f"{table}.parquet"))
    for name, _ in CASES:
        found = getattr(jobs, name)(spark, str(tmp_path))
        assert found.columns and found.collect() == [], name
