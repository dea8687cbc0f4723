"""Every batch plan against its DuckDB reference SQL, on sf0.01 and on the odd tables."""

import os

import pytest

from changeflow.plans import behaviour, decoding, delivery, enrichment, erasure, exports, history, loading, reconcile, state
from tests.helpers import assert_same, duck, sf_dir

PLANS = [
    (decoding, ["decode_user_messages", "decode_activity_messages", "user_change_log", "activity_change_log",
                "rejected_messages"]),
    (enrichment, ["user_activity", "sink_not_null_quarantine", "city_stats", "sport_counts", "user_counts",
                  "sport_ranks", "popular_sport", "most_active_user", "user_activity_from_exports",
                  "user_activity_deduped", "unmatched_activity", "late_user_matches"]),
    (state, ["apply_user_changes", "apply_activity_changes", "apply_deletes_cascade", "user_versions",
             "user_activity_as_of", "user_activity_current", "city_stats_current", "cascade_delete",
             "daily_city_activity"]),
    (delivery, ["dedupe_messages", "redelivery_report", "op_counts", "capture_lag_stats", "offset_coverage",
                "snapshot_completeness", "key_partition_check", "key_image_mismatch", "schema_drift_report",
                "land_change_log"]),
    (exports, ["user_count", "constraint_violations", "orphan_activity", "append_with_ids",
               "partitioned_table_scan", "user_profile", "activity_profile", "activity_timestamps",
               "location_variants", "hot_users"]),
    (behaviour, ["training_sessions", "signup_retention"]),
    (loading, ["load_source_tables"]),
    (reconcile, ["reconcile_exports"]),
    (history, ["city_stats_history", "sport_demographics"]),
    (erasure, ["erase_deleted_users"]),
]
CASES = [(m, n) for m, names in PLANS for n in names]
DIRS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=DIRS)
def data(request):
    d = sf_dir(request.param)
    if not os.path.isdir(d):
        pytest.skip(f"no {request.param} tables")
    return d, duck(d)


@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_plan_matches_reference_sql(spark, data, module, name):
    d, con = data
    df = getattr(module, name)(spark, d)
    assert_same(df, con, getattr(module, name.upper() + "_SQL"))


def test_city_stats_forms_agree(spark):
    """Grouping-set leaders equal the two rankings joined on the city."""
    from changeflow.operators import leaders

    rows = enrichment.stored_user_activity(spark, sf_dir("sf0.01"))
    a = leaders.city_leaders(rows)
    b = leaders.city_leaders_joined(rows)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("name", ["capture_lag_stats", "land_change_log", "user_change_log", "activity_change_log",
                                  "late_user_matches", "activity_profile", "redelivery_report"])
def test_results_do_not_depend_on_session_zone(spark, name):
    d = sf_dir("sf0.01")
    module = next(m for m, names in PLANS if name in names)
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        assert_same(getattr(module, name)(spark, d), duck(d), getattr(module, name.upper() + "_SQL"))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
