"""Physical plan checks: one JSON parse per record, no Python in hot paths, no cartesian products."""

from changeflow.plans import decoding, enrichment, state
from tests.helpers import sf_dir


# The parse of a whole message in a plan; the rare second look at a number in a text field reads otherwise.
PARSE = "concat([, cast(value"


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_city_stats_plan(spark):
    plan = _plan(enrichment.city_stats(spark, sf_dir("sf0.01")))
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    # one parse per topic scan: the two topics, nothing duplicated into filters
    assert plan.count(PARSE) == 2
    assert "Expand" in plan


def test_decode_parses_once(spark):
    plan = _plan(decoding.decode_activity_messages(spark, sf_dir("sf0.01")))
    assert plan.count(PARSE) == 1
    assert not [line for line in plan.splitlines() if "Filter" in line and "from_json" in line]


def test_scan_prunes_columns(spark):
    df = enrichment.user_activity_from_exports(spark, sf_dir("sf0.01"))
    plan = _plan(df)
    assert "ReadSchema: struct<id:bigint,birth_year:int,location:string,gender:string>" in plan


def test_as_of_join_is_equi_join(spark):
    plan = _plan(state.user_activity_as_of(spark, sf_dir("sf0.01")))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_message_scan_reads_only_needed_columns(spark):
    plan = _plan(decoding.decode_user_messages(spark, sf_dir("sf0.01")))
    assert "ReadSchema: struct<value:binary>" in plan


def test_filters_reach_the_scan(spark):
    from changeflow.plans import exports

    plan = _plan(exports.orphan_activity(spark, sf_dir("sf0.01")))
    assert "PushedFilters: [IsNotNull(user_id)]" in plan


def test_leaders_aggregate_before_each_shuffle(spark):
    from changeflow.operators import leaders

    rows = enrichment.stored_user_activity(spark, sf_dir("sf0.01"))
    df = leaders.city_leaders(rows)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    lines = plan.splitlines()
    exchanges = [i for i, line in enumerate(lines) if "Exchange hashpartitioning(location" in line]
    assert exchanges
    for i in exchanges:
        below = "\n".join(lines[i + 1:i + 4])
        assert "partial_" in below, below


def test_current_join_parses_each_log_once(spark):
    plan = _plan(state.user_activity_current(spark, sf_dir("sf0.01")))
    assert plan.count(PARSE) == 2
