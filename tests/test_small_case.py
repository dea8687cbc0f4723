"""A small hand-checked case: five users, nine workouts (made-up values)."""

from pyspark.sql import functions as F

from changeflow.operators import changes as CH
from changeflow.operators import leaders as LD
from changeflow.operators.enrich import enrich
from changeflow.operators.quality import orphans

USERS = [(1, 1960, "München", "female"), (2, 2009, "München", "male"), (3, 1985, "Köln", "female"),
         (4, 1990, "Köln", "male"), (5, 1975, "Ulm", "male")]
ACTS = [(1, 1, "running", 0, 15), (2, 1, "hiking", 4, 134), (3, 1, "rowing", 2, 60), (4, 2, "yoga", 1, 30),
        (5, 2, "yoga", None, None), (6, 4, "swimming", 3, 45), (7, 3, "walking", 3, 45), (8, 99, "trx", 1, 20),
        (9, None, "trx", 1, 20)]


def frames(spark):
    u = spark.createDataFrame(USERS, "id bigint, birth_year int, location string, gender string")
    a = spark.createDataFrame(ACTS, "id bigint, user_id bigint, activity_type string, intensity int, duration int")
    return u, a


def test_join_drops_orphans_and_null_keys(spark):
    u, a = frames(spark)
    pairs = enrich(u, a)
    assert sorted(r.activity_id for r in pairs.collect()) == [1, 2, 3, 4, 5, 6, 7]


def test_city_stats_ties_and_independent_winners(spark):
    u, a = frames(spark)
    got = {r.city: tuple(r)[1:] for r in LD.city_leaders(enrich(u, a)).collect()}
    assert got == {"Köln": ("swimming", 1, 3, 1), "München": ("yoga", 2, 1, 3)}


def test_leaders_do_not_depend_on_partitioning(spark):
    u, a = frames(spark)
    pairs = enrich(u, a)
    one = sorted(LD.city_leaders(pairs.repartition(1)).collect())
    many = sorted(LD.city_leaders(pairs.repartition(7, "activity_id")).collect())
    assert one == many


def test_sink_rules(spark):
    pairs = spark.createDataFrame(
        [(1, 1, 1980, "x" * 101, "female", "yoga", 1, 1), (2, 2, None, "Ulm", "m" * 11, None, 1, 1),
         (3, 3, 1980, "Ulm", "male", "yoga", None, None)],
        "user_id bigint, activity_id bigint, birth_year int, location string, gender string, "
        "activity_type string, intensity int, duration int")
    rules = sorted((r.activity_id, r.rule) for r in LD.rejected_pairs(pairs).collect())
    assert rules == [(1, "long_location"), (2, "long_gender"), (2, "null_activity_type"), (2, "null_birth_year")]
    assert [r.activity_id for r in LD.stored_rows(pairs).collect()] == [3]


def test_orphans_and_cascade(spark):
    u, a = frames(spark)
    assert [r.id for r in orphans(a, u, "user_id").collect()] == [8]
    keys = spark.createDataFrame([(1,)], "id bigint")
    users_left = CH.remove_referencing(u, keys, "id")
    acts_left = CH.remove_referencing(a, keys, "user_id")
    assert sorted(r.id for r in users_left.collect()) == [2, 3, 4, 5]
    assert sorted(r.id for r in acts_left.collect()) == [4, 5, 6, 7, 8, 9]
    assert acts_left.where(F.col("user_id") == 1).count() == 0


def test_salted_join_equals_plain_join(spark):
    from changeflow.operators.enrich import hot_keys, salted_enrich
    from tests.helpers import spark_rows

    # made-up rows: user 1 holds most workouts and has two profile versions
    users = spark.createDataFrame(USERS + [(1, 1961, "Ulm", "female"), (None, 1999, "Ulm", "male")],
                                  "id bigint, birth_year int, location string, gender string")
    acts = spark.createDataFrame(ACTS + [(100 + i, 1, "run", i % 5, 30) for i in range(300)] + [(None, 1, "x", 1, 1)],
                                 "id bigint, user_id bigint, activity_type string, intensity int, duration int")
    hot = hot_keys(acts, share=0.2)
    assert [r.hot_key for r in hot.collect()] == [1]
    salted = salted_enrich(users, acts, hot)
    assert spark_rows(salted) == spark_rows(enrich(users, acts))
    assert salted.count() == 2 * (3 + 300 + 1) + 4


def test_versions_do_not_depend_on_segment_size(spark):
    from changeflow.operators.changelog import first_copies
    from changeflow.plans import common as C
    from tests.helpers import sf_dir, spark_rows

    log = first_copies(C.user_log(spark, sf_dir("sf0.01"), ["source_table"]))
    fields = ["birth_year", "location", "gender"]
    whole = CH.versions(log, fields)
    for size in (1, 1000, 50000):
        assert spark_rows(CH.versions(log, fields, bucket_bytes=size)) == spark_rows(whole)


def test_reset_table_keeps_types(spark):
    from changeflow.schemas import CITY_STATS_SCHEMA
    from changeflow.session import work_dir
    from changeflow.sinks.tables import reset_table

    path = work_dir(spark, "reset")
    reset_table(spark, path, CITY_STATS_SCHEMA)
    back = spark.read.parquet(path)
    assert back.count() == 0
    assert [f.dataType for f in back.schema.fields] == [f.dataType for f in CITY_STATS_SCHEMA.fields]


def test_command_line_lists_and_runs(spark, tmp_path):
    from changeflow.__main__ import available_jobs, main
    from tests.helpers import sf_dir

    found = available_jobs()
    assert {"city_stats", "user_activity", "stream_user_activity", "apply_user_changes"} <= set(found)
    out = str(tmp_path / "user_count")
    assert main(["run", "user_count", "--data", sf_dir("sf0.01"), "--out", out]) == 0
    assert spark.read.parquet(out).count() == 1


def test_hot_keys_have_a_size_bound(spark):
    from changeflow.operators.enrich import hot_keys

    # made-up workouts: 1000 users with equal shares, one user with a third of all rows
    rows = [(i, i % 1000) for i in range(3000)] + [(10_000 + i, 7777) for i in range(1500)]
    acts = spark.createDataFrame(rows, "id bigint, user_id bigint")
    for share in (0.3, 0.01, 0.0005):
        got = [r.hot_key for r in hot_keys(acts, share=share).collect()]
        assert len(got) <= 1 / share
        assert 7777 in got
    assert [r.hot_key for r in hot_keys(acts, share=0.3).collect()] == [7777]
