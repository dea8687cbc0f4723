"""Sessions of a user who owns most workouts, and loading twice. All rows are made up for the test."""

import datetime as dt
import os
import random

from changeflow.operators.intervals import with_merged_start
from changeflow.plans import loading, reconcile
from changeflow.schemas import USER_EXPORT_SCHEMA
from changeflow.sinks.tables import read_declared
from tests.helpers import sf_dir, spark_rows


def test_merged_intervals_equal_a_plain_loop(spark):
    rng, day = random.Random(2), dt.datetime(2026, 3, 2)
    rows = []
    for i in range(1500):
        start = day + dt.timedelta(minutes=rng.randrange(20_000))
        rows.append((1 if i % 4 else i, i, start, start + dt.timedelta(minutes=rng.choice([1, 5, 20, 5000 if i % 97 == 0 else 3]))))
    found = with_merged_start(spark.createDataFrame(rows, "user_id long, id long, start timestamp_ntz, end timestamp_ntz"), "user_id", "start", "end", "opened")
    expected, reached, opened = {}, {}, {}
    for user, i, start, end in sorted(rows, key=lambda r: r[2:]):
        if user not in reached or start > reached[user]:
            opened[user] = start
        reached[user] = max(end, reached.get(user, end))
        expected[i] = opened[user]
    assert {r.id: r.opened for r in found.collect()} == expected
    assert len({opened for i, opened in expected.items() if i % 4}) > 100


def test_loading_again_changes_nothing(spark, tmp_path):
    d = sf_dir("odd")
    runs = []
    for _ in range(2):
        report = spark_rows(loading.load_source_tables(spark, d, str(tmp_path)))
        tables = [spark_rows(read_declared(spark, os.path.join(tmp_path, name), schema)) for name, schema in (
            ("user", USER_EXPORT_SCHEMA), ("activity", loading.ACTIVITY_EXPORT_SCHEMA), ("user_refused", loading.REFUSED_SCHEMA), ("activity_refused", loading.REFUSED_SCHEMA))]
        runs.append((report, *tables))
    assert runs[0] == runs[1]
    _, users, workouts, _, _ = runs[0]
    loaded = [row[0] for row in users]
    assert max(users.values()) == 1 and len(set(loaded)) == len(loaded)
    assert {row[1] for row in workouts} - {None} <= set(loaded)


def test_each_finding_of_the_exports(spark):
    at = lambda day: dt.datetime(2026, 3, day, 12, tzinfo=dt.timezone.utc)
    history = [(1, "a", at(3), None), (2, "a", at(3), None), (3, "a", at(3), at(5)), (4, "a", at(3), at(12)), (4, "b", at(12), None), (5, "a", at(3), at(11)), (6, None, at(3), None), (7, "a", at(13), None)]
    export = [(2, "b"), (2, "a"), (3, "a"), (4, "b"), (4, "a"), (6, None), (8, "a")]
    deletes = [(3, at(5)), (5, at(11))]
    found = reconcile.findings(
        spark.createDataFrame(export, "id long, v string"), spark.createDataFrame(history, "id long, v string, valid_from timestamp, valid_to timestamp"),
        spark.createDataFrame(deletes, "id long, deleted_at timestamp"), ["v"], "2026-03-12")
    assert {tuple(r) for r in found.collect()} == {(1, "missing", 0, 1), (2, "different", 2, 1), (3, "unexpected", 1, 0), (8, "unexpected", 1, 0)}
