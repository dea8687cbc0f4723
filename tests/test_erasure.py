"""Erasing deleted users: nothing of them is left, all else stays, and a run that stopped can be finished."""

import os

import pytest
from pyspark.sql import functions as F

from changeflow.plans import erasure
from changeflow.plans.delivery import land_change_log
from changeflow.schemas import CITY_STATS_SCHEMA
from changeflow.sinks import erasure as sink
from changeflow.sinks.tables import read_declared
from changeflow.streams.jobs import store_user_activity
from tests.helpers import sf_dir, spark_rows

TABLES = {"logs/user_log": ["before_id", "after_id"], "logs/activity_log": ["before_user_id", "after_user_id"], "user_activity": ["user_id"], "quarantine": ["user_id"]}


def test_erased_users_leave_no_row_behind(spark, tmp_path, monkeypatch):
    d, work = sf_dir("sf0.01"), str(tmp_path)
    land_change_log(spark, d, os.path.join(work, "logs"))
    store_user_activity(spark, d, work)
    rows_of = lambda name: spark.read.parquet(os.path.join(work, name)).collect()
    before = {name: rows_of(name) for name in TABLES}

    writes, write_table = [], sink.write_table

    def stop_at_third(*args):
        writes.append(1)
        if len(writes) == 3:
            raise OSError("made up for the test")
        write_table(*args)

    monkeypatch.setattr(sink, "write_table", stop_at_third)
    with pytest.raises(OSError):
        erasure.erase_users(spark, os.path.join(work, "logs"), work)
    receipts = erasure.erase_users(spark, os.path.join(work, "logs"), work)
    users = {r.user_id for r in receipts.collect()}
    assert users
    for name, columns in TABLES.items():
        stays = [r for r in before[name] if not {r[c] for c in columns} & users]
        assert sorted(map(str, rows_of(name))) == sorted(map(str, stays)), name
    assert all(len(before[name]) > len(rows_of(name)) for name in ("logs/user_log", "logs/activity_log", "user_activity"))
    text = spark.read.parquet(os.path.join(work, "logs", "user_quarantine")).select(F.explode(erasure.ids_in_text("raw", "id")).alias("id"))
    assert not {r.id for r in text.collect()} & users
    leaders = read_declared(spark, os.path.join(work, "city_stats"), CITY_STATS_SCHEMA)
    assert leaders.count() and not {r.most_active_user for r in leaders.collect()} & users
    again = erasure.erase_users(spark, os.path.join(work, "logs"), work)
    assert spark_rows(again) == spark_rows(receipts)
