"""Jobs on streams equal their batch forms for any micro-batch split, across restarts.

Records are made up for the tests (see tests/messages.py). Each step writes
new files into the input folders and runs the job until drained on the same
checkpoint, as a restart would.
"""

import lzma
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from changeflow.operators import changelog as L
from changeflow.operators import leaders as LD
from changeflow.operators.enrich import enrich
from changeflow.operators.quality import rejected_records
from changeflow.session import shared_dir
from changeflow.schemas import ACTIVITY_FIELDS, CITY_STATS_SCHEMA, USER_ACTIVITY_COLUMNS, USER_ACTIVITY_SCHEMA, USER_FIELDS
from changeflow.sinks import buckets, compaction, versions
from changeflow.sinks.tables import own_batches, read_batches, read_declared, replace_table, write_batch
from changeflow.streams import enrich as EN
from changeflow.streams import landing as LA
from changeflow.streams import reminders as RM
from changeflow.streams import sync as SY
from changeflow.streams import tables as TB
from changeflow.streams import trends as TR
from tests.helpers import spark_rows
from tests.messages import ACTIVITY_TOPIC, USER_TOPIC, Topic, activity, envelope, user


class Feed:
    """Two input folders that receive one parquet file per step."""

    def __init__(self, spark):
        self.spark = spark
        self.root = tempfile.mkdtemp(prefix="feed-", dir=shared_dir(spark).replace("file:", ""))
        self.users, self.acts = Topic(USER_TOPIC), Topic(ACTIVITY_TOPIC)
        self.step = 0
        self.seen = {USER_TOPIC: 0, ACTIVITY_TOPIC: 0}

    def push(self):
        for topic, name in ((self.users, "u"), (self.acts, "a")):
            new = topic.rows[self.seen[topic.topic]:]
            self.seen[topic.topic] = len(topic.rows)
            if new:
                topic.frame(self.spark, new).coalesce(1).write.parquet(os.path.join(self.root, name, f"s{self.step}"))
        self.step += 1

    def streams(self):
        for name in ("u", "a"):
            os.makedirs(os.path.join(self.root, name), exist_ok=True)
        u = self.spark.readStream.schema(self._schema()).option("recursiveFileLookup", "true").parquet(
            os.path.join(self.root, "u"))
        a = self.spark.readStream.schema(self._schema()).option("recursiveFileLookup", "true").parquet(
            os.path.join(self.root, "a"))
        return u, a

    def _schema(self):
        from changeflow.schemas import MESSAGE_SCHEMA

        return MESSAGE_SCHEMA

    def all_records(self):
        return self.users.frame(self.spark), self.acts.frame(self.spark)

    def path(self, name):
        return os.path.join(self.root, name)


def drain(query):
    query.awaitTermination()
    assert query.exception() is None


DRAIN = {"availableNow": True}


def schedule(feed):
    """The arrival schedule: late user, update, delete, later workouts."""
    u, a = feed.users, feed.acts
    yield lambda: (u.add(envelope("c", "user", after=user(1, 1980, "Ulm", "male"), pos=1)),
                   a.add(envelope("c", "activity", after=activity(10, 1, "run", 1, 30), pos=2)),
                   a.add(envelope("c", "activity", after=activity(11, 2, "yoga", 1, 30), pos=3)))
    yield lambda: u.add(envelope("c", "user", after=user(2, 1990, "Bonn", "female"), pos=4))
    yield lambda: u.add(envelope("u", "user", before=user(1, 1980, "Ulm", "male"),
                                 after=user(1, 1980, "Essen", "male"), pos=5))
    yield lambda: (u.add(envelope("d", "user", before=user(2, 1990, "Bonn", "female"), pos=6)),
                   a.add(envelope("c", "activity", after=activity(12, 2, "yoga", 2, 40), pos=7)))
    yield lambda: a.add(envelope("c", "activity", after=activity(13, 1, "run", 3, 50), pos=8))
    yield lambda: None


def test_stream_join_schedule(spark):
    feed = Feed(spark)
    out, ckpt = feed.path("out"), feed.path("ckpt")
    seen = []
    expected_new = [{(1, 10, "Ulm")}, {(2, 11, "Bonn")}, {(1, 10, "Essen")}, {(2, 12, "Bonn")},
                    {(1, 13, "Ulm"), (1, 13, "Essen")}, set()]
    for step, want in zip(schedule(feed), expected_new):
        step()
        feed.push()
        u, a = feed.streams()
        drain(EN.to_files(u, a, out, ckpt, DRAIN))
        rows = [(r.user_id, r.activity_id, r.location) for r in spark.read.schema(USER_ACTIVITY_SCHEMA).parquet(out).collect()]
        new = sorted(rows)
        for r in seen:
            new.remove(r)
        assert set(new) == want and len(new) == len(want)
        seen = sorted(rows)
    users, acts = feed.all_records()
    batch = enrich(L.decode_images(users, USER_FIELDS), L.decode_images(acts, ACTIVITY_FIELDS))
    assert spark_rows(spark.read.schema(USER_ACTIVITY_SCHEMA).parquet(out)) == spark_rows(batch)


def test_table_sink_is_idempotent_per_batch(spark):
    path = os.path.join(tempfile.mkdtemp(dir=shared_dir(spark).replace("file:", "")), "t")
    df = spark.createDataFrame([(1, 2, 1980, "Ulm", "m", "run", 1, 1)], USER_ACTIVITY_SCHEMA)
    write = EN.table_writer(path, path + "_q")
    write(df, 0)
    write(df, 1)
    write(df, 1)  # replayed batch
    assert read_batches(spark, path).count() == 2


def test_enrich_to_table_restarts_and_quarantine(spark):
    feed = Feed(spark)
    table, quarantine, ckpt = feed.path("t"), feed.path("q"), feed.path("c")
    for step in schedule(feed):
        step()
        # a workout whose sport name is too long for the table (made up)
        feed.acts.add(envelope("c", "activity", after=activity(100 + feed.step, 1, "x" * 101, 1, 1), pos=50))
        feed.push()
        u, a = feed.streams()
        drain(EN.to_table(u, a, table, quarantine, ckpt, DRAIN))
    users, acts = feed.all_records()
    pairs = enrich(L.decode_images(users, USER_FIELDS), L.decode_images(acts, ACTIVITY_FIELDS))
    got = read_batches(spark, table).select(*USER_ACTIVITY_COLUMNS)
    assert spark_rows(got) == spark_rows(LD.stored_rows(pairs))
    q = read_batches(spark, quarantine).select(*USER_ACTIVITY_COLUMNS, "rule")
    assert spark_rows(q) == spark_rows(LD.rejected_pairs(pairs))


def test_landing_rejects_and_counts(spark):
    feed = Feed(spark)
    for step in schedule(feed):
        step()
        feed.users.add(None).add(b"{broken")  # a tombstone and a junk record (made up)
        feed.acts.add(b"junk")
        feed.push()
        u, a = feed.streams()
        records = u.unionByName(a)
        drain(LA.land(records, feed.path("land"), feed.path("c1"), trigger=DRAIN))
        u, a = feed.streams()
        drain(LA.rejects(u.unionByName(a), feed.path("rej"), feed.path("c2"), trigger=DRAIN))
        u, a = feed.streams()
        drain(LA.op_counts(u.unionByName(a), feed.path("ops"), feed.path("c3"), trigger=DRAIN))
    users, acts = feed.all_records()
    landed = read_batches(spark, os.path.join(feed.path("land"), "user_log")).select(*L.log_columns(USER_FIELDS))
    assert spark_rows(landed) == spark_rows(L.change_log(users, USER_FIELDS).select(*L.log_columns(USER_FIELDS)))
    rej = spark.read.parquet(feed.path("rej")).select("topic", "partition", "offset", "reason", "raw")
    assert spark_rows(rej) == spark_rows(rejected_records(users, USER_FIELDS).unionByName(
        rejected_records(acts, ACTIVITY_FIELDS)))
    assert spark_rows(read_batches(spark, os.path.join(feed.path("land"), "quarantine")).select(*rej.columns)) == spark_rows(rej)
    LA.landing_writer(feed.path("land"), LA.topic_fields())(users.unionByName(acts), 0)  # run again, the whole feed as the first batch
    again = read_batches(spark, os.path.join(feed.path("land"), "quarantine"), with_batch=True).where("batch_id = 0")
    assert spark_rows(again.select(*rej.columns)) == spark_rows(rej)
    counts = {(r.topic, r.kind): r.records for r in read_declared(spark, feed.path("ops"), LA.OP_COUNTS_SCHEMA).collect()}
    assert counts[(USER_TOPIC, "tombstone")] == 6 and counts[(USER_TOPIC, "unreadable")] == 6
    assert counts[(ACTIVITY_TOPIC, "c")] == 4


def test_landing_holds_raw_bytes_of_rejects_only(spark, monkeypatch):
    feed, held = Feed(spark), []
    feed.acts.add(envelope("c", "activity", pos=1, after=activity(1, 1, "run", 1, 30)))
    feed.acts.add(b"made up for the test: no JSON")
    feed.push()
    frame = type(feed.acts.frame(spark, feed.acts.rows))
    persist = frame.persist
    monkeypatch.setattr(frame, "persist", lambda df, *level: held.append(df) or persist(df, *level))
    LA.landing_writer(feed.path("land"), LA.topic_fields())(feed.acts.frame(spark, feed.acts.rows), 0)
    assert held and all("value" not in df.columns for df in held)
    assert [bytes(r.raw) for df in held for r in df.where("raw IS NOT NULL").collect()] == [b"made up for the test: no JSON"]


def test_dedupe_drops_late_copies(spark):
    feed = Feed(spark)
    first = envelope("c", "user", after=user(7, 1980, "Ulm", "male"), pos=70)
    feed.users.add(first).add(first)  # a copy within the same micro-batch
    feed.push()
    feed.users.add(envelope("c", "user", after=user(8, 1981, "Ulm", "male"), pos=80))
    feed.push()
    feed.users.add(first)  # a replay many batches later
    feed.push()
    for _ in range(3):
        u, _ = feed.streams()
        drain(LA.dedupe(u, feed.path("out"), feed.path("c"), trigger=DRAIN))
    passed = sorted((r.offset, r.id) for r in spark.read.parquet(feed.path("out")).collect())
    assert passed == [(0, 7), (2, 8)]


def test_user_table_ignores_older_and_replayed_changes(spark):
    feed = Feed(spark)
    base = spark.createDataFrame([(1, 1970, "Ulm", "m"), (1, 1970, "Ulm", "m"), (2, 1971, "Bonn", "f")],
                                 "id bigint, birth_year int, location string, gender string")
    TB.init_user_table(base, feed.path("users"))
    newer = envelope("u", "user", before=user(1, 1970, "Ulm", "m"), after=user(1, 1970, "Essen", "m"), pos=200)
    older = envelope("u", "user", before=user(1, 1970, "Ulm", "m"), after=user(1, 1970, "Köln", "m"), pos=100)
    feed.users.add(newer)
    feed.push()
    feed.users.add(older).add(newer).add(envelope("d", "user", before=user(2, 1971, "Bonn", "f"), pos=300))
    feed.push()
    u, _ = feed.streams()
    drain(TB.apply_user_changes(u, feed.path("users"), feed.path("c"), DRAIN))
    got = sorted(tuple(r) for r in TB.read_user_table(spark, feed.path("users")).collect())
    assert got == [(1, 1970, "Essen", "m")]


def test_city_stats_stream_matches_batch(spark):
    feed = Feed(spark)
    for step in schedule(feed):
        step()
        feed.push()
        u, a = feed.streams()
        TB.city_stats_streams(u, a, feed.path("city"), DRAIN, wait=True)
        # after every step the published leaders equal the batch leaders of the rows so far
        users, acts = feed.all_records()
        pairs = enrich(L.decode_images(users, USER_FIELDS), L.decode_images(acts, ACTIVITY_FIELDS))
        published = read_declared(spark, os.path.join(feed.path("city"), "city_stats"), CITY_STATS_SCHEMA)
        assert spark_rows(published) == spark_rows(LD.city_leaders(LD.stored_rows(pairs)))


def test_console_prints_schemas_and_every_row(spark, capsys):
    feed = Feed(spark)
    for step in schedule(feed):
        step()
    feed.push()
    u, a = feed.streams()
    drain(EN.to_console(u, a, feed.path("c"), DRAIN))
    out = capsys.readouterr().out
    assert out.count("root") == 2 and "activity_type" in out and "Batch: 0" in out
    assert out.count("|Essen|") >= 2


def test_printed_rows_reach_the_console_compressed(spark):
    rows = spark.range(0, 50_000, 1, 4).selectExpr("id DIV 10 AS user_id", "id", "'Lindenau' AS location", "CAST(NULL AS INT) AS duration")
    packed = EN.packed_lines(rows).collect()
    text = [line for some in packed for line in lzma.decompress(some.lines).decode().split("\n")]
    assert sorted(text) == sorted(f"|{i // 10}|{i}|Lindenau|NULL|" for i in range(50_000))
    assert sum(len(some.lines) for some in packed) < 5 * 50_000  # bytes


def test_refresh_replaces_whole_table(spark):
    feed = Feed(spark)
    for step in schedule(feed):
        step()
    feed.push()
    u, a = feed.streams()
    drain(EN.to_table(u, a, feed.path("t"), feed.path("q"), feed.path("c"), DRAIN))
    target = feed.path("city_stats")
    assert TB.refresh_loop(spark, feed.path("t"), target, interval_s=0.01, runs=2) == 2
    stats = read_declared(spark, target, CITY_STATS_SCHEMA)
    assert [f.dataType.simpleString() for f in stats.schema.fields] == ["string", "string", "bigint", "bigint",
                                                                       "bigint"]
    users, acts = feed.all_records()
    pairs = enrich(L.decode_images(users, USER_FIELDS), L.decode_images(acts, ACTIVITY_FIELDS))
    assert spark_rows(stats) == spark_rows(LD.city_leaders(LD.stored_rows(pairs)))


def test_stream_static_join(spark):
    feed = Feed(spark)
    for step in schedule(feed):
        step()
        feed.push()
    users = spark.createDataFrame([(1, 1980, "Ulm", "m"), (1, 1980, "Ulm", "m")],
                                  "id bigint, birth_year int, location string, gender string")
    _, a = feed.streams()
    drain(EN.stream_static(a, users, feed.path("o"), feed.path("c"), DRAIN))
    got = sorted((r.user_id, r.activity_id) for r in spark.read.schema(USER_ACTIVITY_SCHEMA).parquet(feed.path("o")).collect())
    assert got == [(1, 10), (1, 10), (1, 13), (1, 13)]


def test_salted_stream_join_matches_batch(spark):
    feed = Feed(spark)
    for step in schedule(feed):
        step()
        feed.push()
        u, a = feed.streams()
        # the hot set changes between restarts; the one from the first start must stay in force
        hot = spark.createDataFrame([(1, 4) if feed.step < 3 else (2, 3)], "hot_key bigint, salts bigint") if feed.step != 4 else None
        drain(EN.to_table(u, a, feed.path("t"), feed.path("q"), feed.path("c"), DRAIN, hot_users=hot))
    users, acts = feed.all_records()
    pairs = enrich(L.decode_images(users, USER_FIELDS), L.decode_images(acts, ACTIVITY_FIELDS))
    got = read_batches(spark, feed.path("t")).select(*USER_ACTIVITY_COLUMNS)
    assert spark_rows(got) == spark_rows(LD.stored_rows(pairs))


def test_user_table_compaction_keeps_log_order(spark):
    for every in (1, 2, 100):
        feed = Feed(spark)
        base = spark.createDataFrame([(1, 1970, "Ulm", "m"), (2, 1971, "Bonn", "f"), (3, 1972, "Hof", "f")],
                                     "id bigint, birth_year int, location string, gender string")
        TB.init_user_table(base, feed.path("users"))
        newer = envelope("u", "user", before=user(1, 1970, "Ulm", "m"), after=user(1, 1970, "Essen", "m"), pos=200)
        older = envelope("u", "user", before=user(1, 1970, "Ulm", "m"), after=user(1, 1970, "Köln", "m"), pos=100)
        delete = envelope("d", "user", before=user(2, 1971, "Bonn", "f"), pos=300)
        reinsert_older = envelope("c", "user", after=user(2, 1971, "Bonn", "f"), pos=50)
        for record in (newer, delete, older, reinsert_older, newer):
            feed.users.add(record)
            feed.push()
            u, _ = feed.streams()
            drain(TB.apply_user_changes(u, feed.path("users"), feed.path("c"), DRAIN, compact_every=every))
        got = sorted(tuple(r) for r in TB.read_user_table(spark, feed.path("users")).collect())
        assert got == [(1, 1970, "Essen", "m"), (3, 1972, "Hof", "f")], every


def test_refresh_before_any_rows_gives_empty_stats(spark):
    feed = Feed(spark)
    target = feed.path("city_stats")
    TB.refresh_once(spark, feed.path("not_written_yet"), target)
    assert read_declared(spark, target, CITY_STATS_SCHEMA).count() == 0


def test_unreadable_table_is_an_error(spark):
    feed = Feed(spark)
    os.makedirs(feed.path("t"))
    with open(os.path.join(feed.path("t"), "part-0.parquet"), "w") as f:
        f.write("not parquet, made up for the test")
    with pytest.raises(Exception):
        TB.refresh_once(spark, feed.path("t"), feed.path("city_stats"))


def test_null_city_leaves_the_old_stats(spark):
    path = Feed(spark).path("city_stats")
    good = spark.createDataFrame([("Ulm", "run", 1, 1, 1)], CITY_STATS_SCHEMA)
    replace_table(good, path, CITY_STATS_SCHEMA)
    with pytest.raises(Exception, match="NOT NULL"):
        replace_table(good.withColumn("city", F.lit(None)), path, CITY_STATS_SCHEMA)
    back = read_declared(spark, path, CITY_STATS_SCHEMA)
    assert spark_rows(back) == spark_rows(good) and back.schema == CITY_STATS_SCHEMA


def test_readers_see_a_whole_table_while_it_is_replaced(spark, monkeypatch):
    path = Feed(spark).path("city_stats")
    rows = lambda n: spark.createDataFrame([(f"city {i}", "run", n, i, n) for i in range(n)], CITY_STATS_SCHEMA)
    replace_table(rows(3), path, CITY_STATS_SCHEMA)
    reader = read_declared(spark, path, CITY_STATS_SCHEMA)
    replace_table(rows(5), path, CITY_STATS_SCHEMA)
    assert reader.count() == 3 and read_declared(spark, path, CITY_STATS_SCHEMA).count() == 5

    def crash(*_):
        raise OSError("made up for the test")

    monkeypatch.setattr(versions, "create_file", crash)
    with pytest.raises(OSError):
        replace_table(rows(7), path, CITY_STATS_SCHEMA)
    assert read_declared(spark, path, CITY_STATS_SCHEMA).count() == 5


@pytest.mark.parametrize("split", [1, 3, 99])
def test_trends_take_back_what_an_earlier_version_counted(spark, split):
    hour = 3_600_000
    at = 1_772_694_000_000  # a full hour
    change = lambda op, i, pos, **row: envelope(op, "activity", pos=pos, **{("before" if op == "d" else "after"): activity(i, 1, row.get("sport"), 1, row.get("minutes"), row.get("at", at))})
    changes = [
        change("c", 1, 1, sport="run", minutes=30), change("c", 2, 2, sport="run", minutes=20), change("c", 3, 3, sport=None, minutes=None),
        change("u", 1, 6, sport="yoga", minutes=45, at=at + hour), change("u", 1, 4, sport="swim", minutes=1),  # the older one comes late
        change("c", 2, 2, sport="run", minutes=20), change("d", 2, 7), change("c", 4, 8, sport="run", minutes=5, at=None),
    ]
    feed = Feed(spark)
    for i, one in enumerate(changes):
        feed.acts.add(one)
        if i % split == split - 1 or i == len(changes) - 1:
            feed.push()
            drain(TR.sport_trends(feed.streams()[1], feed.path("trends"), feed.path("ckpt"), DRAIN))
    rows = {(str(r.hour), r.activity_type, r.workouts, r.minutes) for r in versions.read_version(spark, feed.path("trends"), TR.TRENDS_SCHEMA).collect()}
    assert rows == {("2026-03-05 08:00:00", "yoga", 1, 45), ("2026-03-05 07:00:00", None, 1, 0), ("None", "run", 1, 5)}


@pytest.mark.parametrize("changed", [
    lambda records: TR.count_anew(TR.workout_changes(records)),
    lambda records: SY.corrections(SY.source_changes(records, ACTIVITY_FIELDS, "user_id", True)),
], ids=["trends", "synced"])
def test_every_workout_is_counted_inside_spark(spark, capsys, changed):
    feed = Feed(spark)
    feed.acts.add(envelope("c", "activity", pos=1, after=activity(1, 1, "run", 1, 30)))
    feed.push()
    changed(feed.streams()[1]).explain()
    plan = capsys.readouterr().out
    assert "StateStoreSave" in plan and "Python" not in plan and "Pandas" not in plan  # a Python call for each workout takes milliseconds


@pytest.mark.parametrize("split", [4, 99])
def test_synced_table_follows_updates_deletes_and_the_quarantine(spark, split):
    # Made-up users and workouts; each change is (topic, op, image, log position).
    changes = [
        ("a", "c", activity(1, 1, "run", 1, 30), 1), ("u", "c", user(1, 1980, "Ulm", "male"), 2), ("u", "c", user(2, 1990, "x" * 101, "female"), 3),
        ("a", "c", activity(2, 2, "row", None, None), 4), ("a", "c", activity(3, 1, "swim", 2, 20), 5), ("a", "c", activity(4, 3, "run", 1, 10), 6),
        ("a", "c", activity(5, 2**60 + 1, "run", 1, 10), 7), ("u", "c", user(2**60 + 1, 1970, "Bonn", "male"), 8),
        ("u", "c", user(3, 1985, "Kiel", "female"), 9), ("u", "u", user(1, 1981, "Köln", "male"), 12), ("u", "u", user(1, 1900, "late", "male"), 11),
        ("a", "u", activity(3, 3, "swim", 2, 25), 13), ("a", "d", activity(1, 1, "run", 1, 30), 14), ("a", "c", activity(1, 1, "run", 1, 30), 1),
        ("a", "c", activity(6, 1, "yoga", 0, 5), 15), ("a", "c", activity(7, None, "yoga", 0, 5), 16), ("a", "c", activity(8, 4, None, 0, 5), 17),
        ("u", "c", user(4, 1999, "Jena", "male"), 18), ("u", "u", user(2, 1990, "Rom", "female"), 19), ("u", "d", user(3, 1985, "Kiel", "female"), 20),
    ]
    feed = Feed(spark)
    refused = []
    for i, (topic, op, image, pos) in enumerate(changes):
        record = envelope(op, "user" if topic == "u" else "activity", pos=pos, **{"before" if op == "d" else "after": image})
        (feed.users if topic == "u" else feed.acts).add(record)
        if i % split == split - 1 or i == len(changes) - 1:
            feed.push()
            drain(SY.sync_user_activity(*feed.streams(), feed.path("synced"), feed.path("ckpt"), DRAIN))
            refused.append({(r.activity_id, r.rule) for r in SY.read_quarantine(spark, feed.path("synced")).collect()})
    rows = sorted(tuple(r) for r in SY.read_synced(spark, feed.path("synced")).collect())
    assert rows == [
        (1, 6, 1981, "Köln", "male", "yoga", 0, 5), (2, 2, 1990, "Rom", "female", "row", None, None),
        (2**60 + 1, 5, 1970, "Bonn", "male", "run", 1, 10),
    ]
    assert refused[-1] == {(8, "null_activity_type")} and (split > 4 or {(2, "long_location")} in refused)


@pytest.mark.parametrize("split", [3, 99])
def test_reminders_are_withdrawn_when_late_records_disprove_them(spark, split):
    start, hour = 1_772_409_600_000, 3_600_000
    # Made-up records: (hour, op, user), as workouts or as changes of the user.
    logged = [("u", 0, "c", 1), ("a", 1, "c", 1), ("a", 200, "c", 9), ("u", 0, "c", 2), ("a", 2, "c", 2), ("u", 74, "d", 2),
              ("u", 0, "c", 3), ("a", 3, "c", 3), ("u", 76, "d", 3), ("a", 73, "c", 1), ("a", 5, "u", 3), ("a", 129, "c", 3), ("a", 3, "c", 3), ("a", 1, "c", 4)]
    feed = Feed(spark)
    seen = []
    for i, (topic, at, op, who) in enumerate(logged):
        image = user(who, 1980, "Ulm", "male") if topic == "u" else activity(i, who, "run", 1, 30)
        record = envelope(op, "user" if topic == "u" else "activity", pos=at * 100 + i, ts_ms=start + at * hour, **{"before" if op == "d" else "after": image})
        (feed.users if topic == "u" else feed.acts).add(record)
        if i % split == split - 1 or i == len(logged) - 1:
            feed.push()
            drain(RM.training_reminders(*feed.streams(), feed.path("reminders"), feed.path("ckpt"), DRAIN))
            found = RM.read_reminders(spark, feed.path("reminders")).selectExpr("user_id", "unix_millis(last_workout_at)", "unix_millis(remind_at)").collect()
            seen.append({(r[0], (r[1] - start) // hour, (r[2] - start) // hour) for r in found})
    assert seen[-1] == {(1, 73, 145), (3, 3, 75)}
    assert split == 99 or seen[0] == {(1, 1, 73)}


def test_a_corrected_batch_can_come_again(spark, monkeypatch):
    path = Feed(spark).path("buckets")
    schema = "user_id long, activity_id long"
    derive = lambda rows: rows.groupBy("user_id").agg(F.count("activity_id").alias("activity_id")).withColumn("part", F.lit("counts"))
    batch = lambda *rows: spark.createDataFrame(rows, f"present boolean, {schema}")
    counts = lambda: {tuple(r) for r in buckets.read_part(spark, path, "counts", schema).collect()}
    write = lambda n, *rows: buckets.bucket_writer(path, schema, ["user_id", "activity_id"], derive)(batch(*rows), n)
    write(0, (True, 1, 10), (True, 1, 11), (True, 2, 20))
    again = [(False, 1, 10), (True, 2, 21), (True, 3, 30)]

    def crash(*_):
        raise OSError("made up for the test")

    with monkeypatch.context() as stopped:
        stopped.setattr(buckets, "publish", crash)
        with pytest.raises(OSError):
            write(1, *again)
    assert counts() == {(1, 2), (2, 1)}
    for _ in range(2):
        write(1, *again)
        assert counts() == {(1, 1), (2, 2), (3, 1)}
    write(2, (False, 1, 11), (False, 2, 20), (False, 2, 21), (False, 3, 30))
    assert counts() == set()


def test_merged_batches_can_come_again(spark, monkeypatch):
    table = Feed(spark).path("t")
    schema = USER_ACTIVITY_SCHEMA
    batch = lambda n: spark.createDataFrame([(n, i, 1980, "Ulm", "male", "run", 1, 30) for i in range(3)], schema)
    ids = lambda: sorted(r.user_id for r in compaction.read_compacted(spark, table, schema).collect())
    for n in range(6):
        write_batch(batch(n), table, n)
    compaction.compact(spark, table, schema, 4)
    write_batch(batch(4), table, 4)
    assert ids() == sorted([*range(6)] * 3)
    write_batch(batch(6), table, 6)

    def crash(*_):
        raise OSError("made up for the test")

    with monkeypatch.context() as stopped:
        stopped.setattr(compaction, "publish", crash)
        with pytest.raises(OSError):
            compaction.compact(spark, table, schema, 6)
    assert ids() == sorted([*range(7)] * 3)
    for _ in range(2):
        assert compaction.compact(spark, table, schema, 6) <= 2
    assert ids() == sorted([*range(7)] * 3) and not own_batches(table)
