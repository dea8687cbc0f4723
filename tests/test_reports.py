"""Reports that are empty on clean data, on rows that they must name (all made up), and the spread of hot users."""

from pyspark.sql import functions as F

from changeflow.operators import changelog as L
from changeflow.operators import quality as Q
from changeflow.operators.changes import remove_referencing
from changeflow.operators.enrich import hot_keys, salted_enrich
from changeflow.session import work_dir
from changeflow.sinks.tables import reset_table
from changeflow.schemas import USER_ACTIVITY_SCHEMA
from tests.messages import USER_TOPIC, Topic, envelope, key, user


def test_keys_in_several_partitions(spark):
    t = Topic(USER_TOPIC)
    body = envelope("c", "user", after=user(1, 1980, "Ulm", "male"))
    t.add(body, key(1), 0).add(body, key(1), 2).add(None, key(1), 2).add(body, key(2), 1).add(body, None, 3)
    assert [tuple(r) for r in Q.key_partition_check(t.frame(spark)).select("id", "partitions", "records").collect()] == [(1, 2, 3)]


def test_keys_that_disagree_with_their_image(spark):
    t = Topic(USER_TOPIC)
    t.add(envelope("c", "user", after=user(1, 1980, "Ulm", "male")), key(1))
    t.add(envelope("u", "user", before=user(1, 1980, "Ulm", "male"), after=user(2, 1980, "Ulm", "male")), key(1))
    t.add(envelope("d", "user", before=user(3, 1980, "Ulm", "male")), key(4))
    log = L.change_log(t.frame(spark), [("id", "bigint")], ["key", "_after_is_obj"])
    assert sorted((r.key_id, r.image_id) for r in Q.key_image_mismatch(log).collect()) == [(1, 2), (4, 3)]


def test_spellings_of_one_city(spark):
    rows = [(1, "Köln"), (2, " köln"), (3, "Köln"), (1, "Köln"), (4, "Ulm"), (5, None)]
    found = Q.location_variants(spark.createDataFrame(rows, "id bigint, location string")).collect()
    assert sorted((r.location, r.normal, r.variants, r.users) for r in found) == sorted(
        [("Köln", "köln", 3, 1), (" köln", "köln", 3, 1), ("Köln", "köln", 3, 1)])


def test_no_partition_holds_most_of_a_hot_user(spark):
    settings = {"spark.sql.shuffle.partitions": "16", "spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        acts = spark.range(20_000).select("id", F.when(F.col("id") % 2 == 0, 1).otherwise(F.col("id") + 10).cast("bigint").alias("user_id"),
                                          F.lit("run").alias("activity_type"), F.lit(1).alias("intensity"), F.lit(30).alias("duration"))
        users = acts.groupBy(F.col("user_id").alias("id")).agg(F.lit(1980).alias("birth_year"), F.lit("Ulm").alias("location"), F.lit("m").alias("gender"))
        hot = hot_keys(acts)
        assert [tuple(r) for r in hot.collect()] == [(1, 10_000, 8)]
        joined = salted_enrich(users, acts, hot).where("user_id = 1")
        left = remove_referencing(acts, users.where("id <> 1").select("id"), "user_id", hot)
        for rows in (joined, left):
            held = [r["count"] for r in rows.groupBy(F.spark_partition_id()).count().collect()]
            assert sum(held) == 10_000 and max(held) < 5_000
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_reset_empties_a_table(spark):
    path = work_dir(spark, "reset")
    spark.createDataFrame([(1, 2, 1980, "Ulm", "m", "run", 1, 1)], USER_ACTIVITY_SCHEMA).write.parquet(path)
    reset_table(spark, path, USER_ACTIVITY_SCHEMA)
    assert spark.read.parquet(path).count() == 0
