"""Encoding rows as change records and decoding them back is exact."""

import datetime as dt

from changeflow.functions.clock import ntz_to_epoch_ms
from changeflow.functions.encode import encode_inserts
from changeflow.operators import changelog as L
from changeflow.plans import exports
from changeflow.schemas import ACTIVITY_LOG_FIELDS, MESSAGE_SCHEMA, USER_FIELDS
from pyspark.sql import functions as F
from tests.helpers import sf_dir, spark_rows


def _as_messages(spark, encoded):
    return encoded.select(
        "key", "value", "topic", F.lit(0).alias("partition"),
        F.monotonically_increasing_id().alias("offset"), F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    ).select(*[F.col(f.name).cast(f.dataType) for f in MESSAGE_SCHEMA.fields])


def test_user_round_trip_real_rows(spark):
    d = sf_dir("sf0.01")
    users = spark.read.parquet(f"{d}/user_export.parquet")
    back = L.decode_images(_as_messages(spark, exports.encode_user_changes(spark, d)), USER_FIELDS)
    assert spark_rows(back) == spark_rows(users)


def test_user_round_trip_odd_text(spark):
    # made-up rows: composed and decomposed umlauts, quotes, control characters, emoji, nulls, repeats
    rows = [(1, 1980, "München", "female"), (1, 1980, "München", "female"),
            (2, None, ' "quoted" \\ back\tslash\n', None), (3, 2001, "Köln 🚲", "x" * 20), (4, None, None, None)]
    users = spark.createDataFrame(rows, "id bigint, birth_year int, location string, gender string")
    image = [F.col(c) for c in ["id", "birth_year", "location", "gender"]]
    encoded = encode_inserts(users, "t.u", "user", "db", "srv", image)
    back = L.decode_images(_as_messages(spark, encoded), USER_FIELDS)
    assert spark_rows(back) == spark_rows(users)
    log = L.change_log(_as_messages(spark, encoded), USER_FIELDS).collect()
    assert {r.op for r in log} == {"c"} and all(r.before_id is None for r in log)


def test_activity_round_trip_any_time_zone(spark):
    d = sf_dir("sf0.01")
    acts = spark.read.parquet(f"{d}/activity_export.parquet")
    want = spark_rows(acts)
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ["UTC", "Asia/Kolkata", "America/New_York"]:
            spark.conf.set("spark.sql.session.timeZone", zone)
            log = L.change_log(_as_messages(spark, exports.encode_activity_changes(spark, d)), ACTIVITY_LOG_FIELDS)
            back = log.select(*[F.col(f"after_{c}").alias(c) for c in
                                ["id", "user_id", "activity_type", "intensity", "duration", "datetime"]])
            assert spark_rows(back) == want, zone
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_ntz_epoch_ms(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 3, 4, 5, 6, 7),)], "t timestamp_ntz")
    assert df.select(ntz_to_epoch_ms(F.col("t"))).first()[0] == 1772600767000


def test_wall_clock_text_ignores_zone(spark):
    from changeflow.plans import exports

    d = sf_dir("sf0.01")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        want = spark_rows(exports.activity_timestamps(spark, d))
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert spark_rows(exports.activity_timestamps(spark, d)) == want
        df = spark.createDataFrame([(dt.datetime(2026, 3, 8, 2, 30, 0),)], "t timestamp_ntz")
        assert df.select(ntz_to_epoch_ms(F.col("t"))).first()[0] == 1772937000000
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
