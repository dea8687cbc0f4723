"""Delivery audits: redeliveries, offsets, snapshot markers, keys, lag, schema drift,
and landing the topics as partitioned change-log tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.operators import changelog as L
from changeflow.operators import lag as LG
from changeflow.operators import quality as Q
from changeflow.plans import common as C
from changeflow.plans import sqlparts as S
from changeflow.schemas import ACTIVITY_FIELDS, ACTIVITY_LOG_FIELDS, CHANGE_OPS, USER_FIELDS
from changeflow.session import remove_own_folder, work_dir
from changeflow.sinks.tables import write_table
from changeflow.sources import tables


ID_ONLY = [("id", "bigint")]


def both_logs(spark: SparkSession, data_dir: str, extra: list[str],
              parts: tuple[str, ...] = ("before", "after", "source", "op", "ts_ms")) -> DataFrame:
    """User and activity change logs, stacked on their common columns plus ``extra``.

    The audits need image ids only, so images are parsed for ``id`` alone, and
    only the payload ``parts`` named.
    """
    common = ["topic", "partition", "offset", "op", "before_id", "after_id", "source_ts", "capture_ts",
              "snapshot", "server_id", "source_file", "source_pos", "source_row"] + extra
    logs = [
        L.change_log(tables.read_messages(spark, data_dir, name), ID_ONLY, extra, parts).select(*common)
        for name in (tables.USER_MESSAGES, tables.ACTIVITY_MESSAGES)
    ]
    return logs[0].unionByName(logs[1])


def dedupe_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per change identity (its first delivery) with the number of copies."""
    log = both_logs(spark, data_dir, ["source_table"], ("before", "after", "source", "op")).where(
        F.col("op").isin(*CHANGE_OPS))
    firsts = L.first_copies(log.select("topic", "partition", "offset", "op", "before_id", "after_id",
                                       "source_table", "source_file", "source_pos", "source_row"))
    return firsts.select("topic", "partition", "offset", "op", "id", "source_file", "source_pos", "source_row", "copies")


def redelivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition: records, distinct changes, redelivered copies and the first replay time.

    The first delivery of each change identity comes from a partially
    aggregated ``min`` over the identities, which are parsed and stored once. It is joined back on the identity (null-safe), so even
    a change delivered a huge number of times is split by adaptive skew handling
    instead of being ranked in one task.
    """
    log = L.with_identity(
        both_logs(spark, data_dir, ["source_table", "timestamp"], ("before", "after", "source", "op"))
        .where(F.col("op").isin(*CHANGE_OPS))
    ).select("topic", "partition", "offset", "timestamp", *L.IDENTITY)
    log = C.written(spark, log, None, "identities")
    firsts = log.groupBy(*L.IDENTITY).agg(F.min(F.struct("partition", "offset")).alias("_f"))
    firsts = firsts.select(*[F.col(c).alias(f"_i_{c}") for c in L.IDENTITY], "_f")
    cond = None
    for c in L.IDENTITY:
        term = log[c].eqNullSafe(firsts[f"_i_{c}"])
        cond = term if cond is None else cond & term
    flagged = log.join(firsts, cond, "inner").withColumn(
        "_first", (F.col("partition") == F.col("_f.partition")) & (F.col("offset") == F.col("_f.offset"))
    )
    ident = F.struct(*[F.col(c) for c in L.IDENTITY])
    agg = flagged.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct(ident).alias("changes"),
        F.min(F.when(~F.col("_first"), F.col("timestamp"))).alias("first_redelivery_ts"),
    )
    return agg.select("topic", "partition", "records", "changes",
                      (F.col("records") - F.col("changes")).alias("redelivered"), "first_redelivery_ts")


def _messages(spark: SparkSession, data_dir: str):
    return [
        (tables.user_messages(spark, data_dir), USER_FIELDS),
        (tables.activity_messages(spark, data_dir), ACTIVITY_LOG_FIELDS),
    ]


def op_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per topic and kind: the op as given, 'tombstone' or 'unreadable'."""
    out = None
    for msgs, _ in _messages(spark, data_dir):
        kinds = L.record_kinds(msgs).groupBy("topic", "kind").agg(F.count(F.lit(1)).alias("records"))
        out = kinds if out is None else out.unionByName(kinds)
    return out


def capture_lag_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic and UTC source date: changes and the exact min, max, mean, p50 and p99 capture lag
    (connector capture time minus source commit time), to watch how far the connector trails."""
    log = both_logs(spark, data_dir, ["source_ms", "capture_ms"], ("source", "ts_ms"))
    # Parsed once and stored, since both the counts and the means read it.
    return LG.lag_stats(C.written(spark, log.select("topic", "source_ts", "source_ms", "capture_ms"), None, "lags"))


def capture_lag_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate p50 and p99 capture lag per topic and UTC source date from bounded sketches."""
    return LG.lag_quantiles_approx(both_logs(spark, data_dir, ["source_ms", "capture_ms"], ("source", "ts_ms")))


def offset_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition: offset range, records, missing offsets and broker time range,
    to check that nothing was lost or read twice."""
    msgs = tables.user_messages(spark, data_dir).unionByName(tables.activity_messages(spark, data_dir))
    return Q.offset_coverage(msgs)


def snapshot_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic and source server: snapshot reads and first/last markers, to check the
    initial snapshot was read completely."""
    return Q.snapshot_completeness(both_logs(spark, data_dir, [], ("after", "source", "op")))


def key_partition_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record keys found in more than one partition of a topic, which would break per-key order."""
    msgs = tables.user_messages(spark, data_dir).unionByName(tables.activity_messages(spark, data_dir))
    return Q.key_partition_check(msgs)


def key_image_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change records whose key id differs from the id in their row image."""
    return Q.key_image_mismatch(both_logs(spark, data_dir, ["key", "_after_is_obj"], ("before", "after")))


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Image fields the fixed reader schemas do not know, and reader fields images lack,
    with the records showing them and when they were first and last seen."""
    users = Q.schema_drift(tables.user_messages(spark, data_dir), [n for n, _ in USER_FIELDS])
    acts = Q.schema_drift(tables.activity_messages(spark, data_dir), [n for n, _ in ACTIVITY_FIELDS])
    return users.unionByName(acts)


def land_change_log(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Land both topics as change-log tables partitioned by capture date, quarantine junk,
    and return per topic and capture date the records landed, tombstones and quarantined.

    Each topic's records are parsed once into a staging table in the shared
    folder (raw bytes kept only for rejects), which cuts the lineage; the log
    table, the quarantine and the counts are column-pruned reads of it, and the
    staging table is removed afterwards. Writes replace the capture dates they
    carry, so a rerun over the same records leaves the tables unchanged. The
    counts are also written, as ``landing_counts``.
    """
    out_dir = out_dir or C.work_dir(spark, "land_change_log")
    staging_root = work_dir(spark, "land_change_log_staging")
    counts = []
    for (msgs, fields), name in zip(_messages(spark, data_dir), ["user", "activity"]):
        staged = os.path.join(staging_root, name)
        recs = L.classified_records(msgs, fields, ["capture_date"])
        write_table(recs.withColumn("raw", F.when(F.col("reason").isNotNull(), F.col("raw"))), staged)
        recs = spark.read.parquet(staged)
        write_table(recs.where(F.col("landed")).select(*L.log_columns(fields), "capture_date"),
                    os.path.join(out_dir, f"{name}_log"), ["capture_date"])
        write_table(recs.where(F.col("reason").isNotNull()).select(
            "topic", "partition", "offset", "reason", "raw", "capture_date"),
            os.path.join(out_dir, f"{name}_quarantine"), ["capture_date"])
        counts.append(_landing_counts(recs))
    write_table(counts[0].unionByName(counts[1]), os.path.join(out_dir, "landing_counts"))
    remove_own_folder(spark, staging_root)
    return spark.read.parquet(os.path.join(out_dir, "landing_counts"))


def _landing_counts(recs: DataFrame) -> DataFrame:
    """Per topic and capture date: landed records, tombstones and quarantined records."""
    return recs.groupBy("topic", "capture_date").agg(
        F.count(F.when(F.col("landed"), 1)).alias("landed"),
        F.count(F.when(F.col("kind") == "tombstone", 1)).alias("tombstones"),
        F.count(F.when(F.col("reason").isNotNull(), 1)).alias("quarantined"),
    )


# Reference SQL -------------------------------------------------------------

_LOG_COLS = ("topic, \"partition\", \"offset\", op, before_id, after_id, source_ts, capture_ts, snapshot, server_id, "
             "source_file, source_pos, source_row, source_table, source_ms, capture_ms, after_is_obj, \"timestamp\", key")
_BOTH_LOGS = f"SELECT {_LOG_COLS} FROM ({S.USER_LOG}) UNION ALL SELECT {_LOG_COLS} FROM ({S.ACTIVITY_LOG})"
_CHANGES = (
    f"SELECT *, CASE WHEN op = 'd' THEN before_id ELSE after_id END AS id FROM ({_BOTH_LOGS}) "
    f"WHERE op IN ('r', 'c', 'u', 'd')"
)
DEDUPE_MESSAGES_SQL = (
    f"SELECT topic, \"partition\", \"offset\", op, id, source_file, source_pos, source_row, copies FROM "
    f"(SELECT *, row_number() OVER w AS rn, count(*) OVER w AS copies FROM ({_CHANGES}) "
    f"WINDOW w AS (PARTITION BY source_table, id, source_file, source_pos, source_row ORDER BY \"partition\", \"offset\" "
    f"ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) WHERE rn = 1"
)
REDELIVERY_REPORT_SQL = (
    f"SELECT topic, \"partition\", count(*) AS records, count(DISTINCT (source_table, id, source_file, source_pos, "
    f"source_row)) AS changes, count(*) - count(DISTINCT (source_table, id, source_file, source_pos, source_row)) "
    f"AS redelivered, min(CASE WHEN rn > 1 THEN \"timestamp\" END) AS first_redelivery_ts FROM "
    f"(SELECT *, row_number() OVER (PARTITION BY source_table, id, source_file, source_pos, source_row "
    f"ORDER BY \"partition\", \"offset\") AS rn FROM ({_CHANGES})) GROUP BY topic, \"partition\""
)
CAPTURE_LAG_STATS_SQL = (
    f"SELECT topic, CAST(timezone('UTC', source_ts) AS DATE) AS source_date, count(*) AS changes, min(lag) AS min_lag_ms, "
    f"max(lag) AS max_lag_ms, avg(lag) AS avg_lag_ms, CAST(quantile_disc(lag, 0.5) AS BIGINT) AS p50_lag_ms, "
    f"CAST(quantile_disc(lag, 0.99) AS BIGINT) AS p99_lag_ms FROM (SELECT *, capture_ms - source_ms AS lag "
    f"FROM ({_BOTH_LOGS})) GROUP BY topic, CAST(timezone('UTC', source_ts) AS DATE)"
)
OFFSET_COVERAGE_SQL = (
    "SELECT topic, \"partition\", min(\"offset\") AS first_offset, max(\"offset\") AS last_offset, count(*) AS records, "
    "max(\"offset\") - min(\"offset\") + 1 - count(DISTINCT \"offset\") AS missing, min(\"timestamp\") AS first_ts, "
    "max(\"timestamp\") AS last_ts FROM (SELECT * FROM user_messages UNION ALL SELECT * FROM activity_messages) "
    "GROUP BY topic, \"partition\""
)
SNAPSHOT_COMPLETENESS_SQL = (
    f"SELECT topic, server_id, count(*) AS snapshot_records, count(DISTINCT after_id) AS snapshot_ids, "
    f"count(*) FILTER (WHERE snapshot = 'first') AS first_markers, count(*) FILTER (WHERE snapshot = 'last') "
    f"AS last_markers, count(*) FILTER (WHERE snapshot = 'first') >= 1 AND count(*) FILTER (WHERE snapshot = 'last') "
    f">= 1 AS complete FROM ({_BOTH_LOGS}) WHERE op = 'r' GROUP BY topic, server_id"
)
_KEY_ID = (
    "(CASE WHEN kt IS NOT NULL AND json_valid(kt) AND json_type(kt, '$.payload.id') IN ('BIGINT', 'UBIGINT') "
    "THEN TRY_CAST(json_extract_string(kt, '$.payload.id') AS BIGINT) END)"
)
KEY_PARTITION_CHECK_SQL = (
    f"SELECT topic, key_id AS id, count(DISTINCT \"partition\") AS partitions, count(*) AS records FROM "
    f"(SELECT topic, \"partition\", {_KEY_ID} AS key_id FROM (SELECT *, try(decode(key)) AS kt FROM "
    f"(SELECT * FROM user_messages UNION ALL SELECT * FROM activity_messages))) WHERE key_id IS NOT NULL "
    f"GROUP BY topic, key_id HAVING count(DISTINCT \"partition\") >= 2"
)
KEY_IMAGE_MISMATCH_SQL = (
    f"SELECT topic, \"partition\", \"offset\", key_id, image_id FROM (SELECT topic, \"partition\", \"offset\", "
    f"{_KEY_ID} AS key_id, CASE WHEN after_is_obj THEN after_id ELSE before_id END AS image_id FROM "
    f"(SELECT *, try(decode(key)) AS kt FROM ({_BOTH_LOGS}))) WHERE key_id IS NOT NULL "
    f"AND key_id IS DISTINCT FROM image_id"
)


def _kinds_sql(table: str, fields) -> str:
    from changeflow.plans.decoding import reason_sql

    return (
        f"SELECT topic, CAST(timezone('UTC', \"timestamp\") AS DATE) AS capture_date, "
        f"CASE WHEN value IS NULL THEN 'tombstone' WHEN json_type(j, '$.payload') = 'OBJECT' "
        f"THEN json_extract_string(j, '$.payload.op') ELSE 'unreadable' END AS kind, "
        f"coalesce(json_type(j, '$.payload') = 'OBJECT', false) AS landed, {reason_sql(fields)} AS reason "
        f"FROM ({S.parsed(table)})"
    )


_KINDS = f"{_kinds_sql('user_messages', USER_FIELDS)} UNION ALL {_kinds_sql('activity_messages', ACTIVITY_LOG_FIELDS)}"
OP_COUNTS_SQL = f"SELECT topic, kind, count(*) AS records FROM ({_KINDS}) GROUP BY topic, kind"
LAND_CHANGE_LOG_SQL = (
    f"SELECT topic, capture_date, count(*) FILTER (WHERE landed) AS landed, count(*) FILTER (WHERE kind = 'tombstone') "
    f"AS tombstones, count(*) FILTER (WHERE reason IS NOT NULL) AS quarantined FROM ({_KINDS}) "
    f"GROUP BY topic, capture_date"
)


def _drift_sql(table: str, known: list[str]) -> str:
    known_sql = "[" + ", ".join(f"'{k}'" for k in known) + "]"

    def findings(img: str) -> str:
        ks = f"json_keys(j, '$.payload.{img}')"
        return (
            f"CASE WHEN json_type(j, '$.payload.{img}') = 'OBJECT' THEN list_concat("
            f"list_transform(list_filter({ks}, lambda k: NOT list_contains({known_sql}, k)), "
            f"lambda k: {{'field': k, 'kind': 'unknown'}}), "
            f"list_transform(list_filter({known_sql}, lambda k: NOT list_contains({ks}, k)), "
            f"lambda k: {{'field': k, 'kind': 'missing'}})) ELSE [] END"
        )

    return (
        f"SELECT topic, x.field AS field, x.kind AS kind, capture_ts FROM (SELECT topic, "
        f"{S.instant(S.typed('j', '$.payload.ts_ms', 'bigint'))} AS capture_ts, "
        f"unnest(list_distinct(list_concat({findings('before')}, {findings('after')}))) AS x "
        f"FROM ({S.parsed(table)}) WHERE json_type(j, '$.payload') = 'OBJECT' AND "
        f"(json_type(j, '$.payload.before') = 'OBJECT' OR json_type(j, '$.payload.after') = 'OBJECT'))"
    )


SCHEMA_DRIFT_REPORT_SQL = (
    f"SELECT topic, field, kind, count(*) AS records, min(capture_ts) AS first_seen, max(capture_ts) AS last_seen "
    f"FROM ({_drift_sql('user_messages', [n for n, _ in USER_FIELDS])} UNION ALL "
    f"{_drift_sql('activity_messages', [n for n, _ in ACTIVITY_FIELDS])}) GROUP BY topic, field, kind"
)
LANDED_RECORDS_SQL = f"SELECT topic, \"partition\", \"offset\", op FROM ({_BOTH_LOGS})"
PASSED_RECORDS_SQL = f"SELECT topic, \"partition\", \"offset\", op, id FROM ({DEDUPE_MESSAGES_SQL})"
