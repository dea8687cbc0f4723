"""Do the table exports and the change logs tell the same story?"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.operators.changelog import first_copies
from changeflow.operators.changes import versions
from changeflow.plans import common as C
from changeflow.plans import sqlparts as S
from changeflow.sources import tables

USER_COLUMNS = ["birth_year", "location", "gender"]
ACTIVITY_COLUMNS = ["user_id", "activity_type", "intensity", "duration", "datetime"]
EXPORT_DAY = "2026-03-12"


def deletes_of(log: DataFrame) -> DataFrame:
    """When ids were deleted: id, deleted_at."""
    return log.where("op = 'd' AND before_id IS NOT NULL").select(F.col("before_id").alias("id"), F.col("source_ts").alias("deleted_at")).distinct()


def cascaded(history: DataFrame, deletes: DataFrame, key: str) -> DataFrame:
    """A version history in which a version also ends when the row that its ``key`` names is deleted.

    Adds ``cascaded_at``, null for versions that no such delete ended.
    """
    ends = deletes.select(F.col("id").alias("_parent"), "deleted_at")
    during = (F.col(key) == F.col("_parent")) & (F.col("deleted_at") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("deleted_at") < F.col("valid_to")))
    met = history.join(ends, during, "left")
    first = met.groupBy(*history.columns).agg(F.min("deleted_at").alias("cascaded_at"))
    return first.withColumn("valid_to", F.coalesce("cascaded_at", "valid_to"))


def findings(export: DataFrame, history: DataFrame, deletes: DataFrame, columns: list[str], day: str) -> DataFrame:
    """Ids whose export on ``day`` doesn't fit their history: id, finding, export_rows and versions.

    Exported rows, versions and deletes meet in one aggregation by content and one
    by id. An exported row is explained if a version that was valid at some time of
    the day has the same content, nulls included.
    """
    begin, end = F.lit(f"{day} 00:00:00+00:00").cast("timestamp"), F.lit(f"{day} 00:00:00+00:00").cast("timestamp") + F.expr("INTERVAL 1 DAY")
    possible = (F.col("valid_from") < end) & (F.col("valid_to").isNull() | (F.col("valid_to") >= begin))
    nothing = {"exported": F.lit(0), "possible": F.lit(0), "begun": F.lit(False), "deleted": F.lit(False)}

    def part(rows: DataFrame, content: bool, **marks) -> DataFrame:
        values = [F.col(c) if content else F.lit(None).cast(export.schema[c].dataType).alias(c) for c in columns]
        return rows.select("id", *values, *[mark.alias(name) for name, mark in (nothing | marks).items()])

    parts = [
        part(export, True, exported=F.lit(1)),
        part(history, True, possible=F.coalesce(possible, F.lit(False)).cast("int"), begun=F.coalesce(F.col("valid_from") < begin, F.lit(False))),
        part(deletes.where(F.col("deleted_at") < end), False, deleted=F.lit(True)),
    ]
    sums = [F.sum("exported").alias("exported"), F.sum("possible").alias("possible"), F.bool_or("begun").alias("begun"), F.bool_or("deleted").alias("deleted")]
    contents = reduce(DataFrame.unionByName, parts).where("id IS NOT NULL").groupBy("id", *columns).agg(*sums)
    ids = contents.groupBy("id").agg(*sums, F.bool_or((F.col("exported") > 0) & (F.col("possible") == 0)).alias("differs"))
    finding = (
        F.when(F.col("exported") == 0, F.when(F.col("begun") & ~F.col("deleted"), "missing"))
        .when(F.col("possible") == 0, "unexpected").when(F.col("differs"), "different")
    )
    return ids.select("id", finding.alias("finding"), F.col("exported").alias("export_rows"), F.col("possible").alias("versions")).where("finding IS NOT NULL")


def reconcile_exports(spark: SparkSession, data_dir: str, day: str = EXPORT_DAY) -> DataFrame:
    """Exported users and workouts that the change logs can't explain, and those that the exports of ``day`` lack.

    ``missing``: not exported, though it was there before the day and not deleted by
    its end. ``unexpected``: exported, though the log has no version valid that day.
    ``different``: an exported row equals none of these versions. Deleting a user
    deletes the workouts that are theirs at that time, which the log doesn't say.
    """
    user_log = first_copies(C.user_log(spark, data_dir, ["source_table"]))
    activity_log = first_copies(C.activity_log(spark, data_dir, ["source_table"]))
    user_deletes = deletes_of(user_log)
    times = ["valid_from", "valid_to"]
    users = versions(user_log, USER_COLUMNS).select("id", *USER_COLUMNS, *times)
    workouts = versions(activity_log, ACTIVITY_COLUMNS).select("id", "version", *ACTIVITY_COLUMNS, *times)
    workouts = cascaded(workouts, user_deletes, "user_id")
    gone = workouts.where("cascaded_at IS NOT NULL").select("id", F.col("cascaded_at").alias("deleted_at"))
    of_users = findings(tables.user_export(spark, data_dir), users, user_deletes, USER_COLUMNS, day)
    of_workouts = findings(tables.activity_export(spark, data_dir), workouts, deletes_of(activity_log).unionByName(gone), ACTIVITY_COLUMNS, day)
    return of_users.select(F.lit("user").alias("table_name"), "*").unionByName(of_workouts.select(F.lit("activity").alias("table_name"), "*"))


def _history_sql(log_sql: str, columns: list[str]) -> str:
    after = ", ".join(f"after_{c} AS {c}" for c in columns)
    return (
        f"SELECT * FROM (SELECT id, op, {after}, source_ts AS f, lead(source_ts) OVER (PARTITION BY id ORDER BY source_file, source_pos, source_row) AS t "
        f"FROM ({S.first_changes(log_sql)})) WHERE op <> 'd' AND id IS NOT NULL"
    )


def _findings_sql(name: str, columns: list[str]) -> str:
    same = " AND ".join(f"x.{c} IS NOT DISTINCT FROM v.{c}" for c in columns)
    possible = f"f < TIMESTAMPTZ '{EXPORT_DAY} 00:00:00+00' + INTERVAL 1 DAY AND (t IS NULL OR t >= TIMESTAMPTZ '{EXPORT_DAY} 00:00:00+00')"
    return f"""
SELECT '{name}' AS table_name, id, finding, coalesce(n, 0) AS export_rows, coalesce(k, 0) AS versions FROM (
    SELECT i.id, e.n, p.k, CASE
        WHEN e.n IS NULL THEN CASE WHEN i.id IN (SELECT id FROM {name}_v WHERE f < TIMESTAMPTZ '{EXPORT_DAY} 00:00:00+00')
            AND i.id NOT IN (SELECT id FROM {name}_d WHERE deleted < TIMESTAMPTZ '{EXPORT_DAY} 00:00:00+00' + INTERVAL 1 DAY) THEN 'missing' END
        WHEN p.k IS NULL THEN 'unexpected'
        WHEN i.id IN (SELECT x.id FROM {name}_export x WHERE NOT EXISTS (SELECT 1 FROM {name}_v v WHERE v.id = x.id AND {same} AND {possible})) THEN 'different' END AS finding
    FROM (SELECT id FROM {name}_export UNION SELECT id FROM {name}_v) i
    LEFT JOIN (SELECT id, count(*) AS n FROM {name}_export GROUP BY id) e ON e.id = i.id
    LEFT JOIN (SELECT id, count(*) AS k FROM {name}_v WHERE {possible} GROUP BY id) p ON p.id = i.id) WHERE finding IS NOT NULL"""


RECONCILE_EXPORTS_SQL = f"""
WITH user_v AS ({_history_sql(S.USER_LOG, USER_COLUMNS)}),
user_d AS (SELECT before_id AS id, source_ts AS deleted FROM ({S.USER_LOG}) WHERE op = 'd' AND before_id IS NOT NULL),
logged AS ({_history_sql(S.ACTIVITY_LOG, ACTIVITY_COLUMNS)}),
ended AS (SELECT *, (SELECT min(deleted) FROM user_d d WHERE d.id = l.user_id AND d.deleted >= l.f AND (l.t IS NULL OR d.deleted < l.t)) AS c FROM logged l),
activity_v AS (SELECT * REPLACE (coalesce(c, t) AS t) FROM ended),
activity_d AS (
    SELECT before_id AS id, source_ts AS deleted FROM ({S.ACTIVITY_LOG}) WHERE op = 'd' AND before_id IS NOT NULL
    UNION ALL SELECT id, c FROM ended WHERE c IS NOT NULL)
{_findings_sql("user", USER_COLUMNS)}
UNION ALL {_findings_sql("activity", ACTIVITY_COLUMNS)}
"""
