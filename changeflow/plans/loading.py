"""Loading the source tables from their exports, under the keys and lengths they declare."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.plans.common import written
from changeflow.schemas import ACTIVITY_EXPORT_SCHEMA, ACTIVITY_SOURCE_MAX_LENGTH, USER_EXPORT_SCHEMA, USER_SOURCE_MAX_LENGTH, table_schema
from changeflow.session import work_dir
from changeflow.sinks.tables import read_declared, replace_table
from changeflow.sources import tables

REFUSED_SCHEMA = table_schema("id bigint, rule string, row string, copies bigint")


def length_rule(limits: dict[str, int]) -> Column:
    """The name of the first column that is longer than it may be, as a rule; null if all fit."""
    return F.coalesce(*[F.when(F.char_length(c) > limit, f"long_{c}") for c, limit in limits.items()], F.lit(None).cast("string"))


def load_table(spark: SparkSession, checked: DataFrame, schema, path: str, refused_path: str) -> DataFrame:
    """Load rows without a ``rule`` into the table at ``path``, one for each id; the rest goes to ``refused_path``.

    Identical rows are one. Of accepted rows that differ, the smallest is loaded
    and the others are refused as ``surplus``. Both tables are replaced whole.
    Returns a row for each id: id, export_rows, refused_rows and loaded.
    """
    columns = [f.name for f in schema.fields]
    rows = written(spark, checked.groupBy(*columns, "rule").agg(F.count(F.lit(1)).alias("copies")), None, "checked_rows")
    content = F.struct(*[c for name in columns for c in (F.col(name).isNull().alias(f"no_{name}"), F.col(name).alias(name))])
    accepted = rows.where("rule IS NULL").groupBy("id").agg(F.min(content).alias("kept"))
    replace_table(accepted.select("id", *[F.col(f"kept.{c}").alias(c) for c in columns if c != "id"]), path, schema)
    surplus = rows.join(accepted, "id", "left").withColumn("rule", F.when(F.col("rule").isNotNull(), F.col("rule")).when(content != F.col("kept"), "surplus"))
    refused = surplus.where("rule IS NOT NULL").select("id", "rule", F.to_json(F.struct(*columns), {"ignoreNullFields": "false"}).alias("row"), "copies")
    replace_table(refused, refused_path, REFUSED_SCHEMA)
    return rows.groupBy("id").agg(
        F.sum("copies").alias("export_rows"), F.sum(F.when(F.col("rule").isNotNull(), F.col("copies")).otherwise(0)).alias("refused_rows"),
        F.bool_or(F.col("rule").isNull()).alias("loaded"))


def load_source_tables(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Recreate the user and activity tables under ``table_dir`` from the exports; say what became of each id.

    A row is refused if a text is too long, and a workout also if its user isn't
    loaded. Users are loaded first, so a refused user refuses its workouts. Refused
    rows are kept with their rule in ``user_refused`` and ``activity_refused``. A
    rerun replaces all four tables.
    """
    folder = table_dir or work_dir(spark, "source_tables")
    place = lambda name: os.path.join(folder, name)
    for name, schema in (("user", USER_EXPORT_SCHEMA), ("activity", ACTIVITY_EXPORT_SCHEMA)):
        replace_table(spark.createDataFrame([], schema), place(name), schema)
    users = tables.user_export(spark, data_dir).withColumn("rule", length_rule(USER_SOURCE_MAX_LENGTH))
    of_users = load_table(spark, users, USER_EXPORT_SCHEMA, place("user"), place("user_refused"))

    loaded = read_declared(spark, place("user"), USER_EXPORT_SCHEMA).select(F.col("id").alias("_loaded"))
    workouts = tables.activity_export(spark, data_dir).join(loaded, F.col("user_id") == F.col("_loaded"), "left")
    orphan = F.when(F.col("user_id").isNotNull() & F.col("_loaded").isNull(), "unknown_user")
    workouts = workouts.withColumn("rule", F.coalesce(length_rule(ACTIVITY_SOURCE_MAX_LENGTH), orphan)).drop("_loaded")
    of_workouts = load_table(spark, workouts, ACTIVITY_EXPORT_SCHEMA, place("activity"), place("activity_refused"))
    named = [rows.select(F.lit(name).alias("table_name"), "id", "export_rows", "refused_rows", "loaded") for name, rows in (("user", of_users), ("activity", of_workouts))]
    return named[0].unionByName(named[1])


LOAD_SOURCE_TABLES_SQL = """
WITH u AS (SELECT id, coalesce(length(location) > 100, false) OR coalesce(length(gender) > 10, false) AS refused FROM user_export),
a AS (
    SELECT id, coalesce(length(activity_type) > 50, false)
        OR (user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM u WHERE NOT refused)) AS refused FROM activity_export)
SELECT table_name, id, count(*) AS export_rows, count(*) FILTER (refused) AS refused_rows, bool_or(NOT refused) AS loaded
FROM (SELECT 'user' AS table_name, * FROM u UNION ALL SELECT 'activity', * FROM a) GROUP BY table_name, id
"""
