"""Taking rows out of stored, partitioned tables so that a crash midway loses nothing.

The rows that stay of every partition concerned are first written to a table of
their own beside the stored one. Only when it is complete are the partitions
replaced. If that stops midway, the next run begins by doing it again from there.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from changeflow.session import path_exists, remove_own_folder
from changeflow.sinks.tables import write_table
from changeflow.sinks.versions import publish, published

READY, DONE = "ready", "done"


def _put_back(spark: SparkSession, table: str, schema: StructType, journal: str, partition: str) -> None:
    """Replace the partitions that an unfinished run had rewritten."""
    found = published(spark, journal)
    if found and next(reversed(found)) == READY:
        write_table(spark.read.schema(schema).parquet(found[READY]), table, [partition])


def erase_rows(spark: SparkSession, table: str, schema: StructType, partition: str, split: Callable[[DataFrame], tuple[DataFrame, DataFrame]]) -> None:
    """Remove rows from the ``table`` folder; partitions without such rows aren't touched.

    ``split`` gives the rows to erase and those that stay. The driver holds the
    names of the partitions concerned only.
    """
    journal = f"{table.rstrip('/')}_rewritten"
    _put_back(spark, table, schema, journal, partition)
    if not path_exists(spark, table):
        return
    stored = spark.read.schema(schema).parquet(table)
    erased, _ = split(stored)
    hit = [r[0] for r in erased.select(partition).distinct().collect()]
    if not hit:
        return
    _, stays = split(stored.where(F.col(partition).isin(hit)))
    folder = publish(stays, journal, READY)
    kept = spark.read.schema(schema).parquet(folder)
    write_table(kept, table, [partition])
    left = {r[0] for r in kept.select(partition).distinct().collect()}
    for value in hit:
        if value not in left:  # an overwrite leaves partitions alone for which it has no row
            kept.limit(0).drop(partition).write.mode("overwrite").parquet(os.path.join(table, f"{partition}={value}"))
    publish(kept.limit(0), journal, DONE)
    remove_own_folder(spark, folder)
