"""Helpers the corpus operators share: stored intermediate tables and stable row keys."""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changeflow.session import work_dir

ROW_KEY = ["row_file", "row_index"]
#: Rows that a Python worker gets at once while a table is stored: texts can be long.
BATCH_ROWS = 1_000


@contextmanager
def _writing(spark: SparkSession) -> Iterator[None]:
    """Small batches for Python workers, and no shuffle files left once the table is written."""
    rows, cleanup = "spark.sql.execution.arrow.maxRecordsPerBatch", "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    old = {key: spark.conf.get(key) for key in (rows, cleanup)}
    spark.conf.set(rows, str(min(BATCH_ROWS, int(old[rows])) if int(old[rows]) > 0 else BATCH_ROWS))
    spark.conf.set(cleanup, "true")
    try:
        yield
    finally:
        for key, value in old.items():
            spark.conf.set(key, value)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder as Parquet and return it reread.

    This cuts the lineage: what follows reads files that every executor can
    see, so a lost executor costs a few tasks and never the steps before. The
    files stay as long as the checkpoints beside them, since the returned
    DataFrame is read later.
    """
    path = work_dir(df.sparkSession, name)
    with _writing(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_row_key(docs: DataFrame, *columns: Column) -> DataFrame:
    """Select ``columns`` and a key that names each stored row: its file and its place there.

    Unlike a generated id, the key doesn't depend on how a scan is split into
    tasks, so two scans agree even if the cluster changes between them. A
    DataFrame that isn't read straight from files is stored first.
    """
    try:
        at = docs.metadataColumn("_metadata")
        return docs.select(*columns, F.xxhash64(at["file_path"]).alias(ROW_KEY[0]), at["row_index"].alias(ROW_KEY[1]))
    except AnalysisException:
        return with_row_key(stored(docs, "rows"), *columns)


def fresh_names(df: DataFrame, *names: str) -> list[str]:
    """The given names, each lengthened until ``df`` has no column of that name."""
    taken = {c.lower() for c in df.columns}
    out = []
    for name in names:
        while name.lower() in taken:
            name += "_"
        taken.add(name.lower())
        out.append(name)
    return out


def buckets_for(rows: int, rows_each: int) -> int:
    """How many buckets keep a bucket near ``rows_each`` rows, whatever the table's size."""
    return max(1, math.ceil(rows / rows_each))


def small_table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A few rows from the driver as a table, held in the plan itself."""
    names = [field.split()[0] for field in schema.split(", ")]
    text = json.dumps([dict(zip(names, row)) for row in rows])
    return spark.range(1).select(F.inline(F.from_json(F.lit(text), f"array<struct<{schema}>>")))


def sum_before(rows: DataFrame, by: list[str], part: Column, order: list[str], value: Column, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows before a row of its group.

    A group is in the order of ``part``, then of the columns ``order``. ``part``
    cuts it into runs of bounded size: each run is summed by itself and starts
    from the total of the runs before, so no group has to fit into one task.
    The columns ``by`` must not be null.
    """
    run, total, within = fresh_names(rows, "run", "total", "within")
    cut = rows.withColumn(run, part)
    totals = cut.groupBy(*by, run).agg(F.sum(value).alias(total))
    earlier_runs = Window.partitionBy(*by).orderBy(run).rowsBetween(Window.unboundedPreceding, -1)
    earlier_rows = Window.partitionBy(*by, run).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(*by, run, F.coalesce(F.sum(total).over(earlier_runs), F.lit(0)).alias(total))
    summed = cut.withColumn(within, F.coalesce(F.sum(value).over(earlier_rows), F.lit(0)))
    return summed.join(starts, [*by, run]).select(*rows.columns, (F.col(total) + F.col(within)).alias(name))
