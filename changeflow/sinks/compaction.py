"""Upkeep of a table that a stream writes in many small micro-batches.

Finished micro-batches are merged into segments. A small table lists the segments
and the last micro-batch that is in them; it is published whole (see
:mod:`changeflow.sinks.versions`). Readers take the segments listed and the
micro-batches after them, so they see every finished one exactly once, also while
the upkeep runs or after it has stopped midway. A merged micro-batch that is
written again changes nothing, because its folder isn't read any more.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.schemas import table_schema
from changeflow.session import file_names, remove_own_folder, stored_bytes
from changeflow.sinks.tables import BATCH_COLUMN, own_batches, read_batches
from changeflow.sinks.versions import publish, read_version

SEGMENTS = table_schema("last_batch bigint, folder string, bytes bigint")


def _segments(spark: SparkSession, path: str) -> list[tuple[int, str, int]]:
    """The merged segments, oldest first; their number grows with the logarithm of the table."""
    return sorted(tuple(r) for r in read_version(spark, os.path.join(path, "_merged"), SEGMENTS).collect())


def read_compacted(spark: SparkSession, path: str, schema) -> DataFrame:
    """All rows of a table whose micro-batches may have been merged."""
    segments = _segments(spark, path)
    merged = segments[-1][0] if segments else -1
    rows = read_batches(spark, path, schema, with_batch=True).where(F.col(BATCH_COLUMN) > merged).drop(BATCH_COLUMN)
    return rows.unionByName(spark.read.schema(schema).parquet(*[os.path.join(path, s[1]) for s in segments])) if segments else rows


def compact(spark: SparkSession, path: str, schema, finished: int) -> int:
    """Merge the micro-batches up to ``finished`` into few files; returns how many segments there are.

    Older segments are taken along while they aren't larger than what is merged
    with them, so each row is rewritten a few times at most. Of the folders that
    were merged, those of the upkeep before this one go if this process wrote them;
    readers may still be at the newer ones.
    """
    segments = _segments(spark, path)
    merged = segments[-1][0] if segments else -1
    leftovers = [n for n in own_batches(path) if n <= merged]
    ids = {int(name.split("=")[1]) for name in file_names(spark, path) if name.startswith(f"{BATCH_COLUMN}=")}
    new = sorted(n for n in ids if merged < n <= finished)
    if new:
        size = sum(stored_bytes(spark, os.path.join(path, f"{BATCH_COLUMN}={n}")) for n in new)
        rows = read_batches(spark, path, schema, with_batch=True).where(F.col(BATCH_COLUMN).between(new[0], new[-1])).drop(BATCH_COLUMN)
        while segments and segments[-1][2] <= size:
            _, folder, more = segments.pop()
            rows, size = rows.unionByName(spark.read.schema(schema).parquet(os.path.join(path, folder))), size + more
        folder = f"_segment-{uuid.uuid4().hex}"
        rows.hint("rebalance").write.parquet(os.path.join(path, folder))
        segments.append((new[-1], folder, size))
        publish(spark.createDataFrame(segments, SEGMENTS).coalesce(1), os.path.join(path, "_merged"))
    for n in leftovers:
        remove_own_folder(spark, os.path.join(path, f"{BATCH_COLUMN}={n}"))
        own_batches(path).discard(n)
    return len(segments)
