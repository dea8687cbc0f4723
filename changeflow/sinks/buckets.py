"""Tables that micro-batches correct: only the buckets with corrections are written anew.

The rows of a table lie in buckets by their first key. A micro-batch writes the
buckets it touches into a folder of its own, together with what is derived from them;
an index, published whole, then says where each bucket lies. So readers see all of a
micro-batch or nothing of it, and one that runs again after a crash starts from the
same buckets as the first time.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.session import file_names, remove_own_folder
from changeflow.sinks.versions import publish, published, read_version

INDEX = "part string, bucket int, buckets int, folder string"
SOURCE = "source"


def corrected(rows: DataFrame, changes: DataFrame, keys: list[str]) -> DataFrame:
    """Rows after their corrections; those that aren't ``present`` any more go."""
    new = changes.select(*[F.col(k).alias(f"_{k}") for k in keys])
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])
    return rows.join(new, same, "left_anti").unionByName(changes.where("present").drop("present"))


def bucket_writer(path: str, schema, keys: list[str], derive: Callable[[DataFrame], DataFrame]):
    """foreachBatch function: correct the rows of ``schema`` and what ``derive`` makes of them.

    A batch has one row for each changed key, with ``present`` false if the row goes.
    ``derive`` gets whole buckets, so it may join and group by the first key; its
    column ``part`` names the table that a row belongs to. There are as many buckets
    as shuffle partitions when the first one is written. Folders that neither this
    index nor the one before needs are removed if this process wrote them.
    """
    index_path, made = os.path.join(path, "index"), set()

    def write(batch: DataFrame, batch_id: int) -> None:
        spark, name = batch.sparkSession, f"{batch_id:012d}"
        version = max((v for v in published(spark, index_path) if v < name), default=None)
        before = read_version(spark, index_path, INDEX, version).collect() if version else []
        buckets = before[0].buckets if before else int(spark.conf.get("spark.sql.shuffle.partitions"))
        folder = f"rows-{uuid.uuid4().hex}"
        out = os.path.join(path, folder)

        def save(rows: DataFrame) -> None:
            placed = rows.withColumn("bucket", F.pmod(F.xxhash64(keys[0]), F.lit(buckets)).cast("int"))
            placed.hint("rebalance", F.col("part"), F.col("bucket")).write.mode("append").partitionBy("part", "bucket").parquet(out)

        changes = batch.persist()
        try:
            touched = {r[0] for r in changes.select(F.pmod(F.xxhash64(keys[0]), F.lit(buckets)).cast("int")).distinct().collect()}
            if not touched:
                return
            made.add(folder)
            old = read_folders(spark, path, schema, [r.folder for r in before if r.part == SOURCE and r.bucket in touched])
            save(corrected(old, changes, keys).withColumn("part", F.lit(SOURCE)))
        finally:
            changes.unpersist()
        written = lambda: [(part.split("=")[1], int(b.split("=")[1]), buckets, f"{folder}/{part}/{b}")
                           for part in file_names(spark, out) if part.startswith("part=") for b in file_names(spark, os.path.join(out, part))]
        save(derive(read_folders(spark, path, schema, [f for *_, f in written()])))
        index = [tuple(r) for r in before if r.bucket not in touched] + written()
        publish(spark.createDataFrame(index, INDEX).coalesce(1), index_path, name)
        for unused in made - {f.split("/")[0] for *_, f in [*index, *before]}:
            remove_own_folder(spark, os.path.join(path, unused))
            made.remove(unused)

    return write


def read_folders(spark: SparkSession, path: str, schema, folders: list[str]) -> DataFrame:
    """The rows in some folders of a table; none without a folder."""
    return spark.read.schema(schema).parquet(*[os.path.join(path, f) for f in folders]) if folders else spark.createDataFrame([], schema)


def read_part(spark: SparkSession, path: str, part: str, schema) -> DataFrame:
    """One part of a table of :func:`bucket_writer`, as of the last finished micro-batch."""
    index = read_version(spark, os.path.join(path, "index"), INDEX)
    return read_folders(spark, path, schema, [r.folder for r in index.where(F.col("part") == part).collect()])
