"""Tables that are replaced whole: readers see the old rows or the new ones, never a mix.

Each version's rows lie in a folder of their own. Only when it is complete does an
empty file appear beside it whose name makes the folder the table's newest. Every
store creates an empty file at once, so a crash at any moment leaves the version
before in place. Earlier versions stay readable by their name.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from changeflow.session import create_file, file_names

ONLY = "current"


def published(spark: SparkSession, path: str) -> dict[str, str]:
    """The folder of each version of a table, in the order of their last publication."""
    found: dict[str, str] = {}
    for name in sorted(file_names(spark, os.path.join(path, "_published"))):
        _, version, folder = name.split("_")
        found.pop(version, None)
        found[version] = os.path.join(path, folder)
    return found


def publish(df: DataFrame, path: str, version: str = ONLY) -> str:
    """Write ``df`` as a version of the table and return its folder; one of the same name is replaced.

    A version's name has no underscore. One writer at a time may publish to a table.
    """
    spark, folder = df.sparkSession, f"rows-{uuid.uuid4().hex}"
    df.write.parquet(os.path.join(path, folder))
    turn = max((int(name.split("_")[0]) for name in file_names(spark, os.path.join(path, "_published"))), default=0) + 1
    create_file(spark, os.path.join(path, "_published", f"{turn:012d}_{version}_{folder}"))
    return os.path.join(path, folder)


def read_version(spark: SparkSession, path: str, schema, version: str | None = None) -> DataFrame:
    """A version of the table, by default the one published last; empty if there is none."""
    found = published(spark, path)
    folder = found.get(version) if version else next(reversed(found.values()), None)
    return spark.read.schema(schema).parquet(folder) if folder else spark.createDataFrame([], schema)
