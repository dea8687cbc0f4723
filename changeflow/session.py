"""Session-level settings the jobs rely on: the shared folder for checkpoints and tables."""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables of this session.

    It is the folder the cluster names in ``spark.checkpoint.dir``. When that is
    unset, a local session gets a private temporary folder; on a cluster, whose
    machines couldn't see each other's files there, it is an error.
    The SparkContext's checkpoint folder is set to it, so ``checkpoint()`` works.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not configured and not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
    sc.setCheckpointDir(configured or tempfile.mkdtemp(prefix="changeflow-"))
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder, under the shared folder, for one run's tables and checkpoints."""
    return os.path.join(shared_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def _file_system(spark: SparkSession, path: str):
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, on any file system Hadoop can reach."""
    fs, p = _file_system(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path is an existing folder."""
    fs, p = _file_system(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def file_names(spark: SparkSession, path: str) -> list[str]:
    """The names in a folder; none if it isn't there."""
    fs, p = _file_system(spark, path)
    return [status.getPath().getName() for status in fs.listStatus(p)] if fs.exists(p) else []


def create_file(spark: SparkSession, path: str) -> None:
    """Create an empty file that isn't there yet, and its folder."""
    fs, p = _file_system(spark, path)
    fs.create(p, False).close()


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create a folder (and parents) if missing."""
    fs, p = _file_system(spark, path)
    fs.mkdirs(p)


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Bytes of a file, or of all files in a folder."""
    fs, p = _file_system(spark, path)
    return int(fs.getContentSummary(p).getLength())


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created (staging data), on any Hadoop file system."""
    fs, p = _file_system(spark, path)
    fs.delete(p, True)


# Settings for large clusters: adaptive execution with skew splitting and
# partition coalescing, partitions sized for executor memory, and RocksDB
# state (with changelog checkpoints) for the never-expiring stream join.
CLUSTER_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.shuffle.partitions": "4000",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(app_name: str, master: str | None = None, settings: dict[str, str] | None = None) -> SparkSession:
    """A session with :data:`CLUSTER_SETTINGS`, overridden by ``settings``.

    ``spark.sql.shuffle.partitions`` also fixes the state partitioning of a
    streamed query when it first starts on a checkpoint, so choose it before
    the first run.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**CLUSTER_SETTINGS, **(settings or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
