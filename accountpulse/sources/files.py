"""Looking up paths through Hadoop's file systems, whatever store they are in.

A path without a scheme belongs to the session's default file system, which on
a cluster is not the driver's disk.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import SparkSession


def _locate(spark: SparkSession, path: str):
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, at = _locate(spark, path)
    return bool(fs.exists(at))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, at = _locate(spark, path)
    return bool(fs.exists(at) and fs.getFileStatus(at).isFile())


def names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries of ``folder``; none if it doesn't exist."""
    fs, at = _locate(spark, folder)
    return [s.getPath().getName() for s in fs.listStatus(at)] if fs.exists(at) else []


def new_run(folder: str) -> str:
    """A folder for one run's output; names sort by time, and no run touches another's files."""
    return f"{folder}/run-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def latest_run(spark: SparkSession, folder: str, last: str = "") -> str | None:
    """The newest run in ``folder`` that finished table ``last`` (by default the run itself)."""
    runs = sorted((n for n in names(spark, folder) if n.startswith("run-")), reverse=True)
    return next((f"{folder}/{n}" for n in runs if "_SUCCESS" in names(spark, f"{folder}/{n}/{last}".rstrip("/"))), None)


def mark(spark: SparkSession, folder: str, name: str) -> None:
    """Put an empty file ``name`` into ``folder``."""
    fs, at = _locate(spark, f"{folder}/{name}")
    fs.create(at, True).close()
