"""Sinks: whole-table writes, keyed upserts and the storage root of a session.

Tables are Parquet folders. An upsert rewrites only the month partitions that
receive new deliveries (dynamic partition overwrite), so a late row for an
old month costs one partition, not the table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from accountpulse.sources import files
from accountpulse.sources.readers import CSV_OPTIONS

# All digits of a timestamp and its offset, so that any session time zone reads the same instant.
CSV_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

WAREHOUSE_CONF = "spark.accountpulse.warehouse"


def storage_root(spark: SparkSession) -> str:
    """Folder for the tables this library writes.

    ``spark.accountpulse.warehouse`` wins when set; otherwise a ``tables``
    folder under the cluster's checkpoint directory, which is shared by all
    executors.
    """
    root = spark.conf.get(WAREHOUSE_CONF, None)
    if root:
        return root.rstrip("/")
    ckpt = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not ckpt:
        raise RuntimeError(
            f"set {WAREHOUSE_CONF} or spark.checkpoint.dir to a folder shared by the cluster"
        )
    # the context's checkpoint dir carries a per-application subfolder; keep
    # tables beside it so that later applications find them
    return ckpt.rstrip("/") + "/accountpulse-tables"


def table_location(spark: SparkSession, name: str) -> str:
    return f"{storage_root(spark)}/{name}"


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by: tuple[str, ...] = ()) -> int:
    """Write ``df`` to ``path``, replacing earlier output; returns rows written.

    The row count is observed during the write itself, so no second pass runs.
    """
    obs = Observation(f"rows_written_{uuid.uuid4().hex}")
    observed = df.observe(obs, F.count(F.lit(1)).alias("n"))
    writer = observed.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        writer.options(**CSV_OPTIONS, timestampFormat=CSV_TIMESTAMP).csv(path)
    else:
        writer.parquet(path)
    return int(obs.get["n"])


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` holds committed data: a commit marker, partitions or data files.

    Staging files that a crashed first write left behind don't count.
    """
    return any(n == "_SUCCESS" or not n.startswith((".", "_")) for n in files.names(spark, path))


_SWAPPED = "_SWAPPED"


def _swap_in(spark: SparkSession, staged: str, path: str, partition_by: tuple[str, ...]) -> None:
    """Replace the partitions of ``path`` that ``staged`` holds; doing it again changes nothing."""
    rows = spark.read.option("basePath", staged).parquet(staged)
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(path)
    files.mark(spark, staged, _SWAPPED)


def finish_overwrites(spark: SparkSession, path: str, partition_by: tuple[str, ...]) -> None:
    """Complete overwrites of ``path`` that were cut off between deleting old partitions and placing new ones."""
    folder = f"{path}.staged"
    for run in sorted(files.names(spark, folder)):
        found = files.names(spark, f"{folder}/{run}")
        if "_SUCCESS" in found and _SWAPPED not in found and any("=" in n for n in found):
            _swap_in(spark, f"{folder}/{run}", path, partition_by)


def overwrite_partitions(df: DataFrame, path: str, partition_by: tuple[str, ...]) -> None:
    """Replace exactly the partitions present in ``df``; others stay untouched.

    The new partitions are first written whole beside the table. Replacing a
    partition deletes it before the new one is in place; after a crash in between,
    ``finish_overwrites`` does the rest from that copy, so no older row is lost.
    """
    spark = df.sparkSession
    if not table_exists(spark, path):  # nothing to lose
        df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(path)
        return
    staged = files.new_run(f"{path}.staged")
    df.write.partitionBy(*partition_by).parquet(staged)
    if any("=" in n for n in files.names(spark, staged)):
        _swap_in(spark, staged, path, partition_by)
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(staged)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


KEY_BUCKET, KEY_GONE = "key_bucket", "key_gone"


def key_bucket(key: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")


def upsert_by_key(updates: DataFrame, path: str, key: str, buckets: int = 64, gone: DataFrame | None = None) -> None:
    """Replace the rows of ``path`` whose ``key`` occurs in ``updates``; add new keys.

    ``gone`` has keys to remove; one that ``updates`` holds too is only replaced. The
    table is partitioned by a hash bucket of the key. Only buckets that receive
    updates are read and rewritten; rows of other keys in those buckets are carried
    over unchanged. A removed key leaves a row that ``read_keyed`` skips, so that a
    bucket which lost all its keys is rewritten like any other.
    """
    spark = updates.sparkSession
    partition_by = (KEY_BUCKET,)
    finish_overwrites(spark, path, partition_by)
    cols = [c for c in updates.columns if c not in (KEY_BUCKET, KEY_GONE)]
    incoming = updates.select(*cols, F.lit(False).alias(KEY_GONE))
    if gone is not None:
        removed = gone.select(key).distinct().join(updates.select(key), key, "left_anti")
        incoming = incoming.unionByName(removed.withColumn(KEY_GONE, F.lit(True)), allowMissingColumns=True)
    incoming = incoming.withColumn(KEY_BUCKET, key_bucket(key, buckets)).persist()
    try:
        if table_exists(spark, path):
            # at most ``buckets`` values: read only the touched bucket folders
            touched = [r[KEY_BUCKET] for r in incoming.select(KEY_BUCKET).distinct().collect()]
            existing = spark.read.parquet(path).where(F.col(KEY_BUCKET).isin(touched))
            kept = existing.join(incoming.select(key), key, "left_anti")
            merged = kept.select(*cols, KEY_GONE, KEY_BUCKET).unionByName(incoming)
        else:
            merged = incoming
        # one task, and so one file, per bucket
        overwrite_partitions(merged.repartition(buckets, KEY_BUCKET), path, partition_by)
    finally:
        incoming.unpersist()


def read_keyed(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).where(~F.col(KEY_GONE)).drop(KEY_BUCKET, KEY_GONE)
