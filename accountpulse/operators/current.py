"""Current fact rows: one version per account and month, the latest delivery winning.

Deliveries repeat, restate and arrive late. The current version of a key is
the delivery with the greatest ``loaded_at``; deliveries loaded at the same
instant are ordered by their measures (nulls lowest). Both rules are one
``max`` over a struct, which Spark evaluates as a partial aggregate before the
shuffle: a heavily re-sent account collapses to one row per month and map
task before any data moves, so a hot key never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from accountpulse.sources import schemas, writers


def current_rows(facts: DataFrame, table: str) -> DataFrame:
    """One row per (company_id, month) of ``facts``: its current version."""
    measures = schemas.FACT_MEASURES[table]
    version = F.struct(F.col("loaded_at"), *[F.col(m) for m in measures])
    cols = schemas.FACT_TABLES[table].fieldNames()
    return (
        facts.groupBy(*schemas.FACT_KEY)
        .agg(F.max(version).alias("_v"))
        .select("company_id", "month", *[F.col(f"_v.{c}").alias(c) for c in ("loaded_at", *measures)])
        .select(*cols)
    )


def recent_rows(current: DataFrame, n: int = 3) -> DataFrame:
    """Each account's latest ``n`` current rows by month, with ``recency_rank``.

    Rows, not calendar months: gaps are ignored. The rank filter becomes a
    WindowGroupLimit, applied before and after the shuffle.
    """
    w = Window.partitionBy("company_id").orderBy(F.col("month").desc())
    return current.withColumn("recency_rank", F.row_number().over(w)).where(F.col("recency_rank") <= n)


def upsert_current(deliveries: DataFrame, path: str, table: str) -> DataFrame:
    """Merge ``deliveries`` into the current table at ``path`` and return it.

    The table is partitioned by month. Only the months that receive
    deliveries are read, merged and rewritten; a rerun with the same
    deliveries leaves the table as it was, and no key appears twice. Rows are
    rebalanced by month before the write: adaptive execution splits a large
    month over as many tasks as its size asks for and joins small ones.
    """
    spark = deliveries.sparkSession
    schema = schemas.FACT_TABLES[table]
    cols = schema.fieldNames()
    incoming = deliveries.select(*cols)
    writers.finish_overwrites(spark, path, ("month",))
    if writers.table_exists(spark, path):
        # the months a batch touches are few (one per calendar month), so they
        # are collected and become a partition filter: only those month
        # folders of the current table are read
        months = [r["month"] for r in incoming.select("month").distinct().collect()]
        existing = spark.read.schema(schema).parquet(path).where(F.col("month").isin(months)).select(*cols)
        merged = current_rows(existing.unionByName(incoming), table)
    else:
        merged = current_rows(incoming, table)
    writers.overwrite_partitions(merged.hint("rebalance", "month"), path, ("month",))
    return spark.read.schema(schema).parquet(path).select(*cols)
