"""Streaming intake of CSV deliveries: good lines into the current tables, malformed ones aside.

A line with a field that doesn't parse is kept in a quarantine as it was delivered,
and every line is counted. Quarantine and counts have one folder per batch, and the
merge into the current table ignores repeats, so a batch that runs again after a stop
neither loses lines nor counts them twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accountpulse.operators import current
from accountpulse.sources import readers, schemas, writers
from accountpulse.sources.readers import REJECTED

COUNTS = "month date, n_lines long, n_accepted long, n_rejected long, batch long"


def _take_in(spark: SparkSession, source: str, table: str, root: str, max_files_per_batch: int | None) -> None:
    schema = schemas.FACT_TABLES[table]
    lines = readers.read_csv_lines(spark, source, schema, max_files_per_batch)
    accepted, rejected = F.col(REJECTED).isNull(), F.col(REJECTED).isNotNull()

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()  # with all columns, so that each line is parsed whole
        try:
            batch.where(rejected).select("month", REJECTED).write.mode("overwrite").parquet(f"{root}/quarantine/{table}/batch={batch_id}")
            good = batch.where(accepted).select(*schema.fieldNames())
            if not good.isEmpty():
                current.upsert_current(good, f"{root}/current/{table}", table)
            counts = batch.groupBy("month").agg(
                F.count("*").alias("n_lines"), F.count_if(accepted).alias("n_accepted"), F.count_if(rejected).alias("n_rejected")
            )
            counts.coalesce(1).write.mode("overwrite").parquet(f"{root}/counts/{table}/batch={batch_id}")
        finally:
            batch.unpersist()

    query = (
        lines.writeStream.foreachBatch(apply)
        .option("checkpointLocation", f"{root}/checkpoint/{table}")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def run_csv_intake(
    spark: SparkSession, sources: dict[str, str], root: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Take in every CSV delivery available in ``sources`` (table name to folder).

    Returns (table_name, month, n_lines, n_accepted, n_rejected) over all lines since
    the first call with this ``root``, which also holds the current tables, the
    quarantine and the checkpoints. A line whose month can't be read counts under null.
    """
    counts = spark.createDataFrame([], f"table_name string, {COUNTS}")
    for table, source in sources.items():
        _take_in(spark, source, table, root, max_files_per_batch)
        if writers.table_exists(spark, f"{root}/counts/{table}"):
            stored = spark.read.schema(COUNTS).parquet(f"{root}/counts/{table}")
            counts = counts.unionByName(stored.withColumn("table_name", F.lit(table)))
    figures = ("n_lines", "n_accepted", "n_rejected")
    return counts.groupBy("table_name", "month").agg(*[F.sum(c).alias(c) for c in figures])
