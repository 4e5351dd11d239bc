"""Streaming upkeep of a current fact table from a stream of deliveries.

Each micro-batch is merged into the month-partitioned current table (see
``operators.current.upsert_current``). The merge keeps, per key, the version
with the greatest ``loaded_at``, so it is idempotent: a batch replayed after
a restart from the checkpoint changes nothing, and a late row older than the
stored version loses. No watermark drops late rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from accountpulse.operators import current
from accountpulse.sources import readers, schemas


def run_current_stream(
    spark: SparkSession,
    source: str,
    table: str,
    table_path: str,
    checkpoint_path: str,
    max_files_per_batch: int | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Process every delivery available at ``source`` into ``table_path``; return the table.

    Runs with an available-now trigger: all pending files in batches, then
    stop. Calling it again resumes from ``checkpoint_path``.
    """
    schema = schemas.FACT_TABLES[table]
    stream = readers.read_stream(spark, source, schema, fmt, max_files_per_batch)

    def merge(batch: DataFrame, epoch_id: int) -> None:
        current.upsert_current(batch, table_path, table)

    query = (
        stream.writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.schema(schema).parquet(table_path).select(*schema.fieldNames())
