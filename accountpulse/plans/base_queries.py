"""Jobs over the base tables: reading, loading, current rows, profiling, validation.

Each function takes a session and the folder holding the base tables and
returns a DataFrame. Jobs that write do so under the session's storage root
(see ``accountpulse.sources.writers.storage_root``), one folder per input
folder; each run writes to a folder of its own, so earlier results stay readable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accountpulse.config import RECENT_ROWS
from accountpulse.functions.expressions import rows
from accountpulse.operators import current, reports, validation
from accountpulse.plans.health_job import BaseTables, health_features, output_root
from accountpulse.sources import files, readers, schemas, writers


def read_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return readers.read_accounts(spark, data_dir)


def read_usage_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return readers.read_monthly(spark, data_dir, "usage")


def read_support_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return readers.read_monthly(spark, data_dir, "support")


def read_billing_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return readers.read_monthly(spark, data_dir, "billing")


def write_base_tables(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Read the four base tables with their schemas and write each unchanged.

    Returns (table_name, rows_written); the counts are observed during the
    writes, so the tables are read once.
    """
    base = BaseTables.read(spark, data_dir)
    written = [(name, writers.write_table(df, f"{out_dir}/{name}")) for name, df in base.as_dict().items()]
    return spark.createDataFrame(written, "table_name string, rows_written bigint")


def load_base_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return write_base_tables(spark, data_dir, files.new_run(f"{output_root(spark, data_dir)}/base"))


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    base = BaseTables.read(spark, data_dir)
    tables = base.as_dict() | {"features_health": health_features(base)}
    return reports.table_row_counts(tables)


def portfolio_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.portfolio_summary(readers.read_accounts(spark, data_dir))


def churn_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.churn_by_tier(readers.read_accounts(spark, data_dir))


def churn_by_size(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.churn_by_size(readers.read_accounts(spark, data_dir))


def sample_account(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.sample_account(readers.read_accounts(spark, data_dir))


def base_summary(accounts: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """The data step's checks as (section, name, value) rows."""
    counts = reports.figures(reports.table_row_counts(tables), "rows", F.col("table_name"), F.col("row_count"))
    portfolio = reports.portfolio_summary(accounts).select(
        rows(
            ("section", "name", "value"),
            ("portfolio", "churn_rate", F.col("churn_rate")),
            ("portfolio", "avg_mrr", F.col("avg_mrr")),
        )
    )
    rate = F.col("churn_rate")
    tiers = reports.figures(reports.churn_by_tier(accounts), "churn_by_tier", F.col("plan_tier"), rate)
    sizes = reports.figures(reports.churn_by_size(accounts), "churn_by_size", F.col("company_size"), rate)
    return counts.unionByName(portfolio).unionByName(tiers).unionByName(sizes)


def base_data_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the base tables, then summarise what was written and save the summary."""
    out = files.new_run(f"{output_root(spark, data_dir)}/base")
    write_base_tables(spark, data_dir, out)
    written = {name: spark.read.schema(schema).parquet(f"{out}/{name}") for name, schema in schemas.BASE_TABLES.items()}
    summary = base_summary(written["companies"], written)
    path = f"{out}/base_data_summary"
    writers.write_table(summary.coalesce(1), path)
    return spark.read.parquet(path)


def _current(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    deliveries = readers.read_monthly(spark, data_dir, table)
    return current.upsert_current(deliveries, f"{output_root(spark, data_dir)}/current/{table}", table)


def current_usage_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return _current(spark, data_dir, "usage_monthly")


def current_support_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return _current(spark, data_dir, "support_monthly")


def current_billing_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return _current(spark, data_dir, "billing_monthly")


def _recent(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    deliveries = readers.read_monthly(spark, data_dir, table)
    return current.recent_rows(current.current_rows(deliveries, table), RECENT_ROWS)


def recent_usage_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return _recent(spark, data_dir, "usage_monthly")


def recent_support_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return _recent(spark, data_dir, "support_monthly")


def recent_billing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return _recent(spark, data_dir, "billing_monthly")


def fact_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine untrustworthy fact rows with their rule; pass the rest on.

    Each fact table is joined to the accounts once and written once, to
    ``checked/<run>/<table>`` partitioned by ``passed``: the ``passed=false``
    partition is the quarantine (rows with their broken rules), the
    ``passed=true`` partition the rows passed on unchanged. Returns the
    per-key rule counts over the quarantine.
    """
    base = BaseTables.read(spark, data_dir)
    facts = {"usage_monthly": base.usage, "support_monthly": base.support, "billing_monthly": base.billing}
    root = files.new_run(f"{output_root(spark, data_dir)}/checked")
    quarantine, clean = {}, {}
    for table, df in facts.items():
        path = f"{root}/{table}"
        flagged = validation.flag_rows(df, base.accounts, table).withColumn("passed", F.size("broken_rules") == 0)
        writers.write_table(flagged, path, partition_by=("passed",))
        stored = spark.read.schema(flagged.schema).parquet(path)
        quarantine[table], _ = validation.split_flagged(stored.where(~F.col("passed")), df.columns)
        clean[table] = stored.where("passed").select(*df.columns)
    return validation.ValidationResult(quarantine, clean).summary()
