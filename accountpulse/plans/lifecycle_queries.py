"""Jobs that prepare base tables from the account lifecycle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accountpulse.operators import lifecycle, revenue, snapshots
from accountpulse.plans.health_job import BaseTables, output_root
from accountpulse.sources import files, readers, schemas, writers

ANCHOR = "2025-01-01"
CALENDAR_MONTHS = 24
MIN_TENURE = 2


def account_month_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    return lifecycle.account_month_spine(readers.read_accounts(spark, data_dir), ANCHOR, CALENDAR_MONTHS)


def list_price_mrr(spark: SparkSession, data_dir: str) -> DataFrame:
    return lifecycle.list_price_mrr(readers.read_accounts(spark, data_dir), readers.read_rate_card(spark, data_dir))


def label_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    return lifecycle.label_churn(
        readers.read_accounts(spark, data_dir), readers.read_churn_events(spark, data_dir), MIN_TENURE
    )


def truncate_usage_at_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    usage = readers.read_monthly(spark, data_dir, "usage")
    return lifecycle.truncate_at_churn(usage, readers.read_accounts(spark, data_dir))


def churn_events_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lifecycle events per month and type: rows as logged and distinct accounts."""
    return lifecycle.events_by_month(readers.read_accounts(spark, data_dir), readers.read_churn_events(spark, data_dir))


def write_lifecycle_tables(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, int]:
    """Relabel accounts from cancellations, cut facts after the new churn month, write all four.

    Returns the row count of each written table.
    """
    accounts = readers.read_accounts(spark, data_dir)
    labels = lifecycle.label_churn(accounts, readers.read_churn_events(spark, data_dir), MIN_TENURE)
    relabelled = lifecycle.relabel_accounts(accounts, labels)
    counts = {"companies": writers.write_table(relabelled, f"{out_dir}/companies")}
    written_accounts = spark.read.schema(schemas.COMPANIES).parquet(f"{out_dir}/companies")
    for table in schemas.FACT_TABLES:
        facts = readers.read_monthly(spark, data_dir, table)
        counts[table] = writers.write_table(lifecycle.truncate_at_churn(facts, written_accounts), f"{out_dir}/{table}")
    return counts


def prepare_lifecycle_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    out = files.new_run(f"{output_root(spark, data_dir)}/lifecycle")
    counts = write_lifecycle_tables(spark, data_dir, out)
    spark.createDataFrame(sorted(counts.items()), "table_name string, rows_written bigint").coalesce(1).write.mode(
        "overwrite"
    ).parquet(f"{out}/row_counts")
    return spark.read.schema(schemas.COMPANIES).parquet(f"{out}/companies").select(
        *[F.col(c) for c in schemas.COMPANIES.fieldNames()]
    )


def monthly_revenue_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where invoiced revenue comes from and goes to, month by month."""
    billing = readers.read_monthly(spark, data_dir, "billing")
    return revenue.monthly_movement(readers.read_accounts(spark, data_dir), billing, ANCHOR, CALENDAR_MONTHS)


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts and revenue that each signup cohort keeps, by months since signup."""
    return revenue.retention_cohorts(readers.read_accounts(spark, data_dir), ANCHOR, CALENDAR_MONTHS)


def at_risk_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every unbroken At-Risk spell of an account and how it ended."""
    base = BaseTables.read(spark, data_dir)
    monthly = snapshots.monthly_health_snapshots(base.accounts, base.usage, base.support, base.billing, ANCHOR, CALENDAR_MONTHS)
    return snapshots.at_risk_episodes(monthly, base.accounts, ANCHOR)


def unbilled_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months of usage that were never invoiced, with the amount to claim."""
    usage, billing = (readers.read_monthly(spark, data_dir, t) for t in ("usage", "billing"))
    return revenue.unbilled_usage(readers.read_accounts(spark, data_dir), usage, billing)
