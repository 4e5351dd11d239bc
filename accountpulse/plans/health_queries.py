"""Jobs of the health step: features, dimensions, scores, the health table and its reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accountpulse.config import RECENT_ROWS
from accountpulse.functions.expressions import r3, rows
from accountpulse.operators import features, health, reports, snapshots
from accountpulse.plans.base_queries import recent_billing_rows, recent_support_rows, recent_usage_rows
from accountpulse.plans.health_job import (
    BaseTables,
    health_features,
    joined_features,
    output_root,
    recent_facts,
    saved_health_table,
    write_health_table,
)
from accountpulse.sources import readers, writers


def usage_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.usage_features(recent_usage_rows(spark, data_dir))


def usage_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.usage_trend(recent_usage_rows(spark, data_dir))


def support_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.support_features(recent_support_rows(spark, data_dir))


def billing_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.billing_features(recent_billing_rows(spark, data_dir))


def account_feature_join(spark: SparkSession, data_dir: str) -> DataFrame:
    base = BaseTables.read(spark, data_dir)
    recent = recent_facts(base, RECENT_ROWS)
    return features.account_feature_join(
        base.accounts,
        features.usage_summary(recent.usage),
        features.support_features(recent.support),
        features.billing_features(recent.billing),
    )


def health_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    joined = joined_features(BaseTables.read(spark, data_dir))
    return health.with_dimensions(joined).select("company_id", *health.DIMENSIONS)


def health_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    joined = joined_features(BaseTables.read(spark, data_dir))
    scored = health.with_health_score(health.with_dimensions(joined))
    return scored.select("company_id", "health_score", "health_segment")


def build_health_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole health job, write ``features_health`` and return the written table."""
    return readers.read_features(spark, write_health_table(spark, data_dir))


def read_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The saved health table read back with its schema, as the model job reads it."""
    return readers.read_features(spark, saved_health_table(spark, data_dir))


def _health(spark: SparkSession, data_dir: str) -> DataFrame:
    return health_features(BaseTables.read(spark, data_dir))


def at_risk_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.at_risk_accounts(_health(spark, data_dir))


def health_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.health_distribution(_health(spark, data_dir))


def health_distribution_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_distribution(_health(spark, data_dir), "health_score")


def segment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.segment_counts(_health(spark, data_dir))


def health_by_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.health_by_churn(_health(spark, data_dir))


def churn_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts and churned accounts per health segment: the entry query."""
    return reports.churn_by_segment(_health(spark, data_dir))


def health_churn_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.health_churn_correlation(_health(spark, data_dir))


def revenue_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.revenue_at_risk(_health(spark, data_dir))


def health_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.health_drivers(_health(spark, data_dir))


def feature_collinearity(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.feature_collinearity(_health(spark, data_dir))


def validation_summary(health_table: DataFrame) -> DataFrame:
    """The health job's checks as (section, name, value) rows."""
    names = ("section", "name", "value")
    n_rows = health_table.agg(F.count(F.lit(1)).alias("n"))
    count = reports.figures(n_rows, "rows", F.lit("features_health"), F.col("n"))
    dist = reports.health_distribution(health_table).select(
        rows(
            names,
            *[
                ("health_distribution", label, F.col(c).cast("double"))
                for label, c in (("count", "count"), ("mean", "mean"), ("std", "std"), ("min", "min"),
                                 ("25%", "q25"), ("50%", "q50"), ("75%", "q75"), ("max", "max"))
            ],
        )
    )
    segment = F.col("health_segment")
    segs = reports.figures(reports.segment_counts(health_table), "segment_counts", segment, F.col("n_companies"))
    by_churn = reports.figures(
        reports.health_by_churn(health_table), "health_by_churn", F.col("is_churned"), F.col("avg_health_score")
    )
    by_seg = reports.churn_by_segment(health_table)
    rate = reports.figures(by_seg, "churn_rate_by_segment", segment, F.col("churn_rate"))
    n_seg = reports.figures(by_seg, "n_by_segment", segment, F.col("n_companies"))
    corr = reports.figures(
        reports.health_churn_correlation(health_table), "correlation", F.lit("health_vs_churn"), r3("correlation")
    )
    revenue = reports.figures(
        reports.revenue_at_risk(health_table), "revenue", F.lit("at_risk_mrr"), F.col("at_risk_mrr")
    )
    out = count
    for part in (dist, segs, by_churn, rate, n_seg, corr, revenue):
        out = out.unionByName(part)
    return out


def health_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the health job, then write its validation summary beside the features table."""
    features_path = write_health_table(spark, data_dir)
    summary = validation_summary(readers.read_features(spark, features_path))
    path = f"{output_root(spark, data_dir)}/health_validation_report"
    writers.write_table(summary.coalesce(1), path)
    return spark.read.parquet(path)


def monthly_health_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    base = BaseTables.read(spark, data_dir)
    return snapshots.monthly_health_snapshots(base.accounts, base.usage, base.support, base.billing)


def health_score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-over-month change of every account's health score, with sudden drops flagged."""
    return snapshots.score_drift(monthly_health_snapshots(spark, data_dir))


def health_segment_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-over-month movement of accounts between health segments."""
    return snapshots.segment_transitions(monthly_health_snapshots(spark, data_dir))
