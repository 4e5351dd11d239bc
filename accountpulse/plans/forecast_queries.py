"""Jobs that learn from history: what was known each month, and how well it foretold departures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from accountpulse.operators import current, drift, early_warning, forecast, history, weighting
from accountpulse.plans.health_job import BaseTables, joined_features, output_root
from accountpulse.sources import files, writers


def churn_training_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every account's features as known at each month's start, written as a table of its own per run."""
    base = BaseTables.read(spark, data_dir)
    rows = history.training_history(base.accounts, base.usage, base.support, base.billing)
    path = files.new_run(f"{output_root(spark, data_dir)}/churn_training_history")
    writers.write_table(rows, path)
    return spark.read.schema(rows.schema).parquet(path)


def churn_forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of each month's forecast by a model trained on what was known at the time."""
    return forecast.forecast_backtest(churn_training_history(spark, data_dir))


def expected_revenue_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue expected to be lost with each active account within three months."""
    fitted = forecast.departure_model(churn_training_history(spark, data_dir))
    return forecast.expected_loss(joined_features(BaseTables.read(spark, data_dir)), fitted)


def health_weight_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well every weighting of the four health dimensions would have foretold departures."""
    base = BaseTables.read(spark, data_dir)
    return weighting.health_weight_search(history.training_history(base.accounts, base.usage, base.support, base.billing))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each month's accounts have moved from those a model of that time learned from."""
    base = BaseTables.read(spark, data_dir)
    # No outcomes are needed, so the dates run to the last month.
    return drift.feature_drift(history.training_history(base.accounts, base.usage, base.support, base.billing, horizon=1))


def early_warning_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """How early each measure sets leavers apart from comparable customers who stay."""
    base = BaseTables.read(spark, data_dir)
    facts = {t: current.current_rows(f, t) for t, f in base.as_dict().items() if t != "companies"}
    return early_warning.early_warning_signals(
        base.accounts, facts["usage_monthly"], facts["support_monthly"], facts["billing_monthly"]
    )
