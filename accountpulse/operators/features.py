"""Per-account features over each account's recent current rows.

The recent rows of one table come out of a window partitioned by
``company_id``; the aggregates below group by the same key, so they reuse
that partitioning and add no shuffle. Usage means and the usage trend are
fused into one aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accountpulse.functions.expressions import guarded_ratio


def _usage_means() -> list:
    return [
        F.avg("active_users").alias("avg_active_users"),
        F.avg("logins").alias("avg_logins"),
        F.avg("features_used").alias("avg_features_used"),
        F.avg("key_action_count").alias("avg_key_actions"),
    ]


def _trend() -> F.Column:
    """(last - first) / first of active users across the recent rows.

    0.0 with fewer than two rows, a zero first value or a null at either end.
    """
    first = F.min_by("active_users", "month")
    last = F.max_by("active_users", "month")
    return (
        F.when(
            (F.count(F.lit(1)) >= 2) & first.isNotNull() & last.isNotNull() & (first != 0),
            (last - first).cast("double") / first,
        )
        .otherwise(F.lit(0.0))
        .alias("usage_trend_pct")
    )


def usage_features(recent_usage: DataFrame) -> DataFrame:
    """Means of the usage measures per account, nulls skipped."""
    return recent_usage.groupBy("company_id").agg(*_usage_means())


def usage_trend(recent_usage: DataFrame) -> DataFrame:
    """Relative change in active users from the first to the last recent row."""
    return recent_usage.groupBy("company_id").agg(_trend())


def usage_summary(recent_usage: DataFrame) -> DataFrame:
    """Usage means and trend in one aggregate (one pass, one output per account)."""
    return recent_usage.groupBy("company_id").agg(*_usage_means(), _trend())


def support_features(recent_support: DataFrame) -> DataFrame:
    """Mean resolution hours (of monthly means), ticket totals and breach rate."""
    agg = recent_support.groupBy("company_id").agg(
        F.avg("avg_resolution_hours").alias("avg_resolution_hours"),
        F.coalesce(F.sum("tickets_raised"), F.lit(0)).cast("bigint").alias("total_tickets"),
        F.coalesce(F.sum("tickets_breached_sla"), F.lit(0)).cast("bigint").alias("total_breached"),
    )
    return agg.withColumn("sla_breach_rate", guarded_ratio("total_breached", "total_tickets"))


def billing_features(recent_billing: DataFrame) -> DataFrame:
    """Mean payment delay and number of failed payments."""
    return recent_billing.groupBy("company_id").agg(
        F.avg("payment_delay_days").alias("avg_payment_delay"),
        F.coalesce(F.sum("payment_failed"), F.lit(0)).cast("bigint").alias("payment_failures"),
    )


JOINED_DOUBLES = (
    "avg_active_users",
    "avg_features_used",
    "avg_resolution_hours",
    "sla_breach_rate",
    "avg_payment_delay",
    "usage_trend_pct",
)


def join_features(
    accounts: DataFrame, usage: DataFrame, support: DataFrame, billing: DataFrame
) -> DataFrame:
    """Left-join the per-account aggregates to every account and fill gaps with 0.

    ``usage`` carries the usage means and the trend. Each right side is
    unique on ``company_id``, so every account appears once; aggregates of
    unknown accounts drop out. The joins are left to the planner: both sides
    grow with the number of accounts, so none is forced to broadcast.
    """
    wide = (
        accounts.join(
            usage.select("company_id", "avg_active_users", "avg_features_used", "usage_trend_pct"), "company_id", "left"
        )
        .join(support.select("company_id", "avg_resolution_hours", "sla_breach_rate"), "company_id", "left")
        .join(billing.select("company_id", "avg_payment_delay", "payment_failures"), "company_id", "left")
    )
    filled = wide.withColumns(
        {c: F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in JOINED_DOUBLES}
        | {
            "payment_failures": F.coalesce(F.col("payment_failures"), F.lit(0)).cast("bigint"),
            "seats_licensed": F.coalesce(F.col("seats_licensed"), F.lit(0)).cast("bigint"),
        }
    )
    return filled.withColumn("seat_utilization", guarded_ratio("avg_active_users", "seats_licensed"))


def account_feature_join(accounts: DataFrame, usage: DataFrame, support: DataFrame, billing: DataFrame) -> DataFrame:
    """The joined per-account feature columns, unrounded."""
    return join_features(accounts.select("company_id", "seats_licensed"), usage, support, billing).select(
        "company_id",
        "seats_licensed",
        "avg_active_users",
        "seat_utilization",
        "avg_features_used",
        "avg_resolution_hours",
        "sla_breach_rate",
        "avg_payment_delay",
        "payment_failures",
        "usage_trend_pct",
    )
