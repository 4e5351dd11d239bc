"""Health dimensions, the weighted health score and the segment.

Dimensions are computed from the unrounded features; the score is rounded to
one decimal before it is segmented. Operand order is fixed, since a
different order moves some scores across a rounding tie.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accountpulse.config import AT_RISK, HEALTHY, STABLE, HealthWeights, SegmentCuts
from accountpulse.functions.expressions import clip01, r1, r2

DIMENSIONS = ("product_health", "support_health", "billing_health", "trend_health")


def product_health(w: HealthWeights = HealthWeights()) -> F.Column:
    util = clip01(F.col("seat_utilization")) * 100
    breadth = clip01(F.col("avg_features_used") / w.max_features) * 100
    return F.lit(w.utilization_share) * util + F.lit(w.features_share) * breadth


def support_health(w: HealthWeights = HealthWeights()) -> F.Column:
    resolution = clip01((F.lit(w.resolution_ceiling) - F.col("avg_resolution_hours")) / w.resolution_span) * 100
    breach = clip01(F.lit(1.0) - F.col("sla_breach_rate")) * 100
    return F.lit(w.resolution_share) * resolution + F.lit(w.breach_share) * breach


def billing_health(w: HealthWeights = HealthWeights()) -> F.Column:
    delay = clip01((F.lit(w.delay_ceiling) - F.col("avg_payment_delay")) / w.delay_ceiling) * 100
    failure = F.when(F.col("payment_failures") > 0, F.lit(w.failure_score_failed)).otherwise(
        F.lit(w.failure_score_clean)
    )
    return F.lit(w.delay_share) * delay + F.lit(w.failure_share) * failure


def trend_health(w: HealthWeights = HealthWeights()) -> F.Column:
    return clip01(F.col("usage_trend_pct") + F.lit(w.trend_offset)) * 100


def with_dimensions(features: DataFrame, w: HealthWeights = HealthWeights()) -> DataFrame:
    """Add the four 0-100 dimension scores, unrounded."""
    return features.withColumns(
        {
            "product_health": product_health(w),
            "support_health": support_health(w),
            "billing_health": billing_health(w),
            "trend_health": trend_health(w),
        }
    )


def health_segment(score: F.Column | str, cuts: SegmentCuts = SegmentCuts()) -> F.Column:
    s = F.col(score) if isinstance(score, str) else score
    return F.when(s < cuts.at_risk, F.lit(AT_RISK)).when(s < cuts.healthy, F.lit(STABLE)).otherwise(F.lit(HEALTHY))


def with_health_score(
    scored: DataFrame, w: HealthWeights = HealthWeights(), cuts: SegmentCuts = SegmentCuts()
) -> DataFrame:
    """Add ``health_score`` (one decimal) and ``health_segment`` from the dimensions."""
    raw = (
        F.lit(w.product) * F.col("product_health")
        + F.lit(w.support) * F.col("support_health")
        + F.lit(w.billing) * F.col("billing_health")
        + F.lit(w.trend) * F.col("trend_health")
    )
    return scored.withColumn("health_score", r1(raw)).withColumn(
        "health_segment", health_segment("health_score", cuts)
    )


HEALTH_COLUMNS = (
    "company_id",
    "company_name",
    "industry",
    "company_size",
    "region",
    "plan_tier",
    "seats_licensed",
    "mrr",
    "signup_date",
    "seat_utilization",
    "avg_features_used",
    "avg_resolution_hours",
    "sla_breach_rate",
    "avg_payment_delay",
    "payment_failures",
    "usage_trend_pct",
    "product_health",
    "support_health",
    "billing_health",
    "trend_health",
    "health_score",
    "health_segment",
    "is_churned",
    "churn_month",
)

ROUNDED_TO_TWO = (
    "seat_utilization",
    "avg_features_used",
    "avg_resolution_hours",
    "sla_breach_rate",
    "avg_payment_delay",
    "usage_trend_pct",
    *DIMENSIONS,
)


def health_table(scored: DataFrame) -> DataFrame:
    """The 24-column health table: features and dimensions at two decimals.

    ``health_score`` is already at one decimal and is kept as it is; null
    ``mrr`` becomes 0 like the other filled columns.
    """
    rounded = {c: r2(c) for c in ROUNDED_TO_TWO}
    out = scored.withColumns(rounded | {"mrr": F.coalesce(F.col("mrr"), F.lit(0)).cast("bigint")})
    return out.select(*HEALTH_COLUMNS)
