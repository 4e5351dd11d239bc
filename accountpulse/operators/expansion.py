"""Expansion propensity, the expansion flag and the health-by-risk quadrant.

Inputs are the two-decimal features, the one-decimal health score and the
three-decimal churn probability; the score is rounded before it is compared
with the threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accountpulse.config import (
    EXPAND,
    EXPANSION_READY,
    MONITOR,
    NOT_READY,
    NURTURE,
    RESCUE,
    ExpansionWeights,
    QuadrantCuts,
)
from accountpulse.functions.expressions import clip01, r1


def expansion_components(w: ExpansionWeights = ExpansionWeights()) -> dict[str, F.Column]:
    util = clip01((F.col("seat_utilization") - F.lit(w.utilization_floor)) / w.utilization_span)
    health = clip01(F.col("health_score") / 100)
    trend = clip01((F.col("usage_trend_pct") + F.lit(w.trend_offset)) / w.trend_span)
    billing = F.when(
        F.col("payment_failures") == 0, clip01((F.lit(w.delay_ceiling) - F.col("avg_payment_delay")) / w.delay_ceiling)
    ).otherwise(F.lit(w.billing_after_failure))
    low_risk = clip01(F.lit(1.0) - F.col("churn_probability"))
    return {"util": util, "health": health, "trend": trend, "billing": billing, "low_risk": low_risk}


def expansion_score(w: ExpansionWeights = ExpansionWeights()) -> F.Column:
    c = expansion_components(w)
    raw = (
        F.lit(w.utilization) * c["util"]
        + F.lit(w.health) * c["health"]
        + F.lit(w.trend) * c["trend"]
        + F.lit(w.billing) * c["billing"]
        + F.lit(w.low_risk) * c["low_risk"]
    ) * 100
    return r1(raw)


def expansion_flag(w: ExpansionWeights = ExpansionWeights()) -> F.Column:
    ready = (F.col("expansion_score") >= w.ready_threshold) & (F.col("is_churned") == 0)
    return F.when(ready, F.lit(EXPANSION_READY)).otherwise(F.lit(NOT_READY))


def action_quadrant(cuts: QuadrantCuts = QuadrantCuts()) -> F.Column:
    high_health = F.col("health_score") >= cuts.health
    high_risk = F.col("churn_probability") >= cuts.risk
    return (
        F.when(high_health & ~high_risk, F.lit(EXPAND))
        .when(high_health & high_risk, F.lit(NURTURE))
        .when(~high_health & ~high_risk, F.lit(MONITOR))
        .otherwise(F.lit(RESCUE))
    )


def with_expansion(
    scored: DataFrame, w: ExpansionWeights = ExpansionWeights(), cuts: QuadrantCuts = QuadrantCuts()
) -> DataFrame:
    """Add expansion_score, expansion_flag and action_quadrant."""
    return (
        scored.withColumn("expansion_score", expansion_score(w))
        .withColumn("expansion_flag", expansion_flag(w))
        .withColumn("action_quadrant", action_quadrant(cuts))
    )
