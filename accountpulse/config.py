"""Weights, thresholds and model settings of the scoring method.

Every default below is part of the method's definition: changing one changes
the scores, so they are kept together and frozen.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Rows per account that count as its recent history (rows, not calendar months).
RECENT_ROWS = 3

# The three churn-model features, in the order the model reports them.
MODEL_FEATURES: tuple[str, ...] = ("seat_utilization", "avg_resolution_hours", "avg_payment_delay")

# Candidate model features checked for collinearity, in report order.
CANDIDATE_FEATURES: tuple[str, ...] = (
    "seat_utilization",
    "avg_features_used",
    "avg_resolution_hours",
    "sla_breach_rate",
    "avg_payment_delay",
    "payment_failures",
    "usage_trend_pct",
)

# Segment and flag labels as they appear in the output tables.
AT_RISK, STABLE, HEALTHY = "At-Risk", "Stable", "Healthy"
EXPANSION_READY, NOT_READY = "Expansion-Ready", "Not Ready"
EXPAND, NURTURE, MONITOR, RESCUE = "EXPAND", "NURTURE", "MONITOR", "RESCUE"
INCREASES, DECREASES = "increases churn", "decreases churn"


@dataclass(frozen=True)
class HealthWeights:
    """Weights of the four health dimensions and the constants inside them."""

    product: float = 0.40
    support: float = 0.25
    billing: float = 0.20
    trend: float = 0.15
    # product dimension: seat utilisation versus breadth of features used
    utilization_share: float = 0.65
    features_share: float = 0.35
    max_features: float = 12.0
    # support dimension: resolution hours scaled between 4 and 72 hours
    resolution_ceiling: float = 72.0
    resolution_span: float = 68.0
    resolution_share: float = 0.5
    breach_share: float = 0.5
    # billing dimension: delay scaled over 30 days, flat score after a failure
    delay_ceiling: float = 30.0
    delay_share: float = 0.6
    failure_share: float = 0.4
    failure_score_failed: float = 40.0
    failure_score_clean: float = 100.0
    # trend dimension: flat usage scores 50
    trend_offset: float = 0.5


@dataclass(frozen=True)
class SegmentCuts:
    """Health score cuts: below ``at_risk`` is At-Risk, below ``healthy`` Stable."""

    at_risk: float = 40.0
    healthy: float = 70.0


@dataclass(frozen=True)
class ExpansionWeights:
    """Weights and constants of the expansion propensity score."""

    utilization: float = 0.30
    health: float = 0.25
    trend: float = 0.20
    billing: float = 0.10
    low_risk: float = 0.15
    utilization_floor: float = 0.5
    utilization_span: float = 0.5
    trend_offset: float = 0.2
    trend_span: float = 0.4
    delay_ceiling: float = 30.0
    billing_after_failure: float = 0.3
    ready_threshold: float = 65.0


@dataclass(frozen=True)
class QuadrantCuts:
    """High health starts at ``health`` (not the Healthy cut); high risk at ``risk``."""

    health: float = 65.0
    risk: float = 0.4


@dataclass(frozen=True)
class ModelSettings:
    """Churn model: L2-penalised logistic regression with balanced class weights."""

    features: tuple[str, ...] = field(default=MODEL_FEATURES)
    label: str = "is_churned"
    c: float = 0.5
    max_iter: int = 1000
    tol: float = 1e-10
    test_size: float = 0.25
    seed: int = 42
    decision_threshold: float = 0.5
    # hash buckets per class used to rank accounts for the split without a
    # single-task window; the bucket table is bounded by 2 * split_buckets rows
    split_buckets: int = 4096
