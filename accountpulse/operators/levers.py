"""What better adoption, faster support or punctual payment would each do for an account in RESCUE."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accountpulse.config import CANDIDATE_FEATURES, HEALTHY, RESCUE
from accountpulse.functions.expressions import r2, rows
from accountpulse.operators.expansion import action_quadrant
from accountpulse.operators.health import with_dimensions, with_health_score
from accountpulse.operators.model import ChurnModel, score_features
from accountpulse.operators.quantiles import medians

# Each lever with the direction that is better: 1 higher, -1 lower.
LEVERS = {"seat_utilization": 1, "avg_resolution_hours": -1, "avg_payment_delay": -1}
_BETTER_BY = 0.000001


def _assessed(features: DataFrame, fitted: ChurnModel) -> DataFrame:
    """Health from the unrounded features, risk from those at two decimals, and the quadrant; ``raw`` keeps the former."""
    scored = with_health_score(with_dimensions(features)).withColumn("raw", F.struct(*CANDIDATE_FEATURES))
    rounded = scored.withColumns({f: r2(f) for f in fitted.features})
    return rounded.withColumn("churn_probability", score_features(rounded, fitted)).withColumn("action_quadrant", action_quadrant())


def rescue_levers(features: DataFrame, fitted: ChurnModel) -> DataFrame:
    """One row per active RESCUE account and lever that healthy accounts of its size pull better.

    ``features`` is a stored table of accounts with their unrounded features. A
    lever's target is its median over active Healthy accounts of the same size;
    the new health score, risk and quadrant are those of the account with this
    one feature at its target.
    """
    now = _assessed(features.where("is_churned = 0"), fitted)
    healthy = now.where(F.col("health_segment") == HEALTHY)
    pulled = healthy.select("company_size", rows(("lever", "value"), *[(x, F.col(f"raw.{x}")) for x in LEVERS]))
    targets = medians(pulled, ("company_size", "lever"), "value").withColumnRenamed("median", "target_value")
    each = rows(("lever", "current_value", "better"), *[(x, F.col(f"raw.{x}"), sign) for x, sign in LEVERS.items()])
    tried = now.where(F.col("action_quadrant") == RESCUE).select("company_id", "company_size", "raw.*", each)
    tried = tried.join(F.broadcast(targets), ["company_size", "lever"])  # one row per size and lever
    tried = tried.where(F.col("better") * (F.col("target_value") - F.col("current_value")) > _BETTER_BY)
    moved = {x: F.when(F.col("lever") == x, F.col("target_value")).otherwise(F.col(x)) for x in LEVERS}
    return _assessed(tried.withColumns(moved), fitted).select(
        "company_id",
        "lever",
        "current_value",
        "target_value",
        F.col("health_score").alias("new_health_score"),
        F.col("churn_probability").alias("new_churn_probability"),
        F.col("action_quadrant").alias("new_quadrant"),
    )
