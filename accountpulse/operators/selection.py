"""Choice of churn drivers: features that only correct for each other are dropped one by one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accountpulse.config import CANDIDATE_FEATURES, ModelSettings
from accountpulse.functions.expressions import logistic
from accountpulse.operators.evaluation import roc_auc
from accountpulse.operators.forecast import fit_logistic_groups
from accountpulse.operators.model import fit_scaler

# More of these should mean less churn; more of any other feature means more.
PROTECTIVE = ("seat_utilization", "avg_features_used", "usage_trend_pct")


def select_drivers(
    inputs: DataFrame, settings: ModelSettings = ModelSettings(), features: tuple[str, ...] = CANDIDATE_FEATURES
) -> DataFrame:
    """One row per step and feature fitted in it: coefficient, aligned, dropped, roc_auc.

    ``inputs`` is a stored table of ``features`` and the label. Collinear features can
    get a coefficient of the wrong sign. The largest such one is dropped and the rest
    are fitted again, until all signs are right or no feature is left. Of equally large
    ones the feature listed first goes. A table with one class only gives no rows.
    """
    spark, label = inputs.sparkSession, settings.label
    schema = "step int, feature string, coefficient double, aligned boolean, dropped boolean"
    classes = {r[0]: r[1] for r in inputs.groupBy(label).count().collect()}
    if len([n for c, n in classes.items() if c in (0, 1)]) < 2:
        return spark.createDataFrame([], f"{schema}, roc_auc double")
    total, scaler = classes[0] + classes[1], fit_scaler(inputs, features)
    weight = F.when(F.col(label) == 1, total / (2 * classes[1])).otherwise(total / (2 * classes[0]))
    rows = inputs.select(F.lit(0).alias("fit"), *[scaler.z(f).alias(f) for f in features], label, weight.alias("weight"))
    steps, margins, left, start = [], [], list(features), [0.0] * (len(features) + 1)
    while left:
        fitted = fit_logistic_groups(rows, "fit", left, label, "weight", settings.c, start={0: start})[0].tolist()
        *coefficients, intercept = fitted
        margins.append(sum((F.lit(b) * F.col(f) for f, b in zip(left, coefficients, strict=True)), F.lit(intercept)))
        aligned = {f: b <= 0 if f in PROTECTIVE else b >= 0 for f, b in zip(left, coefficients, strict=True)}
        wrong = [(abs(b), f) for f, b in zip(left, coefficients, strict=True) if not aligned[f]]
        worst = max(wrong, key=lambda w: w[0])[1] if wrong else None
        steps += [(len(margins), f, b, aligned[f], f == worst) for f, b in zip(left, coefficients, strict=True)]
        if worst is None:
            break
        start = [b for f, b in zip([*left, None], fitted, strict=True) if f != worst]
        left.remove(worst)
    scored = rows.select(label, F.posexplode(F.array(*[logistic(m) for m in margins])).alias("step", "probability"))
    auc = roc_auc(scored, label, by=("step",)).select((F.col("step") + 1).alias("step"), "roc_auc")
    return spark.createDataFrame(steps, schema).join(F.broadcast(auc), "step")  # one row per step
