"""Many logistic regressions fitted together, and the month-by-month test of churn forecasts.

All groups share every pass over the data: one Newton step is one aggregate of
gradients and curvatures per group. Only those sums reach the driver, a few dozen
numbers per group, where the small systems of equations are solved.
"""

from __future__ import annotations

from collections.abc import Hashable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accountpulse.config import ModelSettings
from accountpulse.functions.expressions import logistic
from accountpulse.operators import model
from accountpulse.operators.evaluation import roc_auc


@dataclass
class _Fit:
    """One group's search: the best point so far, its loss and the step tried from it."""

    at: np.ndarray
    loss: float = np.inf
    step: np.ndarray | None = None

    def tried(self) -> np.ndarray:
        return self.at if self.step is None else self.at + self.step

    def advance(self, loss: float, gradient: np.ndarray, curvature: np.ndarray, tol: float) -> bool:
        """Takes the measured point, or halves the step to it; true when the fit is done."""
        if loss > self.loss + 1e-12 * abs(self.loss):
            self.step = self.step / 2
            return bool(np.abs(self.step).max() < tol)
        self.at, self.loss = self.tried(), loss
        self.step = -np.linalg.solve(curvature, gradient)
        return bool(np.abs(self.step).max() < tol)


def fit_logistic_groups(
    rows: DataFrame,
    group: str,
    features: Sequence[str],
    label: str,
    weight: str,
    c: float = 0.5,
    tol: float = 1e-9,
    start: dict[Hashable, np.ndarray] | None = None,
) -> dict[Hashable, np.ndarray]:
    """Coefficients per value of ``group``, the intercept last.

    Minimises c * sum(weight * log loss) + half the squared coefficients, the
    intercept left out, for every group on its own rows. ``rows`` is read once per
    step, so pass a stored table. The number of groups must be small. ``start`` has
    coefficients to begin with for every group; fewer steps are needed if they are near.
    """
    spark = rows.sparkSession
    inputs = [*[F.col(f) for f in features], F.lit(1.0)]
    k = len(inputs)
    penalty = np.append(np.ones(k - 1), 0.0)
    kind = next(f.dataType for f in rows.schema.fields if f.name == group).simpleString()
    start = start or {r[0]: np.zeros(k) for r in rows.select(group).distinct().collect()}
    open_ = {g: _Fit(np.asarray(at, float)) for g, at in start.items()}
    done: dict[Hashable, np.ndarray] = {}
    while open_:
        points = spark.createDataFrame(
            [(g, fit.tried().tolist()) for g, fit in open_.items()], f"{group} {kind}, _b array<double>"
        )
        margin = sum((F.get("_b", F.lit(i)) * x for i, x in enumerate(inputs)), F.lit(0.0))
        near = rows.join(F.broadcast(points), group).withColumn("_m", margin)  # one row per group
        p, y, w = logistic(F.col("_m")), F.col(label), F.col(weight)
        loss = F.log1p(F.exp(-F.abs("_m"))) + F.greatest("_m", F.lit(0.0)) - y * F.col("_m")
        near = near.withColumns({"_loss": w * loss, "_g": w * (p - y), "_h": w * p * (1 - p)})
        pairs = [(i, j) for i in range(k) for j in range(i, k)]
        sums = near.groupBy(group).agg(
            F.sum("_loss"),
            *[F.sum(F.col("_g") * x) for x in inputs],
            *[F.sum(F.col("_h") * inputs[i] * inputs[j]) for i, j in pairs],
        )
        for g, total, *rest in sums.collect():
            fit, curvature = open_[g], np.zeros((k, k))
            at = fit.tried()
            for (i, j), value in zip(pairs, rest[k:], strict=True):
                curvature[i, j] = curvature[j, i] = c * value
            gradient = c * np.array(rest[:k]) + penalty * at
            objective = c * total + 0.5 * float(penalty @ at**2)
            if fit.advance(objective, gradient, curvature + np.diag(penalty), tol):
                done[g] = fit.tried() if fit.step is not None and fit.loss == objective else fit.at
                del open_[g]
    return done


def _standardised(features: Sequence[str]) -> dict[str, Column]:
    """Features as z values by the columns m_ and s_; 0 where training had one value only."""
    return {f"z_{f}": F.when(F.col(f"s_{f}") > 0, (F.col(f) - F.col(f"m_{f}")) / F.col(f"s_{f}")).otherwise(0.0) for f in features}


def forecast_backtest(history: DataFrame, horizon: int = 3, settings: ModelSettings = ModelSettings()) -> DataFrame:
    """How well each month's departures would have been forecast by a model of that time.

    ``history`` is a stored table of ``training_history``. One row per month: its
    accounts are scored by a model fitted on the rows at least ``horizon`` months
    older, whose outcomes were known by then. ``roc_auc`` is null where the
    training or the test rows lack a class.
    """
    features, label = settings.features, "churns_soon"
    months = [r[0] for r in history.select("as_of").distinct().orderBy("as_of").collect()]
    schema = "test_month date, n_train long, n_test long, n_churners long, roc_auc double"
    if not months:
        return history.sparkSession.createDataFrame([], schema)
    # Every row teaches the models of all later months that know its outcome.
    last = F.lit(months[-1])
    known = F.add_months("as_of", horizon)
    taught = F.explode(F.when(known <= last, F.sequence(known, last, F.expr("INTERVAL 1 MONTH"))))
    train = history.select(*features, label, taught.alias("test_month"))
    figures = []
    for f in features:
        varies = F.min(f) < F.max(f)
        figures += [F.avg(f).alias(f"m_{f}"), F.when(varies, F.stddev_pop(f)).otherwise(0.0).alias(f"s_{f}")]
    scale = train.groupBy("test_month").agg(
        F.count("*").alias("n_train"), F.sum(label).cast("long").alias("_churners"), *figures
    ).toArrow()  # one row per month
    scale = history.sparkSession.createDataFrame(scale).withColumn("_others", F.col("n_train") - F.col("_churners"))
    usable = scale.where("_churners > 0 AND _others > 0")
    z = [f"z_{f}" for f in features]
    own = F.when(F.col(label) == 1, F.col("_churners")).otherwise(F.col("_others"))
    taught_rows = train.join(F.broadcast(usable), "test_month").withColumns(_standardised(features))
    taught_rows = taught_rows.select("test_month", *z, label, (F.col("n_train") / (2 * own)).alias("weight"))
    models = fit_logistic_groups(taught_rows, "test_month", z, label, "weight", settings.c)
    fitted = history.sparkSession.createDataFrame(
        [(m, b.tolist()) for m, b in models.items()], "test_month date, _b array<double>"
    )
    test = history.withColumnRenamed("as_of", "test_month")
    scored = test.join(F.broadcast(usable.join(fitted, "test_month")), "test_month").withColumns(_standardised(features))
    margin = sum((F.get("_b", F.lit(i)) * F.col(x) for i, x in enumerate(z)), F.get("_b", F.lit(len(z))))
    auc = roc_auc(scored.withColumn("probability", logistic(margin)), label, by=("test_month",))
    return (
        test.groupBy("test_month")
        .agg(F.count("*").alias("n_test"), F.sum(label).cast("long").alias("n_churners"))
        .join(F.broadcast(scale.select("test_month", "n_train")), "test_month", "left")
        .join(F.broadcast(auc.select("test_month", "roc_auc")), "test_month", "left")
        .select("test_month", F.coalesce("n_train", F.lit(0)).cast("long").alias("n_train"), "n_test", "n_churners", "roc_auc")
    )


def departure_model(history: DataFrame, settings: ModelSettings = ModelSettings()) -> model.ChurnModel | None:
    """A model of ``churns_soon`` whose probabilities are departure rates; None unless both outcomes occur.

    Rows are not weighted by class, so over ``history``, a stored table, the
    probabilities sum to the number of departures.
    """
    label, features = "churns_soon", settings.features
    low, high = history.agg(F.min(label), F.max(label)).first()
    if low == high:
        return None
    scaler = model.fit_scaler(history, features)
    rows = history.select(F.lit(0).alias("all"), *[scaler.z(f).alias(f"z_{f}") for f in features], label, F.lit(1.0).alias("w"))
    *b, intercept = fit_logistic_groups(rows, "all", [f"z_{f}" for f in features], label, "w", settings.c)[0].tolist()
    return model.ChurnModel(scaler, tuple(b), intercept)


def expected_loss(accounts: DataFrame, fitted: model.ChurnModel | None) -> DataFrame:
    """Each active account's chance of leaving soon, and the monthly revenue expected to go with it.

    ``accounts`` has the unrounded features beside ``mrr``. Without a model there are no rows.
    """
    active = accounts.where("is_churned = 0")
    if fitted is None:
        active, probability = active.where("false"), F.lit(0.0)
    else:
        active = active.withColumns({f"z_{f}": fitted.scaler.z(f) for f in fitted.features})
        probability = logistic(fitted.margin_from_z())
    mrr = F.coalesce("mrr", F.lit(0)).cast("long")
    out = active.select("company_id", probability.alias("departure_probability"), mrr.alias("mrr"))
    return out.withColumn("expected_lost_mrr", F.col("departure_probability") * F.col("mrr"))
