"""Churn model: standardisation, stratified holdout, balanced weights, fit, scoring.

Only model-sized values ever reach the driver: two class counts, three means
and deviations, four coefficients. Everything per account stays in
DataFrames, and scoring is a shuffle-free projection.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from accountpulse.config import ModelSettings
from accountpulse.functions.expressions import logistic, r3


@dataclass(frozen=True)
class Scaler:
    """Mean and population standard deviation of each feature over all accounts."""

    features: tuple[str, ...]
    means: tuple[float, ...]
    stds: tuple[float, ...]

    def z(self, feature: str) -> F.Column:
        i = self.features.index(feature)
        if self.stds[i] == 0:
            return F.lit(0.0)
        return (F.col(feature) - F.lit(self.means[i])) / F.lit(self.stds[i])


@dataclass(frozen=True)
class ChurnModel:
    """A fitted churn model: its scaler plus coefficients and intercept."""

    scaler: Scaler
    coefficients: tuple[float, ...]
    intercept: float

    @property
    def features(self) -> tuple[str, ...]:
        return self.scaler.features

    def margin_from_z(self) -> F.Column:
        """b0 + b1*z1 + b2*z2 + b3*z3, over columns named ``z_<feature>``."""
        m = F.lit(self.intercept)
        for f, b in zip(self.features, self.coefficients):
            m = m + F.lit(b) * F.col(f"z_{f}")
        return m

    def terms(self, spark: SparkSession) -> DataFrame:
        """The model as rows (term, coefficient, mean, std); intercept last."""
        rows = [
            (f, float(b), float(m), float(s))
            for f, b, m, s in zip(self.features, self.coefficients, self.scaler.means, self.scaler.stds)
        ]
        rows.append(("intercept", float(self.intercept), None, None))
        return spark.createDataFrame(rows, "term string, coefficient double, mean double, std double")

    @staticmethod
    def from_terms(terms: DataFrame, features: tuple[str, ...]) -> "ChurnModel":
        """Rebuild a stored model from its (term, coefficient, mean, std) rows."""
        by_term = {r["term"]: r for r in terms.collect()}
        missing = [t for t in (*features, "intercept") if t not in by_term]
        if missing:
            raise ValueError(f"stored model lacks terms {missing}")
        scaler = Scaler(
            features,
            tuple(float(by_term[f]["mean"]) for f in features),
            tuple(float(by_term[f]["std"]) for f in features),
        )
        coefficients = tuple(float(by_term[f]["coefficient"]) for f in features)
        return ChurnModel(scaler, coefficients, float(by_term["intercept"]["coefficient"]))


def model_inputs(health: DataFrame, settings: ModelSettings = ModelSettings()) -> DataFrame:
    """The model features at their stored two-decimal values and the label."""
    return health.select("company_id", *settings.features, settings.label)


def _scaler_aggregates(features: tuple[str, ...]) -> list[F.Column]:
    """Mean and population deviation per feature; exactly the value and 0 where it is constant."""
    out = []
    for f in features:
        constant = F.min(f) == F.max(f)
        out.append(F.when(constant, F.min(f).cast("double")).otherwise(F.avg(f)).alias(f"m_{f}"))
        out.append(F.when(constant, F.lit(0.0)).otherwise(F.stddev_pop(f)).alias(f"s_{f}"))
    return out


def _scaler(row: Row, features: tuple[str, ...]) -> Scaler:
    return Scaler(
        features,
        tuple(float(row[f"m_{f}"] or 0.0) for f in features),
        tuple(float(row[f"s_{f}"] or 0.0) for f in features),
    )


def fit_scaler(inputs: DataFrame, features: tuple[str, ...]) -> Scaler:
    """Means and population deviations in one aggregate over all accounts."""
    return _scaler(inputs.agg(*_scaler_aggregates(features)).first(), features)


def input_stats(inputs: DataFrame, settings: ModelSettings = ModelSettings()) -> tuple[Scaler, dict[int, int]]:
    """Scaler statistics and the account count per class, in one aggregate."""
    label = F.col(settings.label)
    classes = [F.count_if(label == 0).alias("n0"), F.count_if(label == 1).alias("n1")]
    row = inputs.agg(*_scaler_aggregates(settings.features), *classes).first()
    return _scaler(row, settings.features), {0: int(row["n0"]), 1: int(row["n1"])}


def standardize(inputs: DataFrame, scaler: Scaler, label: str = "is_churned") -> DataFrame:
    """company_id, one ``z_<feature>`` column per feature, and the label."""
    return inputs.select(
        "company_id", *[scaler.z(f).alias(f"z_{f}") for f in scaler.features], label
    )


def holdout_quotas(n0: int, n1: int, test_size: float) -> dict[int, int]:
    """Holdout accounts per class: ceil(test_size * n) split in proportion.

    Each class gets the floor of its share; any still missing go to the class
    with the larger remainder, class 0 on a tie.
    """
    n = n0 + n1
    t = math.ceil(test_size * n)
    shares = {0: t * n0 / n if n else 0.0, 1: t * n1 / n if n else 0.0}
    quota = {c: math.floor(s) for c, s in shares.items()}
    missing = t - sum(quota.values())
    order = sorted((0, 1), key=lambda c: (-(shares[c] - quota[c]), c))
    for c in order[:missing]:
        quota[c] += 1
    return quota


def split_key(seed: int) -> F.Column:
    """Deterministic pseudo-random order of accounts: md5 of "<seed>:<id>"."""
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col("company_id")))


def stratified_split(
    inputs: DataFrame, settings: ModelSettings = ModelSettings(), class_counts: dict[int, int] | None = None
) -> DataFrame:
    """Add ``in_test``: the first quota accounts of each class in hash order.

    Accounts are ranked by (md5 key, company_id) within their class. A window
    over the class alone would run in two tasks, so the rank is built from a
    bucket of the key: a small table of per-bucket counts (at most
    2 * split_buckets rows, whatever the data size) gives each bucket's
    offset, and rows are ranked only within their (class, bucket). The result
    does not depend on row order or partitioning.
    """
    label = settings.label
    counts = class_counts
    if counts is None:
        counts = {r[label]: r["n"] for r in inputs.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    quota = holdout_quotas(int(counts.get(0, 0)), int(counts.get(1, 0)), settings.test_size)
    width = max(1, math.ceil(math.log(settings.split_buckets, 16)))
    keyed = inputs.withColumn("_h", split_key(settings.seed)).withColumn(
        "_b", F.conv(F.substring("_h", 1, width), 16, 10).cast("int")
    )
    per_bucket = keyed.groupBy(label, "_b").agg(F.count(F.lit(1)).alias("_n"))
    offsets = per_bucket.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(
                Window.partitionBy(label).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).select(label, "_b", "_offset")
    within = Window.partitionBy(label, "_b").orderBy("_h", "company_id")
    quota_col = F.when(F.col(label) == 1, F.lit(quota[1])).otherwise(F.lit(quota[0]))
    return (
        keyed.join(F.broadcast(offsets), [label, "_b"])
        .withColumn("_rank", F.col("_offset") + F.row_number().over(within))
        .withColumn("in_test", F.col("_rank") <= quota_col)
        .drop("_h", "_b", "_offset", "_rank")
    )


def class_weights(split: DataFrame, label: str = "is_churned") -> DataFrame:
    """Balanced weights N / (2 * n_class) from the training rows only."""
    spark = split.sparkSession
    train = split.where(~F.col("in_test"))
    counts = train.groupBy(label).agg(F.count(F.lit(1)).alias("n_train"))
    labels = spark.createDataFrame([(0,), (1,)], f"{label} int")
    per_class = labels.join(counts, label, "left").withColumn(
        "n_train", F.coalesce(F.col("n_train"), F.lit(0)).cast("bigint")
    )
    total = F.sum("n_train").over(Window.partitionBy(F.lit(1)))
    return per_class.withColumn(
        "weight", F.when(F.col("n_train") > 0, total.cast("double") / (F.lit(2) * F.col("n_train")))
    ).select(label, "n_train", "weight").orderBy(label)


def training_weights(class_counts: dict[int, int], test_size: float) -> dict[int, tuple[int, float | None]]:
    """(training accounts, balanced weight) per class, from the class counts and holdout quotas."""
    quota = holdout_quotas(class_counts.get(0, 0), class_counts.get(1, 0), test_size)
    n_train = {c: class_counts.get(c, 0) - quota[c] for c in (0, 1)}
    total = n_train[0] + n_train[1]
    return {c: (n, total / (2 * n) if n > 0 else None) for c, n in n_train.items()}


def fit_churn_model(
    split: DataFrame,
    scaler: Scaler,
    settings: ModelSettings = ModelSettings(),
    class_counts: dict[int, int] | None = None,
) -> ChurnModel:
    """Weighted, L2-penalised logistic regression on the training accounts of ``split``.

    ``split`` has the z values, the label and ``in_test`` side by side.
    Minimises C * sum(w * logloss) + 0.5 * |b|^2 with an unpenalised
    intercept. MLlib averages the loss over the weights, so the same optimum
    is reached with regParam = 1 / (C * sum of weights) and no internal
    standardisation (the features are standardised already).
    """
    label = settings.label
    feats = [f"z_{f}" for f in settings.features]
    if class_counts is not None:
        w_rows = training_weights(class_counts, settings.test_size)
    else:
        w_rows = {r[label]: (r["n_train"], r["weight"]) for r in class_weights(split, label).collect()}
    if any(w is None for _, w in w_rows.values()):
        raise ValueError("both classes need training accounts to fit the churn model")
    sum_w = sum(n * w for n, w in w_rows.values())
    weight_col = F.when(F.col(label) == 1, F.lit(w_rows[1][1])).otherwise(F.lit(w_rows[0][1]))
    train = split.where(~F.col("in_test")).select(*feats, F.col(label).cast("double").alias("label"), weight_col.alias("w"))
    assembled = VectorAssembler(inputCols=feats, outputCol="features").transform(train).select("features", "label", "w")
    assembled = assembled.persist()
    try:
        lr = LogisticRegression(
            featuresCol="features",
            labelCol="label",
            weightCol="w",
            regParam=1.0 / (settings.c * sum_w),
            elasticNetParam=0.0,
            standardization=False,
            fitIntercept=True,
            maxIter=settings.max_iter,
            tol=settings.tol,
            family="binomial",
        )
        fitted = lr.fit(assembled)
    finally:
        assembled.unpersist()
    return ChurnModel(scaler, tuple(float(b) for b in fitted.coefficients.toArray()), float(fitted.intercept))


def with_churn_probability(zscores: DataFrame, model: ChurnModel, digits: int | None = 3) -> DataFrame:
    """Add ``churn_probability``; rounded to ``digits`` unless None."""
    p = logistic(model.margin_from_z())
    return zscores.withColumn("churn_probability", r3(p) if digits == 3 else p)


def score_features(features: DataFrame, model: ChurnModel) -> F.Column:
    """Churn probability (three decimals) straight from the two-decimal features."""
    m = F.lit(model.intercept)
    for f, b in zip(model.features, model.coefficients):
        m = m + F.lit(b) * model.scaler.z(f)
    return r3(logistic(m))


def holdout_predictions(
    split: DataFrame, model: ChurnModel, threshold: float = 0.5, label: str = "is_churned"
) -> DataFrame:
    """Unrounded probability and predicted class of every holdout account."""
    p = logistic(model.margin_from_z())
    return split.where("in_test").select(
        "company_id",
        label,
        p.alias("probability"),
    ).withColumn("predicted", F.when(F.col("probability") > threshold, F.lit(1)).otherwise(F.lit(0)))


def risk_terms(zscores: DataFrame, model: ChurnModel) -> DataFrame:
    """Each feature's contribution b * z to the margin, and the largest one.

    Ties go to the feature listed first.
    """
    terms = {f: F.lit(b) * F.col(f"z_{f}") for f, b in zip(model.features, model.coefficients)}
    out = zscores.withColumns({f"term_{f}": t for f, t in terms.items()})
    top = F.greatest(*[F.col(f"term_{f}") for f in model.features])
    driver = None
    for f in model.features:
        cond = F.col(f"term_{f}") == top
        driver = F.when(cond, F.lit(f)) if driver is None else driver.when(cond, F.lit(f))
    return out.withColumn("main_driver", driver)
