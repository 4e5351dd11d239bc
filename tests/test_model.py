"""Churn model: split, weights, fit, holdout metrics and feature ranking."""

from __future__ import annotations

import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from accountpulse.config import ModelSettings
from accountpulse.operators import evaluation, model
from accountpulse.plans import model_job
from accountpulse.plans.health_job import BaseTables, health_features


@pytest.fixture(scope="module")
def run(spark, sf001):
    return model_job.fit(health_features(BaseTables.read(spark, sf001)))


def test_published_confusion_counts_give_the_published_report(spark):
    pairs = [(0, 0)] * 80 + [(0, 1)] * 19 + [(1, 0)] * 10 + [(1, 1)] * 16
    pred = spark.createDataFrame(pairs, "is_churned int, predicted int")
    report = {r["row_label"]: tuple(r)[1:] for r in evaluation.classification_report(pred).collect()}
    assert report["0"] == (0.889, 0.808, 0.847, 99)
    assert report["1"] == (0.457, 0.615, 0.525, 26)
    assert report["accuracy"] == (None, None, 0.768, 125)
    assert report["macro avg"] == (0.673, 0.712, 0.686, 125)
    assert report["weighted avg"] == (0.799, 0.768, 0.78, 125)
    assert evaluation.accuracy(pred).first()["accuracy"] == pytest.approx(0.768)
    cm = {(r["actual"], r["predicted"]): r["n"] for r in evaluation.confusion_matrix(pred).collect()}
    assert cm == {(0, 0): 80, (0, 1): 19, (1, 0): 10, (1, 1): 16}


def test_published_coefficients_rank_and_direction(spark):
    fitted = model.ChurnModel(model.Scaler(ModelSettings().features, (0.0,) * 3, (1.0,) * 3), (-0.511, 0.387, 0.224), 0.0)
    rows = [tuple(r) for r in evaluation.feature_importance(spark, fitted).orderBy("rank").collect()]
    assert rows == [
        (1, "seat_utilization", -0.511, 0.511, "decreases churn"),
        (2, "avg_resolution_hours", 0.387, 0.387, "increases churn"),
        (3, "avg_payment_delay", 0.224, 0.224, "increases churn"),
    ]


def test_coefficient_rounding_to_zero_decreases_churn(spark):
    fitted = model.ChurnModel(model.Scaler(ModelSettings().features, (0.0,) * 3, (1.0,) * 3), (0.0004, -0.2, 0.2), 0.0)
    rows = {r["feature"]: r for r in evaluation.feature_importance(spark, fitted).collect()}
    assert rows["seat_utilization"]["direction"] == "decreases churn"
    # equal sizes rank by feature name
    assert rows["avg_payment_delay"]["rank"] == 1 and rows["avg_resolution_hours"]["rank"] == 2


def test_fit_matches_an_independent_newton_solution(run):
    train = run.zscores.join(run.split.where(~F.col("in_test")).select("company_id"), "company_id", "left_semi").toPandas()
    x = np.c_[np.ones(len(train)), train[[f"z_{f}" for f in run.model.features]].to_numpy()]
    y = train["is_churned"].to_numpy()
    n1 = y.sum()
    n0 = len(y) - n1
    w = np.where(y == 1, len(y) / (2 * n1), len(y) / (2 * n0))
    b = np.zeros(4)
    penalty = np.diag([0.0, 1.0, 1.0, 1.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ b))
        grad = 0.5 * x.T @ (w * (p - y)) + penalty @ b
        hess = 0.5 * (x.T * (w * p * (1 - p))) @ x + penalty
        b -= np.linalg.solve(hess, grad)
    got = np.array([run.model.intercept, *run.model.coefficients])
    assert np.allclose(got, b, rtol=1e-6, atol=1e-8)


def test_holdout_quotas_and_class_shares(run):
    counts = {(r["is_churned"], r["in_test"]): r["count"] for r in run.split.groupBy("is_churned", "in_test").count().collect()}
    n0 = counts.get((0, True), 0) + counts.get((0, False), 0)
    n1 = counts.get((1, True), 0) + counts.get((1, False), 0)
    quota = model.holdout_quotas(n0, n1, 0.25)
    assert counts[(0, True)] == quota[0] and counts[(1, True)] == quota[1]
    assert quota[0] + quota[1] == math.ceil(0.25 * (n0 + n1))


def test_quota_rule_on_small_cases():
    assert model.holdout_quotas(396, 104, 0.25) == {0: 99, 1: 26}
    assert model.holdout_quotas(395, 104, 0.25) == {0: 99, 1: 26}
    assert model.holdout_quotas(3, 1, 0.25) == {0: 1, 1: 0}
    assert model.holdout_quotas(1, 1, 0.25) == {0: 1, 1: 0}


def test_split_does_not_depend_on_partitioning(spark, run):
    inputs = model.model_inputs(run.health)
    a = {r["company_id"]: r["in_test"] for r in model.stratified_split(inputs).collect()}
    b = {r["company_id"]: r["in_test"] for r in model.stratified_split(inputs.repartition(7)).collect()}
    c = {r["company_id"]: r["in_test"] for r in model.stratified_split(inputs.coalesce(1), ModelSettings(split_buckets=16)).collect()}
    assert a == b == c


def test_class_weights_sum_to_training_size(run):
    rows = {r["is_churned"]: r for r in model.class_weights(run.split).collect()}
    n = rows[0]["n_train"] + rows[1]["n_train"]
    assert rows[0]["weight"] * rows[0]["n_train"] + rows[1]["weight"] * rows[1]["n_train"] == pytest.approx(n)


def test_auc_matches_pair_counting(spark):
    rng = random.Random(7)
    scores = [round(rng.random(), 2) for _ in range(300)]
    labels = [1 if rng.random() < 0.3 else 0 for _ in scores]
    pred = spark.createDataFrame(list(zip(labels, scores)), "is_churned int, probability double")
    pos = [s for s, y in zip(scores, labels) if y == 1]
    neg = [s for s, y in zip(scores, labels) if y == 0]
    pairs = sum(1.0 if p > q else 0.5 if p == q else 0.0 for p, q in itertools.product(pos, neg))
    row = evaluation.roc_auc(pred).first()
    assert row["roc_auc"] == pytest.approx(pairs / (len(pos) * len(neg)), rel=1e-12)
    assert (row["n_test"], row["n_churned"]) == (300, len(pos))


def test_auc_is_null_with_one_class(spark):
    pred = spark.createDataFrame([(0, 0.2), (0, 0.4)], "is_churned int, probability double")
    assert evaluation.roc_auc(pred).first()["roc_auc"] is None


def test_scores_are_projections_of_the_model(run):
    scored = model_job.score(run.health, run.model)
    assert scored.count() == run.health.count()
    bad = scored.where(
        (F.col("churn_probability") < 0) | (F.col("churn_probability") > 1)
        | ((F.col("expansion_flag") == "Expansion-Ready") & (F.col("is_churned") != 0))
        | ~F.col("action_quadrant").isin("EXPAND", "NURTURE", "MONITOR", "RESCUE")
    )
    assert bad.count() == 0


def test_drivers_add_up_to_the_margin(run):
    d = model_job.drivers(run.health, run.model).select(
        "churn_probability", *[f"term_{f}" for f in run.model.features]
    ).collect()
    for r in d[:200]:
        margin = run.model.intercept + sum(r[f"term_{f}"] for f in run.model.features)
        assert round(1 / (1 + math.exp(-margin)), 3) == pytest.approx(r["churn_probability"], abs=1e-3)


def test_stored_model_rescores_identically(spark, run, tmp_path):
    path = str(tmp_path / "model")
    run.model.terms(spark).write.parquet(path)
    stored = model_job.load_model(spark, path)
    a = sorted(tuple(r) for r in model_job.rescore(run.health, run.model).collect())
    b = sorted(tuple(r) for r in model_job.rescore(run.health, stored).collect())
    assert a == b


def test_expansion_by_segment_agrees_with_the_portfolio_reports(run):
    from accountpulse.operators import reports

    scored = model_job.score(run.health, run.model)
    seg = reports.expansion_by_segment(scored).collect()
    ready = reports.expansion_ready_count(scored).first()["n_ready"]
    revenue = reports.expansion_revenue(scored).first()
    overall = [r for r in seg if r["grouping"] == "overall"]
    assert len(overall) == 1
    assert overall[0]["n_ready"] == ready and overall[0]["ready_mrr"] == revenue["expansion_mrr"]
    assert overall[0]["ready_arr"] == revenue["expansion_arr"]
    for grouping in ("industry", "company_size", "region", "plan_tier"):
        rows = [r for r in seg if r["grouping"] == grouping]
        assert sum(r["n_ready"] for r in rows) == ready
        assert sum(r["n_accounts"] for r in rows) == overall[0]["n_accounts"]
