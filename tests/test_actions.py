"""Reports that steer the weekly work: levers, changes of quadrant, expected losses."""

from __future__ import annotations

import statistics

import pytest
from pyspark.sql import functions as F

from accountpulse.operators import forecast, model
from accountpulse.operators.levers import LEVERS
from accountpulse.operators.quantiles import medians
from accountpulse.plans import forecast_queries, health_job, model_job, model_queries
from accountpulse.plans.health_job import BaseTables
from tests.conftest import spark_frame


@pytest.fixture(scope="module")
def stored(spark):
    """A made-up model under which both high and low risks occur."""
    return model_job.model_from_parameters((0.6, 20.0, 5.0), (0.3, 12.0, 5.0), (-1.0, 0.6, 0.8), -0.2)


def test_medians_of_ties_even_groups_and_negative_values(spark):
    groups = {"odd": [3.0, 1.0, 2.0], "even": [1.0, 4.0, 2.0, 9.0], "ties": [0.0] * 9 + [5.0], "one": [7.5], "below": [-2.0, -1.0005, 0.0, 3.0]}
    values = spark.createDataFrame([(g, v) for g, vs in groups.items() for v in vs] + [("odd", None)], "g string, v double")
    assert {r["g"]: r["median"] for r in medians(values, ("g",), "v").collect()} == {g: statistics.median(v) for g, v in groups.items()}


def test_a_lever_changes_one_feature_only(spark, sf0001):
    got = {(r["company_id"], r["lever"]): r for r in model_queries.rescue_levers(spark, sf0001).collect()}
    base = BaseTables.read(spark, sf0001)
    raw = spark_frame(health_job.scored_health(base)).set_index("company_id")
    run = model_job.fit(health_job.health_features(base))
    scored = {r["company_id"]: r for r in model_job.score(run.health, run.model).collect()}
    healthy = raw[(raw["is_churned"] == 0) & (raw["health_segment"] == "Healthy")]
    want = set()
    for i, r in scored.items():
        size = healthy[healthy["company_size"] == r["company_size"]]
        if r["is_churned"] or r["action_quadrant"] != "RESCUE" or size.empty:
            continue
        for lever, sign in LEVERS.items():
            target = statistics.median(size[lever])
            if sign * (target - raw.loc[i, lever]) > 1e-6:
                want.add((i, lever))
                assert got[i, lever]["target_value"] == pytest.approx(target, abs=1e-12)
                assert got[i, lever]["new_health_score"] >= r["health_score"]
    assert set(got) == want and len(want) > 10
    rows = [{**raw.loc[i].to_dict(), "company_id": f"{i}/{x}", x: got[i, x]["target_value"]} for i, x in sorted(want)]
    again = health_job.health.health_table(
        health_job.health.with_health_score(health_job.health.with_dimensions(spark.createDataFrame(rows, health_job.scored_health(base).schema)))
    )
    for r in model_job.score(again, run.model).collect():
        new = got[tuple(r["company_id"].split("/"))]
        assert (new["new_health_score"], new["new_churn_probability"], new["new_quadrant"]) == (
            r["health_score"], r["churn_probability"], r["action_quadrant"],
        )


def test_changes_of_quadrant_match_two_full_scorings(spark, sf001, stored):
    base, run_at = BaseTables.read(spark, sf001), model_queries.RUN_AT
    for days in (7, 60):
        got = {r["company_id"]: tuple(r)[1:] for r in model_job.action_changes(base, stored, run_at, days).collect()}
        states = []
        for at in (f"timestampadd(DAY, -{days}, TIMESTAMP '2025-02-10 00:00:00')", "TIMESTAMP '2025-02-10 00:00:00'"):
            known = base.with_facts(F.expr(f"loaded_at < {at}"))
            states.append({r["company_id"]: r for r in model_job.score(health_job.health_features(known), stored).collect()})
        want = {}
        for i, old in states[0].items():
            new = states[1][i]
            if not new["is_churned"] and old["action_quadrant"] != new["action_quadrant"]:
                want[i] = tuple(x[c] for c in ("action_quadrant", "health_score", "churn_probability") for x in (old, new)) + (new["mrr"],)
        assert got == want
    assert want


def test_departure_rates_sum_to_the_departures(spark, sf0001):
    history = forecast_queries.churn_training_history(spark, sf0001)
    fitted = forecast.departure_model(history)
    z = history.withColumns({f"z_{f}": fitted.scaler.z(f) for f in fitted.features})
    sums = model.with_churn_probability(z, fitted, digits=None).agg(F.sum("churn_probability"), F.sum("churns_soon")).first()
    assert sums[0] == pytest.approx(sums[1], rel=1e-6)
    base = BaseTables.read(spark, sf0001)
    lost = forecast.expected_loss(health_job.joined_features(base), fitted)
    assert lost.count() == base.accounts.where("is_churned = 0").count()
    assert lost.where("expected_lost_mrr IS NULL OR departure_probability NOT BETWEEN 0 AND 1").count() == 0
    assert forecast.departure_model(history.where("churns_soon = 0")) is None
    assert forecast.expected_loss(health_job.joined_features(base), None).count() == 0
