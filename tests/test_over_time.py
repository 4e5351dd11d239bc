"""Driver selection, reasons, and reports that follow accounts over time."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from accountpulse.config import CANDIDATE_FEATURES
from accountpulse.operators import model, reports, selection
from accountpulse.plans import lifecycle_queries
from accountpulse.sources import readers, schemas, writers
from tests.test_forecast import _auc, _newton


def test_misaligned_drivers_are_dropped_largest_first(spark):
    rng = np.random.default_rng(11)
    base = rng.normal(size=(500, 1))
    x = base + 0.3 * rng.normal(size=(500, 7))  # collinear on purpose
    y = (rng.random(500) < 1 / (1 + np.exp(-2 * (x[:, 2] - 0.8 * x[:, 4] + 0.7 * x[:, 0])))).astype(int)
    rows = spark.createDataFrame([(*map(float, v), int(t)) for v, t in zip(x, y, strict=True)], [*CANDIDATE_FEATURES, "is_churned"])
    got = {(r["step"], r["feature"]): r for r in selection.select_drivers(rows.withColumn("is_churned", F.col("is_churned").cast("int"))).collect()}
    z, w = (x - x.mean(axis=0)) / x.std(axis=0), len(y) / (2 * np.where(y == 1, y.sum(), len(y) - y.sum()))
    left, step = list(range(7)), 0
    while left:
        step += 1
        b = _newton(z[:, left], y, w, 0.5)
        wrong = {i: abs(v) for i, v in zip(left, b, strict=False) if (v > 0) == (CANDIDATE_FEATURES[i] in selection.PROTECTIVE)}
        worst = max(wrong, key=wrong.get) if wrong else None
        for i, v in zip(left, b, strict=False):
            r = got.pop((step, CANDIDATE_FEATURES[i]))
            assert abs(r["coefficient"] - v) < 1e-6 and (r["aligned"], r["dropped"]) == (i not in wrong, i == worst)
            assert abs(r["roc_auc"] - _auc(y, z[:, left] @ b[:-1] + b[-1])) < 1e-9
        if worst is None:
            break
        left.remove(worst)
    assert not got and step >= 3
    assert selection.select_drivers(rows.where("is_churned = 1")).count() == 0


def test_driver_listed_first_wins_a_tie(spark):
    scaler = model.Scaler(("a", "b", "c"), (0.0,) * 3, (1.0,) * 3)
    z = spark.createDataFrame([(1.0, 2.0, 1.0), (0.0, 0.0, 0.0), (1.0, 1.0, 3.0)], "z_a double, z_b double, z_c double")
    terms = model.risk_terms(z, model.ChurnModel(scaler, (2.0, 1.0, 1.0), 0.0)).collect()
    assert [r["main_driver"] for r in terms] == ["a", "a", "c"]


def test_last_stated_reason_counts(spark):
    day, at = dt.date(2024, 1, 1), lambda n: dt.datetime(2024, 1, n)
    events = [
        (1, "A", day, "cancellation", " Too Dear\n", at(1)), (2, "A", day, " Cancellation ", "  ", at(9)),
        (3, "B", day, "cancellation", "slow", at(2)), (4, "B", day, "cancellation", "Rude", at(2)),
        (5, "C", day, "downgrade", "costs", at(3)), (6, "X", day, "cancellation", "unknown account", at(3)),
    ]
    drivers = spark.createDataFrame([("A", "d", 5, 1), ("B", "d", None, 1), ("C", "e", 7, 1), ("D", "e", 9, 0)], "company_id string, main_driver string, mrr long, is_churned int")
    got = reports.reasons_by_driver(drivers, spark.createDataFrame(events, schemas.CHURN_EVENTS)).collect()
    assert sorted(map(tuple, got), key=str) == sorted([("too dear", "d", 1, 5), ("rude", "d", 1, 0), (None, "e", 1, 7)], key=str)


def test_revenue_and_cohort_laws(spark, odd):
    months = sorted(lifecycle_queries.monthly_revenue_movement(spark, odd).collect())
    for before, r in zip([None, *months], months, strict=False):
        assert r["opening_mrr"] == (before["closing_mrr"] if before else 0)
        gained = r["new_mrr"] + r["returning_mrr"] + r["expansion_mrr"]
        assert r["opening_mrr"] + gained - r["contraction_mrr"] - r["lost_mrr"] == r["closing_mrr"]
    cohorts = sorted(lifecycle_queries.retention_cohorts(spark, odd).collect())
    for a, b in zip(cohorts, cohorts[1:], strict=False):
        assert a["cohort_month"] != b["cohort_month"] or (a["n_retained"] >= b["n_retained"] and a["n_accounts"] == b["n_accounts"])


def test_a_cut_off_overwrite_is_finished_from_its_copy(spark, tmp_path, monkeypatch):
    """The old month is already deleted when the stop comes."""
    table = f"{tmp_path}/table"
    rows = lambda *r: spark.createDataFrame(r, "k string, v int, month int")
    writers.overwrite_partitions(rows(("a", 1, 1), ("b", 1, 2)), table, ("month",))

    def stop(spark, staged, path, partition_by):
        (tmp_path / "table" / "month=1").rename(tmp_path / "gone")
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(writers, "_swap_in", stop)
        try:
            writers.overwrite_partitions(rows(("a", 2, 1)), table, ("month",))
        except RuntimeError:
            pass
    assert spark.read.parquet(table).count() == 1
    for _ in range(2):
        writers.finish_overwrites(spark, table, ("month",))
        assert sorted(map(tuple, spark.read.parquet(table).collect())) == [("a", 2, 1), ("b", 1, 2)]


def test_removed_keys_disappear(spark, tmp_path):
    path = f"{tmp_path}/keyed"
    writers.upsert_by_key(spark.createDataFrame([("a", 1), ("b", 1)], "k string, v int"), path, "k", 2)
    keys = spark.createDataFrame([("a",), ("b",)], "k string")
    writers.upsert_by_key(spark.createDataFrame([("b", 2)], "k string, v int"), path, "k", 2, gone=keys)
    assert [tuple(r) for r in writers.read_keyed(spark, path).collect()] == [("b", 2)]


def test_scored_csv_equals_the_health_table(spark, odd, tmp_path):
    from accountpulse.plans import health_queries, model_queries
    from accountpulse.plans.health_job import BaseTables

    for name, table in BaseTables.read(spark, odd).as_dict().items():
        writers.write_table(table.repartition(2), f"{tmp_path}/{name}.csv", "csv")
    scored = model_queries.score_csv_exports(spark, str(tmp_path))
    assert scored.columns == schemas.FEATURES_FINAL.fieldNames()
    health = health_queries.build_health_features(spark, odd)
    assert scored.select(*health.columns).exceptAll(health).count() == 0 and scored.count() == health.count()
    assert scored.where("churn_probability IS NULL OR action_quadrant IS NULL").count() == 0
    assert readers.table_path(spark, str(tmp_path), "companies")[1] == "csv"
