"""Seven hand-made accounts that exercise the edge cases of features and scores.

The expected values follow from the scoring formulas by hand: a dropped
fourth-latest row, a short history, a single row, a zero first month, an
account without facts, one without seats and ties in rounding, and calendar
gaps with utilisation above 1. The accounts and their facts are made up
for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from accountpulse.operators import expansion
from accountpulse.plans.health_job import BaseTables, health_features, scored_health
from accountpulse.sources import schemas

LOADED = dt.datetime(2025, 2, 1, 0, 0, 0)

SEATS = {1: 100, 2: 40, 3: 20, 4: 10, 5: 300, 6: 0, 7: 60}
CHURNED = {2}

# id, month, active_users, features_used, tickets, resolution hours, breached, delay days, failed
FACTS = [
    (1, "2024-10-01", 10, 1, 9, 80.0, 9, 29, 1),
    (1, "2024-11-01", 80, 10, 4, 10.0, 0, 0, 0),
    (1, "2024-12-01", 85, 11, 3, 12.0, 1, 2, 0),
    (1, "2025-01-01", 90, 12, 3, 14.0, 0, 4, 0),
    (2, "2024-08-01", 16, 5, 8, 60.0, 4, 18, 0),
    (2, "2024-09-01", 12, 4, 9, 75.5, 7, 25, 1),
    (2, "2024-10-01", 6, 2, 10, 90.0, 9, 35, 0),
    (3, "2025-01-01", 12, 7, 0, 2.0, 0, 0, 0),
    (4, "2024-11-01", 0, 0, 5, 38.0, 1, 15, 0),
    (4, "2024-12-01", 2, 3, 5, 38.0, 1, 15, 0),
    (4, "2025-01-01", 4, 6, 5, 38.0, 1, 15, 0),
    (6, "2024-12-01", 0, 0, 2, 21.0, 1, 6, 0),
    (6, "2025-01-01", 0, 0, 2, 21.0, 0, 6, 0),
    (7, "2024-03-01", 30, 12, 1, 4.0, 0, 21, 1),
    (7, "2024-09-01", 75, 12, 1, 4.0, 0, 0, 0),
    (7, "2025-01-01", 90, 12, 1, 4.0, 0, 0, 0),
]

# seat_utilization, avg_features_used, avg_resolution_hours, sla_breach_rate,
# avg_payment_delay, payment_failures, usage_trend_pct
FEATURES = {
    1: (0.85, 11.0, 12.0, 0.1, 2.0, 0, 0.12),
    2: (0.28, 3.67, 75.17, 0.74, 26.0, 1, -0.62),
    3: (0.6, 7.0, 2.0, 0.0, 0.0, 0, 0.0),
    4: (0.2, 3.0, 38.0, 0.2, 15.0, 0, 0.0),
    5: (0.0, 0.0, 0.0, 0.0, 0.0, 0, 0.0),
    6: (0.0, 0.0, 21.0, 0.25, 6.0, 0, 0.0),
    7: (1.08, 12.0, 4.0, 0.0, 7.0, 1, 2.0),
}

# product, support, billing, trend, health_score, segment, given probability,
# expansion_score, flag, quadrant
SCORES = {
    1: (87.33, 89.12, 96.0, 62.5, 85.8, "Healthy", 0.2, 79.8, "Expansion-Ready", "EXPAND"),
    2: (29.11, 12.96, 24.0, 0.0, 19.7, "At-Risk", 0.9, 9.4, "Not Ready", "RESCUE"),
    3: (59.42, 100.0, 100.0, 50.0, 76.3, "Healthy", 0.4, 54.1, "Not Ready", "NURTURE"),
    4: (21.75, 65.0, 70.0, 50.0, 46.4, "Stable", 0.399, 35.6, "Not Ready", "MONITOR"),
    5: (0.0, 100.0, 100.0, 50.0, 52.5, "Stable", 0.5, 40.6, "Not Ready", "RESCUE"),
    6: (0.0, 75.0, 88.0, 50.0, 43.8, "Stable", 0.6, 34.9, "Not Ready", "RESCUE"),
    7: (100.0, 100.0, 62.0, 100.0, 92.4, "Healthy", 0.1, 89.6, "Expansion-Ready", "EXPAND"),
}


def day(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


def cid(i: int) -> str:
    return f"CUST_{i:04d}"


@pytest.fixture(scope="module")
def fixture_tables(spark) -> BaseTables:
    accounts = spark.createDataFrame(
        [
            (cid(i), f"Account {i}", "Retail", "SMB", "North", "Basic", seats, 1000 * i, dt.date(2024, 1, 1),
             1 if i in CHURNED else 0, dt.date(2024, 10, 1) if i in CHURNED else None)
            for i, seats in SEATS.items()
        ],
        schemas.COMPANIES,
    )
    usage = spark.createDataFrame(
        [(cid(i), day(m), au, au * 10, fu, au * 3, LOADED) for i, m, au, fu, *_ in FACTS], schemas.USAGE_MONTHLY
    )
    support = spark.createDataFrame(
        [(cid(i), day(m), t, h, b, LOADED) for i, m, _, _, t, h, b, *_ in FACTS], schemas.SUPPORT_MONTHLY
    )
    billing = spark.createDataFrame(
        [(cid(i), day(m), 1000, d, f, LOADED) for i, m, *_, d, f in FACTS], schemas.BILLING_MONTHLY
    )
    return BaseTables(accounts, usage, support, billing)


def test_features_and_health(fixture_tables):
    got = {r["company_id"]: r for r in health_features(fixture_tables).collect()}
    assert len(got) == 7
    for i, feats in FEATURES.items():
        r = got[cid(i)]
        assert (
            r["seat_utilization"], r["avg_features_used"], r["avg_resolution_hours"], r["sla_breach_rate"],
            r["avg_payment_delay"], r["payment_failures"], r["usage_trend_pct"],
        ) == feats, i
        product, support, billing, trend, score, segment, *_ = SCORES[i]
        assert (r["product_health"], r["support_health"], r["billing_health"], r["trend_health"]) == (
            product, support, billing, trend,
        ), i
        assert (r["health_score"], r["health_segment"]) == (score, segment), i


def test_expansion_from_given_probabilities(spark, fixture_tables):
    probs = spark.createDataFrame([(cid(i), s[6]) for i, s in SCORES.items()], "company_id string, churn_probability double")
    scored = expansion.with_expansion(health_features(fixture_tables).join(probs, "company_id"))
    got = {r["company_id"]: r for r in scored.collect()}
    for i, s in SCORES.items():
        r = got[cid(i)]
        assert (r["expansion_score"], r["expansion_flag"], r["action_quadrant"]) == s[7:], i


def test_unrounded_tie_of_account_six(fixture_tables):
    # 43.85 in exact arithmetic; the double sum rounds half to even to 43.8
    r = scored_health(fixture_tables).where(F.col("company_id") == cid(6)).first()
    assert r["health_score"] == 43.8


def test_result_does_not_depend_on_partitioning(spark, fixture_tables):
    base = fixture_tables
    shuffled = BaseTables(
        base.accounts.repartition(3), base.usage.repartition(5), base.support.repartition(2), base.billing.repartition(7)
    )
    a = sorted(tuple(r) for r in health_features(base).collect())
    b = sorted(tuple(r) for r in health_features(shuffled).collect())
    assert a == b
