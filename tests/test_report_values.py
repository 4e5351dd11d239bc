"""Reports over a scored table made by hand, with results worked out by hand."""

import pytest

from accountpulse.config import AT_RISK, EXPANSION_READY
from accountpulse.operators import reports

SCHEMA = (
    "company_id string, company_name string, mrr bigint, is_churned int, health_score double, health_segment string, "
    "churn_probability double, expansion_score double, expansion_flag string, action_quadrant string, main_driver string"
)
# Accounts made up for these tests; B and C tie on score, D and E on revenue.
ACCOUNTS = [
    ("A", "a", 100, 0, 80.0, "Healthy", 0.1, 90.0, EXPANSION_READY, "EXPAND", "usage"),
    ("B", "b", 300, 0, 70.0, "Healthy", 0.2, 75.0, EXPANSION_READY, "EXPAND", "billing"),
    ("C", None, 500, 0, 75.0, "Healthy", 0.3, 75.0, EXPANSION_READY, "EXPAND", "usage"),
    ("D", "d", 200, 0, 30.0, AT_RISK, 0.9, 10.0, "Not Ready", "RESCUE", "support"),
    ("E", "e", 200, 0, 20.0, AT_RISK, 0.8, 10.0, "Not Ready", "RESCUE", "usage"),
    ("F", "f", None, 1, 25.0, AT_RISK, 0.7, 10.0, "Not Ready", "RESCUE", "usage"),
]


@pytest.fixture(scope="module")
def scored(spark):
    return spark.createDataFrame(ACCOUNTS, SCHEMA).repartition(3)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_quadrants_and_segments(scored):
    assert _rows(reports.quadrant_summary(scored)) == [("EXPAND", 3, 900, 0.0), ("RESCUE", 3, 400, 0.33)]
    assert _rows(reports.risk_by_segment(scored)) == sorted([(AT_RISK, 0.8), ("Healthy", 0.2)])


def test_overview(scored):
    row = reports.executive_overview(scored).first().asDict()
    assert row.pop("churn_rate") == pytest.approx(1 / 6)
    assert row.pop("avg_health_score") == pytest.approx(50.0)
    assert row == {
        "n_accounts": 6, "n_at_risk": 3, "at_risk_mrr": 400, "at_risk_arr": 4800,
        "n_expansion_ready": 3, "expansion_mrr": 900, "expansion_arr": 10800,
    }


def test_targets_break_ties_by_revenue(scored):
    best = reports.expansion_targets(scored, k=2)
    assert _rows(best.select("rank", "company_id")) == [(1, "A"), (2, "C")]


def test_action_list_leaves_churned_accounts_out_and_breaks_ties_by_id(scored):
    listed = reports.account_action_list(scored, k=2).select("action_quadrant", "rank", "company_id", "reason")
    assert _rows(listed) == [
        ("EXPAND", 1, "C", "usage"), ("EXPAND", 2, "B", "billing"), ("RESCUE", 1, "D", "support"), ("RESCUE", 2, "E", "usage"),
    ]
