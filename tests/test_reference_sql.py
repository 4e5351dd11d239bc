"""Every batch job agrees with its reference SQL, run in DuckDB on the same tables."""

from __future__ import annotations

import pytest

from accountpulse.plans import base_queries, forecast_queries, health_queries, lifecycle_queries, model_queries
from accountpulse.plans.reference_sql import QUERIES
from tests.conftest import assert_same_rows, duck_frame, spark_frame

JOBS = {
    name: getattr(mod, name)
    for mod in (base_queries, forecast_queries, health_queries, lifecycle_queries, model_queries)
    for name in QUERIES
    if hasattr(mod, name)
}

# jobs with their own tests (streams) are compared elsewhere
COMPARED = sorted(n for n in QUERIES if n in JOBS)

# point-biserial and Pearson correlations are compared at a looser tolerance:
# DuckDB and Spark accumulate the moments in a different order
LOOSE = {"health_churn_correlation", "feature_collinearity", "health_validation_report"}


@pytest.mark.parametrize("name", COMPARED)
def test_job_matches_reference_sql_on_odd_rows(spark, odd, name):
    actual = spark_frame(JOBS[name](spark, odd))
    expected = duck_frame(odd, QUERIES[name])
    assert_same_rows(actual, expected, rel=1e-9 if name not in LOOSE else 1e-7)


@pytest.mark.parametrize(
    "name", ["build_health_features", "churn_by_segment", "holdout_split", "fact_validation", "monthly_health_snapshots"]
)
def test_job_matches_reference_sql_at_sf001(spark, sf001, name):
    actual = spark_frame(JOBS[name](spark, sf001))
    expected = duck_frame(sf001, QUERIES[name])
    assert_same_rows(actual, expected)
