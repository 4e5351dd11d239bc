"""Physical plan properties that matter at scale.

Broadcast joins are disabled here so that the plans are the ones a large
account base gets: account-sized tables never fit a broadcast.
"""

from __future__ import annotations

import re

import pytest

from accountpulse.operators import expansion, model, reports
from accountpulse.plans import base_queries, health_queries, lifecycle_queries, model_job
from accountpulse.plans.health_job import BaseTables, health_features

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def exchanges(plan: str) -> int:
    return len(re.findall(r"Exchange (hashpartitioning|rangepartitioning|SinglePartition|RoundRobinPartitioning)", plan))


@pytest.fixture
def at_scale(spark):
    before = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield spark
    for k, v in before.items():
        spark.conf.set(k, v)


def test_health_job_shuffles_each_fact_table_twice_and_reuses_the_partitioning(at_scale, sf0001):
    plan = plan_of(health_features(BaseTables.read(at_scale, sf0001)))
    assert exchanges(plan) == 7
    assert plan.count("SortMergeJoin") == 3
    # the recent-row limit is applied before and after its shuffle
    assert plan.count("WindowGroupLimit") == 6
    # current rows: a partial aggregate runs before the first shuffle of each table
    assert plan.count("partial_max(struct(loaded_at") == 3


def test_no_python_in_any_batch_job(at_scale, sf0001):
    jobs = [
        health_queries.churn_by_segment, health_queries.health_drivers, health_queries.feature_collinearity,
        health_queries.monthly_health_snapshots, base_queries.recent_usage_rows,
        lifecycle_queries.label_churn, lifecycle_queries.account_month_spine, lifecycle_queries.truncate_usage_at_churn,
    ]
    for job in jobs:
        plan = plan_of(job(at_scale, sf0001))
        assert not any(node in plan for node in PYTHON_NODES), job.__name__


def test_scoring_is_a_projection_and_top_k_is_bounded(at_scale, sf0001):
    health = health_features(BaseTables.read(at_scale, sf0001))
    run = model_job.fit(health)
    scored_plan = plan_of(model_job.score(run.health, run.model))
    assert exchanges(scored_plan) == 0
    action_plan = plan_of(reports.account_action_list(expansion.with_expansion(model_job.drivers(run.health, run.model))))
    assert exchanges(action_plan) == 1 and action_plan.count("WindowGroupLimit") == 2
    targets_plan = plan_of(reports.expansion_targets(model_job.score(run.health, run.model)))
    assert "TakeOrderedAndProject" in targets_plan


def test_split_windows_are_partitioned_by_class_and_bucket(at_scale, sf0001):
    inputs = model.model_inputs(health_features(BaseTables.read(at_scale, sf0001)))
    plan = plan_of(model.stratified_split(inputs))
    # the account-sized window is keyed by (class, bucket); only the bounded
    # bucket table is broadcast
    assert re.search(r"Window \[row_number\(\).*\[is_churned#\d+, _b#\d+\]", plan)
    assert plan.count("BroadcastExchange") == 1


def test_scans_read_only_the_needed_columns(at_scale, sf0001):
    plan = plan_of(lifecycle_queries.label_churn(at_scale, sf0001))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "churn_events" in line]
    assert scans and all("reason" not in line.split("ReadSchema:")[1] for line in scans)
    assert all("recorded_at" not in line.split("ReadSchema:")[1] for line in scans)


def test_hot_account_is_split_across_tasks_in_fact_joins(spark, sf001):
    """The re-sent account makes one join partition far larger than the rest.

    With thresholds scaled down to the test data and the facts spread over
    several map tasks (as many files would be), adaptive execution splits
    that partition in both joins of raw facts to the account table.
    """
    from accountpulse.operators import lifecycle, validation

    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "32",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        base = BaseTables.read(spark, sf001)
        usage = base.usage.repartition(16)
        for df in (validation.flag_rows(usage, base.accounts, "usage_monthly"), lifecycle.truncate_at_churn(usage, base.accounts)):
            df.collect()
            assert "SortMergeJoin(skew=true)" in plan_of(df)
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
