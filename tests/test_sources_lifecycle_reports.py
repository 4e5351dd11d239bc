"""Readers and sinks, lifecycle preparation, validation, snapshots and reports."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from accountpulse.operators import lifecycle, reports, snapshots, validation
from accountpulse.plans import base_queries, health_queries, lifecycle_queries
from accountpulse.plans.health_job import BaseTables, health_features, scored_health
from accountpulse.sources import readers, schemas, writers


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_reader_fails_on_missing_column_and_wrong_type(spark, tmp_path):
    bad = spark.createDataFrame([("A", dt.date(2024, 1, 1), 1)], "company_id string, month date, active_users int")
    path = str(tmp_path / "usage_monthly.parquet")
    bad.write.parquet(path)
    with pytest.raises(readers.SchemaMismatch) as err:
        readers.read_table(spark, path, schemas.USAGE_MONTHLY)
    assert "missing column logins" in str(err.value)
    assert "active_users is int" in str(err.value)


def test_nan_reads_as_null(spark, tmp_path):
    df = spark.createDataFrame(
        [("A", dt.date(2024, 1, 1), 1, float("nan"), 0, dt.datetime(2024, 2, 1))], schemas.SUPPORT_MONTHLY
    )
    path = str(tmp_path / "support_monthly.parquet")
    df.write.parquet(path)
    assert readers.read_table(spark, path, schemas.SUPPORT_MONTHLY).first()["avg_resolution_hours"] is None


def test_load_writes_each_table_unchanged(spark, odd, tmp_path):
    out = str(tmp_path / "base")
    counts = {r["table_name"]: r["rows_written"] for r in base_queries.write_base_tables(spark, odd, out).collect()}
    base = BaseTables.read(spark, odd)
    for name, df in base.as_dict().items():
        back = spark.read.schema(schemas.BASE_TABLES[name]).parquet(f"{out}/{name}")
        assert counts[name] == df.count()
        assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0


def test_features_csv_round_trip_reads_zero_churn_month_as_null(spark, odd, tmp_path):
    h = health_features(BaseTables.read(spark, odd))
    path = str(tmp_path / "features_health.csv")
    text = h.withColumn("churn_month", F.coalesce(F.col("churn_month").cast("string"), F.lit("0")))
    writers.write_table(text, path, fmt="csv")
    back = readers.read_features(spark, path, fmt="csv")
    assert rows(back) == rows(h)


def test_spine_has_consecutive_months(spark, odd):
    spine = lifecycle_queries.account_month_spine(spark, odd)
    accounts = readers.read_accounts(spark, odd)
    gaps = (
        spine.groupBy("company_id")
        .agg(F.count(F.lit(1)).alias("n"), F.min("month").alias("lo"), F.max("month").alias("hi"),
             F.min("months_since_signup").alias("m0"), F.max("months_since_signup").alias("m1"))
        .where((F.months_between("hi", "lo") + 1 != F.col("n")) | (F.col("m1") - F.col("m0") + 1 != F.col("n")))
    )
    assert gaps.count() == 0
    first = spine.where("months_since_signup = 0").count()
    in_calendar = accounts.where("signup_date >= DATE'2023-02-01' AND signup_date <= DATE'2025-01-01'").count()
    assert first == in_calendar
    assert spine.where("month > DATE'2025-01-01' OR month < DATE'2023-02-01'").count() == 0


def test_label_churn_rules(spark):
    accounts = spark.createDataFrame(
        [("A", dt.date(2024, 1, 15)), ("B", dt.date(2024, 1, 1)), ("C", dt.date(2024, 1, 1))],
        "company_id string, signup_date date",
    )
    events = spark.createDataFrame(
        [
            (1, "A", dt.date(2024, 2, 1), " Cancellation", None, dt.datetime(2024, 2, 2)),  # too early
            (2, "A", dt.date(2024, 3, 1), "CANCELLATION ", None, dt.datetime(2024, 3, 2)),  # qualifies
            (3, "A", dt.date(2024, 3, 1), "cancellation", None, dt.datetime(2024, 3, 3)),  # logged twice
            (4, "A", dt.date(2024, 5, 1), "reactivation", None, dt.datetime(2024, 5, 2)),
            (5, "B", dt.date(2024, 6, 1), "downgrade", None, dt.datetime(2024, 6, 2)),
            (6, "Z", dt.date(2024, 6, 1), "cancellation", None, dt.datetime(2024, 6, 2)),  # unknown account
        ],
        schemas.CHURN_EVENTS,
    )
    got = {r["company_id"]: (r["is_churned"], r["churn_month"]) for r in lifecycle.label_churn(accounts, events).collect()}
    assert got == {"A": (1, dt.date(2024, 3, 1)), "B": (0, None), "C": (0, None)}


def test_truncation_keeps_a_sub_multiset(spark, odd):
    kept = lifecycle_queries.truncate_usage_at_churn(spark, odd)
    usage = readers.read_monthly(spark, odd, "usage")
    assert kept.exceptAll(usage).count() == 0
    accounts = readers.read_accounts(spark, odd)
    late = kept.join(accounts, "company_id").where(F.col("churn_month").isNotNull() & (F.col("month") > F.col("churn_month")))
    assert late.count() == 0


def test_prepared_tables_obey_the_lifecycle_laws(spark, odd, tmp_path):
    out = str(tmp_path / "lifecycle")
    counts = lifecycle_queries.write_lifecycle_tables(spark, odd, out)
    accounts = spark.read.parquet(f"{out}/companies")
    assert accounts.where((F.col("churn_month").isNull()) != (F.col("is_churned") == 0)).count() == 0
    for table in schemas.FACT_TABLES:
        facts = spark.read.parquet(f"{out}/{table}")
        assert facts.count() == counts[table]
        joined = facts.join(accounts, "company_id", "left")
        assert joined.where(F.col("signup_date").isNull()).count() == 0
        assert joined.where(F.col("churn_month").isNotNull() & (F.col("month") > F.col("churn_month"))).count() == 0


def test_list_price_ignores_case_and_padding(spark):
    accounts = spark.createDataFrame(
        [("A", " pro", 10), ("B", "ENTERPRISE", 2), ("C", None, 3), ("D", "Gold", 3), ("E", "Basic", None)],
        "company_id string, plan_tier string, seats_licensed bigint",
    )
    card = spark.createDataFrame([("Basic", 300), ("Pro", 600), ("Enterprise", 1200)], schemas.RATE_CARD)
    got = {r["company_id"]: (r["seat_price"], r["list_mrr"]) for r in lifecycle.list_price_mrr(accounts, card).collect()}
    assert got == {"A": (600, 6000), "B": (1200, 2400), "C": (None, None), "D": (None, None), "E": (300, None)}


def test_fact_validation_rules(spark):
    accounts = spark.createDataFrame(
        [("A", dt.date(2024, 2, 1), dt.date(2024, 4, 1))], "company_id string, signup_date date, churn_month date"
    )
    t = dt.datetime(2024, 6, 1)
    facts = spark.createDataFrame(
        [
            ("A", dt.date(2024, 1, 1), 1, 1, 1, 1, t),  # before signup
            ("A", dt.date(2024, 3, 1), 1, 1, 1, 1, t),  # clean
            ("A", dt.date(2024, 5, 1), None, 1, 1, 1, t),  # after churn and a null measure
            ("A", dt.date(2024, 5, 1), None, 1, 1, 1, t),  # repeated
            ("X", dt.date(2024, 3, 1), 1, 1, 1, 1, t),  # unknown account
        ],
        schemas.USAGE_MONTHLY,
    )
    result = validation.validate_facts({"usage_monthly": facts}, accounts)
    got = {(r["company_id"], r["month"].month, r["rule"]): r["n_rows"] for r in result.summary().collect()}
    assert got == {
        ("A", 1, "before_signup"): 1,
        ("A", 5, "after_churn"): 2,
        ("A", 5, "null_measure"): 2,
        ("X", 3, "unknown_company"): 1,
    }
    assert result.clean["usage_monthly"].count() == 1


def test_snapshots_equal_a_rerun_of_the_health_job_on_truncated_facts(spark, odd):
    base = BaseTables.read(spark, odd)
    snap = snapshots.monthly_health_snapshots(base.accounts, base.usage, base.support, base.billing)
    for month in ("2023-06-01", "2024-05-01"):
        m = F.lit(month).cast("date")
        cut = BaseTables(
            base.accounts, base.usage.where(F.col("month") <= m), base.support.where(F.col("month") <= m),
            base.billing.where(F.col("month") <= m),
        )
        expected = (
            scored_health(cut)
            .join(lifecycle.account_month_spine(base.accounts).where(F.col("month") == m), "company_id", "left_semi")
            .select("company_id", "health_score", "health_segment")
        )
        got = snap.where(F.col("month") == m).select("company_id", "health_score", "health_segment")
        assert rows(got) == rows(expected), month


def test_approximate_quartiles_are_within_the_rank_bound(spark, sf001):
    h = health_features(BaseTables.read(spark, sf001))
    approx = reports.approx_distribution(h, "health_score").first()
    scores = sorted(r[0] for r in h.select("health_score").collect())
    n = len(scores)
    assert approx["count"] == n and approx["min"] == scores[0] and approx["max"] == scores[-1]
    for p, key in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
        positions = [i + 1 for i, s in enumerate(scores) if s == approx[key]]
        assert positions and min(abs(pos - p * n) for pos in positions) <= 0.01 * n


def test_exact_distribution_interpolates_quartiles(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (4.0,), (10.0,)], "health_score double")
    r = reports.health_distribution(df).first()
    assert (r["q25"], r["q50"], r["q75"]) == (1.8, 3.0, 5.5)
    assert reports.health_distribution(spark.createDataFrame([(5.0,)], "health_score double")).first()["std"] is None


def test_health_drivers_groupings_sum_to_the_account_count(spark, odd):
    d = health_queries.health_drivers(spark, odd)
    n = readers.read_accounts(spark, odd).count()
    sums = {r["grouping"]: r["n"] for r in d.groupBy("grouping").agg(F.sum("n_companies").alias("n")).collect()}
    assert sums == {g: n for g in ("overall", "industry", "company_size", "region", "plan_tier")}


def test_correlation_is_null_for_a_constant_column(spark):
    df = spark.createDataFrame([(0, 50.0), (0, 60.0)], "is_churned int, health_score double")
    assert reports.health_churn_correlation(df).first()["correlation"] is None


def test_point_biserial_of_the_hand_values(spark):
    scores = [85.8, 19.7, 76.3, 46.4, 52.5, 43.8, 92.4]
    labels = [0, 1, 0, 0, 0, 0, 0]
    df = spark.createDataFrame(list(zip(labels, scores)), "is_churned int, health_score double")
    assert round(reports.health_churn_correlation(df).first()["correlation"], 3) == -0.672


def test_table_exists_sees_partitioned_tables(spark, tmp_path):
    path = str(tmp_path / "t")
    spark.range(4).withColumn("_p", F.col("id") % 2).write.partitionBy("_p").parquet(path)
    assert writers.table_exists(spark, path)
    assert not writers.table_exists(spark, str(tmp_path / "missing"))


def test_score_drift_flags_drops_of_ten_points_or_more(spark):
    snaps = spark.createDataFrame(
        [
            ("A", dt.date(2024, 1, 1), 60.0, "Stable"),
            ("A", dt.date(2024, 2, 1), 50.0, "Stable"),  # exactly 10 down: a sudden drop
            ("A", dt.date(2024, 3, 1), 40.1, "Stable"),  # 9.9 down: not sudden
            ("B", dt.date(2024, 2, 1), 70.0, "Healthy"),  # first month: no previous score
        ],
        "company_id string, month date, health_score double, health_segment string",
    )
    got = {r["month"].month: (r["change"], r["sudden_drop"]) for r in snapshots.score_drift(snaps).collect()}
    assert got == {2: (-10.0, True), 3: (-9.9, False)}
