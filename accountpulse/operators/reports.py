"""Portfolio reports over the account, health and scored tables.

Each report is one aggregate (grouped or global) over the account-sized
input, so it runs as partial aggregation plus a small shuffle. Windows appear
only over already aggregated rows (at most a few per segment or quadrant) or
behind a group limit.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from accountpulse.config import AT_RISK, CANDIDATE_FEATURES, EXPANSION_READY
from accountpulse.functions.expressions import normalized_text, pearson, r1, r2, r3


def figures(df: DataFrame, section: str, name: F.Column, value: F.Column) -> DataFrame:
    """``df`` as (section, name, value) rows of a summary table, value as a double."""
    return df.select(
        F.lit(section).alias("section"), name.cast("string").alias("name"), value.cast("double").alias("value")
    )


def filter_accounts(df: DataFrame, column: str, value: str) -> DataFrame:
    """Rows whose ``column`` equals ``value`` exactly."""
    return df.where(F.col(column) == F.lit(value))


def at_risk_accounts(health: DataFrame) -> DataFrame:
    return filter_accounts(health, "health_segment", AT_RISK).select("company_id", "health_score", "mrr", "is_churned")


def expansion_ready_accounts(scored: DataFrame) -> DataFrame:
    return filter_accounts(scored, "expansion_flag", EXPANSION_READY).select(
        "company_id", "expansion_score", "mrr", "action_quadrant"
    )


def sample_account(accounts: DataFrame) -> DataFrame:
    """The account with the smallest id (binary order), all columns."""
    return accounts.orderBy("company_id").limit(1)


def table_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One (table_name, row_count) row per table, each a distributed count."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def portfolio_summary(accounts: DataFrame) -> DataFrame:
    return accounts.agg(
        F.count(F.lit(1)).alias("n_companies"),
        F.avg(F.col("is_churned").cast("double")).alias("churn_rate"),
        F.avg(F.col("mrr").cast("double")).alias("avg_mrr"),
    )


def churn_by(accounts: DataFrame, column: str) -> DataFrame:
    """Accounts and churn rate (three decimals) per stored value of ``column``."""
    return accounts.groupBy(column).agg(
        F.count(F.lit(1)).alias("n_companies"), r3(F.avg(F.col("is_churned").cast("double"))).alias("churn_rate")
    )


def churn_by_tier(accounts: DataFrame) -> DataFrame:
    return churn_by(accounts, "plan_tier")


def churn_by_size(accounts: DataFrame) -> DataFrame:
    return churn_by(accounts, "company_size")


def distribution(df: DataFrame, column: str) -> DataFrame:
    """count, mean, sample std, min, interpolated quartiles, max; one decimal.

    The exact percentile keeps a value-to-count map per task; scores have at
    most 1,001 distinct values, so the map stays small at any row count.
    """
    x = F.col(column).cast("double")
    q = F.percentile(x, [0.25, 0.5, 0.75])
    agg = df.agg(
        F.count(x).alias("count"),
        F.avg(x).alias("mean"),
        F.stddev_samp(x).alias("std"),
        F.min(x).alias("min"),
        q.alias("_q"),
        F.max(x).alias("max"),
    )
    return agg.select(
        F.col("count").cast("bigint").alias("count"),
        r1("mean").alias("mean"),
        r1("std").alias("std"),
        r1("min").alias("min"),
        r1(F.col("_q")[0]).alias("q25"),
        r1(F.col("_q")[1]).alias("q50"),
        r1(F.col("_q")[2]).alias("q75"),
        r1("max").alias("max"),
    )


def health_distribution(health: DataFrame) -> DataFrame:
    return distribution(health, "health_score")


def expansion_distribution(scored: DataFrame) -> DataFrame:
    return distribution(scored, "expansion_score")


def approx_distribution(df: DataFrame, column: str, accuracy: int = 10000) -> DataFrame:
    """Exact count, min and max; quartiles within 1/accuracy of rank.

    ``percentile_approx`` keeps a fixed-size sketch per task, for account
    bases too large for an exact value map.
    """
    x = F.col(column)
    q = F.percentile_approx(x, [0.25, 0.5, 0.75], accuracy)
    return df.agg(F.count(x).alias("count"), F.min(x).alias("min"), q.alias("_q"), F.max(x).alias("max")).select(
        F.col("count").cast("bigint").alias("count"),
        F.col("min").cast("double").alias("min"),
        F.col("_q")[0].cast("double").alias("q25"),
        F.col("_q")[1].cast("double").alias("q50"),
        F.col("_q")[2].cast("double").alias("q75"),
        F.col("max").cast("double").alias("max"),
    )


def segment_counts(health: DataFrame) -> DataFrame:
    """Accounts per segment, ranked largest first (ties by name)."""
    counts = health.groupBy("health_segment").agg(F.count(F.lit(1)).alias("n_companies"))
    rank = F.row_number().over(Window.orderBy(F.col("n_companies").desc(), F.col("health_segment").asc()))
    return counts.withColumn("rank", rank)


def health_by_churn(health: DataFrame) -> DataFrame:
    return health.groupBy("is_churned").agg(r1(F.avg("health_score")).alias("avg_health_score"))


def churn_by_segment(health: DataFrame) -> DataFrame:
    """Accounts, churned accounts and churn rate per health segment."""
    return (
        health.groupBy("health_segment")
        .agg(
            F.count(F.lit(1)).alias("n_companies"),
            F.coalesce(F.sum("is_churned"), F.lit(0)).cast("bigint").alias("n_churned"),
        )
        .withColumn("churn_rate", r3(F.col("n_churned") / F.col("n_companies")))
    )


def health_churn_correlation(health: DataFrame) -> DataFrame:
    """Point-biserial correlation of the churn label with the health score."""
    return health.agg(
        pearson("is_churned", "health_score").alias("correlation"), F.count(F.lit(1)).alias("n")
    )


def _flagged_revenue(df: DataFrame, column: str, value: str, prefix: str, count_name: str | None) -> DataFrame:
    hit = F.col(column) == F.lit(value)
    mrr = F.coalesce(F.sum(F.when(hit, F.col("mrr"))), F.lit(0)).cast("bigint")
    aggs = [mrr.alias(f"{prefix}_mrr")]
    if count_name:
        aggs.insert(0, F.count_if(hit).alias(count_name))
    out = df.agg(*aggs)
    return out.withColumn(f"{prefix}_arr", (F.col(f"{prefix}_mrr") * 12).cast("bigint"))


def revenue_at_risk(health: DataFrame) -> DataFrame:
    """At-Risk accounts and their monthly and annualised revenue."""
    return _flagged_revenue(health, "health_segment", AT_RISK, "at_risk", "n_at_risk")


def expansion_revenue(scored: DataFrame) -> DataFrame:
    return _flagged_revenue(scored, "expansion_flag", EXPANSION_READY, "expansion", None)


def expansion_ready_count(scored: DataFrame) -> DataFrame:
    return scored.agg(F.count_if(F.col("expansion_flag") == EXPANSION_READY).alias("n_ready"))


def quadrant_summary(scored: DataFrame) -> DataFrame:
    return scored.groupBy("action_quadrant").agg(
        F.count(F.lit(1)).alias("n_companies"),
        F.coalesce(F.sum("mrr"), F.lit(0)).cast("bigint").alias("total_mrr"),
        r2(F.avg(F.col("is_churned").cast("double"))).alias("churn_rate"),
    )


def risk_by_segment(scored: DataFrame) -> DataFrame:
    return scored.groupBy("health_segment").agg(r3(F.avg("churn_probability")).alias("avg_churn_probability"))


def executive_overview(scored: DataFrame) -> DataFrame:
    """One row: accounts, churn, mean health, at-risk and expansion revenue."""
    at_risk = F.col("health_segment") == AT_RISK
    ready = F.col("expansion_flag") == EXPANSION_READY
    out = scored.agg(
        F.count(F.lit(1)).alias("n_accounts"),
        F.avg(F.col("is_churned").cast("double")).alias("churn_rate"),
        F.avg("health_score").alias("avg_health_score"),
        F.count_if(at_risk).alias("n_at_risk"),
        F.coalesce(F.sum(F.when(at_risk, F.col("mrr"))), F.lit(0)).cast("bigint").alias("at_risk_mrr"),
        F.count_if(ready).alias("n_expansion_ready"),
        F.coalesce(F.sum(F.when(ready, F.col("mrr"))), F.lit(0)).cast("bigint").alias("expansion_mrr"),
    )
    return out.select(
        "n_accounts", "churn_rate", "avg_health_score", "n_at_risk", "at_risk_mrr",
        (F.col("at_risk_mrr") * 12).cast("bigint").alias("at_risk_arr"),
        "n_expansion_ready", "expansion_mrr",
        (F.col("expansion_mrr") * 12).cast("bigint").alias("expansion_arr"),
    )


DRIVER_GROUPINGS = ("industry", "company_size", "region", "plan_tier")
DIMENSION_NAMES = (
    ("product", "product_health"),
    ("support", "support_health"),
    ("billing", "billing_health"),
    ("trend", "trend_health"),
)


def by_groupings(df: DataFrame, groupings: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Each row once per grouping (overall plus one per attribute), with its group value.

    Like GROUPING SETS: an aggregate over (grouping, group_value) afterwards
    scans the data once for all groupings and aggregates partially before
    its shuffle. The overall grouping has a null group value; a null
    attribute value forms its own group.
    """
    sets = [F.struct(F.lit("overall").alias("grouping"), F.lit(None).cast("string").alias("group_value"))]
    sets += [F.struct(F.lit(g).alias("grouping"), F.col(g).cast("string").alias("group_value")) for g in groupings]
    return df.select(F.explode(F.array(*sets)).alias("_g"), *columns).select("_g.grouping", "_g.group_value", *columns)


def health_drivers(health: DataFrame, groupings: Sequence[str] = DRIVER_GROUPINGS) -> DataFrame:
    """Mean dimension scores and the weakest dimension, overall and per attribute."""
    expanded = by_groupings(health, groupings, [c for _, c in DIMENSION_NAMES])
    agg = expanded.groupBy("grouping", "group_value").agg(
        F.count(F.lit(1)).alias("n_companies"), *[F.avg(c).alias(f"avg_{c}") for _, c in DIMENSION_NAMES]
    )
    lowest = F.least(*[F.col(f"avg_{c}") for _, c in DIMENSION_NAMES])
    weakest = None
    for name, c in DIMENSION_NAMES:
        cond = F.col(f"avg_{c}") == lowest
        weakest = F.when(cond, F.lit(name)) if weakest is None else weakest.when(cond, F.lit(name))
    return agg.withColumn("weakest_dimension", weakest)


def expansion_by_segment(scored: DataFrame, groupings: Sequence[str] = DRIVER_GROUPINGS) -> DataFrame:
    """Expansion-ready accounts and their revenue, overall and per attribute.

    n_accounts counts all accounts of the group, churned included; n_ready
    and ready_mrr cover the Expansion-Ready ones; avg_expansion_score is the
    unrounded mean score of the group.
    """
    ready = F.col("expansion_flag") == EXPANSION_READY
    expanded = by_groupings(scored, groupings, ["expansion_flag", "expansion_score", "mrr"])
    return expanded.groupBy("grouping", "group_value").agg(
        F.count(F.lit(1)).alias("n_accounts"),
        F.count_if(ready).alias("n_ready"),
        F.coalesce(F.sum(F.when(ready, F.col("mrr"))), F.lit(0)).cast("bigint").alias("ready_mrr"),
        (F.coalesce(F.sum(F.when(ready, F.col("mrr"))), F.lit(0)) * 12).cast("bigint").alias("ready_arr"),
        F.avg("expansion_score").alias("avg_expansion_score"),
    )


def feature_collinearity(health: DataFrame, features: Sequence[str] = CANDIDATE_FEATURES) -> DataFrame:
    """Pearson correlation of every pair of candidate features, in one pass."""
    pairs = [(a, b) for i, a in enumerate(features) for b in features[i + 1 :]]
    agg = health.agg(*[pearson(a, b).alias(f"{a}__{b}") for a, b in pairs])
    rows = F.array(
        *[
            F.struct(F.lit(a).alias("feature_a"), F.lit(b).alias("feature_b"), F.col(f"{a}__{b}").alias("correlation"))
            for a, b in pairs
        ]
    )
    return agg.select(F.inline(rows))


def expansion_targets(scored: DataFrame, k: int = 25) -> DataFrame:
    """The top ``k`` expansion-ready accounts by score, then mrr, then id.

    A distributed top-k (each task keeps its best ``k``), ranked afterwards.
    """
    order = [F.col("expansion_score").desc(), F.col("mrr").desc(), F.col("company_id").asc()]
    top = filter_accounts(scored, "expansion_flag", EXPANSION_READY).orderBy(*order).limit(k)
    rank = F.row_number().over(Window.orderBy(*order))
    return top.withColumn("rank", rank).select(
        "rank", "company_id", "company_name", "expansion_score", "mrr", "health_score", "churn_probability",
        "action_quadrant",
    )


def account_action_list(scored_with_driver: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest active accounts per quadrant, with their main risk driver.

    The per-quadrant rank filter is planned as a group limit on both sides
    of the shuffle, so no quadrant ever sends more than ``k`` rows per task.
    """
    w = Window.partitionBy("action_quadrant").orderBy(F.col("mrr").desc(), F.col("company_id").asc())
    active = scored_with_driver.where(F.col("is_churned") == 0)
    return (
        active.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select(
            "action_quadrant", "rank", "company_id", "company_name", "mrr", "health_score", "churn_probability",
            F.col("main_driver").alias("reason"),
        )
    )


def reasons_by_driver(with_drivers: DataFrame, events: DataFrame) -> DataFrame:
    """Churned accounts and their lost revenue by stated reason and main driver of risk.

    An account's reason is that of its cancellation recorded last among those that
    state one, in lower case and without outer white space; null if none does.
    ``with_drivers`` has ``main_driver`` beside the health columns.
    """
    reason = normalized_text("reason")
    stated = (
        events.where((normalized_text("event_type") == "cancellation") & (reason != ""))
        .groupBy("company_id")
        .agg(F.max(F.struct("recorded_at", "event_id", reason.alias("reason"))).alias("_last"))
        .select("company_id", F.col("_last.reason").alias("stated_reason"))
    )
    departed = with_drivers.where("is_churned = 1").select("company_id", "main_driver", "mrr")
    return (
        departed.join(stated, "company_id", "left")
        .groupBy("stated_reason", "main_driver")
        .agg(F.count("*").alias("n_accounts"), F.sum(F.coalesce("mrr", F.lit(0))).cast("long").alias("lost_mrr"))
    )
