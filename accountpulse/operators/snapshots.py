"""Month-end health snapshots: every account's health as it stood in each month.

For a month M the health score uses the current fact rows with month <= M:
the latest three of them, gaps ignored. Instead of recomputing that for
every (account, month) pair, each current row gets the aggregates of its own
trailing three-row frame (one window per table, partitioned by account), and
is then valid from its month until the month before the account's next row.
Expanding those validity ranges gives exactly one row per (account, month)
covered, which equi-joins to the month spine. Work is linear in spine rows
plus fact rows; no account's rows are paired with each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from accountpulse.config import AT_RISK, RECENT_ROWS, HealthWeights, SegmentCuts
from accountpulse.functions.expressions import guarded_ratio, r1
from accountpulse.operators import current, health
from accountpulse.operators.lifecycle import _as_date, account_month_spine


def _as_of(
    rows: DataFrame, aggs: dict[str, F.Column], end: F.Column, start: F.Column, n: int, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Trailing-frame aggregates per row, expanded over the months each row is latest.

    ``keep`` names columns of the row itself to carry along unchanged.
    """
    by_month = Window.partitionBy("company_id").orderBy("month")
    frame = by_month.rowsBetween(-(n - 1), 0)
    with_aggs = rows.select(
        "company_id",
        "month",
        *[a.over(frame).alias(k) for k, a in aggs.items()],
        *keep,
        F.lead("month").over(by_month).alias("_next"),
    )
    last_month = F.least(F.coalesce(F.add_months(F.col("_next"), -1), end), end)
    first_month = F.greatest(F.col("month"), start)
    return (
        with_aggs.where(F.col("month") <= end)
        .where(first_month <= last_month)
        .withColumn("month", F.explode(F.sequence(first_month, last_month, F.expr("INTERVAL 1 MONTH"))))
        .drop("_next")
    )


def monthly_health_snapshots(
    accounts: DataFrame,
    usage: DataFrame,
    support: DataFrame,
    billing: DataFrame,
    anchor: str = "2025-01-01",
    n_months: int = 24,
    n: int = RECENT_ROWS,
    weights: HealthWeights = HealthWeights(),
    cuts: SegmentCuts = SegmentCuts(),
) -> DataFrame:
    """(company_id, month, health_score, health_segment) for every spine row.

    ``usage``, ``support`` and ``billing`` are the fact tables as delivered;
    their current rows are taken first.
    """
    end = _as_date(anchor)
    start = F.add_months(end, -(n_months - 1))
    cur_u = current.current_rows(usage, "usage_monthly")
    cur_s = current.current_rows(support, "support_monthly")
    cur_b = current.current_rows(billing, "billing_monthly")

    u = _as_of(
        cur_u,
        {
            "avg_active_users": F.avg("active_users"),
            "avg_features_used": F.avg("features_used"),
            "_rows": F.count(F.lit(1)),
            "_first": F.first("active_users"),
        },
        end, start, n, keep=("active_users",),
    ).withColumnRenamed("active_users", "_last").withColumn(
        "usage_trend_pct",
        F.when(
            (F.col("_rows") >= 2) & F.col("_first").isNotNull() & F.col("_last").isNotNull() & (F.col("_first") != 0),
            (F.col("_last") - F.col("_first")).cast("double") / F.col("_first"),
        ).otherwise(F.lit(0.0)),
    ).select("company_id", "month", "avg_active_users", "avg_features_used", "usage_trend_pct")

    s = _as_of(
        cur_s,
        {
            "avg_resolution_hours": F.avg("avg_resolution_hours"),
            "_tickets": F.sum("tickets_raised"),
            "_breached": F.sum("tickets_breached_sla"),
        },
        end, start, n,
    ).withColumn(
        "sla_breach_rate",
        guarded_ratio(F.coalesce(F.col("_breached"), F.lit(0)), F.coalesce(F.col("_tickets"), F.lit(0))),
    ).select(
        "company_id", "month", "avg_resolution_hours", "sla_breach_rate"
    )

    b = _as_of(
        cur_b,
        {
            "avg_payment_delay": F.avg("payment_delay_days"),
            "payment_failures": F.sum("payment_failed"),
        },
        end, start, n,
    ).select("company_id", "month", "avg_payment_delay", "payment_failures")

    spine = account_month_spine(accounts, anchor, n_months, keep=("seats_licensed",))
    joined = (
        spine.join(u, ["company_id", "month"], "left")
        .join(s, ["company_id", "month"], "left")
        .join(b, ["company_id", "month"], "left")
    )
    doubles = (
        "avg_active_users", "avg_features_used", "usage_trend_pct",
        "avg_resolution_hours", "sla_breach_rate", "avg_payment_delay",
    )
    filled = joined.withColumns(
        {c: F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in doubles}
        | {
            "payment_failures": F.coalesce(F.col("payment_failures"), F.lit(0)).cast("bigint"),
            "seats_licensed": F.coalesce(F.col("seats_licensed"), F.lit(0)).cast("bigint"),
        }
    ).withColumn("seat_utilization", guarded_ratio("avg_active_users", "seats_licensed"))
    scored = health.with_health_score(health.with_dimensions(filled, weights), weights, cuts)
    return scored.select("company_id", "month", "health_score", "health_segment")


def segment_transitions(snapshots: DataFrame) -> DataFrame:
    """Accounts moving from one health segment to another between consecutive months.

    One row per (month, from_segment, to_segment) that occurs, counting the
    accounts whose segment in ``month`` is ``to_segment`` and in the month
    before was ``from_segment``; staying in a segment counts as a transition
    to itself. An account's first month has no previous segment and is not
    counted. The window is partitioned by account, so no task holds more than
    one account's months.
    """
    by_account = Window.partitionBy("company_id").orderBy("month")
    moved = snapshots.select(
        "month",
        F.lag("health_segment").over(by_account).alias("from_segment"),
        F.col("health_segment").alias("to_segment"),
    ).where(F.col("from_segment").isNotNull())
    return moved.groupBy("month", "from_segment", "to_segment").agg(F.count(F.lit(1)).alias("n_accounts"))


def score_drift(snapshots: DataFrame, drop: float = 10.0) -> DataFrame:
    """Month-over-month change of each account's health score.

    One row per snapshot that has a previous month: the score, the previous
    month's score, the change at one decimal, and ``sudden_drop`` when the
    score fell by at least ``drop`` points. Partitioned by account, like the
    snapshots themselves.
    """
    by_account = Window.partitionBy("company_id").orderBy("month")
    with_previous = snapshots.select(
        "company_id", "month", "health_score", F.lag("health_score").over(by_account).alias("previous_score")
    ).where(F.col("previous_score").isNotNull())
    change = r1(F.col("health_score") - F.col("previous_score"))
    return with_previous.withColumn("change", change).withColumn("sudden_drop", F.col("change") <= -drop)


def at_risk_episodes(snapshots: DataFrame, accounts: DataFrame, anchor: str = "2025-01-01") -> DataFrame:
    """Longest runs of consecutive months in which an account is At-Risk, with how each ended.

    A churned account counts only before its churn month. ``outcome`` is churned if
    the account left in the month after the run, open if the run reaches ``anchor``,
    and recovered otherwise. Within a run, a month's number less its rank among the
    account's At-Risk months stays the same; that difference names the run.
    """
    known = accounts.select("company_id", "churn_month", F.coalesce("mrr", F.lit(0)).alias("mrr"))
    at_risk = snapshots.where(F.col("health_segment") == AT_RISK).join(known, "company_id")
    at_risk = at_risk.where("churn_month IS NULL OR month < churn_month")
    rank = F.row_number().over(Window.partitionBy("company_id").orderBy("month"))
    runs = at_risk.withColumn("_run", F.year("month") * 12 + F.month("month") - rank)
    end = F.col("end_month")
    outcome = F.when(F.col("_churn") == F.add_months(end, 1), "churned").when(end == _as_date(anchor), "open").otherwise("recovered")
    return (
        runs.groupBy("company_id", "_run")
        .agg(
            F.min("month").alias("start_month"),
            F.max("month").alias("end_month"),
            F.count("*").cast("int").alias("n_months"),
            F.min("health_score").alias("lowest_score"),
            F.max("churn_month").alias("_churn"),
            F.max("mrr").alias("mrr"),
        )
        .select("company_id", "start_month", "end_month", "n_months", "lowest_score", outcome.alias("outcome"), "mrr")
    )
