"""How many months ahead each measure sets leavers apart from comparable customers who stay."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from accountpulse.functions.expressions import rows

MEASURES = ("seat_utilization", "features_used", "avg_resolution_hours", "payment_delay_days")
_COHORT = ("signup_date", "company_size")


def _by_cohort(accounts: DataFrame, current: DataFrame, measures: dict[str, Column]) -> DataFrame:
    """Sum and count of each measure per cohort, month and churn month."""
    known = accounts.select("company_id", *_COHORT, "churn_month", "seats_licensed")
    sums = [f(c.cast("double")).alias(f"{f.__name__}_{m}") for m, c in measures.items() for f in (F.sum, F.count)]
    totals = current.join(known, "company_id").groupBy(*_COHORT, "churn_month", "month").agg(*sums)
    each = rows(("measure", "total", "n"), *[(m, F.col(f"sum_{m}"), F.col(f"count_{m}")) for m in measures])
    return totals.select(*_COHORT, "churn_month", "month", each).where("n > 0")


def early_warning_signals(
    accounts: DataFrame, usage: DataFrame, support: DataFrame, billing: DataFrame, months: int = 6
) -> DataFrame:
    """Per measure and months before departure: the mean of leavers and that of their peers.

    The facts hold one current row per account and month. An account's peers signed
    up on the same date, have the same size and left later or not at all. All who
    leave a cohort in one month share their peers, so no account is paired with
    another: running sums from the latest leavers to the earliest give the peers'
    mean. A leaver counts where it and a peer have a value; every leaver weighs the same.
    """
    seats = F.col("seats_licensed")
    values = (
        _by_cohort(
            accounts,
            usage,
            {"seat_utilization": F.when(seats > 0, F.col("active_users") / seats), "features_used": F.col("features_used")},
        )
        .unionByName(_by_cohort(accounts, support, {"avg_resolution_hours": F.col("avg_resolution_hours")}))
        .unionByName(_by_cohort(accounts, billing, {"payment_delay_days": F.col("payment_delay_days")}))
    )
    later = (
        Window.partitionBy(*_COHORT, "measure", "month")
        .orderBy(F.col("churn_month").desc_nulls_first())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    ahead = (F.year("churn_month") - F.year("month")) * 12 + F.month("churn_month") - F.month("month")
    found = (
        values.withColumn("peers", F.sum("total").over(later) / F.sum("n").over(later))
        .withColumn("months_before", ahead)
        .where(F.col("peers").isNotNull() & F.col("months_before").between(1, months))
        .groupBy("measure", "months_before")
        .agg(F.sum("n").alias("leavers"), F.sum("total").alias("own"), F.sum(F.col("n") * F.col("peers")).alias("others"))
    )
    every = accounts.sparkSession.createDataFrame(
        [(m, k) for m in MEASURES for k in range(1, months + 1)], "measure string, months_before int"
    )
    return every.join(found, ["measure", "months_before"], "left").select(
        "measure",
        "months_before",
        F.coalesce("leavers", F.lit(0)).cast("long").alias("n_leavers"),
        (F.col("own") / F.col("leavers")).alias("leaver_mean"),
        (F.col("others") / F.col("leavers")).alias("peer_mean"),
    )
