"""Revenue over time: monthly movement of invoiced revenue, usage without an invoice, retention of signup cohorts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from accountpulse.operators import current
from accountpulse.operators.lifecycle import _as_date

MOVEMENTS = ("new_mrr", "returning_mrr", "expansion_mrr", "contraction_mrr", "lost_mrr")


def monthly_movement(
    accounts: DataFrame, billing: DataFrame, anchor: str | dt.date = "2025-01-01", n_months: int = 24
) -> DataFrame:
    """One row per calendar month: opening revenue, what changed it, closing revenue and net retention.

    ``billing`` is as delivered; the latest version of a month counts, and only
    positive invoices are revenue. Each month with revenue is compared with the one
    before, and the month after an account's revenue stops gets the loss, so an
    account adds at most two rows per invoice before they are summed by month.
    """
    end, one = _as_date(anchor), F.expr("INTERVAL 1 MONTH")
    start = F.add_months(end, 1 - n_months)
    invoices = (
        current.current_rows(billing, "billing_monthly")
        .where((F.col("invoice_amount") > 0) & F.col("month").between(start, end))
        .join(accounts.select("company_id"), "company_id", "left_semi")
        .select("company_id", "month", F.col("invoice_amount").alias("now"))
    )
    account = Window.partitionBy("company_id").orderBy("month")
    before, after = F.lag("month").over(account), F.lead("month").over(account)
    follows = F.coalesce(before == F.add_months("month", -1), F.lit(False))
    stops = F.coalesce(after > F.add_months("month", 1), F.lit(True)) & (F.col("month") < end)
    known = invoices.select(
        F.struct(
            "month",
            F.when(follows, F.lag("now").over(account)).otherwise(0).alias("was"),
            "now",
            before.isNotNull().alias("earlier"),
        ).alias("own"),
        F.struct(F.add_months("month", 1).alias("month"), F.col("now").alias("was"), F.lit(0).cast("long").alias("now"), F.lit(True).alias("earlier")).alias("loss"),
        stops.alias("stops"),
    )
    rows = known.select(F.explode(F.when(F.col("stops"), F.array("own", "loss")).otherwise(F.array("own"))).alias("r")).select("r.*")
    was, now = F.col("was"), F.col("now")
    parts = {
        "opening_mrr": was,
        "new_mrr": F.when((was == 0) & ~F.col("earlier"), now),
        "returning_mrr": F.when((was == 0) & F.col("earlier"), now),
        "expansion_mrr": F.when((was > 0) & (now > was), now - was),
        "contraction_mrr": F.when((now > 0) & (now < was), was - now),
        "lost_mrr": F.when(now == 0, was),
        "closing_mrr": now,
    }
    sums = rows.groupBy("month").agg(*[F.sum(c).alias(name) for name, c in parts.items()])
    calendar = accounts.sparkSession.range(1).select(F.explode(F.sequence(start, end, one)).alias("month"))
    filled = calendar.join(sums, "month", "left").select(
        "month", *[F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in parts]
    )
    kept = F.col("opening_mrr") + F.col("expansion_mrr") - F.col("contraction_mrr") - F.col("lost_mrr")
    return filled.withColumn("net_retention", F.when(F.col("opening_mrr") > 0, kept / F.col("opening_mrr")))


def retention_cohorts(accounts: DataFrame, anchor: str | dt.date = "2025-01-01", n_months: int = 24) -> DataFrame:
    """Accounts and revenue that each signup cohort still has, by months since signup.

    A cohort is all accounts of one signup month; an account is lost from its churn
    month on. Accounts are first counted by cohort and age at churn, and running sums
    over those few rows give the rest, so no row per account and month is made.
    """
    end = _as_date(anchor)
    start = F.add_months(end, 1 - n_months)
    cohort = F.trunc("signup_date", "month")
    age = F.months_between(F.trunc("churn_month", "month"), cohort).cast("int")
    by_age = (
        accounts.select(cohort.alias("cohort_month"), age.alias("age"), F.coalesce("mrr", F.lit(0)).alias("mrr"))
        .where(F.col("cohort_month") <= end)
        .groupBy("cohort_month", "age")
        .agg(F.count("*").alias("n"), F.sum("mrr").alias("mrr"))
    )
    months = lambda to: F.months_between(to, "cohort_month").cast("int")
    ages = by_age.select("cohort_month").distinct().select(
        "cohort_month", F.explode(F.sequence(months(F.greatest("cohort_month", start)), months(end))).alias("age")
    )
    whole = Window.partitionBy("cohort_month")
    until = whole.orderBy("age").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    lost = lambda c: F.coalesce(F.sum(F.when(F.col("age").isNotNull(), F.col(c))).over(until), F.lit(0))
    figures = by_age.withColumn("reported", F.lit(False)).unionByName(
        ages.withColumn("reported", F.lit(True)), allowMissingColumns=True
    )
    running = figures.select(
        "cohort_month",
        F.col("age").alias("months_since_signup"),
        "reported",
        F.sum("n").over(whole).alias("n_accounts"),
        (F.sum("n").over(whole) - lost("n")).alias("n_retained"),
        F.sum("mrr").over(whole).alias("cohort_mrr"),
        (F.sum("mrr").over(whole) - lost("mrr")).alias("retained_mrr"),
    ).where("reported")
    return running.select(
        "cohort_month",
        "months_since_signup",
        "n_accounts",
        "n_retained",
        (F.col("n_retained") / F.col("n_accounts")).alias("account_retention"),
        "cohort_mrr",
        "retained_mrr",
        F.try_divide("retained_mrr", "cohort_mrr").alias("revenue_retention"),
    )


def unbilled_usage(accounts: DataFrame, usage: DataFrame, billing: DataFrame) -> DataFrame:
    """Months in which an account used the product without a positive invoice, and what to claim for them.

    Facts are as delivered; the latest version of a month counts. ``cause`` tells a
    missing billing row from one without a positive amount. The amount expected is
    that of the account's last month with an invoice before, else its ``mrr``; where
    that is 0 nothing is owed. Months before signup or after churn are left out.
    """
    used = current.current_rows(usage, "usage_monthly").select("company_id", "month", "active_users")
    billed = current.current_rows(billing, "billing_monthly").select(
        "company_id", "month", F.when(F.col("invoice_amount") > 0, F.col("invoice_amount")).alias("_paid"), F.lit(True).alias("_row")
    )
    earlier = Window.partitionBy("company_id").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    months = used.join(billed, ["company_id", "month"], "full").withColumn("_last", F.last("_paid", ignorenulls=True).over(earlier))
    open_ = months.where((F.col("active_users") > 0) & F.col("_paid").isNull())
    known = accounts.select("company_id", "mrr", "churn_month", F.trunc("signup_date", "month").alias("_signup"))
    expected = F.coalesce("_last", "mrr")
    return (
        open_.join(known, "company_id")
        .where((F.col("month") >= F.col("_signup")) & (F.col("churn_month").isNull() | (F.col("month") <= F.col("churn_month"))))
        .where(expected.isNull() | (expected > 0))
        .select(
            "company_id",
            "month",
            "active_users",
            F.when(F.col("_row"), "no_amount").otherwise("no_invoice").alias("cause"),
            expected.alias("expected_amount"),
        )
    )
