"""Account lifecycle: calendar spine, list price, churn labels, truncation at churn.

These prepare a user's own base tables the way the scoring method expects
them: one row per account and month, list revenue from the rate card, churn
labels derived from cancellation events, and facts cut at the churn month.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accountpulse.functions.expressions import normalized_text


def _as_date(d: str | dt.date) -> F.Column:
    return F.lit(d if isinstance(d, dt.date) else dt.date.fromisoformat(d))


def account_month_spine(
    accounts: DataFrame, anchor: str | dt.date = "2025-01-01", n_months: int = 24, keep: tuple[str, ...] = ()
) -> DataFrame:
    """One row per account and month from its signup month to ``anchor``.

    The calendar holds the ``n_months`` months ending at ``anchor``; an
    account that signed up earlier starts at the calendar's first month, one
    that signed up after ``anchor`` has no rows. ``months_since_signup`` is 0
    in the signup month. Each account expands to at most ``n_months`` rows.
    ``keep`` names account columns to carry along.
    """
    end = _as_date(anchor)
    start = F.add_months(end, -(n_months - 1))
    signup = F.trunc(F.col("signup_date"), "month")
    return (
        accounts.select("company_id", signup.alias("_signup"), *keep)
        .where(F.col("_signup") <= end)
        .select(
            "company_id",
            "_signup",
            *keep,
            F.explode(F.sequence(F.greatest(F.col("_signup"), start), end, F.expr("INTERVAL 1 MONTH"))).alias("month"),
        )
        .select(
            "company_id",
            "month",
            F.months_between(F.col("month"), F.col("_signup")).cast("int").alias("months_since_signup"),
            *keep,
        )
    )


def list_price_mrr(accounts: DataFrame, rate_card: DataFrame) -> DataFrame:
    """Seats times the seat price of the account's tier (case and padding ignored)."""
    card = rate_card.select(
        normalized_text("plan_tier").alias("_tier"), F.col("seat_price").cast("bigint").alias("seat_price")
    )
    return (
        accounts.select("company_id", "plan_tier", "seats_licensed", normalized_text("plan_tier").alias("_tier"))
        .join(card, "_tier", "left")
        .select(
            "company_id",
            "plan_tier",
            "seats_licensed",
            "seat_price",
            (F.col("seats_licensed") * F.col("seat_price")).cast("bigint").alias("list_mrr"),
        )
    )


def label_churn(accounts: DataFrame, events: DataFrame, min_tenure: int = 2) -> DataFrame:
    """Churn flag and month from the first cancellation after ``min_tenure`` months.

    Only cancellations count (type compared without case or padding); other
    events, such as a later reactivation, do not undo churn. Events of
    unknown accounts drop out in the join; a duplicate event changes nothing
    because only the earliest month is kept.
    """
    cancellations = events.where(normalized_text("event_type") == "cancellation").select("company_id", "event_month")
    signup = accounts.select("company_id", F.trunc(F.col("signup_date"), "month").alias("_signup"))
    first = (
        cancellations.join(signup, "company_id")
        .where(F.col("event_month") >= F.add_months(F.col("_signup"), min_tenure))
        .groupBy("company_id")
        .agg(F.min("event_month").alias("churn_month"))
    )
    return accounts.select("company_id").join(first, "company_id", "left").select(
        "company_id",
        F.when(F.col("churn_month").isNotNull(), F.lit(1)).otherwise(F.lit(0)).alias("is_churned"),
        "churn_month",
    )


def relabel_accounts(accounts: DataFrame, labels: DataFrame) -> DataFrame:
    """Accounts with is_churned and churn_month replaced by ``labels``."""
    cols = accounts.columns
    return accounts.drop("is_churned", "churn_month").join(labels, "company_id", "left").select(*cols)


def truncate_at_churn(facts: DataFrame, accounts: DataFrame) -> DataFrame:
    """Fact rows of known accounts through their churn month; all rows when it is null.

    Repeats are kept. The join is an inner equi-join on ``company_id``;
    adaptive execution splits a heavily skewed account across tasks.
    """
    cols = facts.columns
    churn = accounts.select("company_id", F.col("churn_month").alias("_churn"))
    return (
        facts.join(churn, "company_id")
        .where(F.col("_churn").isNull() | (F.col("month") <= F.col("_churn")))
        .select(*cols)
    )


def events_by_month(accounts: DataFrame, events: DataFrame) -> DataFrame:
    """Lifecycle events of known accounts per month and type.

    The type is compared without case or padding. ``n_logged`` counts the
    event rows as entered, ``n_accounts`` the distinct accounts; an event
    logged twice under two ids raises the first but not the second. The
    distinct count is exact: rows are first reduced to one per (month, type,
    account) by a partial aggregate, then counted.
    """
    known = accounts.select("company_id")
    per_account = (
        events.select("company_id", "event_month", normalized_text("event_type").alias("event_type"))
        .join(known, "company_id", "left_semi")
        .groupBy("event_month", "event_type", "company_id")
        .agg(F.count(F.lit(1)).alias("_logged"))
    )
    return per_account.groupBy("event_month", "event_type").agg(
        F.sum("_logged").cast("bigint").alias("n_logged"), F.count(F.lit(1)).alias("n_accounts")
    )
