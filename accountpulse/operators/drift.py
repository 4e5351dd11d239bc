"""How far the accounts scored each month have moved from those a churn model learned from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from accountpulse.config import MODEL_FEATURES
from accountpulse.functions.expressions import r2, rows


def feature_drift(history: DataFrame, features: tuple[str, ...] = MODEL_FEATURES, horizon: int = 3) -> DataFrame:
    """Means and the largest gap between the distributions of scored and training rows, per month and feature.

    ``history`` has features as known at each month's start. A month's scored rows
    are its own; its training rows are at least ``horizon`` months older, so that
    their outcomes were known. Rows are counted per value at two decimals before
    anything is compared: what is shuffled and ordered grows with the range of
    the values, not with the number of accounts.
    """
    values = history.select("as_of", rows(("feature", "x"), *[(f, r2(f)) for f in features]))
    counts = values.groupBy("as_of", "feature", "x").agg(F.count("*").alias("n"))
    last = F.max("as_of").over(Window.partitionBy("feature"))
    first_taught = F.add_months("as_of", horizon)
    taught = F.when(first_taught <= F.col("last"), F.sequence(first_taught, "last", F.expr("INTERVAL 1 MONTH")))
    months = F.concat(F.array("as_of"), F.coalesce(taught, F.array().cast("array<date>")))
    shared = counts.withColumn("last", last).withColumn("test_month", F.explode(months))
    scored = F.col("test_month") == F.col("as_of")
    per_value = shared.groupBy("test_month", "feature", "x").agg(
        F.sum(F.when(scored, 0).otherwise(F.col("n"))).alias("train"), F.sum(F.when(scored, F.col("n")).otherwise(0)).alias("scored")
    )
    group = Window.partitionBy("test_month", "feature")
    until = group.orderBy("x").rowsBetween(Window.unboundedPreceding, 0)
    shares = [F.try_divide(F.sum(c).over(until), F.sum(c).over(group)) for c in ("train", "scored")]
    n_train, n_scored = F.sum("train"), F.sum("scored")
    return (
        per_value.withColumn("gap", F.abs(shares[0] - shares[1]))
        .groupBy("test_month", "feature")
        .agg(
            n_train.alias("n_train"),
            n_scored.alias("n_scored"),
            F.try_divide(F.sum(F.col("x") * F.col("train")), n_train).alias("train_mean"),
            F.try_divide(F.sum(F.col("x") * F.col("scored")), n_scored).alias("scored_mean"),
            F.max("gap").alias("distance"),
        )
        .where("n_train > 0 AND n_scored > 0")
    )
