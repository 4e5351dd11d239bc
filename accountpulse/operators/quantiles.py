"""Exact medians of groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def medians(values: DataFrame, by: tuple[str, ...], value: str, width: float = 0.001) -> DataFrame:
    """The median of ``value`` for every value of ``by``; the mean of the middle two for an even number.

    Values are counted per distinct value, then per range of ``width``. The ranges'
    running counts tell which one or two hold a group's middle, and only values in
    those are ordered. Groups must be few; ``values`` is read twice, so pass a
    stored table. Nulls are ignored.
    """
    counts = values.where(F.col(value).isNotNull()).groupBy(*by, value).agg(F.count("*").alias("n"))
    counts = counts.withColumn("range", F.floor(F.col(value) / width))
    group = Window.partitionBy(*by)
    before = group.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = counts.groupBy(*by, "range").agg(F.sum("n").alias("size")).withColumns(
        {"below": F.coalesce(F.sum("size").over(before), F.lit(0)), "all": F.sum("size").over(group)}
    )
    low, high = F.floor((F.col("all") + 1) / 2), F.floor(F.col("all") / 2) + 1
    middle = ranges.where((F.col("below") < high) & (F.col("below") + F.col("size") >= low))  # one or two a group
    upto = Window.partitionBy(*by, "range").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    placed = counts.join(F.broadcast(middle), [*by, "range"]).withColumn("last", F.col("below") + F.sum("n").over(upto))

    def at(rank: F.Column) -> F.Column:
        return F.max(F.when((F.col("last") - F.col("n") < rank) & (rank <= F.col("last")), F.col(value)))

    return placed.groupBy(*by).agg(((at(low) + at(high)) / 2).alias("median"))
