"""Connected components of a graph given as an edge table.

Alternates two steps until nothing changes: *large star* hands each node's
larger neighbours to the smallest node next to it, *small star* hands its
smaller neighbours and itself over. Both only replace edges by edges, so the
table never grows, and it ends as one star around the smallest node of each
component. Every step is written to the checkpoint folder: a lost executor
re-reads a table, and both sides of each join are plain shuffles, which
adaptive execution splits where one node holds a large share of the edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accountpulse.session import cut_lineage


def _ordered(edges: DataFrame) -> DataFrame:
    """Edges as (high, low), once each, without loops."""
    return (
        edges.select(F.greatest("high", "low").alias("high"), F.least("high", "low").alias("low"))
        .where("high > low")
        .distinct()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select(F.col("low").alias("node"), F.col("high").alias("near")).unionByName(
        edges.select(F.col("high").alias("node"), F.col("low").alias("near"))
    )
    lowest = cut_lineage(both.groupBy("node").agg(F.min("near").alias("near")).where("near < node"))
    joined = edges.join(lowest.withColumnRenamed("node", "low"), "low", "left")
    return _ordered(joined.select("high", F.coalesce("near", "low").alias("low")))


def _small_star(edges: DataFrame) -> DataFrame:
    lowest = cut_lineage(edges.groupBy("high").agg(F.min("low").alias("least")))
    handed = edges.join(lowest, "high").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return _ordered(handed.unionByName(lowest.withColumnRenamed("least", "low")))


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges``, a table of two long columns.

    ``component`` is the smallest node that can be reached. Loops and repeated
    edges change nothing; a node that only has a loop is left out; no edges
    give no rows.
    """
    first, second = edges.columns
    edges = cut_lineage(_ordered(edges.select(F.col(first).alias("high"), F.col(second).alias("low")).dropna()))
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if state == seen or not state[0]:
            break
        seen = state
        edges = cut_lineage(_small_star(cut_lineage(_large_star(edges))))
    members = edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return members.unionByName(members.select(F.col("component").alias("node"), "component").distinct())
