"""Near-duplicate embeddings by hierarchical navigable small-world graphs.

Vectors of a label are spread over shards, each with a graph of its own, and
every vector queries every shard of its label. Some queries of each task are
audited against all vectors of the shard; the beam is widened until they miss
nothing that matters. Links are verified in double precision and united to
components.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accountpulse.llm.components import connected_components
from accountpulse.llm.navigable import SmallWorld
from accountpulse.session import cut_lineage

# Vectors of a graph, and queries that one task puts to it. A task builds its
# graph anew, which costs about as much as querying it once per vector.
SHARD_ROWS, QUERY_ROWS = 16_384, 65_536
BEAM, AUDITED, RECALL = 32, 64, 0.999
# Graphs work in single precision; pairs this close to the bound are verified too.
SLACK = 1e-4
# Stand-ins for null ids, above all real ones.
NULL_IDS = 1 << 62


def _unit(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    vectors = flat.astype(np.float64).reshape(len(column), -1)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)  # no overflow in the squares
    return vectors / np.sqrt(np.einsum("nd,nd->n", vectors, vectors))[:, None]


def linked_pairs(queries: np.ndarray, indexed: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """(query, indexed vector) pairs of unit vectors with a cosine of ``least`` or more."""
    graph, beam = SmallWorld(indexed), BEAM
    single = queries.astype(np.float32)
    audited = np.linspace(0, len(queries) - 1, min(AUDITED, len(queries))).astype(int)
    truth = int((single[audited] @ graph.vectors.T >= least).sum())
    while beam < len(indexed):
        found = len(graph.within(single[audited], least, beam)[0])
        if found >= RECALL * truth:
            break
        beam *= 2
    q, node = graph.within(single, least - SLACK, beam)
    exact = np.concatenate(
        [np.einsum("nd,nd->n", queries[q[i : i + 500_000]], indexed[node[i : i + 500_000]]) for i in range(0, max(len(q), 1), 500_000)]
    )
    keep = exact >= least
    return q[keep], node[keep]


def _lowest(q: np.ndarray, x: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """The smallest id that each node reaches through the pairs (q, x)."""
    label = ids.copy()
    while True:
        before = label.copy()
        np.minimum.at(label, q, label[x])
        np.minimum.at(label, x, label[q])
        if (label == before).all():
            return label


def _linked(table: pa.Table, least: float) -> pa.Table:
    """Link counts of the queries and a spanning set of the links."""
    ask = np.array(table["asks"].to_numpy(zero_copy_only=False), bool)
    row, node, vectors = table["row"].to_numpy(), table["node"].to_numpy(), _unit(table["vector"])
    asks, has = np.flatnonzero(ask), np.flatnonzero(~ask)
    q, x = linked_pairs(vectors[asks], vectors[has], least)
    q, x = asks[q], has[x]
    other = row[q] != row[x]
    q, x = q[other], x[other]
    near = _lowest(q, x, node)
    # An indexed vector may be linked to a query elsewhere, so both ends report.
    links = np.bincount(q, minlength=len(row))
    told = (links > 0) | (near != node)
    return pa.table({"row": row[told], "node": node[told], "near": near[told], "links": links[told].astype(np.int64)})


def near_vectors(
    vectors: DataFrame, least: float = 0.93, key: str = "vec_id", vector: str = "embedding", label: str = "label"
) -> DataFrame:
    """One row per vector: key, n_links, component_id, kept.

    Two vectors are linked when their labels are equal and not null and their
    cosine is ``least`` or more. ``component_id`` is the smallest key reachable
    by links, and ``kept`` marks the row that has it. Null, empty and zero
    vectors and those with null or non-finite components have no links; neither
    have vectors of different lengths. A null key is never a component's name
    unless all its members have null keys: then the component is null. Other
    columns are not read.
    """
    rows = vectors.select(
        F.monotonically_increasing_id().alias("row"),
        F.col(key).cast("long").alias("id"),
        F.col(label).alias("label"),
        F.col(vector).cast("array<double>").alias("vector"),
    )
    rows = cut_lineage(rows.withColumn("node", F.coalesce("id", F.col("row") + F.lit(NULL_IDS))))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.where("label IS NOT NULL").where(finite & F.exists("vector", lambda x: x != 0))
    usable = usable.withColumn("length", F.size("vector"))
    group = ["label", "length"]
    sizes = usable.groupBy(*group).agg(
        F.ceil(F.count("*") / SHARD_ROWS).cast("int").alias("shards"), F.ceil(F.count("*") / QUERY_ROWS).cast("int").alias("blocks")
    )
    usable = usable.join(sizes, group)
    drawn = F.xxhash64("row")
    indexed = usable.select(
        *group, F.pmod(drawn, "shards").cast("int").alias("shard"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"),
        "row", "node", "vector", F.lit(False).alias("asks"),
    )
    asking = usable.select(
        *group, F.explode(F.sequence(F.lit(0), F.col("shards") - 1)).alias("shard"), F.pmod(F.shiftright(drawn, 20), "blocks").cast("int").alias("block"),
        "row", "node", "vector", F.lit(True).alias("asks"),
    )
    found = cut_lineage(
        indexed.unionByName(asking)
        .groupBy(*group, "shard", "block")
        .applyInArrow(lambda table: _linked(table, least), "row long, node long, near long, links long")
    )
    links = found.groupBy("row").agg(F.sum("links").alias("links"))
    components = connected_components(found.select("node", "near"))
    component = F.coalesce("component", "node")
    component = F.when(component < NULL_IDS, component)
    return (
        rows.join(links, "row", "left")
        .join(components, "node", "left")
        .select(
            F.col("id").alias(key),
            F.coalesce("links", F.lit(0)).alias("n_links"),
            component.alias("component_id"),
            F.coalesce(F.col("id") == component, F.lit(False)).alias("kept"),
        )
    )
