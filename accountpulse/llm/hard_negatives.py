"""Hard negatives for contrastive training, mined exactly with trees of split points.

An anchor's positives are its nearest vectors of the same label. For each of
them, the hard negatives are the best vectors of other labels whose score lies in
a window below the positive's: close enough to teach something, not so close that
they are likely to be positives with a wrong label.

The top of the tree is shared: split points from a bounded sample part all
vectors into cells, and one pass measures the range of distances from every split
point to every cell. A cell holds one or more shards, each a task's tree. An
anchor visits only cells whose ranges meet its windows; the sample gives a first
bound for what a candidate must score.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from accountpulse.llm.split_tree import Best, SplitTree, choose_split_points, distances, lifted, may_hold
from accountpulse.session import cut_lineage

# Vectors of a tree, anchors that one task puts to it, split points at the top, and vectors of the sample.
SHARD_ROWS, ASKING_ROWS, CELLS, SAMPLE = 32_768, 16_384, 64, 4096
# Components reach this size at most, so that inner products stay exact.
LARGEST = 1 << 20

ROW = "row long, id long, label long, vector array<int>"


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.astype(np.float64).reshape(len(column), -1) if len(column) else np.zeros((0, 1))


@dataclass
class Questions:
    """Anchors of a batch and their windows of scores, laid end to end."""

    row: np.ndarray
    label: np.ndarray
    vectors: np.ndarray
    owner: np.ndarray
    tag: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @staticmethod
    def read(table: pa.Table | pa.RecordBatch) -> Questions:
        if isinstance(table, pa.RecordBatch):
            table = pa.Table.from_batches([table])
        lists = {c: table[c].combine_chunks() for c in ("tag", "low", "high")}
        sizes = np.diff(lists["tag"].offsets.to_numpy())
        flat = {c: x.flatten().to_numpy() for c, x in lists.items()}
        one = [table[c].to_numpy() for c in ("row", "label")]
        return Questions(*one, _matrix(table["vector"]), np.repeat(np.arange(table.num_rows), sizes), **flat)

    def best(self, tree: SplitTree, row: np.ndarray, label: np.ndarray, size: int, same: bool) -> Best:
        """The best ``size`` vectors per window, of the same label or of others, never the anchor itself."""

        def allowed(windows: np.ndarray, at: np.ndarray) -> np.ndarray:
            who = self.owner[windows]
            alike = self.label[who][:, None] == label[at][None]
            return alike & (self.row[who][:, None] != row[at][None]) if same else ~alike

        return tree.search(self.vectors, self.owner, self.low, self.high, size, allowed)


@dataclass
class Top:
    """The shared top of the tree: split points, their ranges to all cells, and the sample."""

    longest: float
    split: np.ndarray
    row: np.ndarray
    label: np.ndarray
    tree: SplitTree
    least: np.ndarray | None = None
    most: np.ndarray | None = None

    def place(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each vector's distances from the split points, and its cell: that of the nearest one."""
        to = distances(lifted(vectors, self.longest), self.split)
        return to, to.argmin(axis=1)

    def ranges(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            to, cell = self.place(_matrix(batch["vector"]))
            for c in np.unique(cell):
                own = to[cell == c]
                columns = [np.arange(len(self.split)), np.full(len(self.split), c), own.min(axis=0), own.max(axis=0)]
                count = np.full(len(self.split), len(own))
                names = ["point", "cell", "least", "most", "vectors"]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in [*columns, count]], names)

    def index(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cell = pa.array(self.place(_matrix(batch["vector"]))[1], pa.int32())
            yield pa.RecordBatch.from_arrays([*batch.columns, cell], [*batch.schema.names, "cell"])

    def route(self, batches: Iterator[pa.RecordBatch], size: int, same: bool) -> Iterator[pa.RecordBatch]:
        """Every anchor once per cell that it must visit, its windows cut to what the sample already offers."""
        for batch in batches:
            asked = Questions.read(batch)
            low = np.maximum(asked.low, asked.best(self.tree, self.row, self.label, size, same).least())
            lengths = np.einsum("nd,nd->n", asked.vectors, asked.vectors)[asked.owner] + self.longest
            to = distances(np.pad(asked.vectors, ((0, 0), (0, 1))), self.split)[asked.owner]
            inner, outer = (np.sqrt(np.maximum(lengths - 2 * x, 0)) for x in (np.minimum(asked.high, 1e300), low))
            alive = np.zeros((batch.num_rows, len(self.split)), bool)
            np.logical_or.at(alive, asked.owner, may_hold(to, self.least, self.most, inner, outer))
            at, cell = np.nonzero(alive)
            tightened = pa.ListArray.from_arrays(pa.Table.from_batches([batch])["tag"].combine_chunks().offsets, pa.array(low))
            columns = [tightened if c == "low" else batch[c] for c in batch.schema.names]
            columns = [c.take(pa.array(at)) for c in columns]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(cell, pa.int32())], [*batch.schema.names, "cell"])


def _answer(table: pa.Table, longest: float, size: int, same: bool) -> pa.Table:
    """The best candidates that one shard has for the anchors of one block."""
    asks = table["tag"].is_valid()
    asked, has = Questions.read(table.filter(asks)), table.filter(table["tag"].is_null()).sort_by([("id", "ascending"), ("row", "ascending")])
    row, label, ids = (has[c].to_numpy() for c in ("row", "label", "id"))
    empty = not len(row) or not len(asked.owner)
    best = Best(size, 0) if empty else asked.best(SplitTree(_matrix(has["vector"]), ids, longest), row, label, size, same)
    query, score, found, at = best.found()
    columns = {"row": asked.row[asked.owner[query]], "tag": asked.tag[query], "id": found, "at": row[at]}
    return pa.table({**columns, "score": score.astype(np.int64)})


def _fit_top(rows: DataFrame, count: int, longest: float) -> tuple[Top, list[int]]:
    """The top of the tree and the number of vectors in each cell."""
    share = min(1.0, 1.2 * SAMPLE / count)
    drawn = F.pmod(F.xxhash64("row"), F.lit(1 << 30)) < int(share * (1 << 30)) + 1
    sample = rows.where(drawn).limit(SAMPLE).toArrow()
    sample = (sample if len(sample) else rows.limit(SAMPLE).toArrow()).sort_by([("id", "ascending"), ("row", "ascending")])
    vectors = _matrix(sample["vector"])
    split = choose_split_points(lifted(vectors, longest), min(CELLS, math.ceil(count / SHARD_ROWS)))
    tree = SplitTree(vectors, sample["id"].to_numpy(), longest)
    top = Top(longest, split, sample["row"].to_numpy(), sample["label"].to_numpy(), tree)
    found = rows.mapInArrow(top.ranges, "point long, cell long, least double, most double, vectors long")
    by_pair = found.groupBy("point", "cell").agg(F.min("least"), F.max("most"), F.sum("vectors")).collect()
    top.least, top.most = np.full((len(split), len(split)), np.inf), np.full((len(split), len(split)), -np.inf)
    sizes = [0] * len(split)
    for point, cell, least, most, vectors_there in by_pair:
        top.least[point, cell], top.most[point, cell], sizes[cell] = least, most, vectors_there
    return top, sizes


def _search(rows: DataFrame, asking: DataFrame, top: Top, sizes: list[int], blocks: int, size: int, same: bool) -> DataFrame:
    """(row, tag, place, id, at, score): the best ``size`` vectors for every window of every anchor."""
    windows = "tag array<long>, low array<double>, high array<double>"
    shards = F.element_at(F.array(*[F.lit(max(1, math.ceil(n / SHARD_ROWS))) for n in sizes]), F.col("cell") + 1)
    drawn = F.xxhash64("row")
    has = rows.mapInArrow(top.index, f"{ROW}, cell int").select(
        "*", F.pmod(drawn, shards).alias("shard"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"),
        *[F.lit(None).cast(t).alias(c) for c, t in (("tag", "array<long>"), ("low", "array<double>"), ("high", "array<double>"))],
    )
    asks = asking.mapInArrow(lambda x: top.route(x, size, same), f"{ROW}, {windows}, cell int").select(
        "*", F.explode(F.sequence(F.lit(0).cast("long"), shards.cast("long") - 1)).alias("shard"), F.pmod(drawn, F.lit(blocks)).cast("int").alias("block"),
    )
    longest = top.longest
    found = has.unionByName(asks).groupBy("cell", "shard", "block").applyInArrow(
        lambda table: _answer(table, longest, size, same), "row long, tag long, id long, at long, score long"
    )
    order = Window.partitionBy("row", "tag").orderBy(F.desc("score"), "id", "at")
    return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= size)


def mine_hard_negatives(
    vectors: DataFrame,
    anchors: Column,
    positives: int = 5,
    negatives: int = 3,
    low_percent: int = 50,
    high_percent: int = 95,
    scale: int = 256,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
) -> DataFrame:
    """One row per anchor, positive and negative: anchor_id, positive_id, rank, negative_id and both scores.

    Components are multiplied by ``scale`` and rounded down; a score is the inner
    product of two such vectors, and equal scores are ordered by key. ``anchors``
    is a condition on the columns of ``vectors``. An anchor's positives are the
    best ``positives`` other vectors of its label, a positive's negatives the best
    ``negatives`` of other labels that score from ``low_percent`` to
    ``high_percent`` of it. Results are exact.

    Rows without key, label or vector, with null or non-finite components, or with
    scaled components of a million or more take no part; nor do vectors of another
    length than most. Rows that repeat a key each count. A table without anchors
    gives no rows. Labels are whole numbers.
    """
    components = F.col(vector).cast("array<double>")
    fine = F.forall(components, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) * scale < LARGEST))
    rows = vectors.where(F.col(key).isNotNull() & F.col(label).isNotNull() & fine & (F.size(vector) > 0)).select(
        F.monotonically_increasing_id().alias("row"),
        F.col(key).cast("long").alias("id"),
        F.col(label).cast("long").alias("label"),
        F.transform(components, lambda x: F.floor(x * scale).cast("int")).alias("vector"),
        F.coalesce(anchors, F.lit(False)).alias("asks"),
    )
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    rows = cut_lineage(rows)
    square = F.aggregate("vector", F.lit(0).cast("long"), lambda a, x: a + x.cast("long") * x)
    lengths = rows.groupBy(F.size("vector").alias("length")).agg(
        F.count("*").alias("n"), F.count_if("asks").alias("asking"), F.max(square).alias("longest")
    )
    most = lengths.orderBy(F.desc("n"), F.desc("length")).first()
    if most is None or not most["asking"]:
        return vectors.sparkSession.createDataFrame([], schema)
    rows = rows.where(F.size("vector") == most["length"])
    asking, rows = rows.where("asks").drop("asks"), rows.drop("asks")
    top, sizes = _fit_top(rows, most["n"], float(most["longest"]))
    blocks = math.ceil(most["asking"] / ASKING_ROWS)

    everything = asking.selectExpr("*", "array(0L) AS tag", "array(double('-inf')) AS low", "array(double('inf')) AS high")
    near = _search(rows, everything, top, sizes, blocks, positives, same=True)
    near = cut_lineage(near.selectExpr("row", "bigint(place) AS tag", "id AS positive_id", "score AS positive_score"))
    windows = near.where("positive_score >= 0").groupBy("row").agg(
        F.sort_array(F.collect_list(F.struct("tag", "positive_score"))).alias("near")
    )
    bounds = asking.join(windows, "row").select(
        *asking.columns,
        F.col("near.tag").alias("tag"),
        F.transform("near", lambda p: F.ceil(p["positive_score"] * low_percent / 100).cast("double")).alias("low"),
        F.transform("near", lambda p: F.floor(p["positive_score"] * high_percent / 100).cast("double")).alias("high"),
    )
    found = _search(rows, bounds, top, sizes, blocks, negatives, same=False)
    return (
        found.join(near, ["row", "tag"])
        .join(asking.select("row", F.col("id").alias("anchor_id")), "row")
        .select(
            "anchor_id",
            "positive_id",
            F.col("place").alias("rank"),
            F.col("id").alias("negative_id"),
            "positive_score",
            F.col("score").alias("negative_score"),
        )
    )
