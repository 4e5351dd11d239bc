"""Mixing sources to target weights by pivotal dependent rounding.

Every document of a source should be taken ``target / source size`` times, a
fraction. Two documents with fractional copies trade words, up or down at
random, until one of them is integral; each trade keeps the words taken and
each document's expected copies. One fractional document is left per bucket.
Those meet again in fewer buckets, level by level, until one is left per
source, which is rounded at random. The words taken thus differ from the
target by less than the size of one document, usually a short one, because
long documents trade first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from accountpulse.session import cut_lineage

WORD = r"[^\x20\x09-\x0D]+"
# Buckets of a source at the first level, and how many of them meet in one
# bucket of the next. They bound no rows: a bucket is read as a stream.
BUCKETS, FAN_IN = 4096, 64

# Fractions closer than this to 0 or 1 are 0 or 1; trades round in the last bits.
_EPSILON = 1e-9


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: list[float], share: float, most: float) -> DataFrame:
    """(source, source_size, target) from (source, source_size).

    Sources in code point order, null last, take ``weights`` in turn. The
    targets share ``share`` times all sizes by weight; one that would pass
    ``most`` times its source's size stops there and the rest is shared anew.
    The sources that stop are those with the least room per weight, so running
    sums over the sources in that order find all targets at once.
    """
    in_turn = F.array(*[F.lit(float(w)) for w in weights])
    ranked = sizes.withColumn("rank", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    ranked = ranked.withColumn("weight", F.get(in_turn, (F.col("rank") % len(weights)).cast("int")))
    room = F.col("source_size") * F.lit(float(most))
    before = Window.orderBy("level", "rank").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy()
    ranked = (
        ranked.withColumn("level", room / F.col("weight"))
        .withColumn("stopped", F.coalesce(F.sum(room).over(before), F.lit(0.0)))
        .withColumn("left", F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
        .withColumn("per_weight", (F.sum("source_size").over(whole) * F.lit(float(share)) - F.col("stopped")) / F.col("left"))
    )
    # The first source, in this order, whose room exceeds its share sets the share of all after it.
    final = F.min(F.when(F.col("level") > F.col("per_weight"), F.struct("level", "rank", "per_weight"))).over(whole)
    target = F.least(room, F.coalesce(final["per_weight"] * F.col("weight"), room))
    return ranked.select("source", "source_size", target.alias("target"))


def _draws(orders: np.ndarray, seed: int) -> np.ndarray:
    """Numbers in [0, 1) that depend on the row alone."""
    x = (orders.astype(np.uint64) ^ np.uint64(seed)) * np.uint64(0x9E3779B97F4A7C15)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return (x >> np.uint64(11)).astype(float) / float(1 << 53)


def _trade(batches: Iterator[pa.RecordBatch], seed: int) -> Iterator[pa.RecordBatch]:
    """Settles all but one row of each (source, bucket); rows come in that order.

    The open row of the last bucket is held back and joins the next batch, so
    memory doesn't depend on the size of a bucket.
    """
    held = None
    for batch in batches:
        batch = pa.RecordBatch.from_arrays(batch.columns, batch.schema.names)  # all columns nullable
        if held is not None:
            batch = pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0]
        keys = list(zip(batch["_source"].to_pylist(), batch["_bucket"].to_pylist(), strict=True))
        sizes, copies, part = (batch[c].to_pylist() for c in ("_size", "_copies", "_open"))
        draws = _draws(batch["_order"].to_numpy(zero_copy_only=False), seed).tolist()
        last = None
        for i, mine in enumerate(part):
            if mine is None:
                continue
            if last is None or keys[last] != keys[i]:
                last = i
                continue
            other, a, b = part[last], sizes[last], sizes[i]
            up, down = min((1 - other) * a, mine * b), min(other * a, (1 - mine) * b)
            words = up if draws[i] * (up + down) < down else -down
            part[last], part[i] = other + words / a, mine - words / b
            still = None
            for x in (last, i):
                if _EPSILON < part[x] < 1 - _EPSILON:
                    still = x
                else:
                    copies[x] += round(part[x])
                    part[x] = None
            last = still
        if last is not None and keys[last] != keys[-1]:
            last = None  # its bucket has ended
        changed = {"_copies": pa.array(copies, pa.int64()), "_open": pa.array(part, pa.float64())}
        batch = pa.RecordBatch.from_arrays(
            [changed.get(n, c) for n, c in zip(batch.schema.names, batch.columns, strict=True)], batch.schema.names
        )
        held = None if last is None else batch.take(pa.array([last]))
        yield batch if last is None else batch.filter(pa.array(np.arange(len(keys)) != last))
    if held is not None:
        yield held


def _level(rows: DataFrame, seed: int) -> DataFrame:
    sort = ["_source", "_bucket", F.desc("_size"), "_order"]
    dealt = rows.repartition("_source", "_bucket").sortWithinPartitions(*sort)
    return cut_lineage(dealt.mapInArrow(lambda batches: _trade(batches, seed), rows.schema))


def mix_sources(
    docs: DataFrame,
    source: str = "source",
    text: str = "text",
    key: str = "doc_id",
    weights: tuple[float, ...] = (5, 2, 1),
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 7,
    carry: list[str] | None = None,
) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``copies``, every row once.

    ``size`` is the number of words of ``text`` (null: 0), ``target`` the words
    wanted from the row's source, ``copies`` how often the mix takes the row, at
    most ``ceil(most)``. Rows without words are never taken. Null sources form
    one source. Which rows are taken depends on their values and ``seed`` only;
    equal rows may change places. Columns of ``docs`` with these four names are
    replaced; the order of ``docs`` is not kept. ``carry`` names the columns to
    return, all by default.
    """
    added = ["size", "source_size", "target", "copies"]
    names = [c for c in carry or docs.columns if c.lower() not in added]
    sized = docs.select(
        F.struct(*names).alias("_row"),  # kept apart, so that no name can clash
        F.col(source).alias("_name"),
        word_count(F.col(text)).alias("_size"),
        F.xxhash64(F.lit(seed), key, text).alias("_order"),
    )
    sources = sized.groupBy(F.col("_name").alias("source")).agg(F.sum("_size").alias("source_size"))
    targets = cut_lineage(source_targets(sources, list(weights), share, most))
    wanted = F.coalesce(F.col("target") / F.nullif("source_size", F.lit(0)), F.lit(0.0))
    whole = F.when(F.col("_size") > 0, F.floor(wanted)).otherwise(0).cast("long")
    part = wanted - F.floor(wanted)
    rows = (
        sized.join(targets, F.col("_name").eqNullSafe(F.col("source")))
        .withColumn("_source", F.xxhash64("source", F.col("source").isNull()))
        .withColumn("_bucket", F.pmod("_order", F.lit(BUCKETS)))
        .withColumn("_copies", whole)
        .withColumn("_open", F.when((F.col("_size") > 0) & (part > 0), part).cast("double"))
        .drop("_name", "source")
    )
    parts, buckets = [], BUCKETS
    while True:
        rows = _level(rows, seed + buckets)
        parts.append(rows.where("_open IS NULL"))
        rows = rows.where("_open IS NOT NULL")
        if buckets == 1:
            break
        buckets = max(1, buckets // FAN_IN)
        rows = rows.withColumn("_bucket", F.pmod("_bucket", F.lit(buckets)))
    drawn = F.pmod(F.xxhash64("_order", F.lit("last")), F.lit(1 << 30)) / float(1 << 30)
    parts.append(rows.withColumn("_copies", F.col("_copies") + (drawn < F.col("_open")).cast("long")))
    out = parts[0]
    for part_rows in parts[1:]:
        out = out.unionByName(part_rows)
    return out.select("_row.*", F.col("_size").alias("size"), "source_size", "target", F.col("_copies").alias("copies"))
