"""Shuffling documents into shards of equal row counts in two passes.

The first pass scatters rows over buckets that fit in memory, by a seeded hash
of their values. The second reads one bucket at a time and puts its rows in a
random order with a Fisher-Yates shuffle. Buckets laid end to end give every
row one position in a random order of the whole table. Each shard is a range of
positions, so shard sizes differ by one row at most, and a bucket's rows go
straight from its task into the files of one shard, or of two at a border.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Rows of a bucket, as bytes of text and as rows.
BUCKET_BYTES, BUCKET_ROWS = 32 << 20, 50_000


def text_bytes(text: Column) -> Column:
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long")


def _fisher_yates(table: pa.Table, seed: int) -> pa.Table:
    bucket = table["_bucket"][0].as_py()
    by_value = pc.sort_indices(table, sort_keys=[("_value", "ascending")]).to_numpy()
    order = np.array(by_value)
    np.random.default_rng([seed, bucket]).shuffle(order)  # NumPy's shuffle is Fisher-Yates
    place = pa.array(np.arange(len(order)), pa.int64())
    return table.take(pa.array(order)).append_column("_place", place)


def shuffle_shards(
    docs: DataFrame,
    shards: int,
    text: str = "text",
    key: str = "doc_id",
    seed: int = 11,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """``docs`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (place in it, gapless from 0).

    Every row is kept, null keys, null texts and repeated rows included. The
    order depends on the rows' values, their number and ``seed``. Columns of
    ``docs`` named shard or slot are replaced.
    """
    names = [c for c in docs.columns if c.lower() not in ("shard", "slot")]
    total = docs.agg(F.count("*"), F.sum(text_bytes(F.col(text).cast("string")) + 64)).first()
    buckets = max(1, math.ceil((total[1] or 0) / bucket_bytes), math.ceil(total[0] / BUCKET_ROWS))
    rows = docs.select(F.struct(*names).alias("_row"), F.xxhash64(F.lit(seed), key, text).alias("_value"))
    dealt = rows.withColumn("_bucket", F.pmod("_value", F.lit(buckets)).cast("long"))
    counts = dealt.groupBy("_bucket").agg(F.count("*").alias("_rows"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("_bucket", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    schema = T.StructType([*dealt.schema.fields, T.StructField("_place", T.LongType())])
    shuffled = dealt.groupBy("_bucket").applyInArrow(lambda table: _fisher_yates(table, seed), schema)
    at, count = F.col("_start") + F.col("_place"), F.lit(max(1, total[0]))
    # Shard s starts at row s * count div shards.
    shard = F.call_function("div", (at + 1) * shards - 1, count)
    # One small row per bucket; a broadcast spares the texts a shuffle.
    return shuffled.join(F.broadcast(starts), "_bucket").select(
        "_row.*",
        shard.cast("int").alias("shard"),
        (at - F.call_function("div", shard * count, F.lit(shards))).cast("long").alias("slot"),
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Writes one folder per shard without moving a row again.

    A shard has a file from each task with rows of it; a file's rows are in the order of their slots.
    """
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
