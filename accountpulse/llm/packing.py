"""Packing token sequences by the sum-of-squares rule.

Texts are tokenised, closed with an end token and, where longer than a
sequence, cut. Each piece then goes into the open sequence, or a new one, that
leaves the sum over all gap sizes of the squared number of open sequences with
that gap as small as possible. This keeps a choice of gaps open, so that later
pieces fill sequences exactly.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from accountpulse.llm.tokens import token_ids
from accountpulse.session import cut_lineage

# Pieces packed together by one task. More pieces waste less: only the last
# few sequences of a group stay partly empty.
GROUP_PIECES = 20_000

PIECE = T.StructType(
    [
        T.StructField("row", T.StructType()),
        T.StructField("piece", T.IntegerType()),
        T.StructField("start", T.LongType()),
        T.StructField("length", T.LongType()),
        T.StructField("ids_crc32", T.LongType()),
    ]
)


def _pieces(ids: np.ndarray, capacity: int) -> list[tuple[int, int]]:
    """(start, length): full sequences, and a first piece that takes the rest."""
    rest = len(ids) % capacity
    starts = ([0] if rest else []) + list(range(rest, len(ids), capacity))
    return [(a, b - a) for a, b in zip(starts, [*starts[1:], len(ids)], strict=True)]


def _tokenised(batches: Iterator[pa.RecordBatch], tokenizer: str, capacity: int, end_id: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = {name: [] for name in PIECE.names}
        for row, ids in enumerate(token_ids(batch["text"], tokenizer, end_id)):
            for k, (start, length) in enumerate(_pieces(ids, capacity)):
                values = (row, k, start, length, zlib.crc32(ids[start : start + length].astype("<u4").tobytes()))
                for column, value in zip(rows.values(), values, strict=True):
                    column.append(value)
        at = pa.array(rows.pop("row"), pa.int64())
        columns = [pa.array(v, pa.int32() if n == "piece" else pa.int64()) for n, v in rows.items()]
        yield pa.RecordBatch.from_arrays([batch["row"].take(at), *columns], PIECE.names)


def sum_of_squares(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """(sequence, offset) of each piece; sequences are numbered from 0."""
    open_now = np.zeros(capacity + 1, np.int64)  # sequences by gap; full ones don't count
    waiting: list[list[int]] = [[] for _ in range(capacity + 1)]
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    made = 0
    for i, size in enumerate(lengths.tolist()):
        # A sequence moves from gap g to g - size; the sum changes by
        # 2 * (open[g - size] - open[g] + 1), less where it becomes full.
        change = 2 * (open_now[: capacity + 1 - size] - open_now[size:]) + 2
        change[0] = 1 - 2 * open_now[size]
        change[open_now[size:] == 0] = _NEVER
        fresh = 2 * open_now[capacity - size] + 1 if size < capacity else 0
        best = int(np.argmin(change))
        if change[best] <= fresh:
            gap = best + size
            at = waiting[gap].pop()
            open_now[gap] -= 1
        else:
            gap, at, made = capacity, made, made + 1
        sequence[i], offset[i] = at, capacity - gap
        if gap > size:
            waiting[gap - size].append(at)
            open_now[gap - size] += 1
    return sequence, offset


_NEVER = np.iinfo(np.int64).max


def _packed(table: pa.Table, capacity: int) -> pa.Table:
    table = table.sort_by([("length", "descending"), ("ids_crc32", "ascending")])
    sequence, offset = sum_of_squares(table["length"].to_numpy(), capacity)
    group = table["group"].to_numpy()
    columns = {"sequence_id": pa.array((group << 32) + sequence), "offset": pa.array(offset)}
    for name, column in columns.items():
        table = table.append_column(name, column)
    return table


def pack_sequences(
    docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 2, text: str = "text", group_pieces: int = GROUP_PIECES
) -> DataFrame:
    """One row per piece of each document, with its sequence and its place in it.

    ``tokenizer`` is the path of a byte-level BPE file that every executor can
    read. A document becomes its ids and ``end_id``; only longer ones than
    ``capacity`` are cut, into full pieces after a first one that takes the
    rest. Null and empty texts are one end token. All columns but ``text`` are
    kept; ones named like the new columns (piece, start, length, ids_crc32,
    sequence_id, offset) are replaced.
    """
    added = [*PIECE.names[1:], "sequence_id", "offset"]
    names = [c for c in docs.columns if c.lower() not in added and c != text]
    rows = docs.select(F.struct(*names).alias("row"), F.col(text).alias("text"))
    schema = T.StructType([rows.schema["row"], *PIECE.fields[1:]])
    pieces = cut_lineage(rows.mapInArrow(lambda x: _tokenised(x, tokenizer, capacity, end_id), schema))
    full = pieces.where(F.col("length") == capacity)
    short = pieces.where(F.col("length") < capacity)
    groups = max(1, round(short.count() / group_pieces))
    key = F.xxhash64("row", "piece", "ids_crc32")
    dealt = short.withColumn("group", F.pmod(key, F.lit(groups)))
    schema = T.StructType(
        [*dealt.schema.fields, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())]
    )
    packed = dealt.groupBy("group").applyInArrow(lambda table: _packed(table, capacity), schema).drop("group")
    alone = full.withColumn("sequence_id", -1 - F.monotonically_increasing_id()).withColumn("offset", F.lit(0).cast("long"))
    return packed.unionByName(alone).select("row.*", *added)
