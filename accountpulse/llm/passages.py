"""Removing passages that repeat anywhere in the corpus.

A byte goes if a string of ``length`` bytes that covers it also starts anywhere
else. Like a suffix array built by bucket-pointer refinement, this sorts text
positions into buckets by their first q bytes and refines a bucket by the
buckets that hold the positions q, then 2q bytes later, until the buckets stand
for whole strings. Only buckets with more than one member are ever refined, and
not every position needs to start out in one:

1. Of the q-grams inside a string, the one with the smallest hash stands for
   it. Equal strings have the same one at the same place, so strings whose
   q-gram occurs once in the corpus are unique. Neighbouring strings mostly
   share their q-gram and form one run.
2. A run that occurs twice as a whole is settled: all its strings repeat.
3. Runs that only share their q-gram with a different run are refined. First
   their strings are split by where the q-gram lies in them. All strings of a
   part have a long middle in common, which is the part's bucket, and parts are
   settled or found unique like runs. The strings that are left get a bucket
   each. One member of each settled run or part goes on, for the others to match.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accountpulse.llm.text_arrays import TextRun, mix, prefix_hashes, span_hashes, text_runs
from accountpulse.session import cut_lineage, discard

# A run or part: the starts of its first and last string and of its q-gram, what
# it shares with others that may hold equal strings, and a hash of all its bytes.
PIECES = "text_key long, lo int, hi int, gram int, bucket long, whole long"
# Parts that the strings of a run are split into before each gets its own bucket.
PARTS = 4


def _buckets(sums: np.ndarray, q: int) -> np.ndarray:
    """The bucket of every position: a hash of its first ``q`` bytes."""
    at = np.arange(max(len(sums) - q, 0))
    return span_hashes(sums, at, at + q)


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbouring values."""
    have = 1
    while 2 * have <= width:
        values = np.minimum(values[:-have], values[have:])
        have *= 2
    return np.minimum(values[: len(values) - (width - have)], values[width - have :])


def runs_of_strings(run: TextRun, length: int) -> tuple[np.ndarray, ...]:
    """(document, first start, last start, q-gram start, q-gram bucket, hash of the run), starts counted from the run of texts."""
    q = length // 4
    if len(run.data) < length:
        return (*np.zeros((4, 0), np.int64), *np.zeros((2, 0), np.uint64))
    sums = prefix_hashes(run.data)
    bucket = _buckets(sums, q)
    ranked = (bucket & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(bucket), dtype=np.uint64)
    chosen = (_lowest(ranked, length - q + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    doc = np.repeat(np.arange(run.size), np.diff(run.offsets))[: len(chosen)]
    inside = np.arange(len(chosen)) + length <= run.offsets[doc + 1]
    starts = np.flatnonzero(inside)
    chosen, doc = chosen[starts], doc[starts]
    new = np.ones(len(starts), bool)
    new[1:] = (chosen[1:] != chosen[:-1]) | (doc[1:] != doc[:-1])
    first = np.flatnonzero(new)
    lo, hi = starts[first], starts[np.append(first[1:], len(starts)) - 1] if len(first) else starts[first]
    gram = chosen[first]
    return doc[first], lo, hi, gram, bucket[gram], _whole(sums, lo, hi, length)


def _whole(sums: np.ndarray, lo: np.ndarray, hi: np.ndarray, length: int) -> np.ndarray:
    return span_hashes(sums, lo, hi + length) + (hi - lo).astype(np.uint64)


def part_limits(part: int, length: int) -> tuple[int, int]:
    """The least and the most bytes before the q-gram in the strings of a part."""
    places = length - length // 4 + 1
    return part * places // PARTS, (part + 1) * places // PARTS - 1


def parts_of_runs(
    run: TextRun, doc: np.ndarray, lo: np.ndarray, hi: np.ndarray, gram: np.ndarray, length: int
) -> tuple[np.ndarray, ...]:
    """The parts of runs of strings, in the form of ``runs_of_strings``; a part's bucket is its middle."""
    sums = prefix_hashes(run.data)
    out = []
    for part in range(PARTS):
        nearest, farthest = part_limits(part, length)
        first, last = np.maximum(lo, gram - farthest), np.minimum(hi, gram - nearest)
        some = first <= last
        first, last, at = first[some], last[some], gram[some]
        middle = mix(span_hashes(sums, at - nearest, at - farthest + length) + np.uint64(part))
        out.append((doc[some], first, last, at, middle, _whole(sums, first, last, length)))
    return tuple(np.concatenate(column) for column in zip(*out, strict=True))


def _rows(keys: pa.Array, run: TextRun, pieces: tuple[np.ndarray, ...]) -> pa.RecordBatch:
    doc, *starts, bucket, whole = pieces
    columns = [keys.take(pa.array(doc + run.first))]
    columns += [pa.array((start - run.offsets[doc]).astype(np.int32)) for start in starts]
    columns += [pa.array(bucket.view(np.int64)), pa.array(whole.view(np.int64))]
    return pa.RecordBatch.from_arrays(columns, ["text_key", "lo", "hi", "gram", "bucket", "whole"])


def _runs(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for run in text_runs(batch["text"]):
            yield _rows(batch["text_key"], run, runs_of_strings(run, length))


def _parts(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for run in text_runs(batch["text"]):
            spans = batch["spans"].slice(run.first, run.size)
            doc = np.repeat(np.arange(run.size), spans.value_lengths().to_numpy())
            fields = spans.flatten()
            starts = [fields.field(name).to_numpy() + run.offsets[doc] for name in ("lo", "hi", "gram")]
            yield _rows(batch["text_key"], run, parts_of_runs(run, doc, *starts, length))


def _refined(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """A row for every string of the given runs, with its final bucket."""
    q = length // 4
    for batch in batches:
        for run in text_runs(batch["text"]):
            bucket = _buckets(prefix_hashes(run.data), q)
            # Buckets of q bytes give those of 2q bytes, and these those of 4q bytes.
            for step in (q, 2 * q):
                bucket = mix(bucket[:-step] * np.uint64(3) + bucket[step:])
            spans = batch["spans"].slice(run.first, run.size)
            doc = np.repeat(np.arange(run.size), spans.value_lengths().to_numpy())
            lo, hi = (spans.flatten().field(name).to_numpy().astype(np.int64) for name in ("lo", "hi"))
            count = hi - lo + 1
            doc, at = np.repeat(doc, count), np.arange(count.sum()) + np.repeat(lo - np.cumsum(count) + count, count)
            final = bucket[at + run.offsets[doc]]
            keys = batch["text_key"].take(pa.array(doc + run.first))
            yield pa.RecordBatch.from_arrays(
                [keys, pa.array(at.astype(np.int32)), pa.array(final.view(np.int64))], ["text_key", "lo", "bucket"]
            )


def _removed(batches: Iterator[pa.RecordBatch], length: int, with_text: bool) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, gone, runs, marks = [], [], [], []
        for text, spans in zip(batch["text"].to_pylist(), batch["spans"].to_pylist(), strict=True):
            data = (text or "").encode()
            kept, end, removed, count = [], 0, 0, 0
            for lo, hi in sorted((s["lo"], s["hi"] + length) for s in spans or ()):
                if lo > end or not count:
                    kept.append(data[end:lo])
                    count, removed, end = count + 1, removed + hi - lo, hi
                elif hi > end:
                    removed, end = removed + hi - end, hi
            kept.append(data[end:])
            sizes.append(len(data))
            gone.append(removed)
            runs.append(count)
            marks.append(b"".join(kept))
        columns = [pa.array(c, pa.int64()) for c in (sizes, gone, runs)]
        hashes = pa.array([hashlib.sha256(m).hexdigest() for m in marks])
        columns, names = [batch["id"], *columns, hashes], ["id", "n_bytes", "n_removed", "n_spans", "kept_sha256"]
        if with_text:
            columns.append(pa.array([m.decode("utf-8", "ignore") for m in marks], pa.string()))
            names.append("kept_text")
        yield pa.RecordBatch.from_arrays(columns, names)


def remove_repeats(
    docs: DataFrame, length: int = 200, key: str = "doc_id", text: str = "text", with_text: bool = True
) -> DataFrame:
    """One row per document: key, n_bytes, n_removed, n_spans, kept_sha256 and kept_text.

    Texts are read as UTF-8 bytes, a null text as none. Repeated rows repeat
    each other's text. ``n_spans`` counts maximal removed runs and
    ``kept_sha256`` is taken over the bytes that remain; ``kept_text`` is their
    text, without characters that lost a part of their bytes, and is left out
    unless ``with_text``. ``length`` is a multiple of 4. Other columns are not
    read.
    """
    rows = docs.select(F.col(key).alias("id"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    rows = rows.withColumn("text_key", F.xxhash64("text"))
    long = rows.where(F.octet_length("text") >= length).select("text_key", "text")
    every = cut_lineage(long.mapInArrow(lambda x: _runs(x, length), PIECES))
    repeated = every.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket")
    # Joins with a written table: adaptive execution splits a hot bucket only if neither side was aggregated on the way.
    runs = cut_lineage(every.join(cut_lineage(repeated), "bucket").select(*every.columns))
    discard(every)
    settled_runs, open_runs = _settled_and_open(runs)
    parts = cut_lineage(
        long.join(_spans(open_runs, "lo", "hi", "gram"), "text_key")
        .select("text_key", "text", "spans")
        .mapInArrow(lambda x: _parts(x, length), PIECES)
    )
    discard(runs, open_runs)
    settled_parts, open_parts = _settled_and_open(parts)
    strings = cut_lineage(
        long.join(_spans(open_parts, "lo", "hi"), "text_key")
        .select("text_key", "text", "spans")
        .mapInArrow(lambda x: _refined(x, length), "text_key long, lo int, bucket long")
    )
    discard(parts, open_parts)
    twice = strings.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket")
    found = strings.join(cut_lineage(twice), "bucket", "left_semi").select("text_key", "lo", F.col("lo").alias("hi"))
    spans = cut_lineage(_spans(settled_runs.unionByName(settled_parts).unionByName(found), "lo", "hi"))
    discard(strings, settled_runs, settled_parts)
    columns = f"id {docs.schema[key].dataType.simpleString()}, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    return (
        rows.join(spans, "text_key", "left")
        .select("id", "text", "spans")
        .mapInArrow(lambda x: _removed(x, length, with_text), columns + ", kept_text string" * with_text)
        .withColumnRenamed("id", key)
    )


def _settled_and_open(pieces: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Pieces that occur twice as a whole, and one of each kind that shares its bucket with another kind."""
    # All columns of the first row seen; whichever that is, the written table fixes it.
    one = [F.first(name).alias(name) for name in ("text_key", "lo", "hi", "gram")]
    kinds = cut_lineage(pieces.groupBy("bucket", "whole").agg(F.count("*").alias("n"), *one))
    again = kinds.where("n > 1").select("bucket", "whole")
    settled = cut_lineage(pieces.join(again, ["bucket", "whole"], "left_semi").select("text_key", "lo", "hi"))
    mixed = kinds.groupBy("bucket").agg(F.count("*").alias("kinds")).where("kinds > 1").select("bucket")
    shared = cut_lineage(kinds.join(cut_lineage(mixed), "bucket", "left_semi").select("text_key", "lo", "hi", "gram"))
    discard(kinds)
    return settled, shared


def _spans(pieces: DataFrame, *columns: str) -> DataFrame:
    """All pieces of a text in one row; their number is bounded by the text's length."""
    pieces = pieces.select("text_key", *columns).distinct()
    return pieces.groupBy("text_key").agg(F.collect_list(F.struct(*columns)).alias("spans"))
