"""Finding benchmark passages in training documents with suffix arrays.

Every task reads a shard of documents as one sequence of words, orders all its
suffixes, and looks up every window of every benchmark item by binary search:
suffixes that start with a window lie next to each other, so one search yields
all places of it. A test suffix matches wherever its first window does, and
neighbouring places join to the longest stretches of benchmark text.

The benchmark travels to the tasks in blocks of bounded size. A benchmark larger
than a block adds a step to the same pass over the documents, not a shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accountpulse.llm.text_arrays import TextRun, Words, distinct, prefix_hashes, span_hashes, text_runs, words

# Bytes of benchmark text that a task holds at once, and of documents in one suffix array.
BLOCK_BYTES, SHARD_BYTES = 16 << 20, 4 << 20

# Words are runs of ASCII letters and digits and of all characters beyond ASCII.
BETWEEN = np.ones(256, bool)
BETWEEN[ord("0") : ord("9") + 1] = BETWEEN[ord("A") : ord("Z") + 1] = BETWEEN[ord("a") : ord("z") + 1] = False
BETWEEN[0x80:] = False


def _hashed_words(run: TextRun) -> tuple[Words, np.ndarray]:
    found = words(run, BETWEEN)
    return found, span_hashes(prefix_hashes(run.data, lower=True), found.starts, found.ends)


@dataclass
class Windows:
    """Distinct windows of a block of benchmark items, as numbers of words."""

    vocabulary: np.ndarray  # sorted hashes; a word's number is its place, counted from 1
    ids: dict[int, np.ndarray]  # by length: one row of word numbers per window
    owners: dict[int, list[np.ndarray]]  # by length: places in ``names`` of each window's items
    names: list[str]


def benchmark_windows(items: list[tuple[str | None, str | None]], size: int) -> Windows:
    """All windows of ``size`` neighbouring words; a shorter item is one window, without words none."""
    names = sorted({name for name, _ in items if name is not None})
    place = {name: i for i, name in enumerate(names)}
    hashed, by_length = [], {}
    for run in text_runs(pa.array([text for _, text in items], pa.string())):
        found, hashes = _hashed_words(run)
        for i in range(run.size):
            own = hashes[found.bounds[i] : found.bounds[i + 1]]
            if len(own):
                hashed.append((place.get(items[run.first + i][0], -1), own))
    vocabulary = distinct(np.concatenate([h for _, h in hashed])) if hashed else np.zeros(0, np.uint64)
    for name, own in hashed:
        length = min(size, len(own))
        rows = np.lib.stride_tricks.sliding_window_view(np.searchsorted(vocabulary, own) + 1, length)
        by_length.setdefault(length, []).append((np.full(len(rows), name), rows))
    ids, owners = {}, {}
    for length, parts in by_length.items():
        rows, which = np.unique(np.concatenate([r for _, r in parts]), axis=0, return_inverse=True)
        name = np.concatenate([n for n, _ in parts])
        order = np.argsort(which, kind="stable")
        cuts = np.searchsorted(which[order], np.arange(1, len(rows)))
        ids[length] = rows
        owners[length] = [np.unique(x[x >= 0]) for x in np.split(name[order], cuts)]
    return Windows(vocabulary, ids, owners, names)


def _packed(ids: np.ndarray, at: np.ndarray, base: int, taken: int) -> np.ndarray:
    key = np.zeros(len(at), np.int64)
    for k in range(taken):
        key = key * base + ids[at + k]
    return key


def suffix_array(ids: np.ndarray, base: int, depth: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Suffixes of ``ids`` ordered by their first ``depth`` numbers, all below ``base``.

    ``ids`` ends with ``depth`` zeros, and suffixes that start with 0 are left
    out. Returns the places, the sorted keys of their first numbers and how many
    numbers a key holds. Each round doubles the length by which suffixes are
    ordered, and sorts only those that are still equal.
    """
    taken = min(depth, int(62 / math.log2(base + 1)))
    at = np.flatnonzero(ids)
    keys = _packed(ids, at, base, taken)
    order = np.argsort(keys, kind="stable")
    at, keys = at[order], keys[order]
    rank = np.zeros(len(ids) + depth, np.int64)
    first = np.append(True, keys[1:] != keys[:-1])[: len(at)]
    start = np.maximum.accumulate(np.where(first, np.arange(len(at)), 0)) if len(at) else np.zeros(0, np.int64)
    rank[at] = start + 1
    known = taken
    while known < depth:
        tied = np.append(~first[1:], False) | ~first if len(at) else first
        place = np.flatnonzero(tied)
        if not len(place):
            break
        group, ahead = start[place], rank[at[place] + known]
        again = np.lexsort((ahead, group))
        at[place] = at[place[again]]
        group, ahead = group[again], ahead[again]
        new = np.append(True, (group[1:] != group[:-1]) | (ahead[1:] != ahead[:-1]))
        first[place] = new
        start[place] = np.maximum.accumulate(np.where(new, place, 0))
        rank[at[place]] = start[place] + 1
        known *= 2
    return at, keys, taken


def _bound(ids: np.ndarray, at: np.ndarray, low: np.ndarray, high: np.ndarray, k: int, wanted: np.ndarray) -> np.ndarray:
    """First place in each range [low, high) whose ``k``-th number is at least ``wanted``."""
    low, high = low.copy(), high.copy()
    while (open_ := low < high).any():
        middle = (low + high) // 2
        less = np.zeros(len(low), bool)
        less[open_] = ids[at[middle[open_]] + k] < wanted[open_]
        low, high = np.where(open_ & less, middle + 1, low), np.where(open_ & ~less, middle, high)
    return low


def find_windows(ids: np.ndarray, base: int, windows: Windows) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(length, windows, places) of all occurrences in ``ids``, by length of window."""
    if not windows.ids:
        return
    at, keys, taken = suffix_array(ids, base, max(windows.ids))
    for length, rows in windows.ids.items():
        used = min(length, taken)
        spare = base ** (taken - used)
        least = _packed(rows.ravel(), np.arange(len(rows)) * length, base, used) * spare
        low, high = np.searchsorted(keys, least), np.searchsorted(keys, least + spare)
        which = np.flatnonzero(low < high)
        low, high = low[which], high[which]
        for k in range(used, length):
            low = _bound(ids, at, low, high, k, rows[which, k])
            high = _bound(ids, at, low, high, k, rows[which, k] + 1)
            there = low < high
            which, low, high = which[there], low[there], high[there]
        count = high - low
        spread = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
        yield length, np.repeat(which, count), at[spread]


def _spans(hit: np.ndarray) -> list[dict[str, int]]:
    edges = np.flatnonzero(np.diff(np.concatenate([[0], hit.view(np.int8), [0]])))
    return [{"start": int(a), "end": int(b)} for a, b in edges.reshape(-1, 2)]


def _match(batches: Iterator[pa.RecordBatch], windows: Windows) -> Iterator[pa.RecordBatch]:
    base, depth = len(windows.vocabulary) + 1, max(windows.ids, default=1)
    for batch in batches:
        spans, items, counts = batch["spans"].to_pylist(), batch["items"].to_pylist(), []
        for run in text_runs(batch["text"], SHARD_BYTES):
            found, hashes = _hashed_words(run)
            counts.append(np.diff(found.bounds))
            if not base > 1:
                continue
            near = np.minimum(np.searchsorted(windows.vocabulary, hashes), base - 2)
            # A 0 parts documents and stands for all words that the benchmark lacks.
            ids = np.zeros(len(hashes) + run.size + 2 * depth, np.int64)
            place = np.arange(len(hashes)) + found.docs
            ids[place] = np.where(windows.vocabulary[near] == hashes, near + 1, 0)
            first = found.bounds[:-1] + np.arange(run.size)
            cover, owned = np.zeros(len(ids) + 1, np.int64), {}
            for length, which, where in find_windows(ids, base, windows):
                np.add.at(cover, where, 1)
                np.add.at(cover, where + length, -1)
                doc = np.searchsorted(first, where, "right") - 1
                for pair in distinct(doc * len(windows.ids[length]) + which):
                    i, w = divmod(int(pair), len(windows.ids[length]))
                    owned.setdefault(i, {}).setdefault(windows.owners[length][w].tobytes(), windows.owners[length][w])
            covered = np.cumsum(cover) > 0
            for i, own in owned.items():
                hit = covered[first[i] : first[i] + counts[-1][i]].copy()
                for old in spans[run.first + i]:
                    hit[old["start"] : old["end"]] = True
                spans[run.first + i] = _spans(hit)
                named = {windows.names[k] for k in np.concatenate(list(own.values()))}
                items[run.first + i] = sorted(named.union(items[run.first + i]))
        columns = {
            "n_words": pa.array(np.concatenate([np.zeros(0, np.int64), *counts]), pa.int64()),
            "spans": pa.array(spans, batch.schema.field("spans").type),
            "items": pa.array(items, batch.schema.field("items").type),
        }
        yield pa.RecordBatch.from_arrays([columns.get(c, batch[c]) for c in batch.schema.names], batch.schema.names)


def _blocks(benchmark: DataFrame, item: str, text: str) -> Iterator[list[tuple[str | None, str | None]]]:
    """The benchmark's items in blocks of about ``BLOCK_BYTES`` of text."""
    rows = benchmark.select(F.col(item).cast("string"), F.col(text).cast("string"))
    held, size = [], 0
    for name, passage in rows.toLocalIterator():
        held.append((name, passage))
        size += len(passage or "")
        if size >= BLOCK_BYTES:
            yield held
            held, size = [], 0
    yield held


def benchmark_overlap(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, text: str = "text", item: str = "item_id"
) -> DataFrame:
    """One row per document: row, n_words, n_hit, n_items, longest, items, spans, contaminated.

    ``row`` is the document with all its columns. ``spans`` holds the stretches
    of words that lie in an occurrence of a benchmark window, ``longest`` the
    words of the longest of them, ``items`` the sorted ids of the items with such
    windows. A window is ``window`` neighbouring words, or a whole item that has
    fewer. Case of A to Z doesn't count. Null and empty texts have no words, and
    an item without an id hits words but is not listed. Repeated documents each
    get their row, items that repeat an id count once, an empty benchmark hits
    nothing, and a text of any length is searched whole.
    """
    found = docs.select(
        F.struct("*").alias("row"),
        F.col(text).cast("string").alias("text"),
        F.lit(0).cast("long").alias("n_words"),
        F.expr("cast(array() as array<struct<start: long, end: long>>)").alias("spans"),
        F.expr("cast(array() as array<string>)").alias("items"),
    )
    for block in _blocks(benchmark, item, "text"):
        windows = benchmark_windows(block, window)
        found = found.mapInArrow(lambda x, w=windows: _match(x, w), found.schema)
    lengths = F.transform("spans", lambda s: s["end"] - s["start"])
    return found.select(
        "row",
        "n_words",
        F.aggregate(lengths, F.lit(0).cast("long"), lambda a, b: a + b).alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.coalesce(F.array_max(lengths), F.lit(0)).alias("longest"),
        "items",
        "spans",
        (F.size("spans") > 0).alias("contaminated"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """The documents, with their columns, that hold no benchmark window."""
    return benchmark_overlap(docs, benchmark, window).where("NOT contaminated").select("row.*")
