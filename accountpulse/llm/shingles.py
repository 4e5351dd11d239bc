"""Near-duplicate documents by the Jaccard similarity of their word n-grams.

The overlaps of all documents are the product of the sparse document by n-gram
matrix with its transpose. Most of that product is far below any bound, so it
is computed in blocks that hold every pair worth counting:

1. Equal sets are one row of the matrix.
2. The similarity bound limits, by size, in how many n-grams two sets may
   differ. Each set is split by n-gram hash into as many parts as that; two
   similar sets then agree on a part with a chance of at least 1 / e. Forty-eight
   parts per set leave a chance below one in a billion to miss a pair.
3. Most sets that agree on a part are far from similar, and would chain a large
   share of all documents together. Each set has a row of bits, one per range of
   hashes, that tell if it has an odd number of n-grams there. Two sets differ in
   at least as many n-grams as bits, so too many different bits rule a pair out.
4. Sets whose bits allow a link, directly or through others, form a block. Within
   a block the product is accumulated over slices of n-gram columns. Pairs whose
   sizes differ too much, or whose count can't reach the bound any more, are
   dropped on the way.

Links become components; only a spanning set of them leaves a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from accountpulse.llm.components import connected_components
from accountpulse.llm.text_arrays import TextRun, distinct, mix, prefix_hashes, span_hashes, text_runs, window_hashes, words
from accountpulse.session import cut_lineage

PARTS = 48
# Sizes from STEP ** i to STEP ** (i + 1) / similarity are compared at level i.
STEP = 1.5
# A block of a large family has up to so many sets and hashes; a product task holds two.
BLOCK_DOCS, BLOCK_HASHES, SLICE_COLUMNS = 2048, 3_000_000, 2048
PARITY_BITS = 10  # a set has 2 ** PARITY_BITS ranges of hashes
# Up to so many members of families are sent to all executors, so that no text moves to meet them.
BROADCAST_MEMBERS = 2_000_000
# A task collects about so many possible links before it thins them out and passes them on.
LINKS = 1_000_000


def shingle_sets(run: TextRun, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-gram hashes of all documents, sorted in each, and their bounds.

    A document with fewer than ``n`` words has its whole sequence as one n-gram.
    """
    found = words(run)
    one = span_hashes(prefix_hashes(run.data, lower=True), found.starts, found.ends)
    count = np.diff(found.bounds)
    grams = window_hashes(one, n)
    whole = found.docs[: len(grams)] == found.docs[n - 1 :] if len(grams) else np.zeros(0, bool)
    docs, hashes = [found.docs[: len(grams)][whole]], [grams[whole]]
    for i in np.flatnonzero((count > 0) & (count < n)):
        docs.append(np.array([i]))
        hashes.append(window_hashes(one[found.bounds[i] : found.bounds[i + 1]], count[i]))
    docs, hashes = np.concatenate(docs), np.concatenate(hashes)
    order = np.argsort(hashes)
    order = order[np.argsort(docs[order], kind="stable")]
    docs, hashes = docs[order], hashes[order]
    if len(docs):
        new = np.append(True, (hashes[1:] != hashes[:-1]) | (docs[1:] != docs[:-1]))
        docs, hashes = docs[new], hashes[new]
    return hashes, np.searchsorted(docs, np.arange(run.size + 1))


def _sums(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys and the sums of their values modulo 2 ** 64."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[first], np.add.reduceat(values[order], first)


def part_keys(hashes: np.ndarray, bounds: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """(document, key) of the parts of each set; equal parts at a level have equal keys."""
    size = np.diff(bounds)
    doc_of = np.repeat(np.arange(len(size)), size)
    own = np.floor(np.log(np.maximum(size, 1)) / np.log(STEP) + 1e-9).astype(np.int64)
    docs_out, keys_out = [], []
    for below in (0, 1):
        level = own - below
        largest = np.floor(STEP ** (level + 1.0) / similarity)
        parts = np.floor(2 * largest * (1 - similarity) / (1 + similarity) + 1e-9).astype(np.int64) + 1
        used = (size > 0) & (parts > 1) & (level >= 0)
        if below:
            used &= size <= largest
        rounds = np.where(used, -(-PARTS // np.maximum(parts, 1)), 0)
        docs, values = doc_of, hashes
        for r in range(int(rounds.max(initial=0))):
            keep = rounds[docs] > r
            docs, values = docs[keep], values[keep]
            drawn = mix(values ^ np.uint64((r + 1) * 0x9E3779B97F4A7C15 & (2**64 - 1)))
            part = ((drawn >> np.uint64(32)) * parts[docs].astype(np.uint64) >> np.uint64(32)).astype(np.int64)
            near = part < PARTS
            keys, sums = _sums(docs[near] * PARTS + part[near], drawn[near])
            doc = keys // PARTS
            name = (level[doc] * PARTS + r) * PARTS + keys % PARTS
            docs_out.append(doc)
            keys_out.append(mix(sums + mix(name.astype(np.uint64))))
    if not docs_out:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    return np.concatenate(docs_out), np.concatenate(keys_out)


def parities(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A row of bytes per set: for each range of hashes, whether the set has an odd number of them."""
    size = len(bounds) - 1
    place = np.repeat(np.arange(size) << PARITY_BITS, np.diff(bounds)) + (hashes >> np.uint64(64 - PARITY_BITS)).astype(np.int64)
    edges = np.flatnonzero(np.append(True, place[1:] != place[:-1])) if len(place) else np.zeros(0, np.int64)
    odd = np.zeros(size << PARITY_BITS, np.uint8)
    odd[place[edges]] = np.diff(np.append(edges, len(place))) & 1
    return np.packbits(odd).reshape(size, -1)


def joined(labels: np.ndarray, one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """``labels``, the first row of each row's component, after links between the rows ``one`` and ``other``."""
    while True:
        a, b = labels[one], labels[other]
        apart = a != b
        if not apart.any():
            return labels
        one, other = one[apart], other[apart]
        labels = labels.copy()
        np.minimum.at(labels, np.maximum(a, b)[apart], np.minimum(a, b)[apart])
        while (labels[labels] != labels).any():
            labels = labels[labels]


def possible_links(part: np.ndarray, size: np.ndarray, bits: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Each row, ordered by ``part``, with the first row that it reaches through rows of its part that may be similar.

    Rows that reach no earlier one are left out, so there are fewer links than rows. Rows
    that are already connected are not compared with each other.
    """
    percent = round(100 * similarity)
    first = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
    count = np.diff(np.append(first, len(part)))
    start, count = np.repeat(first, count), np.repeat(count, count)

    def possible(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        differ = np.concatenate(
            [np.bitwise_count(bits[x[i : i + 8192]] ^ bits[y[i : i + 8192]]).sum(axis=1, dtype=np.int64) for i in range(0, len(x), 8192)]
            or [np.zeros(0, np.int64)]
        )
        differ = np.maximum(differ, np.abs(size[x] - size[y]))
        return (100 + percent) * differ <= (100 - percent) * (size[x] + size[y])

    rows = np.arange(len(part))
    with_first = possible(rows, start)
    labels = np.where(with_first, start, rows)
    left, step = rows[~with_first], 1
    while len(left):
        other = start[left] + (left - start[left] + step) % count[left]
        # Of two rows that are both left, the later one asks.
        asked = (with_first[other] | (other < left)) & (labels[left] != labels[other])
        x, y = left[asked], other[asked]
        near = possible(x, y)
        labels = joined(labels, x[near], y[near])
        step += 1
        left = left[step < count[left]]
    far = np.flatnonzero(labels != rows)
    return far, labels[far]


def _near(batches: Iterator[pa.RecordBatch], similarity: float) -> Iterator[pa.RecordBatch]:
    """Possible links of rows ordered by part and id, as a spanning set; a part can go on in the next batch."""

    def linked_ids(table: pa.Table) -> np.ndarray:
        part, ids, size = (table[c].to_numpy() for c in ("part", "id", "size"))
        bits = np.frombuffer(b"".join(table["bits"].to_pylist()), np.uint64).reshape(len(ids), -1)
        one, other = possible_links(part, size, bits, similarity)
        return spanning(np.stack([ids[one], ids[other]]))

    def spanning(pairs: np.ndarray) -> np.ndarray:
        ids, at = np.unique(pairs, return_inverse=True)
        at = at.reshape(pairs.shape)
        labels = joined(np.arange(len(ids)), at[0], at[1])
        far = labels != np.arange(len(ids))
        return np.stack([ids[far], ids[labels[far]]])

    def tables() -> Iterator[pa.Table]:
        kept: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            part = batch["part"].to_numpy()
            last = int(np.flatnonzero(np.append(True, part[1:] != part[:-1]))[-1])
            if last or (kept and kept[-1]["part"][-1].as_py() != part[0]):
                yield pa.Table.from_batches([*kept, batch.slice(0, last)])
                kept = []
            kept.append(batch.slice(last))
        if kept:
            yield pa.Table.from_batches(kept)

    def thinned(found: list[np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(x) for x in spanning(np.concatenate(found, axis=1))], ["id", "least"])

    found: list[np.ndarray] = []
    for table in tables():
        found.append(linked_ids(table))
        if sum(x.shape[1] for x in found) > LINKS:
            yield thinned(found)
            found = []
    if found:
        yield thinned(found)


def _described(batches: Iterator[pa.RecordBatch], n: int, similarity: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for run in text_runs(batch["text"]):
            hashes, bounds = shingle_sets(run, n)
            size = np.diff(bounds)
            marks = []
            for salt in (1, 2):
                sums = np.zeros(len(hashes) + 1, np.uint64)
                np.cumsum(mix(hashes + np.uint64(salt)), out=sums[1:])
                marks.append(pa.array((sums[bounds[1:]] - sums[bounds[:-1]]).view(np.int64)))
            docs, keys = part_keys(hashes, bounds, similarity)
            order = np.argsort(docs, kind="stable")
            at = np.searchsorted(docs[order], np.arange(run.size + 1)).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(at), pa.array(keys[order].view(np.int64)))
            ids = batch["id"].slice(run.first, run.size)
            bits = pa.array([row.tobytes() for row in parities(hashes, bounds)], pa.binary())
            yield pa.RecordBatch.from_arrays([ids, pa.array(size), *marks, lists, bits], ["id", "size", "a", "b", "keys", "bits"])


def _sets(batches: Iterator[pa.RecordBatch], n: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for run in text_runs(batch["text"]):
            hashes, bounds = shingle_sets(run, n)
            kept = [batch[c].slice(run.first, run.size) for c in ("id", "family", "blocks")]
            sets = pa.array([hashes[a:b].tobytes() for a, b in zip(bounds, bounds[1:], strict=False)], pa.binary())
            yield pa.RecordBatch.from_arrays([*kept, sets], ["id", "family", "blocks", "shingles"])


class _Incidence:
    """Sets as rows of a sparse matrix whose columns are the hashes that two blocks share."""

    def __init__(self, sets: list[np.ndarray], hashes: np.ndarray, columns: np.ndarray) -> None:
        rows = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        at = np.searchsorted(columns, hashes)
        shared = np.flatnonzero(columns[np.minimum(at, len(columns) - 1)] == hashes) if len(columns) else np.zeros(0, int)
        order = shared[np.argsort(at[shared], kind="stable")]
        self.rows, self.at = rows[order], at[order]
        self.live = np.arange(len(sets))
        self.left = np.bincount(self.rows, minlength=len(sets)).astype(np.float32)

    def columns(self, start: int) -> np.ndarray:
        """The next columns as a dense matrix of the live rows; they no longer count as left."""
        a, b = np.searchsorted(self.at, [start, start + SLICE_COLUMNS])
        rows = self.rows[a:b]
        self.left -= np.bincount(rows, minlength=len(self.left)).astype(np.float32)
        place = np.full(len(self.left), -1)
        place[self.live] = np.arange(len(self.live))
        part, there = np.zeros((len(self.live), SLICE_COLUMNS), np.float32), place[rows] >= 0
        part[place[rows[there]], self.at[a:b][there] - start] = 1
        return part


def linked(one: list[np.ndarray], other: list[np.ndarray], similarity: float) -> np.ndarray:
    """True for pairs of a set of ``one`` and a set of ``other`` whose Jaccard similarity reaches the bound."""
    sizes = [np.array([len(s) for s in sets], np.float32) for sets in (one, other)]
    # Of two sets, intersection / union >= s means (1 + s) * intersection >= s * sum of sizes.
    percent = round(100 * similarity)
    needed = (sizes[0][:, None] + sizes[1][None]) * np.float32(percent / (100 + percent)) - np.float32(0.001)
    hashes = [np.concatenate(sets) for sets in (one, other)]
    columns = distinct(hashes[0])
    if one is other:
        ordered = np.sort(hashes[0])
        columns = distinct(ordered[1:][ordered[1:] == ordered[:-1]])
    else:
        columns = columns[np.isin(columns, distinct(hashes[1]), assume_unique=True)]
    a, b = _Incidence(one, hashes[0], columns), _Incidence(other, hashes[1], columns)
    overlap = np.zeros(needed.shape, np.float32)
    for start in range(0, len(columns), SLICE_COLUMNS):
        grid = np.ix_(a.live, b.live)
        overlap[grid] += a.columns(start) @ b.columns(start).T
        possible = overlap[grid] + np.minimum(a.left[a.live][:, None], b.left[b.live][None]) >= needed[grid]
        if one is other:
            np.fill_diagonal(possible, False)
        a.live, b.live = a.live[possible.any(axis=1)], b.live[possible.any(axis=0)]
        if not len(a.live):
            break
    out = overlap >= needed
    if one is other:
        np.fill_diagonal(out, False)
    return out


def _spanning(links: np.ndarray, one: np.ndarray, other: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest id that each row and each column of ``links`` reaches."""
    labels = [one.copy(), other.copy()]
    far = np.iinfo(np.int64).max

    def lowest(links: np.ndarray, near: np.ndarray) -> np.ndarray:
        parts = [np.where(links[i : i + 512], near[None], far).min(axis=1) for i in range(0, len(links), 512)]
        return np.concatenate(parts)

    while True:
        before = [x.copy() for x in labels]
        labels[0] = np.minimum(labels[0], lowest(links, labels[1]))
        labels[1] = np.minimum(labels[1], lowest(links.T, labels[0]))
        if all((x == y).all() for x, y in zip(before, labels, strict=True)):
            return labels[0], labels[1]


def _product(table: pa.Table, similarity: float) -> pa.Table:
    """Links between two blocks of a family, or inside one, as a spanning set."""
    pair, block = table["pair"][0].as_py(), table["own"].to_numpy()
    ids = table["id"].to_numpy()
    sets = [np.frombuffer(x, np.uint64) for x in table["shingles"].to_pylist()]
    sides = [np.flatnonzero(block == pair[c]) for c in ("x", "y")]
    if not all(map(len, sides)):
        return pa.table({"id": pa.array([], pa.int64()), "near": pa.array([], pa.int64())})
    one = [sets[i] for i in sides[0]]
    links = linked(one, one if pair["x"] == pair["y"] else [sets[i] for i in sides[1]], similarity)
    found = np.concatenate(_spanning(links, ids[sides[0]], ids[sides[1]]))
    ids = np.concatenate([ids[sides[0]], ids[sides[1]]])
    far = found != ids
    return pa.table({"id": pa.array(ids[far]), "near": pa.array(found[far])})


def jaccard_components(
    docs: DataFrame, n: int = 4, similarity: float = 0.85, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row per document: (key, n_shingles, component_id).

    ``n_shingles`` counts the distinct n-grams of lower-cased words, and
    ``component_id`` is the smallest key reachable through pairs of similarity
    ``similarity`` (whole percents) or more, itself included. A null or empty
    text has no n-grams and no links. Rows that repeat a key count as one
    document with several texts. A null key takes the component of an equal set,
    or null. Other columns are not read.
    """
    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
    described = cut_lineage(
        rows.mapInArrow(lambda x: _described(x, n, similarity), "id long, size long, a long, b long, keys array<long>, bits binary")
    )
    marks = ["size", "a", "b"]
    classes = cut_lineage(
        described.where("size > 0")
        .groupBy(*marks)
        .agg(F.min("id").alias("id"), F.any_value("keys").alias("keys"), F.any_value("bits").alias("bits"))
    )
    parts = classes.where("id IS NOT NULL").select("id", F.explode("keys").alias("part"))
    shared = cut_lineage(
        parts.groupBy("part").agg(F.min("id").alias("least"), F.max("id").alias("most")).where("least < most").select("part")
    )
    met = parts.join(shared, "part").join(classes.select("id", "size", "bits"), "id")
    near = met.repartition("part").sortWithinPartitions("part", "id").mapInArrow(lambda x: _near(x, similarity), "id long, least long")
    families = connected_components(near).toDF("id", "family")
    sized = cut_lineage(families.join(classes.select("id", "size"), "id"))
    blocks = F.ceil(F.greatest(F.count("*") / BLOCK_DOCS, F.sum("size") / BLOCK_HASHES)).cast("int")
    members = cut_lineage(sized.join(sized.groupBy("family").agg(blocks.alias("blocks")), "family").drop("size"))
    if members.count() <= BROADCAST_MEMBERS:
        members = F.broadcast(members)
    sets = rows.join(members, "id").mapInArrow(
        lambda x: _sets(x, n), "id long, family long, blocks int, shingles binary"
    )
    # A large family is cut into blocks of rows; each pair of blocks is one product.
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    pairs = F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1), lambda b: F.struct(F.least(b, own).alias("x"), F.greatest(b, own).alias("y"))
    )
    dealt = sets.select("id", "shingles", "family", own.alias("own"), F.explode(pairs).alias("pair"))
    links = dealt.groupBy("family", "pair").applyInArrow(lambda t: _product(t, similarity), "id long, near long")
    joined = connected_components(links)
    named = classes.drop("keys", "bits").join(joined.withColumnRenamed("node", "id"), "id", "left")
    named = named.select(*marks, F.coalesce("component", "id").alias("of_class"))
    return described.drop("keys", "bits").join(named, marks, "left").select(
        F.col("id").alias(key),
        F.col("size").alias("n_shingles"),
        F.when(F.col("size") == 0, F.col("id")).otherwise(F.col("of_class")).alias("component_id"),
    )
