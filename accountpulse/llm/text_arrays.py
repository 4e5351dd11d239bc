"""Words and rolling hashes of many texts at once, as NumPy arrays.

The text operators read whole texts inside Arrow tasks. Work per word in
Python would dominate their cost, so this module looks at a run of documents
as one UTF-8 byte array and returns positions and 64-bit hashes of all words
in it. White space is ``[\\x20\\x09-\\x0D]``; a null text is an empty text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

# Texts are taken in runs of about so many bytes, so that the 8-byte arrays
# made from them stay small. A longer text makes a run of its own.
RUN_BYTES = 1 << 20



def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values; sorting is faster here than NumPy's hashing ``unique``."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values


_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)

SPACE = np.zeros(256, bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@cache
def _byte_values(lower: bool) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    if lower:
        values[65:91] = values[97:123]
    return values


_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    """``base ** 0 .. base ** n`` modulo 2 ** 64."""
    have = _POWERS.get(base)
    if have is None or len(have) <= n:
        size = max(n + 1, RUN_BYTES + 1)
        factors = np.full(size, base, np.uint64)
        factors[0] = 1
        have = np.multiply.accumulate(factors)
        if size <= 4 * RUN_BYTES:
            _POWERS[base] = have
    return have[: n + 1]


def prefix_hashes(data: np.ndarray, lower: bool = False) -> np.ndarray:
    """Running polynomial sums; ``span_hashes`` turns two of them into a hash."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_byte_values(lower)[data] * _powers(_BASE, len(data))[:-1], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the byte strings ``[start, end)``; equal strings hash equally."""
    return mix((sums[ends] - sums[starts]) * _powers(_BASE_INVERSE, len(sums) - 1)[starts])


@dataclass
class TextRun:
    """Documents ``first`` to ``last`` (exclusive) of a batch as one byte array."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray  # of each document in ``data``, and the end

    @property
    def size(self) -> int:
        return self.last - self.first


@dataclass
class Words:
    starts: np.ndarray
    ends: np.ndarray
    docs: np.ndarray  # index of the document in its run
    bounds: np.ndarray  # document i has the words bounds[i] to bounds[i + 1]


def text_runs(column: pa.Array | pa.ChunkedArray, run_bytes: int = RUN_BYTES) -> Iterator[TextRun]:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + run_bytes, "right")) - 1)
        last = min(last, len(column))
        yield TextRun(first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def words(run: TextRun, between: np.ndarray = SPACE) -> Words:
    """Words of all documents: longest runs of bytes that are not marked in ``between``."""
    inside = ~between[run.data]
    edges = np.zeros(len(inside) + 1, bool)
    edges[1:-1] = inside[1:] != inside[:-1]
    if len(inside):
        edges[0], edges[-1] = inside[0], inside[-1]
    # Two words that touch across a document border are two words.
    borders = run.offsets[1:-1]
    borders = np.unique(borders[(borders > 0) & (borders < len(inside))])
    joined = borders[inside[borders] & inside[borders - 1]]
    at = np.flatnonzero(edges)
    if len(joined):
        at = np.sort(np.concatenate([at, joined, joined]))
    starts, ends = at[::2], at[1::2]
    bounds = np.searchsorted(starts, run.offsets)
    return Words(starts, ends, np.repeat(np.arange(run.size), np.diff(bounds)), bounds)


def window_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Order-dependent hashes of every ``n`` neighbouring values."""
    size = len(hashes) - n + 1
    if size <= 0:
        return np.zeros(0, np.uint64)
    out = np.full(size, n, np.uint64)
    for k in range(n):
        out = (out + hashes[k : k + size]) * np.uint64(0x9FB21C651E98DF25 + 2 * k)
        out ^= out >> np.uint64(29)
    return mix(out)
