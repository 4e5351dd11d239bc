"""Repetition coverage: how much of a text lies in repeated n-grams and lines.

Rolling hashes of several n-gram lengths find the n-grams that occur more than
once in a text. The characters of all words inside such n-grams, as a share of
all word characters, must stay below a bound for each length; so must the share
inside repeated lines. Longer n-grams repeat more rarely in good prose, so
their bounds are lower.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from accountpulse.llm.text_arrays import TextRun, mix, prefix_hashes, span_hashes, text_runs, window_hashes, words

# Largest share of word characters inside repeated n-grams, by n-gram length
# in words, and inside lines that repeat an earlier line.
NGRAM_BOUNDS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
LINE_BOUND = 0.20
LEAST_WORDS, MOST_REPEATED = 50, 0.5

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
SHARES = [f"share_repeated_{n}" for n in NGRAM_BOUNDS] + ["share_repeated_lines"]


def _per_doc(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of ``flags`` between neighbouring ``bounds``."""
    sums = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=sums[1:])
    return np.diff(sums[bounds])


def _repeated(hashes: np.ndarray) -> np.ndarray:
    """True where a hash occurs more than once."""
    order = np.argsort(hashes)
    ordered = hashes[order]
    same = np.zeros(len(hashes) + 1, bool)
    same[1:-1] = ordered[1:] == ordered[:-1]
    out = np.zeros(len(hashes), bool)
    out[order] = same[1:] | same[:-1]
    return out


def _covered(hashes: np.ndarray, docs: np.ndarray, salt: np.ndarray, n: int) -> np.ndarray:
    """True for words inside an ``n``-gram that occurs more than once in its document."""
    out = np.zeros(len(hashes) + 1, np.int64)
    grams = window_hashes(hashes, n)
    at = np.flatnonzero(docs[n - 1 :] == docs[: len(grams)]) if len(grams) else np.zeros(0, np.int64)
    hits = at[_repeated(grams[at] ^ salt[docs[at]])]
    np.add.at(out, hits, 1)
    np.add.at(out, hits + n, -1)
    return np.cumsum(out)[:-1] > 0


def _dup_lines(run: TextRun, sums: np.ndarray, salt: np.ndarray, word_starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(starts, ends, documents) of lines with a word that equal an earlier line."""
    breaks = np.flatnonzero(run.data == 10)
    starts = np.unique(np.concatenate([run.offsets[:-1], breaks + 1]))
    starts = starts[starts < len(run.data)]
    ends = np.append(starts[1:], len(run.data))
    docs = np.searchsorted(run.offsets, starts, "right") - 1
    ends = ends - (run.data[ends - 1] == 10)
    holds = np.searchsorted(word_starts, ends) > np.searchsorted(word_starts, starts)
    starts, ends, docs = starts[holds], ends[holds], docs[holds]
    _, first = np.unique(span_hashes(sums, starts, ends) ^ salt[docs], return_index=True)
    later = np.ones(len(starts), bool)
    later[first] = False
    return starts[later], ends[later], docs[later]


def measure(run: TextRun) -> dict[str, np.ndarray]:
    found, sums = words(run), prefix_hashes(run.data)
    hashes = span_hashes(sums, found.starts, found.ends)
    salt = mix(np.arange(1, run.size + 1, dtype=np.uint64))
    chars = np.zeros(len(run.data) + 1, np.int64)
    np.cumsum((run.data & 0xC0) != 0x80, out=chars[1:])
    length = chars[found.ends] - chars[found.starts]
    starts, ends, docs = _dup_lines(run, sums, salt, found.starts)
    word_chars = _per_doc(length, found.bounds)
    out = {
        "n_words": np.diff(found.bounds),
        "word_chars": word_chars,
        "n_symbols": _per_doc(_SYMBOL[run.data], run.offsets),
        "n_dup_lines": np.bincount(docs, minlength=run.size),
        "n_repeat_words": _per_doc(_covered(hashes, found.docs, salt, 3), found.bounds),
    }
    most = np.maximum(word_chars, 1)
    for n in NGRAM_BOUNDS:
        out[f"share_repeated_{n}"] = _per_doc(length * _covered(hashes, found.docs, salt, n), found.bounds) / most
    in_words = np.zeros(len(length) + 1, np.int64)
    np.cumsum(length, out=in_words[1:])
    inside = in_words[np.searchsorted(found.starts, ends)] - in_words[np.searchsorted(found.starts, starts)]
    out["share_repeated_lines"] = np.bincount(docs, inside, minlength=run.size) / most
    return out


def _judged(batches: Iterator[pa.RecordBatch], text: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for run in text_runs(batch[text]):
            got = measure(run)
            failed = (got["n_words"] < LEAST_WORDS) | (got["n_repeat_words"] > MOST_REPEATED * got["n_words"])
            within = got["share_repeated_lines"] <= LINE_BOUND
            for n, bound in NGRAM_BOUNDS.items():
                within &= got[f"share_repeated_{n}"] <= bound
            kept = batch.slice(run.first, run.size).columns
            kept = [c for c, name in zip(kept, batch.schema.names, strict=True) if name != text]
            names = [n for n in batch.schema.names if n != text]
            arrays = [pa.array(got[c].astype(np.int64)) for c in COUNTS] + [pa.array(got[c].astype(float)) for c in SHARES]
            yield pa.RecordBatch.from_arrays(
                [*kept, *arrays, pa.array(failed), pa.array(~failed & within)],
                [*names, *COUNTS, *SHARES, "base_failed", "kept"],
            )


def repetition_coverage(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per document with its counts, shares and verdict.

    A text fails outright with fewer than 50 words, or with more than half of
    them in three-word windows that repeat; a null text has no words. ``kept``
    is false for those and for texts with a share above its bound.
    """
    schema = T.StructType(
        [
            docs.schema[key],
            *(T.StructField(c, T.LongType()) for c in COUNTS),
            *(T.StructField(c, T.DoubleType()) for c in SHARES),
            T.StructField("base_failed", T.BooleanType()),
            T.StructField("kept", T.BooleanType()),
        ]
    )
    return docs.select(key, text).mapInArrow(lambda batches: _judged(batches, text), schema)
