"""Byte-level BPE token ids of whole texts, quickly.

Byte-level BPE never joins a character to white space that follows it. A text
may therefore be cut before each such white space, and each distinct chunk has
to be encoded only once. Chunks are looked up by hash in a table that a worker
keeps between batches, up to a fixed number of them.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa

from accountpulse.llm.text_arrays import SPACE, TextRun, prefix_hashes, span_hashes, text_runs

# How the tokenizer splits a text before it merges bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MOST_CHUNKS = 1_000_000

# White space outside ASCII ends in one of these bytes; no cut is made after them.
_UNSURE = SPACE.copy()
_UNSURE[[*range(0x80, 0x8B), 0x9F, 0xA0, 0xA8, 0xA9, 0xAF]] = True


def _byte_letters() -> dict[str, int]:
    """The letters that stand for bytes in the vocabulary: printable ones for themselves, others from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Encoder:
    def __init__(self, path: str) -> None:
        import tiktoken
        from tokenizers import Tokenizer

        self.full = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.special = [t["content"].encode() for t in spec["added_tokens"]]
        names, letters = {t["content"] for t in spec["added_tokens"]}, _byte_letters()
        ranks = {bytes(letters[c] for c in t): i for t, i in spec["model"]["vocab"].items() if t not in names}
        self.fast = tiktoken.Encoding("vocabulary", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.width = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, i in ranks.items():
            self.width[i] = len(token)
        self._forget()

    def _forget(self) -> None:
        self.hashes, self.ids = np.zeros(0, np.uint64), np.zeros(0, np.uint32)
        self.starts, self.lengths = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _learn(self, hashes: np.ndarray, run: TextRun, starts: np.ndarray, ends: np.ndarray) -> None:
        """Encodes chunks that start with white space and end without, in one go."""
        size = ends - starts
        joined = run.data[_ranges(starts, size)].tobytes().decode()
        ids = np.array(self.fast.encode_ordinary(joined), np.uint32)
        at = np.searchsorted(np.cumsum(self.width[ids]), np.cumsum(size)) + 1
        first = np.append(0, at[:-1])
        place = np.searchsorted(self.hashes, hashes)
        self.starts = np.insert(self.starts, place, first + len(self.ids))
        self.lengths = np.insert(self.lengths, place, at - first)
        self.hashes = np.insert(self.hashes, place, hashes)
        self.ids = np.concatenate([self.ids, ids])

    def encode(self, run: TextRun) -> Iterator[np.ndarray]:
        data = run.data
        cuts = np.flatnonzero(SPACE[data[1:]] & ~_UNSURE[data[:-1]]) + 1
        bounds = np.searchsorted(cuts, run.offsets)
        # Document i has the cuts first[i] to last[i]; what lies between two of them is a chunk.
        first, last = np.searchsorted(cuts, run.offsets[:-1], "right"), bounds[1:]
        inner = np.ones(max(len(cuts) - 1, 0), bool)
        inner[last[(last > 0) & (last <= len(inner))] - 1] = False
        inner[(first[first > 0] - 1)[first[first > 0] <= len(inner)]] = False
        at = np.flatnonzero(inner)
        starts, ends = cuts[at], cuts[at + 1]
        hashes = span_hashes(prefix_hashes(data), starts, ends)
        if len(self.hashes) > MOST_CHUNKS:
            self._forget()
        order = np.argsort(hashes)
        ordered = hashes[order]
        one = order[np.append(True, ordered[1:] != ordered[:-1])] if len(order) else order
        have = np.searchsorted(self.hashes, hashes[one])
        known = have < len(self.hashes)
        known[known] = self.hashes[have[known]] == hashes[one][known]
        new = one[~known]
        if len(new):
            self._learn(hashes[new], run, starts[new], ends[new])
        row = np.searchsorted(self.hashes, hashes)
        lengths = self.lengths[row]
        ids = self.ids[_ranges(self.starts[row], lengths)]
        ahead = np.append(0, np.cumsum(lengths))
        raw, fast = data.tobytes(), self.fast.encode_ordinary
        special = any(s in raw for s in self.special)
        for i, (a, b) in enumerate(zip(run.offsets[:-1].tolist(), run.offsets[1:].tolist(), strict=True)):
            if special and any(s in raw[a:b] for s in self.special):
                yield np.array(self.full.encode(raw[a:b].decode(), add_special_tokens=False).ids, np.uint32)
            elif last[i] - first[i] < 2:
                yield np.array(fast(raw[a:b].decode()), np.uint32)
            else:
                x, y = np.searchsorted(at, [first[i], last[i] - 1])
                head, tail = raw[a : cuts[first[i]]], raw[cuts[last[i] - 1] : b]
                yield np.concatenate(
                    [np.array(fast(head.decode()), np.uint32), ids[ahead[x] : ahead[y]], np.array(fast(tail.decode()), np.uint32)]
                )


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """start, start + 1, ... of each range, one after another."""
    total = np.cumsum(lengths)
    return np.repeat(starts - total + lengths, lengths) + np.arange(total[-1] if len(total) else 0)


@cache
def _encoder(path: str) -> Encoder:
    return Encoder(path)


def token_ids(column: pa.Array, path: str, end_id: int) -> Iterator[np.ndarray]:
    """Ids of each text as the tokenizer file ``path`` gives them, then ``end_id``.

    A null text has no ids of its own. Special tokens of the file count where
    their names stand in a text.
    """
    encoder = _encoder(path)
    for run in text_runs(column):
        for ids in encoder.encode(run):
            yield np.append(ids, np.uint32(end_id))
