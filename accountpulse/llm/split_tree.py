"""An exact search tree for inner products, after the geometric near-neighbour access tree.

Vectors are given one more component that brings all of them to the same length.
A larger inner product with a query then is a smaller distance from it, so a
window of scores is an annulus around the query. Every node splits its vectors
over several split points, each vector going to the nearest, and keeps the range
of distances from every split point to every subtree. A subtree whose range
can't meet the annulus is skipped; leaves are compared exactly.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

LEAF, WAYS = 512, 16
# Distances are sums of rounded numbers; ranges are widened by this share of them.
SLACK = 1e-6


def choose_split_points(vectors: np.ndarray, ways: int) -> np.ndarray:
    """Up to ``ways`` distinct vectors that lie far from each other, chosen greedily from the first on."""
    chosen = [0]
    near = np.einsum("nd,nd->n", vectors - vectors[0], vectors - vectors[0])
    while len(chosen) < ways and near.max() > 0:
        chosen.append(int(near.argmax()))
        away = vectors - vectors[chosen[-1]]
        near = np.minimum(near, np.einsum("nd,nd->n", away, away))
    return vectors[chosen]


def lifted(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Vectors with a component more, all of the squared length ``longest``."""
    rest = np.sqrt(np.maximum(longest - np.einsum("nd,nd->n", vectors, vectors), 0))
    return np.concatenate([vectors, rest[:, None]], axis=1)


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    squares = np.einsum("nd,nd->n", a, a)[:, None] + np.einsum("nd,nd->n", b, b)[None] - 2 * (a @ b.T)
    return np.sqrt(np.maximum(squares, 0))


def may_hold(to_points: np.ndarray, least: np.ndarray, most: np.ndarray, inner: np.ndarray, outer: np.ndarray) -> np.ndarray:
    """Whether each subtree can hold vectors at a distance from ``inner`` to ``outer`` of each query.

    ``to_points`` has the distances from queries to split points, ``least`` and
    ``most`` those from split points (rows) to subtrees (columns). By the
    triangle inequality a vector at distance d of a split point lies between
    |to_point - d| and to_point + d from the query.
    """
    alive = np.ones((len(to_points), least.shape[1]), bool)
    slack = SLACK * (1 + outer)[:, None]
    for point in range(least.shape[0]):
        to = to_points[:, point, None]
        low, high = least[point][None], most[point][None]
        nearest = np.maximum(np.maximum(low - to, to - high), 0)
        alive &= (nearest <= outer[:, None] + slack) & (to + high >= inner[:, None] - slack)
    return alive


class Best:
    """The best few candidates of each query, in rows: higher scores first, then smaller ids; free places score -inf."""

    def __init__(self, size: int, queries: int) -> None:
        self.size = size
        self.scores = np.full((queries, size), -np.inf)
        self.ids, self.at = np.zeros((2, queries, size), np.int64)

    def add(self, query: np.ndarray, score: np.ndarray, ids: np.ndarray, at: np.ndarray) -> None:
        """Only the rows of queries that have new candidates are read and sorted."""
        some = np.unique(query)
        held, place = np.nonzero(self.scores[some] > -np.inf)
        old = some[held], place
        query, score = np.append(old[0], query), np.append(self.scores[old], score)
        ids, at = np.append(self.ids[old], ids), np.append(self.at[old], at)
        order = np.lexsort((at, ids, -score, query))
        place = np.arange(len(order)) - np.searchsorted(query[order], query[order])
        order, place = order[place < self.size], place[place < self.size]
        new = query[order], place
        self.scores[new], self.ids[new], self.at[new] = score[order], ids[order], at[order]

    def least(self) -> np.ndarray:
        """Each query's last score, below which nothing can enter; -inf while places are free."""
        return self.scores[:, -1]

    def found(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Query, score, id and place of all candidates."""
        taken = np.nonzero(self.scores > -np.inf)
        return taken[0], self.scores[taken], self.ids[taken], self.at[taken]


class SplitTree:
    """``vectors`` are sorted by id and hold whole numbers small enough for exact products in doubles."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray, longest: float) -> None:
        self.vectors, self.ids, self.longest = vectors, ids, longest
        self.root = self._node(np.arange(len(vectors)), lifted(vectors, longest))

    def _node(self, at: np.ndarray, points: np.ndarray):
        if len(at) <= LEAF:
            return at
        step = max(1, len(at) // (8 * LEAF))
        split = choose_split_points(points[::step], WAYS)
        to = distances(points, split)
        own = to.argmin(axis=1)
        groups = [g for g in (np.flatnonzero(own == i) for i in range(len(split))) if len(g)]
        if len(groups) < 2:  # copies of one vector
            return at
        least = np.stack([to[g].min(axis=0) for g in groups], axis=1)
        most = np.stack([to[g].max(axis=0) for g in groups], axis=1)
        return split, least, most, [self._node(at[g], points[g]) for g in groups]

    def search(
        self,
        asking: np.ndarray,
        owner: np.ndarray,
        low: np.ndarray,
        high: np.ndarray,
        size: int,
        allowed: Callable[[np.ndarray, np.ndarray], np.ndarray],
    ) -> Best:
        """The ``size`` best vectors for each window of scores [low, high].

        Window i belongs to the vector ``asking[owner[i]]``. ``allowed`` takes
        windows and vectors and tells which pairs count.
        """
        best = Best(size, len(owner))
        lengths = np.einsum("nd,nd->n", asking, asking)
        lifted_asking = np.concatenate([asking, np.zeros((len(asking), 1))], axis=1)

        def radius(windows: np.ndarray, score: np.ndarray) -> np.ndarray:
            square = lengths[owner[windows]] + self.longest - 2 * score
            return np.sqrt(np.maximum(np.nan_to_num(square, posinf=np.inf, neginf=0), 0))

        def visit(node, windows: np.ndarray) -> None:
            if not len(windows):
                return
            who, back = np.unique(owner[windows], return_inverse=True)
            if isinstance(node, tuple):
                split, least, most, children = node
                to = distances(lifted_asking[who], split)[back]
                for k in range(len(children)):
                    floor = np.maximum(low[windows], best.least()[windows])
                    alive = may_hold(to, least[:, [k]], most[:, [k]], radius(windows, high[windows]), radius(windows, floor))
                    visit(children[k], windows[alive[:, 0]])
                return
            for start in range(0, len(node), 4 * LEAF):
                part = node[start : start + 4 * LEAF]
                scores = asking[who] @ self.vectors[part].T
                for first in range(0, len(windows), 2 * LEAF):
                    some, score = windows[first : first + 2 * LEAF], scores[back[first : first + 2 * LEAF]]
                    least = np.maximum(low[some], best.least()[some])[:, None]
                    fits = (score >= least) & (score <= high[some, None])
                    # Most windows find nothing better in a leaf, and few find more than they can keep.
                    hit = np.flatnonzero(fits.any(axis=1))
                    some, score = some[hit], score[hit]
                    fits = fits[hit] & allowed(some, part)
                    many = np.flatnonzero(np.count_nonzero(fits, axis=1) > size)
                    if len(many):
                        top = np.where(fits[many], score[many], -np.inf)
                        last = np.partition(top, len(part) - size, axis=1)[:, [len(part) - size]]
                        tied = top == last  # of equal scores the first ones have the smallest ids
                        fits[many] &= (top > last) | (tied & (np.cumsum(tied, axis=1) <= size))
                    q, x = np.nonzero(fits)
                    best.add(some[q], score[q, x], self.ids[part[x]], part[x])

        visit(self.root, np.arange(len(owner)))
        return best
