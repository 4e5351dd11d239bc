"""A hierarchical navigable small-world graph over unit vectors, in NumPy.

Every node has links to near nodes on the ground layer; a sixteenth of the
nodes of each layer also stand on the next one, which a search crosses first.
All steps work on many nodes or queries at once.
"""

from __future__ import annotations

import numpy as np

from accountpulse.llm.text_arrays import distinct

LINKS, THINNING, FIRST = 24, 16, 512
BUILD_BEAM, AT_ONCE = 48, 512


def _best(scores: np.ndarray, n: int) -> np.ndarray:
    """Columns of the ``n`` largest scores of each row."""
    if scores.shape[1] <= n:
        return np.argsort(-scores, axis=1)
    return np.argpartition(-scores, n - 1, axis=1)[:, :n]


class SmallWorld:
    def __init__(self, vectors: np.ndarray) -> None:
        self.vectors = np.ascontiguousarray(vectors, np.float32)
        self.layers: list[tuple[np.ndarray, np.ndarray]] = []  # nodes and, by node, links (-1: none)
        nodes = np.arange(len(vectors))
        layers = [nodes]
        while len(layers[-1]) > FIRST:
            layers.append(layers[-1][::THINNING])
        for nodes in reversed(layers):
            self._add_layer(nodes)
        # Ground links in both directions, by node: a link that one end dropped still leads somewhere.
        links = self.layers[-1][1]
        a, b = np.repeat(np.arange(len(links)), LINKS), links.ravel().astype(np.int64)
        a, b = a[b >= 0], b[b >= 0]
        pairs = distinct(np.concatenate([a << 32 | b, b << 32 | a]))
        self.near, self.near_at = pairs & 0xFFFFFFFF, np.searchsorted(pairs >> 32, np.arange(len(links) + 1))

    def _add_layer(self, nodes: np.ndarray) -> None:
        """Links the nodes of a layer in growing batches; each searches what is there already."""
        links = np.full((len(self.vectors), LINKS), -1, np.int32)
        self.layers.append((nodes, links))
        done = min(FIRST, len(nodes))
        first = nodes[:done]
        scores = self.vectors[first] @ self.vectors[first].T
        np.fill_diagonal(scores, -2)
        self._link(links, first, first[_best(scores, LINKS)])
        while done < len(nodes):
            batch = nodes[done : done + max(64, done // 8)]
            near, _ = self.search(self.vectors[batch], BUILD_BEAM, entry=nodes[:FIRST:8])
            inside = self.vectors[batch] @ self.vectors[batch].T
            np.fill_diagonal(inside, -2)
            both = np.concatenate([near, batch[_best(inside, LINKS // 2)]], axis=1)
            self._link(links, batch, both)
            done += len(batch)

    def _link(self, links: np.ndarray, nodes: np.ndarray, near: np.ndarray) -> None:
        """Joins nodes and candidates both ways; every node keeps its nearest and some spread-out links."""
        a, b = np.repeat(nodes, near.shape[1]), near.ravel()
        ok = (b >= 0) & (a != b)
        a, b = np.concatenate([a[ok], b[ok]]), np.concatenate([b[ok], a[ok]])
        touched = distinct(a)
        old = links[touched]
        a, b = np.concatenate([a, np.repeat(touched, LINKS)]), np.concatenate([b, old.ravel()])
        pairs = distinct(a[b >= 0].astype(np.int64) << 32 | b[b >= 0])
        a, b = pairs >> 32, pairs & 0xFFFFFFFF
        score = np.einsum("nd,nd->n", self.vectors[a], self.vectors[b])
        order = np.lexsort((-score, a))
        a, b = a[order], b[order]
        start = np.searchsorted(a, touched)
        rank = np.arange(len(a)) - np.repeat(start, np.diff(np.append(start, len(a))))
        total = np.diff(np.append(start, len(a)))[np.searchsorted(touched, a)]
        # The nearest take two thirds of the places; the rest is spread over the others.
        close = 2 * LINKS // 3
        step = np.maximum(1, -(-(total - close) // (LINKS - close)))
        place = np.where(rank < close, rank, close + (rank - close) // step)
        keep = (place < LINKS) & ((rank < close) | ((rank - close) % step == 0))
        links[touched] = -1
        links[a[keep], place[keep]] = b[keep]

    def search(self, queries: np.ndarray, beam: int, entry: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """(nodes, scores) of the ``beam`` nearest nodes found for each query, -1 where there are fewer."""
        out = [self._search(queries[i : i + AT_ONCE], beam, entry) for i in range(0, len(queries), AT_ONCE)]
        return np.concatenate([o[0] for o in out]), np.concatenate([o[1] for o in out])

    def _search(self, queries: np.ndarray, beam: int, entry: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
        start = self.layers[0][0] if entry is None or len(self.layers) > 1 else entry
        start = start[:FIRST]
        scores = queries @ self.vectors[start].T
        top = _best(scores, beam)
        found, scores = start[top], np.take_along_axis(scores, top, axis=1)
        for _, links in self.layers[0 if len(self.layers) == 1 else 1 :]:
            found, scores = self._walk(queries, links, found, scores, beam)
        return found, scores

    def _walk(self, queries, links, found, scores, beam) -> tuple[np.ndarray, np.ndarray]:
        rows = np.arange(len(queries))
        seen = np.zeros((len(queries), len(self.vectors) + 1), bool)  # the last column takes missing links
        seen[:, -1] = True
        seen[rows[:, None], found] = True
        fresh = np.ones(found.shape, bool)
        active = rows
        while len(active):
            ahead = np.where(fresh[active], scores[active], -3)
            pick = _best(ahead, 4)
            alive = np.take_along_axis(ahead, pick, axis=1) > -3
            nodes = np.take_along_axis(found[active], pick, axis=1)
            fresh[active[:, None], pick] = False
            near = np.where(alive[:, :, None], links[nodes], -1).reshape(len(active), -1)
            near.sort(axis=1)
            near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
            new = ~seen[active[:, None], near]
            seen[active[:, None], near] = True
            q, k = np.nonzero(new)
            value = np.full(near.shape, -3, np.float32)
            value[q, k] = np.einsum("nd,nd->n", queries[active[q]], self.vectors[near[q, k]])
            all_found = np.concatenate([found[active], near], axis=1)
            all_scores = np.concatenate([scores[active], value], axis=1)
            all_fresh = np.concatenate([fresh[active], new], axis=1)
            if found.shape[1] < beam:
                pad = beam - found.shape[1]
                found = np.pad(found, ((0, 0), (0, pad)), constant_values=-1)
                scores = np.pad(scores, ((0, 0), (0, pad)), constant_values=-3)
                fresh = np.pad(fresh, ((0, 0), (0, pad)))
            top = _best(np.pad(all_scores, ((0, 0), (0, max(0, beam - all_scores.shape[1]))), constant_values=-3), beam)
            width = all_scores.shape[1]
            top = np.minimum(top, width - 1) if width >= beam else top % width
            found[active] = np.take_along_axis(all_found, top, axis=1)
            scores[active] = np.take_along_axis(all_scores, top, axis=1)
            fresh[active] = np.take_along_axis(all_fresh, top, axis=1) & (scores[active] > -3)
            active = active[fresh[active].any(axis=1)]
        return np.where(scores > -3, found, -1), scores

    def within(self, queries: np.ndarray, least: float, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """(query, node) pairs that score ``least`` or more.

        A beam search reaches the neighbourhood of each query; from there all
        nodes above the bound are visited, however many they are.
        """
        out = []
        for i in range(0, len(queries), AT_ONCE):
            part = queries[i : i + AT_ONCE]
            found, scores = self._search(part, beam, None)
            q, k = np.nonzero(scores >= least)
            node = found[q, k]
            seen = np.zeros((len(part), len(self.vectors) + 1), bool)
            seen[:, -1] = True
            seen[q, node] = True
            while len(q):
                out.append((q + i, node))
                start, count = self.near_at[node], self.near_at[node + 1] - self.near_at[node]
                ahead = np.cumsum(count)
                at = np.repeat(start - ahead + count, count) + np.arange(ahead[-1])
                q, node = np.repeat(q, count), self.near[at]
                new = ~seen[q, node]
                pairs = distinct(q[new].astype(np.int64) << 32 | node[new])
                q, node = pairs >> 32, pairs & 0xFFFFFFFF
                seen[q, node] = True
                near = np.einsum("nd,nd->n", part[q], self.vectors[node]) >= least
                q, node = q[near], node[near]
        if not out:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        q, node = (np.concatenate(x) for x in zip(*out, strict=True))
        pairs = distinct(q.astype(np.int64) << 32 | node)
        return pairs >> 32, pairs & 0xFFFFFFFF
