"""Mined negatives against a comparison of every anchor with every vector."""

import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from accountpulse.llm import hard_negatives, split_tree
from accountpulse.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label int, row string"


def _brute(rows):
    ok = [r for r in rows if r[0] is not None and r[1] and r[2] is not None and len(r[1]) == 8 and all(x is not None and np.isfinite(x) for x in r[1])]
    ids, labels = np.array([r[0] for r in ok]), np.array([r[2] for r in ok])
    whole = np.floor(np.array([r[1] for r in ok]) * 256).astype(np.int64)
    out = []
    for a in np.flatnonzero(ids % 10 == 0):
        score = whole @ whole[a]
        order = np.lexsort((ids, -score))
        for p in [i for i in order if labels[i] == labels[a] and i != a][:5]:
            fits = [i for i in order if labels[i] != labels[a] and 50 * score[p] <= 100 * score[i] <= 95 * score[p]]
            out += [(ids[a], ids[p], k + 1, ids[n], score[p], score[n]) for k, n in enumerate(fits[:3])]
    return sorted(tuple(map(int, r)) for r in out)


@pytest.mark.parametrize("small", [False, True])
def test_equals_brute_force(rows_of, monkeypatch, small):
    """Small shards, leaves and blocks make every vector pass through all parts of the tree."""
    if small:
        for name, value in {"SHARD_ROWS": 150, "ASKING_ROWS": 40, "SAMPLE": 100}.items():
            monkeypatch.setattr(hard_negatives, name, value)
        monkeypatch.setattr(split_tree, "LEAF", 20)
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(12, 8))
    rows = [(i, (centres[i % 12] + 0.3 * rng.normal(size=8)).tolist(), int(rng.integers(3)), "x") for i in range(900)]
    rows += [(i, rows[0][1], i % 2, "copy") for i in range(900, 1300)]
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [1.0, None], [nan] * 8, [inf] * 8, [0.1] * 7, [0.0] * 8]
    rows += [(2000 + 10 * i, v, 1, "odd") for i, v in enumerate(odd)] + [(3000, rows[1][1], None, "odd"), (None, rows[1][1], 1, "odd")]
    got = mine_hard_negatives(rows_of(rows, SCHEMA).repartition(4), F.col("vec_id") % 10 == 0).collect()
    assert sorted(map(tuple, got)) == _brute(rows) and len(got) > 1000


def test_without_anchors_or_rows(rows_of):
    rows = rows_of([(1, [1.0, 0.0], 1, ""), (2, [1.0, 0.0], 1, "")], SCHEMA)
    assert mine_hard_negatives(rows, F.col("vec_id") > 5).count() == 0
    assert mine_hard_negatives(rows.limit(0), F.lit(True)).count() == 0
    assert mine_hard_negatives(rows, F.lit(True)).count() == 0  # no other label
    assert mine_hard_negatives(rows, F.lit(None).cast("boolean")).count() == 0


def test_new_candidates_cost_nothing_for_other_queries():
    queries, one = np.arange(300_000), np.ones(300_000)
    best = split_tree.Best(3, len(queries))
    for i in range(3):
        best.add(queries, one * i, queries + i, queries)
    start = time.perf_counter()
    for i in range(40):
        best.add(np.array([i, i]), np.array([1.0, 0.5]), np.array([0, 0]), np.array([0, 0]))
    assert time.perf_counter() - start < 0.5
    assert best.least()[[39, 40]].tolist() == [1, 0] and best.ids[39].tolist() == [41, 0, 40]
