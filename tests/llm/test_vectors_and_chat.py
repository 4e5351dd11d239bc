"""Near-duplicate vectors, components and role repair against brute force."""

import itertools

import numpy as np

from accountpulse.llm import chat, vectors
from accountpulse.llm.components import connected_components


def test_components_of_a_long_chain(rows_of):
    links = [(i, i + 1) for i in range(40)] + [(100, 102), (102, 101), (7, 7), (None, 3)]
    got = {r["node"]: r["component"] for r in connected_components(rows_of(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in (100, 101, 102)}
    assert connected_components(rows_of([], "a long, b long")).count() == 0


def test_near_vectors_match_brute_force(rows_of):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(60, 16))
    rows = [(i, (centres[i % 60] + 0.12 * rng.normal(size=16)).tolist(), i % 2) for i in range(700)]
    nan = float("nan")
    rows += [(900, None, 0), (901, [0.0] * 16, 0), (902, [nan] * 16, 0), (903, rows[0][1], None), (904, [1.0, None], 0), (905, [], 0)]
    out = vectors.near_vectors(rows_of(rows, "vec_id long, embedding array<double>, label int")).collect()
    unit = np.array([r[1] for r in rows[:700]])
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    near = (unit @ unit.T >= 0.93) & (np.arange(700)[:, None] % 2 == np.arange(700) % 2)
    np.fill_diagonal(near, False)
    low = np.arange(700)
    for _ in range(50):
        low = np.minimum(low, np.where(near, low[None], 10**6).min(axis=1))
    got = {r["vec_id"]: r for r in out}
    assert len(out) == len(rows) and near.sum() > 500
    assert all(got[i]["n_links"] == near[i].sum() and got[i]["component_id"] == low[i] for i in range(700))
    assert all(got[i]["n_links"] == 0 and got[i]["kept"] for i in range(900, 906))


def _cheapest(roles: list[str]) -> float:
    """Tries every new role for every turn, and every merge and insertion between them."""
    best = float("inf")
    codes = [chat.ROLES.index(r) if r in chat.ROLES[1:] else 0 for r in roles]
    for new in itertools.product((1, 2, 3), repeat=len(roles)):
        cost, before = sum(chat.RELABEL for a, b in zip(codes, new, strict=True) if a != b), chat.START
        for state in new:
            ways = [0.0] * (state in chat.LEGAL[before]) + [chat.MERGE] * (state == before)
            ways += [chat.INSERT for x in chat.LEGAL[before] if state in chat.LEGAL[x]]
            cost, before = cost + min(ways, default=float("inf")), state
        best = min(best, cost + chat.INSERT * len(chat.CLOSING[before]))
    return best


def test_role_repair_is_cheapest_and_legal(rows_of, monkeypatch):
    """Turns are made up for the test; blocks of three turns have to fit together."""
    monkeypatch.setattr(chat, "BLOCK_TURNS", 3)
    talks = list(itertools.product(["system", "user", "assistant", "tool"], repeat=3))
    talks += [("assistant", "user", "user", "system", "assistant", "assistant", "user")]
    rows = [(c, t, role, f"text {t}") for c, talk in enumerate(talks) for t, role in enumerate(talk)]
    odd = [(None, 0, "user", "lost"), (900, None, None, None), (901, 0, "user", "x"), (901, 0, "user", "x")]
    out = chat.repair_roles(rows_of([*rows, *odd], "conv_id long, turn long, role string, text string")).collect()
    assert len(out) == len(rows) + len(odd) - 1
    for c, talk in enumerate(talks):
        mine = sorted((r for r in out if r["conv_id"] == c), key=lambda r: r["place"])
        assert mine[0]["cost"] == _cheapest(list(talk))
        text = "".join(r["rendered"] for r in mine)
        roles = [x.split("\n")[0] for x in text.split("<|im_start|>")[1:]]
        assert roles[-1] == "assistant" and "system" not in roles[1:]
        assert all(a != b for a, b in itertools.pairwise(roles)) and text.count("<|im_end|>") == len(roles)
        assert all(f"text {t}" in text for t in range(len(talk)))
