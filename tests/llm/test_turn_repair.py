"""Repaired conversations against all possible edits. All turns are made up for the test."""

import hashlib
import itertools
import random
import re

from accountpulse.llm import turn_repair
from accountpulse.llm.turn_repair import repair_turns, summarise_repairs

SCHEMA = "conv_id long, turn long, role string, text string, place string"


def _every_repair(rows):
    """(cost, edits, roles and texts) of all repairs with up to two empty turns in a row."""
    seen, choices = set(), []
    for role, text in rows:
        body = text.rstrip(" \t\n\x0b\f\r")
        cut = 3 * (body[-1:] not in ("", ".", "!", "?"))
        ways = [(4, "D", None)]
        if body and (role, text) not in seen:
            ways += [(cut, "K", (role, text)), (3 + cut, "R", ("user", text)), (3 + cut, "R", ("assistant", text))]
        seen.add((role, text))
        choices.append(ways)
    empty = [(3, "I", ("user", "")), (3, "I", ("assistant", ""))]
    blanks = [(), *((x,) for x in empty), *itertools.product(empty, repeat=2)]
    for own in itertools.product(*choices):
        for gaps in itertools.product(blanks, repeat=len(rows) + 1):
            path = [*itertools.chain(*((*g, e) for g, e in zip(gaps, own, strict=False))), *gaps[-1]]
            left = [x[2] for x in path if x[2]]
            if re.fullmatch("(s?(ua)+)?", "".join(r[:1] or " " for r, _ in left)):
                yield sum(x[0] for x in path), "".join(x[1] for x in path), "\n".join(f"{r}:{t}" for r, t in left)


def _summary(rows_of, talks):
    rows = [(c, t, role, text, "x") for c, talk in enumerate(talks) for t, (role, text) in enumerate(talk)]
    random.Random(1).shuffle(rows)
    return {r["conv_id"]: r for r in summarise_repairs(repair_turns(rows_of(rows, SCHEMA))).collect()}


def test_cheapest_and_least_of_all_edits(rows_of):
    turns = [("system", "Be kind."), ("user", "Hi!"), ("assistant", "Yes. "), ("user", "cut"), ("tool", "x?"), ("user", " \t")]
    talks = [list(t) for n in (1, 2) for t in itertools.product(turns, repeat=n)]
    talks += [[*t, turns[k]] for k, t in enumerate(itertools.permutations(turns[:5], 2)) if k < 6]
    got = _summary(rows_of, talks)
    for c, talk in enumerate(talks):
        cost, edits, text = min(_every_repair(talk))
        assert (got[c]["cost"], got[c]["audit"]) == (cost, edits), talk
        assert got[c]["repaired_sha256"] == hashlib.sha256(text.encode()).hexdigest()


def test_pieces_change_nothing(rows_of, monkeypatch):
    """Long conversations give the same edits when they are solved in pieces of four turns."""
    draw = random.Random(3)
    turn = lambda: (draw.choice(["system", "user", "assistant", "user", "assistant", "tool"]), draw.choice(["a.", "b!", "c", "", "d?"]) + " " * draw.randint(0, 30))
    talks = [[turn() for _ in range(draw.randint(1, 60))] for _ in range(40)]
    whole = _summary(rows_of, talks)
    monkeypatch.setattr(turn_repair, "PIECE_BITS", 2)
    assert _summary(rows_of, talks) == whole and len(whole) == 40


def test_odd_rows(rows_of):
    rows = [(1, None, "user", "Hi.", ""), (1, 5, None, "What?", ""), (1, 9, "assistant", None, ""), (1, 9, "assistant", None, "")]
    rows += [(None, 1, "user", "lost.", ""), (2, None, "user", "Hi.", ""), (2, None, "user", "Hi.", ""), (3, 1, "user", "w " * 500_000 + ".", "")]
    got = {r["conv_id"]: r.asDict() for r in summarise_repairs(repair_turns(rows_of(rows, SCHEMA))).collect()}
    assert set(got) == {1, 2, 3}
    assert {k: got[1][k] for k in ("gaps", "blank", "duplicate", "illegal", "cost", "audit")} == {
        "gaps": 3, "blank": 2, "duplicate": 0, "illegal": 3, "cost": 11, "audit": "KRDD",
    }
    assert (got[2]["gaps"], got[2]["duplicate"], got[2]["audit"], got[3]["audit"]) == (0, 1, "KDI", "KI")
    assert repair_turns(rows_of([], SCHEMA)).count() == 0
