"""Role repair and rendering of conversations.

Training needs turns that follow a legal order: at most one system turn first,
then user and assistant in turn, the assistant last. Each turn of a raw
conversation can stay, be merged into the turn before it, take another role, or
be preceded by an empty turn; each repair has a cost. Dynamic programming over
the automaton of legal orders finds the cheapest repair of the whole sequence.

A long conversation is solved in blocks of turns. A block is first summed up as
the cheapest cost from each state before it to each state after it; chaining
those small tables fixes the states between blocks, and every block is then
repaired on its own.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from accountpulse.session import cut_lineage

BLOCK_TURNS = 4096

START, SYSTEM, USER, ASSISTANT = range(4)
ROLES = ["", "system", "user", "assistant"]
LEGAL = {START: (SYSTEM, USER), SYSTEM: (USER,), USER: (ASSISTANT,), ASSISTANT: (USER,)}
MERGE, RELABEL, INSERT = 1.0, 2.0, 3.0

_INF = float("inf")


def _steps() -> tuple[np.ndarray, dict[tuple[int, int], tuple[bool, int]]]:
    """Cost by (given role, state before, state after); how to move between two states.

    A move is (merged, role of the empty turn put in between or 0).
    """
    moves: dict[tuple[int, int], tuple[bool, int]] = {}
    cost = np.full((4, 4), _INF)
    for before, nexts in LEGAL.items():
        for after in nexts:
            cost[before, after], moves[before, after] = 0.0, (False, 0)
    for state in (SYSTEM, USER, ASSISTANT):
        cost[state, state], moves[state, state] = MERGE, (True, 0)
    for before, nexts in LEGAL.items():
        for between in nexts:
            for after in LEGAL[between]:
                if cost[before, after] > INSERT:
                    cost[before, after], moves[before, after] = INSERT, (False, between)
    relabel = RELABEL * (1 - np.eye(4))
    return cost[None] + relabel[:, None, :], moves


STEP, MOVES = _steps()
# Empty turns that close a conversation which ends in each state.
CLOSING = {START: (), SYSTEM: (USER, ASSISTANT), USER: (ASSISTANT,), ASSISTANT: ()}


def _codes(table: pa.Table) -> list[int]:
    """Roles as states; null and unknown roles are 0, which any role replaces at the same cost."""
    return [ROLES.index(r) if r in ROLES else 0 for r in ((x or "").strip().lower() for x in table["role"].to_pylist())]


def _in_order(table: pa.Table) -> pa.Table:
    return table.sort_by([("turn", "ascending"), ("role", "ascending"), ("text", "ascending")])


def _sum_up(table: pa.Table) -> pa.Table:
    costs = np.where(np.eye(4, dtype=bool), 0.0, _INF)
    for code in _codes(_in_order(table)):
        costs = (costs[:, :, None] + STEP[code][None]).min(axis=1)
    first = table.slice(0, 1)
    return pa.table({"conv_id": first["conv_id"], "block": first["block"], "costs": pa.array([costs.ravel().tolist()])})


def _chain(table: pa.Table) -> pa.Table:
    """States before and after each block of one conversation."""
    table = table.sort_by("block")
    costs = np.array(table["costs"].to_pylist()).reshape(-1, 4, 4)
    best, came = np.array([0.0, _INF, _INF, _INF]), []
    for block in costs:
        ways = best[:, None] + block
        came.append(ways.argmin(axis=0))
        best = ways.min(axis=0)
    total = best + np.array([INSERT * len(CLOSING[s]) for s in range(4)])
    after = [int(total.argmin())]
    for back in reversed(came):
        after.append(int(back[after[-1]]))
    after.reverse()
    n = len(came)
    return pa.table(
        {
            "conv_id": table["conv_id"],
            "block": table["block"],
            "enter": pa.array(after[:-1], pa.int32()),
            "leave": pa.array(after[1:], pa.int32()),
            "is_last": pa.array([i == n - 1 for i in range(n)]),
            "cost": pa.array([float(total.min())] * n),
        }
    )


def _open(role: int, text: str = "") -> str:
    return f"<|im_start|>{ROLES[role]}\n{text}"


_CLOSE = "<|im_end|>\n"


def _repair(table: pa.Table) -> pa.Table:
    table = _in_order(table)
    codes, texts = _codes(table), table["text"].to_pylist()
    enter, leave, is_last = (table[c][0].as_py() for c in ("enter", "leave", "is_last"))
    best, came = np.where(np.arange(4) == enter, 0.0, _INF), []
    for code in codes:
        ways = best[:, None] + STEP[code]
        came.append(ways.argmin(axis=0))
        best = ways.min(axis=0)
    states = [leave]
    for back in reversed(came):
        states.append(int(back[states[-1]]))
    states.reverse()
    repairs, rendered = [], []
    for i, (before, state) in enumerate(zip(states, states[1:], strict=False)):
        merged, between = MOVES[before, state]
        done = [f"insert {ROLES[between]}"] * bool(between) + ["relabel"] * (codes[i] != state) + ["merge"] * merged
        text = texts[i] or ""
        if merged:
            piece = f"\n{text}"
        else:
            piece = _CLOSE * (before != START) + (_open(between) + _CLOSE) * bool(between) + _open(state, text)
        if is_last and i == len(codes) - 1:
            done += [f"append {ROLES[r]}" for r in CLOSING[state]]
            piece += _CLOSE + "".join(_open(r) + _CLOSE for r in CLOSING[state])
        repairs.append(", ".join(done) or "keep")
        rendered.append(piece)
    columns = {
        "conv_id": table["conv_id"], "turn": table["turn"], "role": table["role"],
        "new_role": pa.array([ROLES[s] for s in states[1:]]), "repair": pa.array(repairs),
        "cost": table["cost"], "place": pa.array([(table["block"][0].as_py() << 32) + i for i in range(len(codes))]),
        "rendered": pa.array(rendered),
    }
    return pa.table(columns)


def repair_roles(turns: DataFrame) -> DataFrame:
    """One row per turn of ``turns`` (conv_id, turn, role, text), repaired and rendered.

    ``rendered`` joined in the order of ``place`` is the conversation as
    training reads it; pieces per turn keep a conversation of any length
    spread over tasks. ``cost`` is that of the whole conversation. Equal turn
    numbers are ordered by role and text, null turns come first, null texts are
    empty. Rows without a conversation id belong to no conversation and are
    left out. Other columns are not read.
    """
    block = F.coalesce(F.floor(F.col("turn") / BLOCK_TURNS), F.lit(-(1 << 20))).cast("long")
    turns = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "text")
    turns = turns.where("conv_id IS NOT NULL").withColumn("block", block)
    keys = "conv_id long, block long"
    sums = turns.groupBy("conv_id", "block").applyInArrow(_sum_up, f"{keys}, costs array<double>")
    states = cut_lineage(
        sums.groupBy("conv_id").applyInArrow(_chain, f"{keys}, enter int, leave int, is_last boolean, cost double")
    )
    schema = T.StructType(
        [
            T.StructField("conv_id", T.LongType()),
            T.StructField("turn", T.LongType()),
            *(T.StructField(c, T.StringType()) for c in ("role", "new_role", "repair")),
            T.StructField("cost", T.DoubleType()),
            T.StructField("place", T.LongType()),
            T.StructField("rendered", T.StringType()),
        ]
    )
    return turns.join(states, ["conv_id", "block"]).groupBy("conv_id", "block").applyInArrow(_repair, schema)
