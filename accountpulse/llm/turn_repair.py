"""Repair of conversations whose turns are missing, blank, repeated, cut off or out of order.

A repaired conversation is empty, or has an optional system turn and then pairs of
user and assistant. Every turn is kept, given another role or deleted, and empty
turns can be put in anywhere; each edit has a cost. Of the cheapest repairs the one
whose edits, written as their initials, come first in ASCII order is taken, so that
every run gives the same one.

Costs are found from the end: each node, a place in the conversation and the role
before it, learns what the rest costs at least and by which edits. Nodes are then
ranked by their least strings of one edit, of two, of four and so on; a rank for
twice the length comes from the ranks of a node and of the node that its pointer
leads to. The doubled pointers also give all steps of the chosen path at once.

Turns are sorted over the whole table and cut into pieces of equal size. Small
conversations lie in one piece, many of which are solved together. A conversation
that spans pieces is first summed up per piece, as the cost and rank of the least
path between every two states; these sums fix the states between its pieces.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accountpulse.session import cut_lineage, discard

PIECE_BITS = 15  # a piece has up to 2 ** 15 turns

START, SYSTEM, USER, ASSISTANT = range(4)
ROLES = np.array([None, "system", "user", "assistant"], object)
NEXT = np.array([USER, USER, ASSISTANT, USER])  # the role that an empty or changed turn gets
KEEPS = np.zeros((4, 4), bool)  # by state and a turn's own role
KEEPS[[START, START, SYSTEM, USER, ASSISTANT], [SYSTEM, USER, USER, ASSISTANT, USER]] = True

DELETE, INSERT, KEEP, REROLE, END = range(5)  # in ASCII order of their initials
INITIALS = np.array(["D", "I", "K", "R", ""], object)
COST = np.array([4, 3, 0, 3, 0])
CUT_OFF_COST = 3
FAULTS = ("blank", "duplicate", "truncated")

NEVER = np.int64(1 << 40)
CLOSED = np.array([0, NEVER, NEVER, 0])  # a conversation may end before any turn or after the assistant


@dataclass
class Paths:
    """Cheapest edits from every node. Node 4 * layer + state; a sequence of n turns has n + 1 layers."""

    first: np.ndarray  # first layer of each sequence
    cost: np.ndarray
    edit: np.ndarray
    ahead: np.ndarray

    def doubled(self) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
        """(rank, number of edits, pointers): nodes ordered by their least strings, and 2 ** k steps ahead."""
        rank, count, pointers = (self.edit + 1) % (END + 1), (self.edit != END).astype(np.int64), [self.ahead]
        while (self.edit[pointers[-1]] != END).any():
            to = pointers[-1]
            rank = np.unique(rank * (rank.max() + 1) + rank[to], return_inverse=True)[1]
            count, to = count + count[to], to[to]
            pointers.append(to)
        to = pointers[-1]
        return np.unique(rank * (rank.max() + 1) + rank[to], return_inverse=True)[1], count, pointers


def cheapest_paths(first: np.ndarray, length: np.ndarray, role: np.ndarray, fault: np.ndarray, ends: np.ndarray, closes: np.ndarray) -> Paths:
    """Solves many sequences at once.

    Sequence i has the turns ``first[i]`` to ``first[i] + length[i]`` and costs
    ``ends[i]`` by its last state; empty turns can follow the last turn where
    ``closes`` is true.
    """
    layer = np.cumsum(length + 1) - length - 1
    nodes = 4 * int((length + 1).sum())
    cost, edit = np.full(nodes, NEVER), np.full(nodes, END)
    ahead, states = np.arange(nodes), np.arange(4)
    by_length = np.argsort(-length, kind="stable")
    longest = length[by_length]
    for back in range(int(length.max(initial=0)) + 1):
        who = by_length[: np.searchsorted(-longest, -back, "right")]
        node = 4 * (layer[who] + length[who] - back)[:, None] + states
        if back:
            turn = first[who] + length[who] - back
            later = cost[node + 4]
            must, cut = (fault[turn] == 1) | (fault[turn] == 2), CUT_OFF_COST * (fault[turn] == 3)
            kept = later[np.arange(len(who)), role[turn]][:, None] + cut[:, None]
            kept = np.where(KEEPS[:, role[turn]].T & ~must[:, None], kept, NEVER)
            changed = np.where(must[:, None], NEVER, later[:, NEXT] + COST[REROLE] + cut[:, None])
            own, best = later + COST[DELETE], np.full(later.shape, DELETE)
            to = node + 4
            for name, value, target in ((KEEP, kept, role[turn][:, None]), (REROLE, changed, NEXT)):
                less = value < own
                own, best = np.where(less, value, own), np.where(less, name, best)
                to = np.where(less, node[:, :1] + 4 + target, to)
            may_insert = np.ones(len(who), bool)
        else:
            own, best, to = ends[who], np.full((len(who), 4), END), node
            may_insert = closes[who]
        for _ in range(3):  # more empty turns in a row come back to a state
            put = np.where(may_insert[:, None], own[:, NEXT] + COST[INSERT], NEVER)
            # On equal costs an insertion precedes all but a deletion, and an end precedes it.
            less = (put < own) | ((put == own) & (best != DELETE) & (best != END) & (put < NEVER))
            own, best, to = np.where(less, put, own), np.where(less, INSERT, best), np.where(less, node[:, :1] + NEXT, to)
        cost[node], edit[node], ahead[node] = np.minimum(own, NEVER), best, to
    return Paths(layer, cost, edit, ahead)


def _sequences(table: pa.Table, by: list[str]) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    """The table by conversation and place, and the first turn and length of every conversation."""
    table = table.sort_by([(c, "ascending") for c in by])
    conv = table["conv_id"].to_numpy()
    first = np.flatnonzero(np.append(True, conv[1:] != conv[:-1]))
    return table, first, np.diff(np.append(first, len(conv)))


def _sum_up(table: pa.Table) -> pa.Table:
    """Cost and rank of the least path from every state before a piece to every state after it."""
    table, first, length = _sequences(table, ["conv_id", "place"])
    role, fault = table["role_code"].to_numpy(), table["fault_code"].to_numpy()
    ends = np.where(np.eye(4, dtype=bool), 0, NEVER)  # one sequence per state after it
    paths = cheapest_paths(np.repeat(first, 4), np.repeat(length, 4), role, fault, ends, np.zeros(4, bool))
    start = 4 * paths.first[None] + np.arange(4)[:, None]
    rank = paths.doubled()[0]
    one = table.slice(0, 1)
    sums = {"costs": paths.cost[start].ravel(), "ranks": rank[start].ravel()}
    return pa.table({"conv_id": one["conv_id"], "piece": one["piece"], **{k: pa.array([v]) for k, v in sums.items()}})


def _chain(table: pa.Table) -> pa.Table:
    """States before and after every piece of one conversation; -1 after the last."""
    table = table.sort_by("piece")
    costs, ranks = (np.array(table[c].to_pylist()).reshape(-1, 4, 4) for c in ("costs", "ranks"))
    rest = [np.array([0, 2 * COST[INSERT], COST[INSERT], 0])]
    for cost in costs[::-1]:
        rest.append((cost + rest[-1]).min(axis=1))
    enter, state = [], START
    for cost, rank, after in zip(costs, ranks, rest[-2::-1], strict=True):
        enter.append(state)
        state = int(np.lexsort((rank[state], cost[state] + after))[0])
    columns = {"enter": enter, "leave": [*enter[1:], -1]}
    return pa.table({"conv_id": table["conv_id"], "piece": table["piece"], **{k: pa.array(v, pa.int32()) for k, v in columns.items()}})


def _solve(table: pa.Table) -> pa.Table:
    """The edits of all conversations in a piece, in order."""
    table, first, length = _sequences(table, ["conv_id", "place"])
    role, fault, enter, leave = (table[c].to_numpy() for c in ("role_code", "fault_code", "enter", "leave"))
    enter, leave = enter[first], leave[first]
    ends = np.where(leave[:, None] < 0, CLOSED, np.where(np.arange(4) == leave[:, None], 0, NEVER))
    paths = cheapest_paths(first, length, role, fault, ends, leave < 0)
    _, count, pointers = paths.doubled()
    start = 4 * paths.first + enter
    steps = count[start]
    who = np.repeat(np.arange(len(first)), steps)
    step = np.arange(len(who)) - np.repeat(np.cumsum(steps) - steps, steps)
    node = start[who]
    for k, pointer in enumerate(pointers):
        node = np.where(step >> k & 1, pointer[node], node)
    edit = paths.edit[node]
    # Empty turns at the end go with the last turn.
    turn = first[who] + np.minimum(node // 4 - paths.first[who], length[who] - 1)
    new = np.where((edit == INSERT) | (edit == REROLE), ROLES[paths.ahead[node] % 4], None)
    return pa.table(
        {
            "place": table["place"].take(pa.array(turn)),
            "step": pa.array(step),
            "edit": pa.array(INITIALS[edit], pa.string()),
            "new_role": pa.array(new, pa.string()),
        }
    )


def _ordered(turns: DataFrame) -> DataFrame:
    """All turns with their faults, sorted by conversation and turn; ``place`` follows that order."""
    text, role = (F.coalesce(F.col(c).cast("string"), F.lit(" ")) for c in ("text", "role"))
    rows = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), role.alias("role"), text.alias("text"),
        F.monotonically_increasing_id().alias("row"),
    )
    rows = cut_lineage(rows.withColumn("mark", F.struct(F.xxhash64("role", "text"), F.xxhash64(F.lit(1), "text", "role"))))
    repeated = rows.groupBy("conv_id", "mark").agg(F.count("*").alias("n"), F.min(F.struct("turn", "row")).alias("first"))
    repeated = repeated.where("n > 1").select("conv_id", "mark", F.col("first.row").alias("first_row"))
    ending = F.expr(r"trim(TRAILING ' \t\n\u000B\f\r' FROM text)")
    fault = (
        F.when(ending == "", 1)
        .when(F.col("first_row") != F.col("row"), 2)
        .when(~F.right(ending, F.lit(1)).isin(".", "!", "?"), 3)
        .otherwise(0)
    )
    initial = F.left("role", F.lit(1))
    code = F.when(initial == "s", SYSTEM).when(initial == "u", USER).when(initial == "a", ASSISTANT).otherwise(START)
    order = ["conv_id", "turn", "role", F.left("text", F.lit(40)), "mark", "row"]
    sorted_rows = rows.join(repeated, ["conv_id", "mark"], "left").repartitionByRange(*order).sortWithinPartitions(*order)
    ordered = cut_lineage(
        sorted_rows.select(
            "conv_id", "turn", "role", "text", fault.alias("fault_code"), code.alias("role_code"),
            F.monotonically_increasing_id().alias("place"),
        )
    )
    discard(rows)
    return ordered


def repair_turns(turns: DataFrame) -> DataFrame:
    """The edits that repair every conversation of ``turns`` (conv_id, turn, role, text), one row each.

    Columns: conv_id, place and step (which order a conversation's edits), edit
    (K keeps a turn, R gives it another role, D deletes it, I puts in an empty
    one), turn, old_role, role, text, fault. The repaired conversation is what
    the edits but D leave, in order. Roles count by their first letter: s, u or a.

    Turns are taken by turn number, nulls first, then by role and text. ``fault``
    is blank, duplicate (of a turn before it), truncated (no end of sentence) or
    null; blank and repeated turns are always deleted. A null role or text counts
    as one space. Rows without a conversation id are left out, an empty table
    gives no rows, and other columns are not read.
    """
    ordered = _ordered(turns)
    light = ordered.select("conv_id", "place", "role_code", "fault_code", F.shiftright("place", PIECE_BITS).alias("piece"))
    spans = light.groupBy("conv_id").agg(F.min("piece").alias("a"), F.max("piece").alias("b")).where("a < b")
    keys = "conv_id long, piece long"
    sums = light.join(spans.select("conv_id"), "conv_id").groupBy("conv_id", "piece")
    sums = sums.applyInArrow(_sum_up, f"{keys}, costs array<long>, ranks array<long>")
    states = cut_lineage(sums.groupBy("conv_id").applyInArrow(_chain, f"{keys}, enter int, leave int"))
    known = light.join(states, ["conv_id", "piece"], "left").fillna({"enter": START, "leave": -1})
    edits = known.groupBy("piece").applyInArrow(_solve, "place long, step long, edit string, new_role string")
    put_in = F.col("edit") == "I"
    return edits.join(ordered, "place").select(
        "conv_id",
        "place",
        "step",
        "edit",
        F.when(~put_in, F.col("turn")).alias("turn"),
        F.when(~put_in, F.col("role")).alias("old_role"),
        F.coalesce("new_role", "role").alias("role"),
        F.when(put_in, "").otherwise(F.col("text")).alias("text"),
        F.when(~put_in, F.element_at(F.array(*[F.lit(f) for f in (None, *FAULTS)]), F.col("fault_code") + 1)).alias("fault"),
    )


class _Conversation:
    """Running figures of one conversation, fed with its edits in order."""

    def __init__(self, conv_id: int) -> None:
        self.conv_id, self.edits, self.cost, self.illegal = conv_id, [], 0, 0
        self.faults = dict.fromkeys(FAULTS, 0)
        self.least = self.last = self.before = None
        self.distinct, self.text, self.begun = 0, hashlib.sha256(), False

    def add(self, edit: str, turn: int | None, old_role: str | None, role: str, text: str, fault: str | None) -> None:
        self.edits.append(edit)
        self.cost += int(COST["DIKR".index(edit)]) + CUT_OFF_COST * (fault == "truncated" and edit != "D")
        if edit != "I":
            if fault:
                self.faults[fault] += 1
            if turn is not None and turn != self.last:
                self.least = turn if self.least is None else self.least
                self.last, self.distinct = turn, self.distinct + 1
            self.illegal += self.before is not None and self.before + old_role[:1] not in ("su", "ua", "au")
            self.before = old_role[:1]
        if edit != "D":
            self.text.update(("\n" * self.begun + f"{role}:{text}").encode())
            self.begun = True

    def row(self) -> dict[str, object]:
        gaps = 0 if self.last is None else self.last - self.least + 1 - self.distinct
        figures = {"gaps": gaps, **self.faults, "illegal": self.illegal, "cost": self.cost}
        return {"conv_id": self.conv_id, **figures, "audit": "".join(self.edits), "repaired_sha256": self.text.hexdigest()}


SUMMARY = pa.schema(
    [(c, pa.int64()) for c in ("conv_id", "gaps", *FAULTS, "illegal", "cost")]
    + [(c, pa.string()) for c in ("audit", "repaired_sha256")]
)


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current = None
    for batch in batches:
        done = []
        columns = [batch[c].to_pylist() for c in ("edit", "turn", "old_role", "role", "text", "fault")]
        for conv_id, *edit in zip(batch["conv_id"].to_pylist(), *columns, strict=True):
            if current is None or conv_id != current.conv_id:
                done += [current.row()] if current else []
                current = _Conversation(conv_id)
            current.add(*edit)
        yield pa.RecordBatch.from_pylist(done, SUMMARY)
    if current:
        yield pa.RecordBatch.from_pylist([current.row()], SUMMARY)


def summarise_repairs(edits: DataFrame) -> DataFrame:
    """One row per conversation of ``repair_turns``: faults found, cost, edits and a digest of the result.

    ``gaps`` counts missing turn numbers, ``illegal`` neighbours whose roles can't
    follow each other. A task reads its conversations in order and holds one batch
    of turns, however long a conversation is; only its edits' initials add up.
    """
    in_order = edits.repartition("conv_id").sortWithinPartitions("conv_id", "place", "step")
    kinds = {pa.int64(): "long", pa.string(): "string"}
    return in_order.mapInArrow(_summaries, ", ".join(f"{f.name} {kinds[f.type]}" for f in SUMMARY))
