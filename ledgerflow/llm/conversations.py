"""Repair of the turn structure of conversations at least cost.

A sound conversation is empty, or an optional system turn followed by pairs of a user's
and an assistant's turn.  Each turn is kept (free), given the role ``user`` or ``assistant``
(2) or deleted (3), and turns with those roles and no text may be inserted anywhere (2).
Blank turns and turns that repeat an earlier role and text must be deleted; a cut-off turn
that stays costs 1 more.  The audit of a repair is the string of its edits: K, R, D and I.
Of the cheapest repairs the one whose audit comes first in ASCII order is taken.

While turns are read in order, a repaired conversation is in one of four states: nothing
yet, or after a system, user or assistant turn.  The repair is found by Hirschberg's
divide and conquer.  The least costs of reaching each state from the front and of ending
well from each state meet in the middle of the conversation.  Of the cheapest states there,
the one with the least audit is fixed, and both halves are solved in the same way, so the
space needed is linear in the number of turns.  The order of audits is known without
keeping them: inserted turns count as part of the edit of the turn after them.  Two different
audits of the same turns are then never one the beginning of the other, and the order of
longer audits follows from ranks.

Turns are ordered by ``turn`` (nulls first), ties by role and text.  A null role or text
counts as empty.  A role without a first letter s, u or a cannot be kept.  A conversation
without turns needs no repair.  The turns of one conversation are read in one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

REROLE, DELETE, INSERT, CUT_OFF = 2, 3, 2, 1
SPACE = " \t\n\v\f\r"
START, SYSTEM, USER, ASSISTANT = STATES = range(4)
#: State after a kept turn, by its role's first letter, and after a turn with the role that must follow.
_KEPT = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
_NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
_NEVER = float("inf")
_LEGAL = {"su", "ua", "au"}

SCHEMA = (
    "conv_id {}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
    "repaired array<struct<role: string, text: string>>")


@dataclass(frozen=True)
class Turn:
    """What the repair has to know of a turn."""

    initial: str
    must_go: bool = False
    cut_off: bool = False


@lru_cache(maxsize=None)
def _edits(turn: Turn) -> tuple[tuple[tuple[int, int, str], ...], ...]:
    """For each state before a turn: the states it can lead to, with the best edit's cost and audit."""
    after = []
    for state in STATES:
        best: dict[int, tuple[int, str]] = {}
        for inserted in range(3):
            paid, audit = INSERT * inserted, "I" * inserted
            options = [(state, DELETE, "D")]
            if not turn.must_go:
                options.append((_NEXT[state], REROLE + CUT_OFF * turn.cut_off, "R"))
                if state in (kept := _KEPT.get(turn.initial, {})):
                    options.append((kept[state], CUT_OFF * turn.cut_off, "K"))
            for to, cost, edit in options:
                best[to] = min(best.get(to, (_NEVER, "")), (paid + cost, audit + edit))
            state = _NEXT[state]
        after.append(tuple((to, *edit) for to, edit in best.items()))
    return tuple(after)


def _from_front(turns: list[Turn], start: int) -> tuple[list[float], list[int]]:
    """The least cost of reaching each state, and the rank of the least audit that does."""
    costs, ranks = [_NEVER] * 4, [0] * 4
    costs[start] = 0
    for turn in turns:
        best = [(_NEVER, 0, "")] * 4
        for state, edits in enumerate(_edits(turn)):
            if costs[state] < _NEVER:
                for to, cost, audit in edits:
                    best[to] = min(best[to], (costs[state] + cost, ranks[state], audit))
        order = sorted(STATES, key=lambda state: best[state][1:])
        costs = [b[0] for b in best]
        for rank, state in enumerate(order):
            ranks[state] = rank
    return costs, ranks


def _from_back(turns: list[Turn], ends: list[float]) -> list[float]:
    """The least cost of going on from each state, where ending in a state costs ``ends``."""
    for turn in reversed(turns):
        ends = [min(cost + ends[to] for to, cost, _ in edits) for edits in _edits(turn)]
    return ends


def _solve(turns: list[Turn], start: int, ends: list[float]) -> tuple[str, int]:
    """The audit of the best repair from ``start`` on, and the state it ends in."""
    if len(turns) == 1:
        _, audit, state = min((cost + ends[to], audit, to) for to, cost, audit in _edits(turns[0])[start])
        return audit, state
    middle = len(turns) // 2
    costs, ranks = _from_front(turns[:middle], start)
    rest = _from_back(turns[middle:], ends)
    crossing = min(STATES, key=lambda state: (costs[state] + rest[state], ranks[state]))
    first, _ = _solve(turns[:middle], start, [0 if state == crossing else _NEVER for state in STATES])
    second, end = _solve(turns[middle:], crossing, ends)
    return first + second, end


def best_audit(turns: list[Turn]) -> str:
    """The edits of the cheapest repair of ``turns``; of several, the first in ASCII order."""
    if not turns:
        return ""
    missing = {START: 0, SYSTEM: 2, USER: 1, ASSISTANT: 0}
    audit, end = _solve(turns, START, [INSERT * missing[state] for state in STATES])
    return audit + "I" * missing[end]


def apply_audit(rows: list[tuple[str, str]], audit: str) -> list[tuple[str, str]]:
    """The repaired (role, text) pairs."""
    state, left, repaired = START, iter(rows), []
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(left)
        if edit == "D":
            continue
        state = _KEPT[role[0]][state] if edit == "K" else _NEXT[state]
        repaired.append((role if edit == "K" else "user" if state == USER else "assistant", text))
    return repaired


def describe(rows: list[tuple[int | None, str, str]]) -> dict:
    """Faults, cheapest repair and repaired turns of a conversation's ordered (turn, role, text) rows."""
    turns, seen = [], set()
    faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
    for _, role, text in rows:
        said = text.rstrip(SPACE)
        digest = hashlib.blake2b(f"{len(role)}:{role}{text}".encode("utf-8", "replace"), digest_size=16).digest()
        fault = "blank" if not said else "duplicate" if digest in seen else "truncated" if said[-1] not in ".!?" else None
        seen.add(digest)
        if fault:
            faults[fault] += 1
        turns.append(Turn(role[:1] if role[:1] in _KEPT else "", fault in ("blank", "duplicate"), fault == "truncated"))
    numbers = {turn for turn, _, _ in rows if turn is not None}
    audit = best_audit(turns)
    initials = [role[:1] for _, role, _ in rows]
    stays = sum(edit != "D" and turn.cut_off for edit, turn in zip(audit.replace("I", ""), turns))
    return {
        "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        **faults,
        "illegal": sum(a + b not in _LEGAL for a, b in zip(initials, initials[1:])),
        "cost": REROLE * audit.count("R") + DELETE * audit.count("D") + INSERT * audit.count("I") + CUT_OFF * stays,
        "audit": audit,
        "repaired": [{"role": role, "text": text} for role, text in apply_audit([row[1:] for row in rows], audit)],
    }


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None, rows_at_once: int = 500) -> DataFrame:
    """One row per ``conv_id`` of ``turns`` with its faults, cost, audit and repaired turns.

    ``conversations`` may name ids that must have a row even without turns.  A null id is an
    id of its own.  Other columns of ``turns`` are ignored.
    """
    if conversations is not None:
        turns = turns.select("conv_id", "turn", "role", "text", F.lit(True).alias("real")).unionByName(
            conversations.select("conv_id").distinct().withColumn("real", F.lit(False)), allowMissingColumns=True)
    else:
        turns = turns.withColumn("real", F.lit(True))
    schema = SCHEMA.format(turns.schema["conv_id"].dataType.simpleString())
    ordered = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"), "real",
    ).repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done = []
        for conv_id, rows in groupby(_rows(batches), key=lambda row: row[0]):
            done.append({"conv_id": conv_id, **describe([row[1:4] for row in rows if row[4]])})
            if len(done) >= rows_at_once:
                yield pa.RecordBatch.from_pylist(done, arrow)
                done = []
        if done:
            yield pa.RecordBatch.from_pylist(done, arrow)

    arrow = to_arrow_schema(StructType.fromDDL(schema))
    return ordered.mapInArrow(repair, schema)


def repaired_digest(repaired: F.Column) -> F.Column:
    """SHA-256 of the repaired turns, written as ``role:text`` lines."""
    lines = F.transform(repaired, lambda turn: F.concat(turn["role"], F.lit(":"), turn["text"]))
    return F.sha2(F.array_join(lines, "\n").cast("binary"), 256)
