"""Repair the order of roles in conversations with the fewest and lightest edits.

A repaired conversation is empty, or it has an optional system turn and then pairs of a user and an
assistant turn. A shift-reduce parser for this grammar reads the turns in order. Where it may
keep, delete or rename a turn or insert one, it goes on with every choice at once. Its stacks are
one graph: those that end in the same state are merged, and the lighter history stays. Once all
stacks share the beginning of their history, those turns are settled and leave the parser.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from hashlib import sha256
from itertools import groupby, islice
from os.path import commonprefix
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The parser's states, named by what was read last, with the state after each role's initial.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
COMPLETE = (START, ASSISTANT)
MISSING = {START: "user", SYSTEM: "user", USER: "assistant", ASSISTANT: "user"}

# Edits by their initials: keep, rename the role, delete, insert an empty turn.
KEEP, RENAME, DELETE, INSERT = "KRDI"
COST = {KEEP: 0, RENAME: 2, DELETE: 3, INSERT: 2}
TRUNCATED_COST = 1

# Open turns are held until the stacks agree on them, which is tried once there are this many.
SETTLE_AT = 64

SPACES = " \t\n\v\f\r"
SENTENCE_ENDS = (".", "!", "?")


class Turn(NamedTuple):
    turn: int | None
    role: str
    text: str
    fault: str | None = None


class Step(NamedTuple):
    """One edit. ``turn`` is null for an inserted one; a deleted one has no place in the result."""

    edit: str
    turn: int | None
    role: str
    text: str


def find_faults(turns: Iterable[Turn]) -> Iterator[Turn]:
    """``turns`` with the first fault of each: blank, duplicate (an earlier turn has the same role
    and text) or truncated (the text doesn't end a sentence)."""
    seen = set()
    for turn in turns:
        text = turn.text.rstrip(SPACES)
        key = sha256(f"{len(turn.role)}:{turn.role}{turn.text}".encode()).digest()
        fault = "blank" if not text else "duplicate" if key in seen else None if text.endswith(SENTENCE_ENDS) else "truncated"
        seen.add(key)
        yield turn._replace(fault=fault)


def insert_turns(stacks: dict[int, tuple[int, str]]) -> dict[int, tuple[int, str]]:
    """``stacks`` and what they become with one or two inserted turns."""
    stacks = dict(stacks)
    for _ in range(2):
        for state, (cost, audit) in list(stacks.items()):
            after = NEXT[state][MISSING[state][0]]
            longer = cost + COST[INSERT], audit + INSERT
            stacks[after] = min(stacks.get(after, longer), longer)
    return stacks


def read_turn(stacks: dict[int, tuple[int, str]], turn: Turn) -> dict[int, tuple[int, str]]:
    """The merged stacks after ``turn``: for each state, the least (cost, edits) that leads there."""
    merged: dict[int, tuple[int, str]] = {}

    def reach(state: int, cost: int, audit: str) -> None:
        merged[state] = min(merged.get(state, (cost, audit)), (cost, audit))

    extra = TRUNCATED_COST if turn.fault == "truncated" else 0
    for state, (cost, audit) in stacks.items():
        reach(state, cost + COST[DELETE], audit + DELETE)
        if turn.fault not in ("blank", "duplicate"):
            if turn.role[:1] in NEXT[state]:
                reach(NEXT[state][turn.role[:1]], cost + extra, audit + KEEP)
            reach(NEXT[state][MISSING[state][0]], cost + COST[RENAME] + extra, audit + RENAME)
    return insert_turns(merged)


def replay(state: int, audit: str, turns: list[Turn]) -> tuple[int, int, list[Step]]:
    """Carry out ``audit`` from ``state``: the state after it, how many turns it read, the steps."""
    steps, read = [], 0
    for edit in audit:
        turn = Turn(None, "", "") if edit == INSERT else turns[read]
        read += edit != INSERT
        role = turn.role if edit in (KEEP, DELETE) else MISSING[state]
        steps.append(Step(edit, turn.turn, role, turn.text))
        state = state if edit == DELETE else NEXT[state][role[:1]]
    return state, read, steps


def repair(turns: Iterable[Turn]) -> Iterator[Step | int]:
    """The lightest edits of one conversation, in order, then their cost. Of equally light ones,
    the first by their initials is taken. Few turns are held at a time, however many there are."""
    stacks, state, waiting = insert_turns({START: (0, "")}), START, []
    for turn in turns:
        waiting.append(turn)
        stacks = read_turn(stacks, turn)
        if len(waiting) >= SETTLE_AT:
            shared = commonprefix([audit for _, audit in stacks.values()])
            state, read, steps = replay(state, shared, waiting)
            yield from steps
            waiting = waiting[read:]
            stacks = {s: (cost, audit[len(shared) :]) for s, (cost, audit) in stacks.items()}
    cost, audit = min(stacks[s] for s in COMPLETE if s in stacks)
    yield from replay(state, audit, waiting)[2]
    yield cost


def sorted_turns(turns: DataFrame) -> DataFrame:
    """Each conversation's turns in one task and in order: by turn, null first, then by role and
    text. A task reads them as a stream, so a long conversation needs no more memory."""
    text = lambda name: F.coalesce(name, F.lit("")).alias(name)
    order = ["conv_id", "turn", "role", "text"]
    return turns.select("conv_id", F.col("turn").cast("long").alias("turn"), text("role"), text("text")).repartition("conv_id").sortWithinPartitions(*order)


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, Iterator[Turn]]]:
    """Conversations from batches of sorted turns."""
    rows = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "turn", "role", "text"))))
    for conv_id, group in groupby(rows, key=lambda row: row[0]):
        yield conv_id, (Turn(*row[1:]) for row in group)


def _in_batches(rows: Iterator[tuple], columns: dict[str, pa.DataType], size: int = 1000) -> Iterator[pa.RecordBatch]:
    while some := list(islice(rows, size)):
        arrays = [pa.array(values, kind) for values, kind in zip(zip(*some), columns.values())]
        yield pa.RecordBatch.from_arrays(arrays, list(columns))


def _stream(turns: DataFrame, rows: Callable[[Iterator[pa.RecordBatch]], Iterator[tuple]], longs: list[str], strings: list[str]) -> DataFrame:
    """``rows`` of the sorted turns as a DataFrame: conv_id, then ``longs``, then ``strings``."""
    named = turns.schema["conv_id"].dataType == T.StringType()
    columns = {"conv_id": pa.string() if named else pa.int64(), **dict.fromkeys(longs, pa.int64()), **dict.fromkeys(strings, pa.string())}
    schema = ", ".join(f"{name} {'string' if kind == pa.string() else 'long'}" for name, kind in columns.items())
    return sorted_turns(turns).mapInArrow(lambda batches: _in_batches(rows(batches), columns), schema)


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The repaired conversations of ``turns`` (conv_id, turn, role, text, any others): a row for
    each turn that they hold, with conv_id, place (from 0), turn (null if inserted), edit, role, text.

    Null texts and roles count as empty, so such a turn goes or gets another role. A null conv_id
    names a conversation like any other. A conversation without a usable turn gives no row.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for conv_id, group in _conversations(batches):
            steps = (s for s in repair(find_faults(group)) if isinstance(s, Step) and s.edit != DELETE)
            for place, step in enumerate(steps):
                yield conv_id, place, step.turn, step.edit, step.role, step.text

    return _stream(turns, rows, ["place", "turn"], ["edit", "role", "text"])


def repair_report(turns: DataFrame) -> DataFrame:
    """What is wrong with each conversation of ``turns`` and what its repair does.

    One row for each conv_id: gaps (turn numbers missing between the first and the last), blank,
    duplicate and truncated (turns with that as their first fault), illegal (neighbours whose roles
    don't follow each other), cost, audit (the initials of the edits) and repaired_sha256 (the hash
    of the repaired turns as role:text lines). Nulls are taken as in ``repaired_turns``.
    """

    def report(conv_id: object, group: Iterator[Turn]) -> tuple:
        seen = dict.fromkeys(["blank", "duplicate", "truncated"], 0)
        first = last = role = None
        numbers = illegal = 0

        def watched() -> Iterator[Turn]:
            nonlocal first, last, role, numbers, illegal
            for turn in find_faults(group):
                if turn.fault:
                    seen[turn.fault] += 1
                if turn.turn is not None and turn.turn != last:
                    first, last, numbers = turn.turn if first is None else first, turn.turn, numbers + 1
                illegal += role is not None and role + turn.role[:1] not in ("su", "ua", "au")
                role = turn.role[:1]
                yield turn

        audit, repaired, cost, between = [], sha256(), 0, ""
        for step in repair(watched()):
            if not isinstance(step, Step):
                cost = step
                continue
            audit.append(step.edit)
            if step.edit != DELETE:
                repaired.update(f"{between}{step.role}:{step.text}".encode())
                between = "\n"
        gaps = 0 if first is None else last - first + 1 - numbers
        return conv_id, gaps, *seen.values(), illegal, cost, "".join(audit), repaired.hexdigest()

    rows = lambda batches: (report(conv_id, group) for conv_id, group in _conversations(batches))
    return _stream(turns, rows, ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"], ["audit", "repaired_sha256"])
