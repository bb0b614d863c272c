"""Repair of chat transcripts with the fewest changes.

A sound conversation is empty, or an optional system turn followed by pairs of a user and an
assistant turn. Blank and repeated turns have to go. Of all ways to keep, relabel, delete and
insert turns, the cheapest is found by dynamic programming over the turns.

The costs from a turn to the end follow from those of the next turn, but the edits are read
from the first turn on. So costs are worked out backwards and kept only at every k-th turn,
with k the square root of the number of turns. Then the turns are walked forwards, and the
costs of each stretch are worked out again when the walk gets there.

Turns stream through the tasks in order. A task holds two bytes for each turn of one
conversation, and never its texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import isqrt

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

DELETE, RELABEL, INSERT, CUT_SHORT = 4, 3, 3, 3
SOUND, TRUNCATED, BLANK, DUPLICATE = range(4)
_ROLES = "sua"
# States: nothing yet, after the system turn, after a user turn, after an assistant turn.
_KEPT = {"s": (1, None, None, None), "u": (2, 2, None, 2), "a": (None, None, 3, None), "?": (None,) * 4}
_NEXT = (2, 2, 3, 2)
_ENDS = (0, 2 * INSERT, INSERT, 0)
_NAMES = {2: "user", 3: "assistant"}
_SPACES = " \t\n\x0b\x0c\r"
_REPORT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def _costs_before(role: str, fault: int, after: tuple[int, ...]) -> tuple[int, ...]:
    """Least cost from a turn to the end for each state before it, from the costs behind it."""
    costs = [DELETE + cost for cost in after]
    if fault < BLANK:
        extra = CUT_SHORT if fault == TRUNCATED else 0
        for state, kept in enumerate(_KEPT[role]):
            costs[state] = min(costs[state], extra + RELABEL + after[_NEXT[state]])
            if kept is not None:
                costs[state] = min(costs[state], extra + after[kept])
    for _ in range(3):
        costs = [min(cost, INSERT + costs[_NEXT[state]]) for state, cost in enumerate(costs)]
    return tuple(costs)


def _edit(role: str, fault: int, state: int, here: tuple[int, ...], after: tuple[int, ...]) -> tuple[str, int]:
    """The first letter, in ASCII order, of a cheapest way on from a state, and the state that it leads to."""
    cost = here[state]
    if cost == DELETE + after[state]:
        return "D", state
    if cost == INSERT + here[_NEXT[state]]:
        return "I", _NEXT[state]
    kept = _KEPT[role][state]
    if kept is not None and cost == after[kept] + (CUT_SHORT if fault == TRUNCATED else 0):
        return "K", kept
    return "R", _NEXT[state]


def cheapest_edits(roles: str, faults: bytes) -> tuple[int, str]:
    """Cost and letters of the cheapest edits: D(elete), I(nsert), K(eep), R(elabel); the ASCII-least of equally cheap ones.

    ``roles`` has one letter per turn: s, u, a or ? for any other role.
    """
    turns, step = len(roles), max(1, isqrt(len(roles)))
    kept, costs = {turns: _ENDS}, _ENDS
    for turn in range(turns - 1, -1, -1):
        costs = _costs_before(roles[turn], faults[turn], costs)
        if turn % step == 0:
            kept[turn] = costs
    letters, state = [], 0
    for begin in range(0, turns, step):
        end = min(begin + step, turns)
        stretch = [kept[end]]
        for turn in range(end - 1, begin - 1, -1):
            stretch.append(_costs_before(roles[turn], faults[turn], stretch[-1]))
        turn = begin
        while turn < end:
            letter, state = _edit(roles[turn], faults[turn], state, stretch[end - turn], stretch[end - turn - 1])
            letters.append(letter)
            turn += letter != "I"
    return kept[0][0], "".join(letters) + "I" * (_ENDS[state] // INSERT)


class _Conversation:
    """What a task remembers of a conversation while its turns go by."""

    def __init__(self, name: object):
        self.name, self.roles, self.faults = name, bytearray(), bytearray()
        self.first = self.last = None
        self.turns = 0

    def add(self, turn: int | None, role: str, fault: int) -> None:
        self.roles += role.encode()
        self.faults.append(fault)
        if turn is not None and turn != self.last:
            self.first, self.last, self.turns = turn if self.first is None else self.first, turn, self.turns + 1

    def report(self) -> tuple:
        roles = self.roles.decode()
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        illegal = sum(pair not in ("su", "ua", "au") for pair in map("".join, zip(roles, roles[1:], strict=False)))
        faults = (self.faults.count(kind) for kind in (BLANK, DUPLICATE, TRUNCATED))
        return (self.name, gaps, *faults, illegal, *cheapest_edits(roles, bytes(self.faults)))


def _kind(table: DataFrame) -> str:
    return table.schema["conv_id"].dataType.simpleString()


def _in_order(turns: DataFrame, *first: Column) -> DataFrame:
    """Turns that lie in one task per conversation, one after the other."""
    return turns.sortWithinPartitions(
        "conv_id", *first, F.asc_nulls_first("turn"), F.asc_nulls_first("role"), F.asc_nulls_first("text"))


def find_repairs(turns: DataFrame) -> DataFrame:
    """The faults of each conversation and its cheapest repair.

    ``turns`` has ``conv_id``, ``turn`` (a whole number), ``role`` and ``text``. Turns come in
    the order of their numbers, null first, and equal numbers in that of role and text.
    Returns per conversation:

    - ``gaps``, the numbers missing between the first and the last,
    - ``blank``, ``duplicate`` (role and text came before) and ``truncated`` turns (no closing
      ``.``, ``!`` or ``?``); a turn counts for its first fault only, and a null text is blank,
    - ``illegal``, neighbours whose roles may not follow each other,
    - ``cost`` and ``audit``, the cheapest edits, one letter each.
    """
    said = F.rtrim("text", F.lit(_SPACES))
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))) > 1
    fault = (F.when(F.coalesce(said == "", F.lit(True)), BLANK).when(F.col("again"), DUPLICATE)
             .when(~F.substring(said, -1, 1).isin(".", "!", "?"), TRUNCATED).otherwise(SOUND))
    initial = F.substring("role", 1, 1)
    placed = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), "role", "text").repartition("conv_id")
    marked = _in_order(placed.withColumn("again", again)).select(
        "conv_id", "turn", F.when(initial.isin(*_ROLES), initial).otherwise("?").alias("initial"), fault.alias("fault"))
    names = ["conv_id", *(field.split()[0] for field in _REPORT.split(", "))]
    kinds = [pa.int64()] * 6 + [pa.string()]

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, kind = None, None
        for batch in batches:
            kind, done = batch.schema.field("conv_id").type, []
            for name, *turn in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if current is None or current.name != name:
                    if current is not None:
                        done.append(current.report())
                    current = _Conversation(name)
                current.add(*turn)
            if done:
                yield _batch(done, names, [kind, *kinds])
        if current is not None:
            yield _batch([current.report()], names, [kind, *kinds])

    return marked.mapInArrow(repair, f"conv_id {_kind(turns)}, {_REPORT}")


def _batch(rows: list[tuple], names: list[str], kinds: list[pa.DataType]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)


class _Rebuilt:
    """Applies a conversation's edits while its turns go by."""

    def __init__(self, name: object, audit: str):
        self.name, self.audit, self.at, self.state, self.place = name, audit, 0, 0, 0

    def insertions(self) -> Iterator[tuple]:
        """The empty turns to insert before the next turn."""
        while self.at < len(self.audit) and self.audit[self.at] == "I":
            self.at += 1
            yield self._turn(None, "")

    def turn(self, role: str, text: str) -> Iterator[tuple]:
        yield from self.insertions()
        letter = self.audit[self.at]
        self.at += 1
        if letter != "D":
            yield self._turn(role if letter == "K" else None, text)

    def _turn(self, role: str | None, text: str) -> tuple:
        self.state = _NEXT[self.state] if role is None else _KEPT[role[0]][self.state]
        self.place += 1
        return self.name, self.place, role or _NAMES[self.state], text


def repaired_turns(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """The conversations after their repairs: conv_id, place (from 1), role and text.

    ``repairs`` is what :func:`find_repairs` returned for the same turns. The turns of a
    conversation come one after the other, in order. Inserted turns have an empty text.
    """
    edits = repairs.select("conv_id", "audit", *(F.lit(None).cast(kind).alias(name) for name, kind in (
        ("turn", "long"), ("role", "string"), ("text", "string"))))
    both = edits.unionByName(turns.select(
        "conv_id", F.lit(None).cast("string").alias("audit"), F.col("turn").cast("long").alias("turn"), "role", "text"))
    names = ["conv_id", "place", "role", "text"]

    def rebuild(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, kind = None, None
        for batch in batches:
            kind, rows = batch.schema.field("conv_id").type, []
            for name, audit, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "audit", "role", "text")), strict=True):
                if audit is not None:
                    rows += current.insertions() if current else ()
                    current = _Rebuilt(name, audit)
                else:
                    rows += current.turn(role, text)
            if rows:
                yield _batch(rows, names, [kind, pa.int64(), pa.string(), pa.string()])
        rows = list(current.insertions()) if current else []
        if rows:
            yield _batch(rows, names, [kind, pa.int64(), pa.string(), pa.string()])

    return _in_order(both.repartition("conv_id"), F.col("audit").isNull()).mapInArrow(rebuild, f"conv_id {_kind(turns)}, place long, role string, text string")


def transcript_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's lines ``role:text``, from turns as :func:`repaired_turns` returns them."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state, kind = None, None, None
        names = ["conv_id", "sha256"]
        for batch in batches:
            kind, done = batch.schema.field("conv_id").type, []
            for name, place, role, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if place == 1:
                    if state is not None:
                        done.append((current, state.hexdigest()))
                    current, state = name, hashlib.sha256()
                else:
                    state.update(b"\n")
                state.update(f"{role}:{text}".encode())
            if done:
                yield _batch(done, names, [kind, pa.string()])
        if state is not None:
            yield _batch([(current, state.hexdigest())], names, [kind, pa.string()])

    return repaired.select("conv_id", "place", "role", "text").mapInArrow(digest, f"conv_id {_kind(repaired)}, sha256 string")
