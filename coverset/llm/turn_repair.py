"""Cheapest repair of the turn structure of conversations.

A sound conversation is an optional system turn followed by pairs of a user and an assistant turn,
or nothing.  Turns are read by a generalised LR parser for that grammar.  Its stacks share what
lies below their tops, and every turn may be kept, given another role or deleted, with missing
turns inserted before it.  Stacks with equal tops are merged into the one with the smallest (cost,
edits): in this grammar the top alone decides what may follow.  A handful of stacks are left after
each turn, and their next step depends only on how they differ, so steps are worked out once and
looked up afterwards.

Edits are the letters K (keep), R (change the role), D (delete) and I (insert an empty turn).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import batched, chain, groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coverset.llm.streams import joined_sha256

# Conversation -> system? pairs | nothing; pairs -> pairs pair | pair.  Letters are role initials.
GRAMMAR = (("Z", "C"), ("C", ""), ("C", "T"), ("C", "sT"), ("T", "ua"), ("T", "Tua"))
ROLES = {"s": "system", "u": "user", "a": "assistant"}
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
# Whatever one stack may read next, any other can after one more deletion (of a system turn) and one
# more insertion at most, so a stack that costs more than that above the cheapest one never wins.
LEEWAY = DELETE + INSERT
BLANK_FAULTS = ("blank", "duplicate")
BLANKS = " \t\n\x0b\x0c\r"
ROWS_AT_ONCE = 4096

Stack = tuple  # (state, stack below); a state is a set of (production, place in it)


@lru_cache(maxsize=None)
def closed(items: frozenset) -> frozenset:
    """The items with all productions that may start at them."""
    found, waiting = set(items), list(items)
    while waiting:
        production, place = waiting.pop()
        for i, (left, _) in enumerate(GRAMMAR):
            if GRAMMAR[production][1][place:place + 1] == left and (i, 0) not in found:
                found.add((i, 0))
                waiting.append((i, 0))
    return frozenset(found)


@lru_cache(maxsize=None)
def after(state: frozenset, symbol: str) -> frozenset:
    """The state that follows ``state`` on a symbol; empty if none does."""
    return closed(frozenset((p, i + 1) for p, i in state if GRAMMAR[p][1][i:i + 1] == symbol))


START: Stack = (closed(frozenset({(0, 0)})), None)


def reduced(stack: Stack) -> Iterator[Stack]:
    """The stack and all that reductions make of it."""
    yield stack
    for production, place in stack[0]:
        left, right = GRAMMAR[production]
        if place == len(right) and left != "Z":
            below = stack
            for _ in right:
                below = below[1]
            yield from reduced((after(below[0], left), below))


def shifted(stack: Stack, initial: str) -> Stack | None:
    """The stack after a turn with this role initial, or None where the grammar has none there."""
    for s in reduced(stack):
        if state := after(s[0], initial):
            return state, s
    return None


def complete(stack: Stack) -> bool:
    return any((0, 1) in s[0] for s in reduced(stack))


class Way(NamedTuple):
    """How a stack came from one of those before: turns inserted, the edit, and a changed role."""

    before: int
    inserted: str
    edit: str
    role: str


class Step(NamedTuple):
    """The stacks after a turn as (stack, cost above the cheapest, rank of edits), and their ways."""

    stacks: tuple
    ways: tuple[Way, ...]


def with_insertions(stacks: tuple) -> list[tuple]:
    """(cost, rank, edits, inserted, before, stack) for all tops that insertions reach, best first."""
    best: dict[frozenset, tuple] = {}
    waiting = [(cost, rank, "", "", i, stack) for i, (stack, cost, rank) in enumerate(stacks)]
    while waiting:
        waiting.sort(key=lambda x: x[:3])
        found = waiting.pop(0)
        if found[5][0] in best:
            continue
        best[found[5][0]] = found
        cost, rank, edits, inserted, i, stack = found
        waiting += [(cost + INSERT, rank, edits + "I", inserted + r, i, s) for r in "ua" if (s := shifted(stack, r))]
    return list(best.values())


@lru_cache(maxsize=1 << 16)
def step(stacks: tuple, initial: str, fault: str | None) -> Step:
    """All stacks after one more turn, equal tops merged."""
    best: dict[frozenset, tuple] = {}

    def enter(cost: int, rank: int, edits: str, stack: Stack | None, way: Way) -> None:
        if stack and (stack[0] not in best or (cost, rank, edits) < best[stack[0]][:3]):
            best[stack[0]] = cost, rank, edits, stack, way

    for cost, rank, edits, inserted, i, stack in with_insertions(stacks):
        enter(cost + DELETE, rank, edits + "D", stack, Way(i, inserted, "D", ""))
        if fault not in BLANK_FAULTS:
            stays = cost + TRUNCATED * (fault == "truncated")
            enter(stays, rank, edits + "K", shifted(stack, initial), Way(i, inserted, "K", ""))
            for r in "ua":
                enter(stays + REROLE, rank, edits + "R", shifted(stack, r), Way(i, inserted, "R", r))
    least = min(x[0] for x in best.values())
    found = sorted((x for x in best.values() if x[0] <= least + LEEWAY), key=lambda x: x[:3])
    ranks = {edits: n for n, edits in enumerate(sorted({x[1:3] for x in found}))}
    return Step(tuple((x[3], x[0] - least, ranks[x[1:3]]) for x in found), tuple(x[4] for x in found))


def repaired(turns: Iterator[tuple]) -> Iterator[tuple]:
    """(turn or None, edit, role or None) in order, for turns (initial, fault, ...) of a conversation.

    Edits are passed on as soon as all stacks agree on them, so few turns are held at a time.
    """
    stacks: tuple = ((START, 0, 0),)
    held: list[tuple] = []
    steps: list[Step] = []

    def decided(last: int) -> Iterator[tuple]:
        """The edits of all held turns, for the stack at ``last`` after them."""
        ways = []
        for s in reversed(steps):
            ways.append(s.ways[last])
            last = ways[-1].before
        for turn, way in zip(held, reversed(ways)):
            yield from ((None, "I", ROLES[r]) for r in way.inserted)
            yield turn, way.edit, ROLES.get(way.role)

    for turn in turns:
        now = step(stacks, turn[0], turn[1])
        sources = {way.before for way in now.ways}
        if held and len(sources) == 1:
            yield from decided(sources.pop())
            held.clear()
            steps.clear()
        held.append(turn)
        steps.append(now)
        stacks = now.stacks
    last = min((x for x in with_insertions(stacks) if complete(x[5])), key=lambda x: x[:3])
    yield from decided(last[4])
    yield from ((None, "I", ROLES[r]) for r in last[3])


def with_faults(turns: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """Turns in order with their first fault, and marks for what the order shows.

    Nulls in role and text are read as one space.  Turns with equal numbers are ordered by role and
    text; those without a number come first.
    """
    rows = turns.select(
        F.col(conversation).alias("conversation"), F.col(turn).cast("long").alias("turn"),
        F.coalesce(role, F.lit(" ")).alias("role"), F.coalesce(text, F.lit(" ")).alias("text"))
    order = Window.partitionBy("conversation").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    same = Window.partitionBy("conversation", "role", "text")
    last = F.right(F.rtrim("text", F.lit(BLANKS)), F.lit(1))
    initial = F.substring("role", 1, 1)
    pair = F.concat(F.lag(initial).over(order), initial)
    placed = rows.select(
        "*", F.row_number().over(order).alias("place"),
        F.coalesce(~pair.isin("su", "ua", "au"), F.lit(False)).alias("illegal"),
        (F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.lag("turn").over(order))).alias("new_turn"))
    return placed.select(
        "conversation", "place", "turn", "role", "text", "illegal", "new_turn",
        F.when(last == "", "blank").when(F.col("place") > F.min("place").over(same), "duplicate")
        .when(~last.isin(".", "!", "?"), "truncated").alias("fault"))


EDITED = "step long, edit string, turn long, role string, text string, fault string, illegal boolean, new_turn boolean"
EDIT_COLUMNS = ["conversation", *(c.split()[0] for c in EDITED.split(", "))]


def repaired_turns(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                   text: str = "text") -> DataFrame:
    """One row for each edit of the cheapest repair of every conversation, numbered by ``step``.

    ``role`` and ``text`` are those after the edit; deleted turns (D) have none, inserted ones (I) an
    empty text.  ``fault`` is ``blank``, ``duplicate`` (role and text came before), ``truncated`` (no
    ``.``, ``!`` or ``?`` at the end) or null; blank and duplicate turns are always deleted.  Of
    equally cheap repairs the one whose edits come first in ASCII order is taken.  Rows without a
    conversation form one of their own; an empty table gives an empty result.
    """
    rows = with_faults(turns, conversation, turn, role, text)
    key = rows.schema["conversation"].dataType.simpleString()
    ordered = rows.repartition("conversation").sortWithinPartitions("conversation", "place").select(
        F.substring("role", 1, 1).alias("initial"), "fault", "conversation", "turn", "role", "text", "illegal", "new_turn")

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        kinds = [first.column("conversation").type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(),
                 pa.string(), pa.bool_(), pa.bool_()]

        def edits() -> Iterator[tuple]:
            read = (row for b in chain([first], batches) for row in zip(*(c.to_pylist() for c in b.columns)))
            for name, group in groupby(read, key=lambda row: row[2]):
                for n, (row, edit, changed) in enumerate(repaired(group)):
                    if row is None:
                        yield name, n, edit, None, changed, "", None, False, False
                    elif edit == "D":
                        yield name, n, edit, row[3], None, None, row[1], *row[6:]
                    else:
                        yield name, n, edit, row[3], changed or row[4], row[5], row[1], *row[6:]

        for some in batched(edits(), ROWS_AT_ONCE):
            yield pa.record_batch([pa.array(c, kind) for c, kind in zip(zip(*some), kinds)], names=EDIT_COLUMNS)

    return ordered.mapInArrow(repair, f"conversation {key}, {EDITED}")


def edit_cost(edit: Column, fault: Column) -> Column:
    cost = F.when(edit == "R", REROLE).when(edit == "D", DELETE).when(edit == "I", INSERT).otherwise(0)
    return cost + F.when((edit != "D") & fault.eqNullSafe("truncated"), TRUNCATED).otherwise(0)


def repair_summary(edits: DataFrame) -> DataFrame:
    """One row per conversation of ``repaired_turns``: faults, cost, edits and a hash of the result.

    ``gaps`` counts turn numbers missing between the smallest and the largest; ``illegal`` counts
    neighbouring turns that no sound conversation has.
    """
    in_order = F.array_sort(F.collect_list(F.struct("step", "edit")))
    counts = [F.count_if(F.col("fault") == fault).alias(fault) for fault in ("blank", "duplicate", "truncated")]
    sums = edits.groupBy("conversation").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_if("new_turn"), F.lit(0)).alias("gaps"),
        *counts, F.count_if("illegal").alias("illegal"),
        F.sum(edit_cost(F.col("edit"), F.col("fault"))).cast("long").alias("cost"),
        F.array_join(F.transform(in_order, lambda e: e["edit"]), "").alias("audit"))
    turns = edits.where("edit <> 'D'").select("conversation", "step", F.concat("role", F.lit(":"), "text").alias("turn"))
    return sums.join(joined_sha256(turns, "conversation", "step", "turn", "\n", "repaired_sha256"), "conversation", "left")
