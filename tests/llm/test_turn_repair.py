"""Repairs against a search of all edits.  The turns are made up for these tests."""

import hashlib
import itertools
import random
import re

import pytest

from coverset.llm.turn_repair import repair_summary, repaired, repaired_turns

SOUND = re.compile(r"(s?(ua)+)?")
INSERTED = ["", "u", "a", "ua", "au"]


def cheapest(turns):
    """(cost, edits) by trying every edit of every turn with up to two insertions between turns."""
    options = []
    for initial, fault in turns:
        extra = 3 * (fault == "truncated")
        found = [(4, "D", "")]
        if fault not in ("blank", "duplicate"):
            found += [(extra, "K", initial), (3 + extra, "R", "u"), (3 + extra, "R", "a")]
        options.append([(c + 3 * len(i), "I" * len(i) + e, i + out) for c, e, out in found for i in INSERTED])
    options.append([(3 * len(i), "I" * len(i), i) for i in INSERTED])
    best = None
    for parts in itertools.product(*options):
        made = sum(p[0] for p in parts), "".join(p[1] for p in parts)
        if (best is None or made < best) and SOUND.fullmatch("".join(p[2] for p in parts)):
            best = made
    return best


def cost_of(turns, edits):
    total, rows = 0, iter(turns)
    for e in edits:
        total += {"K": 0, "R": 3, "D": 4, "I": 3}[e]
        if e != "I" and next(rows)[1] == "truncated" and e != "D":
            total += 3
    return total


def test_repairs_are_the_cheapest_and_first_of_equals():
    rng = random.Random(7)
    for _ in range(120):
        turns = [(rng.choice("suax"), rng.choice([None, None, "truncated", "blank"])) for _ in range(rng.randint(0, 3))]
        edits = "".join(e for _, e, _ in repaired(iter(turns)))
        assert (cost_of(turns, edits), edits) == cheapest(turns), turns


def test_long_conversations_are_passed_on_as_they_are_read():
    read = 0

    def turns():
        nonlocal read
        for i in range(5000):
            read += 1
            yield "ua"[i % 2], None

    first = next(iter(repaired(turns())))
    assert first[1] == "K" and read < 10


@pytest.fixture(scope="module")
def summary(spark):
    rows = [
        (1, 0, "system", "Be brief.", 0), (1, 1, "user", "Hi!", 0), (1, 1, "user", "Hi!", 0), (1, 2, "assistant", "Hello.", 0),
        (2, None, "user", "Well?", 0), (2, 3, "assistant", "It is", 0), (2, 7, "user", None, 0),
        (3, 0, None, "Who?", 0), (None, 0, "assistant", "x.", 0)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, fault int")
    return {r["conversation"]: r for r in repair_summary(repaired_turns(turns)).collect()}


def test_summary_of_nulls_copies_and_gaps(summary):
    def sha(text):
        return hashlib.sha256(text.encode()).hexdigest()

    one, two, three = summary[1], summary[2], summary[3]
    assert (one["audit"], one["cost"], one["duplicate"], one["illegal"], one["gaps"]) == ("KKDK", 4, 1, 1, 0)
    assert one["repaired_sha256"] == sha("system:Be brief.\nuser:Hi!\nassistant:Hello.")
    assert (two["audit"], two["cost"], two["blank"], two["truncated"], two["gaps"]) == ("KKD", 7, 1, 1, 3)
    assert (three["audit"], three["cost"]) == ("D", 4) and three["repaired_sha256"] is None
    assert summary[None]["audit"] == "IK"


def test_empty_table(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert repair_summary(repaired_turns(turns)).count() == 0
