"""The prefix trie against a plain one in Python.  The turns are made up for these tests."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from coverset.llm.prefix_trie import SlotTable, prefix_nodes


def plain_trie(conversations):
    """Node rows by (smallest conversation, depth)."""
    members, ends = defaultdict(list), defaultdict(list)
    for name, turns in sorted(conversations.items()):
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(name)
        ends[tuple(turns)].append(name)
    children = defaultdict(list)
    for path in members:
        if path:
            children[path[:-1]].append(path)
    leaves, saved = {}, {}
    for path in sorted(members, key=len, reverse=True):
        leaves[path] = sum(leaves[c] for c in children[path]) if children[path] else 1
        own = (len(members[path]) - 1) * len(path[-1][1].encode()) if path else 0
        saved[path] = own + sum(saved[c] for c in children[path])
    return {
        (members[p][0], len(p)): (
            members[p[:-1]][0] if p else None, len(members[p]), len(children[p]), leaves[p], saved[p],
            hashlib.sha256(",".join(map(str, ends[p])).encode()).hexdigest())
        for p in members}


@pytest.mark.parametrize("shard_turns", [1, 6, 1000])
def test_nodes_match_a_plain_trie(spark, shard_turns):
    rng = random.Random(5)
    made = {i: [("user" if d % 2 == 0 else "assistant", rng.choice(["", "a", "bé", "ccc"])) for d in range(rng.randint(0, 6))]
            for i in range(60)}
    made |= {100 + i: [("user", "hot")] * 3 for i in range(40)}
    rows = [(c, d, role or None, text or None) for c, turns in made.items() for d, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    named = spark.createDataFrame([(c,) for c in made], "conv_id long")
    got = {(r[0], r[1]): tuple(r[2:]) for r in prefix_nodes(turns, named, shard_turns=shard_turns).collect()}
    assert got == plain_trie(made)


def test_empty_table_and_rows_without_an_id(spark):
    kind = "conv_id long, turn int, role string, text string"
    assert prefix_nodes(spark.createDataFrame([(None, 1, "user", "x")], kind)).count() == 0
    assert prefix_nodes(spark.createDataFrame([], kind)).count() == 0


def test_slots_are_distinct_and_unknown_digests_are_told():
    rng = np.random.default_rng(1)
    a, b = rng.integers(0, 1 << 63, 5000).astype(np.uint64), rng.integers(0, 1 << 63, 5000).astype(np.uint64)
    table = SlotTable(a[:4000], b[:4000])
    assert sorted(table.slots(a[:4000], b[:4000])) == list(range(4000))
    assert (table.slots(a[4000:], b[4000:]) == -1).all()
