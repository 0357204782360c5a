"""The trie of conversation prefixes: how many conversations begin alike, and what caching them saves.

A node is a distinct sequence of first turns.  Spark gives every prefix a 128-bit digest, which is the
exclusive or of its turns' hashes by position, and counts the conversations of each digest.  Sums over
subtrees are then taken shard by shard: a minimal perfect hash gives the shard's digests the slots of
flat arrays, and each depth in turn, deepest first, adds its nodes' sums to their parents' slots.

A shard holds whole subtrees.  Nodes that too many turns pass through stay out of the shards; they form
the trunk, which has at most ``TRUNK_SHARE`` nodes at each depth and takes the subtrees' sums at last.
So a first turn that a third of all conversations share burdens no task more than another.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coverset.llm.batches import mixed
from coverset.llm.streams import joined_sha256
from coverset.session import stored

# Turns below a node from which on it belongs to the trunk: this many, or this part of all turns.
SHARD_TURNS = 1 << 13
TRUNK_SHARE = 1 << 16
# Places for each digest of a level of the hash.
SPACE = 1.5


class SlotTable:
    """A minimal perfect hash of distinct 128-bit digests (a, b): each has one of the slots 0 to n - 1.

    Every level hashes the digests that are left; those alone at their place get the next slots.  The
    digest is kept at its slot, so one that is not in the table is told from those that are.
    """

    def __init__(self, a: np.ndarray, b: np.ndarray):
        self.levels: list[np.ndarray] = []
        left, given = np.arange(len(a)), 0
        slots = np.zeros(len(a), dtype=np.int64)
        while len(left):
            size = max(2, int(SPACE * len(left)))
            place = self.places(a[left], b[left], len(self.levels), size)
            alone = np.bincount(place, minlength=size) == 1
            self.levels.append(np.where(alone, given + np.cumsum(alone) - 1, -1))
            slots[left] = self.levels[-1][place]
            given += int(alone.sum())
            left = left[~alone[place]]
        self.a, self.b = np.zeros_like(a), np.zeros_like(b)
        self.a[slots], self.b[slots] = a, b

    @staticmethod
    def places(a: np.ndarray, b: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mixed(a + mixed(b + np.uint64(level))) % np.uint64(size)).astype(np.int64)

    def slots(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The slot of each digest, -1 for one that the table lacks."""
        found, left = np.full(len(a), -1, dtype=np.int64), np.arange(len(a))
        for number, level in enumerate(self.levels):
            slot = level[self.places(a[left], b[left], number, len(level))]
            found[left[slot >= 0]] = slot[slot >= 0]
            left = left[slot < 0]
        if len(self.a):
            found[(self.a[found] != a) | (self.b[found] != b)] = -1
        return found


SUMMED = """a long, b long, parent_a long, parent_b long, conversation long, depth int, parent long, n_convs long,
n_children long, n_leaves long, saved long"""


def summed(nodes: pa.Table) -> pa.Table:
    """Nodes with the sums over their subtrees, as far as these are among ``nodes``.

    ``children``, ``leaves`` and ``saved`` start with what lies in other shards.
    """
    column = {name: nodes[name].to_numpy() for name in nodes.column_names if name != "parent"}
    a, b, above_a, above_b = (column[c].view(np.uint64) for c in ("a", "b", "parent_a", "parent_b"))
    table = SlotTable(a, b)
    slot, n = table.slots(a, b), len(a)

    def scattered(values: np.ndarray) -> np.ndarray:
        out = np.zeros(n, dtype=np.int64)
        out[slot] = values
        return out

    depth = scattered(column["depth"])
    # A root's parent digest is its own.
    above = scattered(np.where(column["depth"] > 0, table.slots(above_a, above_b), -1))
    inner = above >= 0
    children = scattered(column["children"]) + np.bincount(above[inner], minlength=n)
    leaves = scattered(column["leaves"]) + (children == 0)
    saved = scattered(column["saved"]) + scattered((column["n_convs"] - 1) * column["bytes"])
    order = np.flatnonzero(inner)
    order = order[np.argsort(-depth[order], kind="stable")]
    for level in np.split(order, np.flatnonzero(np.diff(depth[order])) + 1):
        np.add.at(leaves, above[level], leaves[level])
        np.add.at(saved, above[level], saved[level])
    names = scattered(column["conversation"])
    given = nodes["parent"].combine_chunks()
    parent = np.where(above[slot] >= 0, names[above[slot]], given.fill_null(0).to_numpy(zero_copy_only=False))
    unknown = (above[slot] < 0) & given.is_null().to_numpy(zero_copy_only=False)
    return pa.table({
        **{c: nodes[c] for c in ("a", "b", "parent_a", "parent_b", "conversation", "depth")},
        "parent": pa.array(parent, mask=unknown), "n_convs": nodes["n_convs"],
        "n_children": children[slot], "n_leaves": leaves[slot], "saved": saved[slot]})


def prefixes(turns: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """One row for each conversation and depth: the digests of the prefix and of the one before it."""
    said = F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))
    rows = turns.select(
        F.col(conversation).cast("long").alias("conversation"), F.col(turn).alias("turn"),
        F.xxhash64(*said).alias("first"), F.xxhash64(F.lit(1), *said).alias("second"),
        F.octet_length(said[1]).cast("long").alias("bytes"))
    order = Window.partitionBy("conversation").orderBy(F.col("turn").asc_nulls_first(), "first", "second")
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = rows.withColumn("depth", F.row_number().over(order)).withColumns({
        "own_a": F.xxhash64("first", "second", "depth"), "own_b": F.xxhash64(F.lit(1), "first", "second", "depth")})
    summed_up = placed.select(
        "*", F.bit_xor("own_a").over(upto).alias("a"), F.bit_xor("own_b").over(upto).alias("b"),
        F.count(F.lit(1)).over(Window.partitionBy("conversation")).alias("size"))
    return summed_up.select(
        "conversation", "depth", "a", "b", F.col("a").bitwiseXOR(F.col("own_a")).alias("parent_a"),
        F.col("b").bitwiseXOR(F.col("own_b")).alias("parent_b"), "bytes", "size")


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None, conversation: str = "conv_id",
                 turn: str = "turn", role: str = "role", text: str = "text", shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row for each distinct prefix of the conversations, the empty one included.

    (conv_id, depth) names a node by its smallest conversation and its number of turns; parent_conv_id is
    the parent's smallest conversation.  n_convs counts the conversations that begin so, n_children the
    distinct next turns, n_leaves the childless nodes of the subtree; saved_tokens is the text, in bytes,
    that a prefix cache saves there; ends_sha256 hashes the ids of the conversations that end here.

    ``conversation`` is an integer column.  Turns without a number come first, those with equal numbers
    are ordered by a hash; null roles and texts count as empty, repeated rows as turns of their own.
    Conversations without turns are known from ``conversations``, a table with the same id column.  Rows
    without an id are passed over.  Without any conversation the result is empty.
    """
    steps = stored(prefixes(turns.where(F.col(conversation).isNotNull()), conversation, turn, role, text), "prefixes")
    ends = steps.where("depth = size").select("conversation", "a", "b", "size")
    if conversations is not None:
        named = conversations.select(F.col(conversation).cast("long").alias("conversation")).where("conversation is not null")
        ends = named.distinct().join(ends, "conversation", "left").fillna(0)
    zero = F.lit(0).cast("long")
    root = ends.groupBy().agg(
        F.min("conversation").alias("conversation"), F.lit(0).alias("depth"), zero.alias("parent_a"), zero.alias("parent_b"),
        zero.alias("bytes"), F.count(F.lit(1)).alias("n_convs"), F.sum("size").alias("turns")).select(
        zero.alias("a"), zero.alias("b"), "*").where("n_convs > 0")
    grouped = steps.groupBy("a", "b").agg(
        F.min("conversation").alias("conversation"), F.max("depth").alias("depth"), F.max("parent_a").alias("parent_a"),
        F.max("parent_b").alias("parent_b"), F.max("bytes").alias("bytes"), F.count(F.lit(1)).alias("n_convs"),
        F.sum("size").alias("turns"))
    nodes = stored(root.unionByName(grouped), "prefix-nodes")

    total = nodes.where("depth = 0").agg(F.sum("turns")).first()[0] or 0
    most = max(shard_turns, total // TRUNK_SHARE)
    in_trunk = (F.col("turns") > most) | (F.col("depth") == 0)
    trunk, others = nodes.where(in_trunk), nodes.where(~in_trunk)
    above = trunk.select(F.col("a").alias("parent_a"), F.col("b").alias("parent_b"), F.col("conversation").alias("parent"))
    others = others.join(above, ["parent_a", "parent_b"], "left")
    # A subtree's top is the first node on its conversations' way that is not in the trunk.
    tops = others.where("parent is not null").select("a", "b", F.xxhash64("a", "b").alias("top"))
    shard = F.pmod("top", F.lit(total // most + 1))
    shards = steps.join(tops, ["a", "b"]).select("conversation", shard.alias("shard"))
    sums = [zero.alias(c) for c in ("children", "leaves", "saved")]
    below = stored(others.select("*", *sums).join(shards, "conversation").drop("turns").groupBy("shard").applyInArrow(
        summed, SUMMED), "prefix-sums")
    hanging = below.where("parent is not null").join(above.drop("parent"), ["parent_a", "parent_b"], "left_semi").groupBy(
        F.col("parent_a").alias("a"), F.col("parent_b").alias("b")).agg(
        F.count(F.lit(1)).alias("children"), F.sum("n_leaves").alias("leaves"), F.sum("saved").alias("saved"))
    top = trunk.drop("turns").withColumn("parent", F.lit(None).cast("long")).join(hanging, ["a", "b"], "left").fillna(
        0, ["children", "leaves", "saved"]).groupBy().applyInArrow(summed, SUMMED)

    node = F.concat_ws(",", "a", "b")
    ended = joined_sha256(ends.select(node.alias("node"), "conversation"), "node", "conversation", "conversation", ",", "ends")
    return below.unionByName(top).withColumn("node", node).join(ended, "node", "left").select(
        F.col("conversation").alias("conv_id"), F.col("depth").cast("long").alias("depth"),
        F.col("parent").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", F.col("saved").alias("saved_tokens"),
        F.coalesce("ends", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))
