"""Groups of near-duplicate documents by min-max hashing.

A document is the set of its runs of a few words (shingles).  Two documents are linked when their
sets' intersection is at least 80 % of their union, and groups are what links connect.

1. A sketch of each text is written once.  Every one of ``HASHES`` hash functions gives two
   values, the smallest and the largest hash of the set, so signatures cost half the hashing of
   plain MinHash.  ``ROWS`` values at a time make a band; documents that share a band are
   candidates.  A pair at the threshold shares none of the bands once in about ten million cases.
2. Texts with equal sets become one node, named by their smallest document id.
3. Each band links its nodes to the smallest of them only, which is enough to join all candidates
   into families: linked documents always lie in one family.
4. Within a family full sets are compared until every pair is either compared or connected.  A
   family beyond ``BLOCK_NODES`` texts is cut into blocks and each pair of blocks is a task of its
   own, so no task's memory grows with the family.
5. The links found there give the groups.

Tables with a row for each text or link are joined by sorting, as a broadcast one would have to fit the
driver's memory.  Only the families that are cut into blocks, one in thousands of texts, are broadcast.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverset.llm.batches import as_text, mixed, slices, window_hashes, words_of
from coverset.llm.components import component_labels
from coverset.session import materialize, shared_dir

HASHES = 100
ROWS = 5
BANDS = 2 * HASHES // ROWS
FACTORS = mixed(np.arange(1, HASHES + 1)) | np.uint64(1)
# One text's place and one shingle's hash share 64 bits while a slice is sorted.
SHINGLE_BITS = 53
TEXTS_AT_ONCE = 1 << (64 - SHINGLE_BITS)
BLOCK_NODES = 4096
BLOCK_SHINGLES = 4 << 20


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(hashes of each text's distinct shingles in order, offsets of the texts in them).

    Words are compared with A-Z in lower case.  A text with fewer than ``size`` words is one
    shingle, a text without words has none.  Takes ``TEXTS_AT_ONCE`` texts at most.
    """
    words = words_of(pc.ascii_lower(texts))
    names = np.fromiter(map(xxhash.xxh64_intdigest, words.vocabulary.to_pylist()), np.uint64, len(words.vocabulary))
    named, owners, counts = names[words.codes], words.owners(), words.counts
    hashes = window_hashes(named, size)
    whole = np.flatnonzero(owners[:len(hashes)] == owners[size - 1:]) if len(hashes) else np.zeros(0, np.int64)
    found, of = [hashes[whole]], [owners[whole]]
    for few in range(1, size):
        short = np.flatnonzero(counts == few)
        runs = named[words.offsets[short][:, None] + np.arange(few)]
        found.append(window_hashes(runs.ravel(), few)[::few])
        of.append(short)
    shift = np.uint64(SHINGLE_BITS)
    keys = np.unique((np.concatenate(of).astype(np.uint64) << shift) | (np.concatenate(found) >> np.uint64(64 - SHINGLE_BITS)))
    offsets = np.searchsorted(keys >> shift, np.arange(len(texts) + 1).astype(np.uint64))
    return keys & ((np.uint64(1) << shift) - np.uint64(1)), offsets


def sketches(texts: pa.Array, size: int) -> pa.Array:
    """A struct for each text: number of shingles, a 128-bit key of the set, and the band hashes.

    Key and bands are null for a text without words.
    """
    texts = as_text(texts)
    counts, keys, bands = [np.zeros(0, np.int64)], [np.zeros((0, 2), np.uint64)], [np.zeros((0, BANDS), np.uint64)]
    for a, b in slices(texts, max_rows=TEXTS_AT_ONCE):
        hashes, offsets = shingle_sets(texts[a:b], size)
        n = np.diff(offsets)
        some = np.flatnonzero(n)
        starts = offsets[some]
        values = np.zeros((len(some), 2 * HASHES), np.uint64)
        key = np.zeros((b - a, 2), np.uint64)
        band = np.zeros((b - a, BANDS), np.uint64)
        if len(some):
            for i, factor in enumerate(FACTORS):
                hashed = ((hashes * factor) >> np.uint64(32)).astype(np.uint32)
                values[:, 2 * i] = np.minimum.reduceat(hashed, starts)
                values[:, 2 * i + 1] = np.maximum.reduceat(hashed, starts)
            key[some, 0] = np.add.reduceat(mixed(hashes), starts)
            key[some, 1] = np.add.reduceat(mixed(hashes + np.uint64(1)), starts)
            for i in range(BANDS):
                band[some, i] = window_hashes(values[:, i * ROWS:(i + 1) * ROWS].ravel(), ROWS)[::ROWS]
        counts.append(n)
        keys.append(key)
        bands.append(band)
    n = np.concatenate(counts)
    none = pa.array(n == 0)
    empty = pa.scalar(None, pa.binary())
    key = pa.FixedSizeBinaryArray.from_buffers(
        pa.binary(16), len(n), [None, pa.py_buffer(np.ascontiguousarray(np.concatenate(keys)))]).cast(pa.binary())
    flat = pa.array(np.concatenate(bands).ravel().view(np.int64))
    lists = pa.ListArray.from_arrays(pa.array(np.arange(len(n) + 1) * BANDS, pa.int32()), flat)
    return pa.StructArray.from_arrays(
        [pa.array(n), pc.if_else(none, empty, key), lists], names=["n_shingles", "set_key", "bands"])


def linked_to(sets: np.ndarray, offsets: np.ndarray, percent: int) -> np.ndarray:
    """For each set, the first set of its group, groups being joined by sufficiently alike sets.

    The most typical set is compared with all others first; then come sets outside the largest
    group.  A set is compared with those that neither were compared before nor are in its group,
    so large groups of near copies need few rounds, and no pair that could join groups is left out.
    """
    n, sizes = len(offsets) - 1, np.diff(offsets)
    items, codes, often = np.unique(sets, return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(n), sizes)
    typical = np.bincount(owner, often[codes], n) / np.maximum(sizes, 1)
    group, waiting = np.arange(n), np.ones(n, dtype=bool)
    marked = np.zeros(len(items), dtype=bool)
    while True:
        members = np.bincount(group[waiting], minlength=n)
        if np.count_nonzero(members) < 2:
            return group
        # Sets of the smallest groups first, the most typical of them before others.
        candidates = np.flatnonzero(waiting)
        pick = candidates[np.lexsort((-typical[candidates], members[group[candidates]]))[0]]
        waiting[pick] = False
        near = (100 * np.minimum(sizes, sizes[pick]) >= percent * np.maximum(sizes, sizes[pick]))
        others = np.flatnonzero(waiting & near & (group != group[pick]))
        if not len(others):
            continue
        marked[codes[offsets[pick]:offsets[pick + 1]]] = True
        if 2 * sizes[others].sum() < len(codes):
            runs = sizes[others]
            ends = np.cumsum(runs)
            at = np.arange(ends[-1]) + np.repeat(offsets[others] - ends + runs, runs)
            shared = np.add.reduceat(marked[codes[at]].astype(np.int64), ends - runs)
        else:
            shared = np.bincount(owner, marked[codes], n)[others].astype(np.int64)
        marked[codes[offsets[pick]:offsets[pick + 1]]] = False
        alike = others[100 * shared >= percent * (sizes[others] + sizes[pick] - shared)]
        if len(alike):
            joined = np.isin(group, np.append(group[alike], group[pick]))
            group[joined] = group[joined].min()


def links_within(table: pa.Table, size: int, percent: int) -> pa.Table:
    """Links (a, b) that connect the alike texts of one task; b is the smallest node of a group."""
    table = table.sort_by("node")
    texts = as_text(table["text"].combine_chunks())
    parts = [shingle_sets(texts[a:b], size) for a, b in slices(texts, max_rows=TEXTS_AT_ONCE)]
    sizes = np.concatenate([np.diff(offsets) for _, offsets in parts])
    group = linked_to(np.concatenate([x for x, _ in parts]), np.concatenate([[0], np.cumsum(sizes)]), percent)
    nodes = table["node"].to_numpy()
    other = group != np.arange(len(group))
    return pa.table({"a": pa.array(nodes[other]), "b": pa.array(nodes[group[other]])})


def near_duplicates(documents: DataFrame, key: str, text: str, size: int = 5, percent: int = 80) -> DataFrame:
    """(key, n_shingles, component_id, kept) for every row of ``documents``.

    ``component_id`` is the smallest key that links reach, the row's own included; ``kept`` marks
    the rows with that key.  ``key`` is an integer column.  Texts without words and null texts are
    linked with nothing.  Rows that repeat a key count as one document with all their texts.  Rows
    without a key keep a null component and stay.  Other columns are ignored; an empty table gives
    an empty result.
    """
    spark = documents.sparkSession
    rows = documents.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text")).withColumn(
        "text_hash", F.xxhash64("text"))

    def sketch(texts: pa.Array) -> pa.Array:
        return sketches(texts, size)

    folder = shared_dir(spark, "document-sketches")
    sketched = F.arrow_udf(sketch, "n_shingles long, set_key binary, bands array<long>")(F.col("text"))
    rows.select("doc", "text_hash", sketched.alias("s")).select("doc", "text_hash", "s.*").write.parquet(folder)
    written = spark.read.parquet(folder)

    nodes = written.where("set_key is not null and doc is not null").groupBy("set_key").agg(
        F.min(F.struct("doc", "text_hash", "n_shingles", "bands")).alias("s")).select(
        "set_key", F.col("s.doc").alias("node"), "s.text_hash", "s.n_shingles", "s.bands")
    nodes = materialize(nodes)
    bands = nodes.select("node", F.posexplode("bands").alias("band", "value"))
    hubs = bands.groupBy("band", "value").agg(F.min("node").alias("hub"), F.count(F.lit(1)).alias("n")).where("n > 1")
    candidates = bands.join(hubs.hint("merge"), ["band", "value"]).where("node <> hub").select(
        F.col("node").alias("a"), F.col("hub").alias("b")).distinct()
    families = component_labels(candidates).withColumnRenamed("label", "family")

    members = nodes.join(families.hint("merge"), "node").select("node", "text_hash", "n_shingles", "family")
    blocks = members.groupBy("family").agg(F.greatest(
        F.ceil(F.count(F.lit(1)) / BLOCK_NODES), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)).alias("blocks")).where("blocks > 1")
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    other = F.explode(F.filter(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1),
                               lambda i: (i != own) | (F.col("blocks") == 1)))
    cut = members.join(F.broadcast(blocks), "family", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1).cast("long")))
    placed = cut.select("node", "text_hash", "family", own.alias("own"), other.alias("other")).select(
        "node", "text_hash", "family", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))

    def link(table: pa.Table) -> pa.Table:
        return links_within(table, size, percent)

    texts = rows.join(placed.hint("merge"), (rows["doc"] == placed["node"]) & (rows["text_hash"] == placed["text_hash"])).select(
        "node", "text", "family", "low", "high")
    links = texts.groupBy("family", "low", "high").applyInArrow(link, "a long, b long")
    groups = component_labels(links).withColumnRenamed("label", "group")

    named = nodes.select("set_key", "node").join(groups.hint("merge"), "node", "left").select(
        "set_key", F.coalesce("group", "node").alias("group"))
    component = F.coalesce("group", "doc")
    return written.select("doc", "n_shingles", "set_key").join(named.hint("merge"), "set_key", "left").select(
        F.col("doc").alias(key), "n_shingles", F.when(F.col("doc").isNotNull(), component).alias("component_id"),
        F.coalesce(F.col("doc") == component, F.lit(True)).alias("kept"))
