"""URL rules and an exact membership filter for listed URL keys.

Millions of listed keys fit into a cascade of Bloom filters.  The first level holds the listed
keys; the second holds the unlisted keys of the corpus that the first lets through by mistake; the
third the listed keys that the second lets through, and so on until no key is mistaken.  A key is
listed if the first level that lacks it has an even number.  As the levels are built over all keys
of the corpus, the answer is exact for each of them, and pages are judged where they are read.
Where a cascade would outgrow a task's memory, keys are dealt into parts with a cascade each.
(Larisch et al., "CRLite", 2017, use the same structure for certificates.)
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverset.llm.batches import mixed
from coverset.session import materialize, shared_dir

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
# Share of the other keys that a level after the first may let through.
LATER_MISTAKES = 0.25


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z in lower case; else empty."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), PARTS, 1), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), PARTS, 2)


@dataclass(frozen=True)
class Rule:
    """A verdict for a host with its subdomains and for the paths that start with ``path``."""

    verdict: str
    host: str
    path: str


def fitting_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """A struct of ``rule`` (host and path) and ``verdict`` of the longest rule that fits, else null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for r in sorted(rules, key=lambda r: len(r.host) + len(r.path)):
        fits = ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
        found = F.when(fits, F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))).otherwise(found)
    return found


@dataclass
class Level:
    """One Bloom filter: ``words`` hold its bits, ``hashes`` are set for each key.

    Every level hashes keys anew by its ``number``, so a key mistaken by one is rarely mistaken by
    the next.
    """

    number: int
    words: np.ndarray
    hashes: int

    def bits(self, a: np.ndarray, b: np.ndarray) -> Iterator[np.ndarray]:
        """The place of each key's bit, for one hash after another."""
        first, step = mixed(a + np.uint64(self.number)), mixed(b + np.uint64(self.number))
        for i in range(self.hashes):
            yield (first + np.uint64(i) * step) % np.uint64(64 * len(self.words))

    def has(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        out = np.ones(len(a), dtype=bool)
        for bit in self.bits(a, b):
            out &= (self.words[(bit >> np.uint64(6)).astype(np.int64)] >> (bit & np.uint64(63))) & np.uint64(1) == 1
        return out


def key_hashes(key: Column) -> tuple[Column, Column]:
    """Two independent hashes of a key, from which all bit places follow."""
    return F.xxhash64(key), F.xxhash64(F.lit(1), key)


def unsigned(column: pa.Array) -> np.ndarray:
    return column.to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)


def bits_per_key(mistakes: float) -> float:
    return -math.log(mistakes) / math.log(2) ** 2


def bloom_level(number: int, keys: DataFrame, count: int, mistakes: float) -> Level:
    """A filter for ``count`` keys (a, b) that lets through a share of ``mistakes`` of all others.

    Tasks combine their bits, and the filter itself is all that reaches the driver.
    """
    words = max(1, math.ceil(count * bits_per_key(mistakes) / 64))
    level = Level(number, np.zeros(words, dtype=np.uint64), max(1, round(-math.log2(mistakes))))

    def set_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.unique(np.concatenate([*level.bits(unsigned(batch.column(0)), unsigned(batch.column(1)))]))
            word, starts = np.unique(bits >> np.uint64(6), return_index=True)
            values = np.uint64(1) << (bits & np.uint64(63))
            yield pa.record_batch({"word": pa.array(word.astype(np.int64)), "bits": pa.array(
                (np.bitwise_or.reduceat(values, starts) if len(starts) else values).view(np.int64))})

    found = keys.select("a", "b").mapInArrow(set_bits, "word long, bits long").groupBy("word").agg(
        F.bit_or("bits").alias("bits")).toPandas()
    level.words[found["word"].to_numpy(dtype=np.int64)] = found["bits"].to_numpy(dtype=np.int64).view(np.uint64)
    return level


@dataclass
class Cascade:
    levels: list[Level]

    def lists(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether each key is listed; exact for the keys that the cascade was built over."""
        listed = np.zeros(len(a), dtype=bool)
        open_ = np.arange(len(a))
        for i, level in enumerate(self.levels):
            open_ = open_[level.has(a[open_], b[open_])]
            listed[open_] = i % 2 == 0
        return listed


def in_cascade(spark, cascade: Cascade, a: Column, b: Column) -> Column:
    shared = spark.sparkContext.broadcast(cascade)

    def lists(first: pa.Array, second: pa.Array) -> pa.Array:
        return pa.array(shared.value.lists(unsigned(first), unsigned(second)))

    return F.arrow_udf(lists, "boolean")(a, b)


def part_of(a: Column, parts: int) -> Column:
    return F.pmod(a, F.lit(parts)).cast("int")


def filter_cascade(keys: DataFrame, key: str, listed: str, max_bytes: int = 64 << 20) -> list[Cascade]:
    """The cascades for all keys of a corpus; column ``listed`` says which of them are listed.

    A key that occurs several times is listed if any of its rows says so; null keys and null flags
    count as the empty key and as unlisted.  A cascade takes about ``max_bytes``, enough for some 30
    million listed keys; more keys are dealt into as many parts as they need, by ``part_of``.
    """
    a, b = key_hashes(F.coalesce(key, F.lit("")))
    universe = materialize(keys.select(a.alias("a"), b.alias("b"), F.coalesce(listed, F.lit(False)).alias("listed"))
                           .groupBy("a", "b").agg(F.max("listed").alias("listed")))
    sizes = dict(universe.groupBy("listed").count().collect())
    count, others = sizes.get(True, 0), sizes.get(False, 0)
    mistakes = min(0.5, max(math.sqrt(0.5) * count / others, 1e-6)) if others else 0.5
    later = (mistakes * others + LATER_MISTAKES * count) / (1 - LATER_MISTAKES)
    size = (count * bits_per_key(mistakes) + later * bits_per_key(LATER_MISTAKES)) / 8
    parts = max(1, math.ceil(size / max_bytes)) if count else 1
    if parts == 1:
        return [cascade_of(universe, mistakes)]
    dealt = shared_dir(keys.sparkSession, "filter-keys")
    universe.withColumn("part", part_of(F.col("a"), parts)).repartition("part", F.pmod("b", F.lit(16))).write.partitionBy("part").parquet(dealt)
    own = keys.sparkSession.read.schema("a long, b long, listed boolean, part int").parquet(dealt)
    return [cascade_of(own.where(F.col("part") == i).drop("part"), mistakes) for i in range(parts)]


def cascade_of(universe: DataFrame, mistakes: float) -> Cascade:
    """Levels for the distinct keys (a, b, listed), the first letting through a share of ``mistakes``."""
    inside, outside = universe.where("listed").drop("listed"), universe.where("not listed").drop("listed")
    count = inside.count()
    levels: list[Level] = []
    while count:
        levels.append(bloom_level(len(levels), inside, count, mistakes))
        passed = in_cascade(universe.sparkSession, Cascade(levels[-1:]), F.col("a"), F.col("b"))
        inside, outside = materialize(outside.where(passed)), inside
        count, mistakes = inside.count(), LATER_MISTAKES
    return Cascade(levels)


def judged(urls: DataFrame, url: str, rules: list[Rule], cascades: list[Cascade]) -> DataFrame:
    """``urls`` with ``host``, ``path``, ``rule`` and ``verdict`` (``allow`` or ``block``).

    The longest fitting rule decides; without one, a listed key (host and path) is blocked.  Null
    URLs and such without ``://`` have empty parts.  Columns of these names are replaced.  With several
    cascades, the URLs are read once for each, so that a task holds one cascade only.
    """
    rows = urls.select(F.struct("*").alias("row"), host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    a, b = key_hashes(F.concat("host", "path"))
    parts = [
        (rows if len(cascades) == 1 else rows.where(part_of(a, len(cascades)) == i)).withColumn(
            "listed", in_cascade(urls.sparkSession, cascade, a, b))
        for i, cascade in enumerate(cascades)]
    found = reduce(DataFrame.union, parts).withColumn("fitting", fitting_rule(F.col("host"), F.col("path"), rules))
    kept = [F.col("row")[c].alias(c) for c in urls.columns if c not in ("host", "path", "rule", "verdict")]
    verdict = F.coalesce("fitting.verdict", F.when(F.col("listed"), "block").otherwise("allow"))
    return found.select(*kept, "host", "path", F.col("fitting.rule").alias("rule"), verdict.alias("verdict"))
