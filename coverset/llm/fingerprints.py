"""Bottom-k sketches of documents: small fingerprints that tell how alike texts are.

A text is the set of its runs of five words.  Its sketch holds the ``k`` smallest 64-bit hashes of
that set in order.  Sketches of parts merge into the sketch of the whole, and two of them estimate
how much the sets share, how much of one lies in the other, and how many members a set has.  A set
with fewer than ``k`` members is held whole, and its figures are exact.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SIZE = 5
K = 128
SPACE = "[\\x20\\x09-\\x0D]+"
LOWEST = -(1 << 63)


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` mentions it."""
    return F.transform(F.array(value), use)[0]


def smallest(hashes: Column, k: int) -> Column:
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, k)


def sketch(text: Column, size: int = SIZE, k: int = K) -> Column:
    """The sketch of each text.  Texts shorter than ``size`` words count as one run; null texts and
    texts without words have an empty sketch."""
    def runs(words: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(words) - size, F.lit(0)))
        hashes = F.transform(starts, lambda i: F.xxhash64(*[F.get(words, i + j) for j in range(size)]))
        return F.when(F.size(words) > 0, hashes).otherwise(F.array().cast("array<bigint>"))

    words = F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), "")
    return smallest(let(F.transform(words, lambda w: F.xxhash64(w)), runs), k)


def merged(a: Column, b: Column, k: int = K) -> Column:
    """The sketch of the union of two sets."""
    return smallest(F.concat(a, b), k)


def merged_by(df: DataFrame, keys: list[str], column: str, k: int = K) -> DataFrame:
    """(keys..., column): the sketch of the union of all sets of a group.

    Tasks keep the ``k`` smallest hashes of each group before the shuffle, so no task holds a
    large group.
    """
    hashes = df.select(*keys, F.explode(column).alias("_h")).distinct()
    place = F.row_number().over(Window.partitionBy(*keys).orderBy("_h"))
    return hashes.withColumn("_place", place).where(F.col("_place") <= k).groupBy(*keys).agg(
        F.sort_array(F.collect_list("_h")).alias(column))


def resemblance(a: Column, b: Column, k: int = K) -> Column:
    """Estimated share of the union that lies in both sets; 1 for two empty sets."""
    def share(union: Column) -> Column:
        both = F.filter(F.array_intersect(a, b), lambda h: h <= F.element_at(union, -1))
        return F.when(F.size(union) == 0, F.lit(1.0)).otherwise(F.size(both) / F.size(union))

    return let(merged(a, b, k), share)


def distinct_count(a: Column, k: int = K) -> Column:
    """Estimated number of members of a set."""
    filled = (F.element_at(a, k).cast("double") - F.lit(float(LOWEST))) / F.lit(2.0 ** 64)
    return F.when(F.size(a) < k, F.size(a).cast("double")).otherwise((k - 1) / filled)


def containment(a: Column, b: Column, k: int = K) -> Column:
    """Estimated share of set ``a`` that lies in set ``b``; 1 for an empty ``a``."""
    shared = resemblance(a, b, k) * distinct_count(merged(a, b, k), k)
    return F.when(F.size(a) == 0, F.lit(1.0)).otherwise(F.least(F.lit(1.0), shared / distinct_count(a, k)))


def as_string(a: Column) -> Column:
    """The sketch as text: 16 hexadecimal digits for each hash."""
    return F.array_join(F.transform(a, lambda h: F.lpad(F.hex(h), 16, "0")), "")


def with_next(documents: DataFrame, key: str, columns: Callable[[DataFrame, Window], DataFrame]) -> DataFrame:
    """Apply window expressions that look at the next row in descending order of ``key``.

    The rows are dealt into ranges of ``key`` of about equal size, one window each; the first row
    of a range is repeated at the end of the range before, and the very first after the last row.
    ``columns`` gets the rows and the window.  Null keys come last; of equal keys the order is that
    of the texts' hashes.
    """
    at = F.coalesce(F.col(key).cast("long"), F.lit(LOWEST))
    ranges = 2 * int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    levels = [i / ranges for i in range(1, ranges)]
    bounds, top = documents.select(at.alias("at")).agg(F.percentile_approx("at", levels, 20 * ranges), F.max("at")).first()
    bounds = sorted({b for b in bounds or [] if b < top})
    count = len(bounds) + 1
    own = F.size(F.filter(F.lit(bounds), lambda b: F.col("_at") > b)) if bounds else F.lit(0)
    first = F.col("_at").isin([*bounds, top])
    repeated = F.struct(((F.col("_own") + 1) % count).alias("_range"), F.lit(True).alias("_repeated"))
    placed = F.struct(F.col("_own").alias("_range"), F.lit(False).alias("_repeated"))
    dealt = (
        documents.withColumn("_at", at).withColumn("_own", own)
        .withColumn("_in", F.explode(F.when(first, F.array(placed, repeated)).otherwise(F.array(placed))))
        .select("*", "_in.*", F.xxhash64("text").alias("_tie")).drop("_own", "_in"))
    window = Window.partitionBy("_range").orderBy("_repeated", F.desc("_at"), "_tie")
    return columns(dealt, window).where("not _repeated").drop("_at", "_range", "_repeated", "_tie")


def edit_fingerprints(documents: DataFrame, key: str, text: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how alike they are.

    The edit replaces the last third of a document's characters by as many from the start of the
    next document (in descending order of ``key``; after the last one comes the first).  Returns
    ``key``, ``n_chars``, ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``,
    ``near_edited`` and ``near_next``.  Null texts count as empty; other columns are ignored.
    """
    def compared(rows: DataFrame, window: Window) -> DataFrame:
        cut = F.floor(F.col("n_chars") / 3).cast("int")
        return (
            rows.withColumn("_next", F.lead("text").over(window))
            .withColumn("edited", F.concat(
                F.substring("text", F.lit(1), F.col("n_chars").cast("int") - cut), F.substring("_next", F.lit(1), cut)))
            .drop("_next").withColumn("sketch", sketch(F.col("text")))
            .withColumn("next_sketch", F.lead("sketch").over(window)))

    rows = documents.select(F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text"))
    found = with_next(rows.withColumn("n_chars", F.char_length("text").cast("long")), "key", compared)
    found = found.withColumn("edited_sketch", sketch(F.col("edited")))
    return found.select(
        F.col("key").alias(key), "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        as_string(F.col("sketch")).alias("fingerprint"), as_string(F.col("edited_sketch")).alias("edited_fingerprint"),
        resemblance(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
        resemblance(F.col("sketch"), F.col("next_sketch")).alias("near_next"))
