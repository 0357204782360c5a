"""Exact order statistics of large groups without sorting a whole group in one task.

Conformal thresholds need the r-th smallest score of a group, where r depends on the group's
size; Spark's exact percentile functions only take a constant level, and approximate ones void
the coverage guarantee.  A rank window partitioned by the group would sort every row of a big
(or hot) group inside a single task.

Instead the values are mapped to order-preserving buckets (about 1024 per power of two):

1. count rows per (group, bucket, value) with a map-side combined aggregate;
2. running totals over the buckets of each group (a window over at most a few thousand rows
   per group) give the group size n, so each requested rank r = f(n) is located in one bucket
   together with the rank inside that bucket;
3. only the values of those buckets are sorted, and a running total over their counts picks the
   exact value.

Every step is exact.  One task sorts the distinct values of one bucket at most, which Spark
spills to disk where they are many; no list of them is ever held in memory.
"""

from __future__ import annotations

from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coverset.session import materialize
from coverset.sources.tables import dimension

BUCKETS_PER_OCTAVE = 1024
_OFFSET = 1100 * BUCKETS_PER_OCTAVE
_TOP = 10 ** 12

RankFn = Callable[[Column], Column]


def value_bucket(v: Column, per_octave: int = BUCKETS_PER_OCTAVE) -> Column:
    """A bigint that never decreases as ``v`` grows (zero, signs and infinities included)."""
    mag = F.floor(F.log2(F.abs(v)) * F.lit(float(per_octave))) + F.lit(_OFFSET) + 1
    return (
        F.when(v == F.lit(float("inf")), F.lit(_TOP))
        .when(v == F.lit(float("-inf")), F.lit(-_TOP))
        .when(v > 0, mag)
        .when(v < 0, -mag)
        .otherwise(F.lit(0))
        .cast("bigint")
    )


def order_statistics(values: DataFrame, keys: list[str], value: str, ranks: dict[str, RankFn]) -> DataFrame:
    """(keys..., n, <name>...) for every group with at least one non-null value.

    ``ranks`` maps an output column name to a function of the group size ``n`` giving the
    1-based rank wanted; the column holds the rank-th smallest value (repeated values count
    each time), or null when the rank is null or outside 1..n.

    The values are scanned once and counted per (group, bucket, value) with map-side combining.
    A window over the per-bucket counts of a group locates the bucket and in-bucket rank of every
    request, and a running total over the sorted values of that bucket finds the value.
    """
    vb = (
        values.select(*keys, F.col(value).cast("double").alias("_v"))
        .where(F.col("_v").isNotNull())
        .withColumn("_b", value_bucket(F.col("_v")))
    )
    counted = vb.groupBy(*keys, "_b", "_v").agg(F.count(F.lit(1)).alias("_c"))
    buckets = counted.groupBy(*keys, "_b").agg(F.sum("_c").alias("_c"))
    running = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*keys)
    hist = (
        buckets.select(*keys, "_b", "_c")
        .withColumn("_hi", F.sum("_c").over(running))
        .withColumn("n", F.sum("_c").over(whole))
        .withColumn("_lo", F.col("_hi") - F.col("_c"))
    )
    wanted = F.array(*[F.struct(F.lit(name).alias("name"), fn(F.col("n")).cast("bigint").alias("r"))
                       for name, fn in ranks.items()])
    located = hist.select(*keys, "n", "_b", "_lo", "_hi", F.explode(wanted).alias("_q")).where(
        (F.col("_lo") < F.col("_q.r")) & (F.col("_q.r") <= F.col("_hi"))
    ).select(*keys, "_b", F.col("_q.name").alias("_name"), (F.col("_q.r") - F.col("_lo")).alias("_rin"))
    counts = hist.where(F.col("_lo") == 0).select(*keys, "n")

    upto = Window.partitionBy(*keys, "_b", "_name").orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    picked = counted.join(located, keys + ["_b"]).withColumn("_upto", F.sum("_c").over(upto)).where(
        (F.col("_upto") >= F.col("_rin")) & (F.col("_upto") - F.col("_c") < F.col("_rin")))
    packed = picked.groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct("_name", "_v"))).alias("_m"))
    out = counts.join(packed, keys, "left")
    # The result is bounded by groups x ranks; writing it cuts the lineage, so plans that
    # chain several order statistics stay small.
    return materialize(out.select(*keys, "n", *[F.col("_m")[name].alias(name) for name in ranks]))


def order_statistic_of_copies(values: DataFrame, keys: list[str], value: str, rank: RankFn, name: str) -> DataFrame:
    """(keys..., n, name) with the rank-th smallest value of each group, null where there is none.

    For values that a plan makes many of from each row, as when trying many parameters.  The first pass counts
    them by bucket, so that tasks shuffle counts only; the second makes them again and shuffles just those of
    the bucket that holds the rank.
    """
    rows = values.select(*keys, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull()).withColumn(
        "_b", value_bucket(F.col("_v")))
    group = Window.partitionBy(*keys)
    running = group.orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hist = materialize(rows.groupBy(*keys, "_b").agg(F.count(F.lit(1)).alias("_c")).select(
        *keys, "_b", (F.sum("_c").over(running) - F.col("_c")).alias("_lo"), F.sum("_c").over(running).alias("_hi"),
        F.sum("_c").over(group).alias("n")))
    wanted = rank(F.col("n"))
    located = hist.where((F.col("_lo") < wanted) & (wanted <= F.col("_hi"))).select(*keys, "_b", (wanted - F.col("_lo")).alias("_rin"))
    same = rows.join(dimension(materialize(located)), keys + ["_b"]).groupBy(*keys, "_rin", "_v").agg(F.count(F.lit(1)).alias("_c"))
    upto = group.orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = same.withColumn("_upto", F.sum("_c").over(upto)).where(
        (F.col("_upto") >= F.col("_rin")) & (F.col("_upto") - F.col("_c") < F.col("_rin")))
    return materialize(hist.where("_lo = 0").select(*keys, "n").join(found.select(*keys, F.col("_v").alias(name)), keys, "left"))


def order_statistic_before(values: DataFrame, keys: list[str], value: str, period: str, moments: DataFrame,
                           rank: RankFn, name: str) -> DataFrame:
    """(keys..., <period>, n, name) over all values of earlier periods, for each row of ``moments``.

    ``moments`` holds a subset of the keys and the period whose start is meant; groups without earlier
    values have no row.  Values are counted once per (group, period, bucket, value).  What precedes a
    moment is the sum of the bucket counts of the periods before it, so no row is copied.
    """
    some = [c for c in moments.columns if c in keys]
    counted = (
        values.select(*keys, F.col(period).alias("_p"), F.col(value).cast("double").alias("_v"))
        .where(F.col("_v").isNotNull()).withColumn("_b", value_bucket(F.col("_v")))
        .groupBy(*keys, "_p", "_b", "_v").agg(F.count(F.lit(1)).alias("_c"))
    )
    buckets = counted.groupBy(*keys, "_p", "_b").agg(F.sum("_c").alias("_c"))
    earlier = buckets.join(moments, some).where(F.col("_p") < F.col(period)).groupBy(*keys, period, "_b").agg(
        F.sum("_c").alias("_c"))
    group = Window.partitionBy(*keys, period)
    running = group.orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hist = materialize(earlier.select(*keys, period, "_b", (F.sum("_c").over(running) - F.col("_c")).alias("_lo"),
                                      F.sum("_c").over(running).alias("_hi"), F.sum("_c").over(group).alias("n")))
    wanted = rank(F.col("n"))
    located = hist.where((F.col("_lo") < wanted) & (wanted <= F.col("_hi"))).select(
        *keys, period, "_b", (wanted - F.col("_lo")).alias("_rin"))
    same = counted.join(located, keys + ["_b"]).where(F.col("_p") < F.col(period)).groupBy(
        *keys, period, "_rin", "_v").agg(F.sum("_c").alias("_c"))
    upto = group.orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = same.withColumn("_upto", F.sum("_c").over(upto)).where(
        (F.col("_upto") >= F.col("_rin")) & (F.col("_upto") - F.col("_c") < F.col("_rin")))
    return hist.where("_lo = 0").select(*keys, period, "n").join(
        found.select(*keys, period, F.col("_v").alias(name)), keys + [period], "left")


def one_minus(alpha: float) -> Decimal:
    return Decimal(1) - Decimal(str(alpha))


def conformal_rank(n: Column, alpha: float) -> Column:
    """r = ceil((n + 1)(1 - alpha)), computed in exact decimal arithmetic."""
    level = F.lit(one_minus(alpha))
    return F.ceil((n + 1).cast("decimal(20,0)") * level).cast("bigint")


def in_range(r: Column, n: Column) -> Column:
    return F.when((r >= 1) & (r <= n), r)


def level_position(n: Column, level) -> tuple[Column, Column]:
    """(floor, fraction) of the 0-based position level * (n - 1), exact for decimal levels."""
    lv = level if isinstance(level, Column) else F.lit(Decimal(str(level)))
    h = (n - 1).cast("decimal(20,0)") * lv
    return F.floor(h).cast("bigint"), (h - F.floor(h)).cast("double")


def interpolated(values: DataFrame, keys: list[str], value: str,
                 positions: dict[str, Callable[[Column], tuple[Column, Column]]]) -> DataFrame:
    """(keys..., n, <name>...) with x(lo) + frac (x(lo+1) - x(lo)) per named position.

    ``positions`` maps a name to a function of n giving (lo, frac): the 0-based position and
    the interpolation weight toward the next value (frac 0 reads x(lo) alone).
    """
    ranks: dict[str, RankFn] = {}
    fracs: dict[str, RankFn] = {}
    for name, fn in positions.items():
        ranks[f"_{name}_lo"] = (lambda f: lambda n: f(n)[0] + 1)(fn)
        ranks[f"_{name}_hi"] = (lambda f: lambda n: F.least(f(n)[0] + 2, n))(fn)
        fracs[name] = (lambda f: lambda n: f(n)[1])(fn)
    got = order_statistics(values, keys, value, ranks)
    cols = []
    for name in positions:
        lo, hi, fr = F.col(f"_{name}_lo"), F.col(f"_{name}_hi"), fracs[name](F.col("n"))
        cols.append(F.when(fr == 0, lo).otherwise(lo + fr * (hi - lo)).alias(name))
    return got.select(*keys, "n", *cols)


def linear_quantiles(values: DataFrame, keys: list[str], value: str, levels: list[float],
                     out: str = "quantiles") -> DataFrame:
    """(keys..., n, quantiles array) with linear interpolation at position q(n-1)."""
    positions = {f"q{i}": (lambda q: lambda n: level_position(n, q))(q) for i, q in enumerate(levels)}
    got = interpolated(values, keys, value, positions)
    return got.select(*keys, "n", F.array(*[F.col(f"q{i}") for i in range(len(levels))]).alias(out))



def fill_groups(stats: DataFrame, keys: list[str], groups: DataFrame | None) -> DataFrame:
    """Add the groups listed in ``groups`` that have no values, with n = 0 and null statistics."""
    if groups is None:
        return stats
    out = groups.select(*keys).distinct().join(stats, keys, "left")
    return out.withColumn("n", F.coalesce(F.col("n"), F.lit(0).cast("bigint")))
