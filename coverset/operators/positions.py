"""Exact positions of rows within groups, in the order of a uniform draw.

Exact-size samples ("the first m rows of a group in random order") and index-based
resampling need every row's 0-based position inside its group.  A ``row_number`` window
partitioned by the group would sort a whole group in one task, so a hot group (a third of all
rows) would stall one executor.  Here the order key is a uniform draw in [0, 1):

1. rows are counted per (group, draw bucket) with a map-side combined aggregate;
2. a window over the bucket counts of each group gives the rows before every bucket and the
   group size;
3. rows are joined to their bucket offset, and a ``row_number`` window over (group, bucket),
   ordered by (draw, tie-break), finishes the position.

Draws are uniform, so buckets hold about n / 2**20 rows each; the result is deterministic
and does not depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DRAW_BUCKETS = 1 << 20


def positions_within(df: DataFrame, keys: list[str], draw: Column, tiebreak: str,
                     pos: str = "_pos", size: str = "_n") -> DataFrame:
    """``df`` with ``pos`` (0-based rank of ``draw``, then ``tiebreak``, in the group of
    ``keys``) and ``size`` (the group's row count)."""
    d = df.withColumn("_draw", draw).withColumn(
        "_db", F.least(F.floor(F.col("_draw") * F.lit(DRAW_BUCKETS)), F.lit(DRAW_BUCKETS - 1)).cast("int"))
    hist = d.groupBy(*keys, "_db").agg(F.count(F.lit(1)).alias("_bc"))
    before = Window.partitionBy(*keys).orderBy("_db").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*keys)
    hist = hist.select(
        *keys, "_db",
        F.coalesce(F.sum("_bc").over(before), F.lit(0)).alias("_before"),
        F.sum("_bc").over(whole).alias(size),
    )
    joined = d.join(hist, keys + ["_db"])
    inner = Window.partitionBy(*keys, "_db").orderBy("_draw", tiebreak)
    return joined.withColumn(pos, F.col("_before") + F.row_number().over(inner) - 1).drop("_draw", "_db", "_before")
