"""Exact-size random splits and resampling, keyed by seed and row id.

``sampleBy`` and ``randomSplit`` only give sizes in expectation; conformal calibration needs
exact counts.  Rows are ranked within their group by a keyed uniform draw
(``positions_within``) and the first ``quota`` of each group are taken, so a sample depends
only on the seed and the row ids.  A group that cannot fill its quota fails the job when its
rows are evaluated; the check is part of the plan, not a driver-side count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coverset.functions.random import keyed_uniform
from coverset.operators.positions import positions_within


def quota_split(rows: DataFrame, keys: list[str], quota: Column, purpose: str, seed: int, row_id: str,
                what: str = "group") -> DataFrame:
    """``rows`` with ``in_sample``: the first ``quota`` rows of each group in keyed-draw order.

    ``quota`` is an expression over the group's columns (it may use ``_n``, the group size);
    a group whose size is below its quota raises an error.
    """
    pos = positions_within(rows, keys, keyed_uniform(purpose, seed, F.col(row_id)), row_id)
    q = quota.cast("bigint")
    short = F.raise_error(F.concat(F.lit(f"{what} has fewer rows than its quota: "),
                                   F.concat_ws(",", *[F.col(k).cast("string") for k in keys])))
    # As a filter, the check also runs under actions that read no column, such as a count.
    checked = pos.where(F.when(F.col("_n") < q, short.cast("boolean")).otherwise(F.lit(True)))
    return checked.withColumn("in_sample", F.col("_pos") < q).drop("_pos", "_n")


def largest_remainder(counts: DataFrame, keys: list[str], num: int, den: int) -> DataFrame:
    """(keys..., class_id, quota): num/den of each class count, rounded down, plus one for the
    classes with the largest remainders (ties to the smaller class id) so the quotas sum to
    ceil(num/den * total)."""
    c = counts.withColumn("_base", F.floor(F.col("n") * num / den).cast("bigint")).withColumn(
        "_rem", F.pmod(F.col("n") * num, F.lit(den)))
    w = Window.partitionBy(*keys)
    c = c.withColumn("_total", F.ceil(F.sum("n").over(w) * num / den).cast("bigint")).withColumn(
        "_extra", F.col("_total") - F.sum("_base").over(w))
    order = Window.partitionBy(*keys).orderBy(F.col("_rem").desc(), F.col("class_id"))
    c = c.withColumn("_rk", F.row_number().over(order))
    return c.select(*keys, "class_id", "n", (F.col("_base") + (F.col("_rk") <= F.col("_extra")).cast("bigint")).alias("quota"))


def indexed_draws(groups: DataFrame, keys: list[str], draws: int, purpose: str, seed: int) -> DataFrame:
    """(keys..., draw, _pos): ``draws`` uniform indexes into each group of size ``_n``."""
    d = groups.select(*keys, "_n", F.explode(F.sequence(F.lit(0), F.lit(draws - 1))).alias("draw"))
    key_text = F.concat_ws(":", *[F.col(k).cast("string") for k in keys], F.col("draw").cast("string"))
    u = keyed_uniform(purpose, seed, key_text)
    return d.select(*keys, F.col("draw").cast("int").alias("draw"), F.floor(u * F.col("_n")).cast("bigint").alias("_pos"))
