"""Stored summaries of scores per month, which answer for any span of months.

A summary is a KLL sketch: a few thousand actual scores that stand for all of a group's, kept within a
small error of their places in order.  Sketches merge without losing accuracy, so a period's quantiles come
from its months' summaries and no prediction is read again.  A new month adds its own folder to the store.
(Karnin, Lang and Liberty, "Optimal quantile approximation in streams", 2016.)
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Scores that a summary keeps at its top level; places are then off by about 0.2 % of a group's rows.
SUMMARY_SIZE = 2048


def write_summaries(scores: DataFrame, keys: list[str], score: str, month: str, store: str) -> None:
    """Put one summary per month and ``keys`` into ``store``; months that it holds already are replaced.

    ``scores`` must have all rows of each month that it has any of.  Null scores count as absent.
    """
    value = F.col(score).cast("double")
    found = scores.where(value.isNotNull()).groupBy(month, *keys).agg(
        F.count(F.lit(1)).alias("n"), F.kll_sketch_agg_double(value, F.lit(SUMMARY_SIZE)).alias("sketch"))
    found.hint("rebalance", month).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        month).parquet(store)


def quantiles_of(sketch: Column, levels: list[float]) -> Column:
    """Actual scores at the given levels of a summary with any rows."""
    return F.kll_sketch_get_quantile_double(sketch, F.array(*map(F.lit, levels)))


def span_quantiles(spark: SparkSession, store: str, keys: list[str], month: str, levels: list[float], first=None,
                   last=None) -> DataFrame:
    """(keys..., n, quantiles) over the months from ``first`` to ``last``, both included; None: open end."""
    summaries = spark.read.parquet(store)
    if first is not None:
        summaries = summaries.where(F.col(month) >= F.lit(first))
    if last is not None:
        summaries = summaries.where(F.col(month) <= F.lit(last))
    return summaries.groupBy(*keys).agg(F.sum("n").alias("n"), F.kll_merge_agg_double("sketch").alias("_s")).select(
        *keys, "n", quantiles_of(F.col("_s"), levels).alias("quantiles"))
