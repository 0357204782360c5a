"""Class-count profiles: distributions, imbalance summaries and derived class tables.

Every profile starts from one map-side combined count per (group, class); the per-class
tables that follow are bounded by groups times classes, so the rest is cheap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

INF = float("inf")


def class_counts(rows: DataFrame, keys: list[str], grid: DataFrame, label: str = "label") -> DataFrame:
    """(keys..., class_id, n) for every class of ``grid`` (keys..., class_id), 0 when absent."""
    per = rows.where(F.col(label).isNotNull()).groupBy(*keys, F.col(label).alias("class_id")).agg(
        F.count(F.lit(1)).alias("n"))
    ck = keys + ["class_id"]
    return grid.select(*ck).join(per, ck, "left").withColumn(
        "n", F.coalesce(F.col("n"), F.lit(0)).cast("bigint"))


def distribution(counts: DataFrame, keys: list[str]) -> DataFrame:
    """(keys..., class_id, n, pct) plus a total row per group with class_id null and pct 100."""
    total = Window.partitionBy(*keys)
    per = counts.withColumn("_t", F.sum("n").over(total))
    rows = per.select(*keys, "class_id", "n",
                      F.coalesce(F.try_divide(F.col("n") * 100.0, F.col("_t")), F.lit(0.0)).alias("pct"))
    totals = counts.groupBy(*keys).agg(F.sum("n").cast("bigint").alias("n")).select(
        *keys, F.lit(None).cast("int").alias("class_id"), "n", F.lit(100.0).alias("pct"))
    return rows.unionByName(totals)


def severity(ratio: Column) -> Column:
    """Imbalance grade of a max/min count ratio: below 2, 10 and 50, or above."""
    return (F.when(ratio < 2, F.lit("LOW")).when(ratio < 10, F.lit("MODERATE"))
            .when(ratio < 50, F.lit("HIGH")).otherwise(F.lit("EXTREME")))


def imbalance(counts: DataFrame, keys: list[str]) -> DataFrame:
    """Ratio, normalised entropy over non-empty classes, majority and minority shares, grade."""
    g = counts.groupBy(*keys).agg(
        F.sum("n").cast("bigint").alias("n_total"),
        F.count(F.lit(1)).cast("int").alias("n_classes"),
        F.max("n").alias("_max"), F.min("n").alias("_min"),
        F.count_if(F.col("n") > 0).alias("_m"),
        F.collect_list(F.when(F.col("n") > 0, F.col("n"))).alias("_nz"),
    )
    f = F.transform("_nz", lambda c: c / F.col("n_total"))
    ent = -F.aggregate(f, F.lit(0.0), lambda acc, x: acc + x * F.log(x))
    ratio = F.when(F.col("_min") == 0, F.lit(INF)).otherwise(F.col("_max") / F.col("_min"))
    return g.select(
        *keys, F.col("n_total").alias("n"), "n_classes", ratio.alias("ratio"),
        F.when(F.col("_m") <= 1, F.lit(0.0)).otherwise(ent / F.log(F.col("_m").cast("double"))).alias("entropy"),
        F.try_divide(F.col("_max") * 100.0, F.col("n_total")).alias("majority_pct"),
        F.try_divide(F.col("_min") * 100.0, F.col("n_total")).alias("minority_pct"),
        severity(ratio).alias("severity"),
    )


def inverse_frequency_weights(counts: DataFrame, keys: list[str]) -> DataFrame:
    """(keys..., class_id, n, weight): K * (1/max(n_k,1)) / sum of those, summing to K."""
    raw = 1.0 / F.greatest(F.col("n"), F.lit(1)).cast("double")
    w = Window.partitionBy(*keys)
    return counts.withColumn("_raw", raw).select(
        *keys, "class_id", "n",
        (F.count(F.lit(1)).over(w) * F.col("_raw") / F.sum("_raw").over(w)).alias("weight"),
    )


def first_appearance_ids(kept: DataFrame, keys: list[str], first: str = "first_row") -> DataFrame:
    """New 0-based ids of kept classes, ordered by the smallest row id carrying each class."""
    w = Window.partitionBy(*keys).orderBy(first, "class_id")
    return kept.withColumn("new_class_id", (F.row_number().over(w) - 1).cast("int"))
