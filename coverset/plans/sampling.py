"""Sampling queries: exact-size calibration splits, stratified splits and resampling.

Every draw is a keyed uniform of (purpose, seed, row id), so samples are reproducible and do
not change with partitioning.  Split queries return one row per input row with its part.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coverset.functions.random import keyed_uniform
from coverset.operators import profile
from coverset.operators.positions import positions_within
from coverset.operators.sampling import indexed_draws, largest_remainder, quota_split
from coverset.plans.common import MODEL, models_and_grid
from coverset.plans.profiling import training_rows
from coverset.sources.predictions import labelled, predictions
from coverset.sources.tables import dimension


def _part(flag: str, yes: str, no: str):
    return F.when(F.col(flag), F.lit(yes)).otherwise(F.lit(no)).alias("part")


def random_split_rows(rows: DataFrame, models: DataFrame, n_avg: int = 100, seed: int = 0) -> DataFrame:
    """Exactly n_avg * K rows of each model are 'cal', the rest 'holdout'."""
    k = dimension(models.select("model_id", "num_classes"))
    r = rows.join(k, MODEL)
    out = quota_split(r, MODEL, F.lit(n_avg) * F.col("num_classes"), "cal", seed, "row_id", "model")
    return out.drop("num_classes")


def random_split(spark: SparkSession, data_dir: str, n_avg: int = 100, seed: int = 0) -> DataFrame:
    """Calibration sample of exactly n_avg * K labelled rows per model, without replacement."""
    models, _ = models_and_grid(spark, data_dir)
    rows = labelled(predictions(spark, data_dir)).select("row_id", "model_id")
    return random_split_rows(rows, models, n_avg, seed).select("row_id", "model_id", _part("in_sample", "cal", "holdout"))


def _class_quota_split(spark, data_dir, quota_of, seed, purpose="cal"):
    """Split labelled rows with a per-class quota; classes of the model absent from the data
    still count, so a quota on an empty class fails the job."""
    _, grid = models_and_grid(spark, data_dir)
    rows = labelled(predictions(spark, data_dir)).select("row_id", "model_id", "label")
    counts = profile.class_counts(rows, MODEL, grid)
    quotas = quota_of(counts)
    short = quotas.where(F.col("quota") > F.col("n")).select("model_id", F.lit(True).alias("_short"))
    q = dimension(quotas.select("model_id", F.col("class_id").alias("label"), "quota"))
    r = rows.join(q, ["model_id", "label"]).join(dimension(short.distinct()), MODEL, "left")
    quota = F.when(F.col("_short"), F.col("_n") + 1).otherwise(F.col("quota"))
    out = quota_split(r, ["model_id", "label"], quota, purpose, seed, "row_id", "class")
    return out.select("row_id", "model_id", "label", _part("in_sample", "cal", "holdout"))


def balanced_split(spark: SparkSession, data_dir: str, n=30, seed: int = 0) -> DataFrame:
    """Exactly n rows of every class per model as calibration data (n scalar or per class)."""
    def quota_of(counts):
        if isinstance(n, (list, tuple)):
            per = F.element_at(F.array(*[F.lit(int(v)) for v in n]), F.col("class_id") + 1)
        else:
            per = F.lit(int(n))
        return counts.withColumn("quota", per.cast("bigint"))
    return _class_quota_split(spark, data_dir, quota_of, seed)


def proportional_split(spark: SparkSession, data_dir: str, n: int = 30, seed: int = 0) -> DataFrame:
    """Per-class calibration sizes floor(n / c_min * c_k), c_min the rarest non-empty class."""
    def quota_of(counts):
        c_min = counts.where(F.col("n") > 0).groupBy("model_id").agg(F.min("n").alias("_cmin"))
        c = counts.join(dimension(c_min), MODEL, "left")
        return c.withColumn("quota", F.floor(F.lit(n) * F.col("n") / F.col("_cmin")).cast("bigint")).drop("_cmin")
    return _class_quota_split(spark, data_dir, quota_of, seed)


def stratified_split(spark: SparkSession, data_dir: str, seed: int = 42, val_fraction=(1, 5)) -> DataFrame:
    """80/20 train/validation split of each model's training features, stratified by label."""
    rows = training_rows(spark, data_dir).select("feat_id", "model_id", "label")
    counts = rows.groupBy("model_id", F.col("label").alias("class_id")).agg(F.count(F.lit(1)).alias("n"))
    num, den = val_fraction
    q = dimension(largest_remainder(counts, MODEL, num, den).select("model_id", F.col("class_id").alias("label"), "quota"))
    out = quota_split(rows.join(q, ["model_id", "label"]), ["model_id", "label"], F.col("quota"), "strat", seed, "feat_id")
    return out.select("feat_id", "model_id", "label", _part("in_sample", "val", "train"))


def weighted_resample(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """N draws with replacement per model, each row weighted by 1 / (count of its label).

    A draw picks a class uniformly among the classes present, then a row uniformly within
    it, which is the same distribution.  Draw numbers come from each row's position in the
    model, so no single task generates a model's draws.
    """
    rows = training_rows(spark, data_dir).select("feat_id", "model_id", "label")
    in_class = positions_within(rows, ["model_id", "label"], keyed_uniform("wpos", seed, F.col("feat_id")), "feat_id")
    sizes = in_class.select("model_id", "label", "_n").distinct()
    classes = dimension(sizes.groupBy("model_id").agg(
        F.array_sort(F.collect_list(F.struct("label", "_n"))).alias("_classes")))
    draws = positions_within(rows.select("feat_id", "model_id"), MODEL,
                             keyed_uniform("wdraw", seed, F.col("feat_id")), "feat_id").select("model_id", F.col("_pos").alias("draw"))
    draws = draws.join(classes, MODEL)
    key = F.concat_ws(":", F.col("model_id").cast("string"), F.col("draw").cast("string"))
    pick = F.get(F.col("_classes"), F.floor(keyed_uniform("wclass", seed, key) * F.size("_classes")).cast("int"))
    draws = draws.select(
        "model_id", "draw", pick["label"].alias("label"),
        F.floor(keyed_uniform("widx", seed, key) * pick["_n"]).cast("bigint").alias("_pos"))
    out = draws.join(in_class.select("model_id", "label", "_pos", "feat_id"), ["model_id", "label", "_pos"])
    return out.select("model_id", F.col("draw").cast("bigint").alias("draw"), "feat_id", "label")


def clustering_split_rows(rows: DataFrame, keys: list[str], frac, mode: str = "proportional",
                          seed: int = 0, label: str = "label") -> DataFrame:
    """``rows`` with in_clustering and in_calibration for a clustering split.

    proportional: exactly floor(frac * n_k) rows of each class cluster, the rest calibrate;
    doubledip: every row does both; random: each row clusters with probability frac.
    ``frac`` may be a number or a column of the group.
    """
    f = frac if isinstance(frac, Column) else F.lit(Decimal(str(frac)))
    if mode == "doubledip":
        return rows.withColumn("in_clustering", F.lit(True)).withColumn("in_calibration", F.lit(True))
    if mode == "random":
        c = keyed_uniform("clsplit", seed, F.col("row_id")) < f.cast("double")
        return rows.withColumn("in_clustering", c).withColumn("in_calibration", ~c)
    if mode != "proportional":
        raise ValueError(f"unknown clustering split mode {mode!r}")
    out = quota_split(rows, keys + [label], F.floor(F.col("_n") * f), "clsplit", seed, "row_id")
    return out.withColumn("in_clustering", F.col("in_sample")).withColumn("in_calibration", ~F.col("in_sample")).drop("in_sample")


def clustering_split(spark: SparkSession, data_dir: str, frac: float = 0.3, mode: str = "proportional",
                     seed: int = 0) -> DataFrame:
    """Divide each model's calibration rows into clustering and calibration parts."""
    rows = labelled(predictions(spark, data_dir), "val").select("row_id", "model_id", "label")
    return clustering_split_rows(rows, MODEL, frac, mode, seed).select(
        "row_id", "model_id", "label", "in_clustering", "in_calibration")


def empirical_resample(spark: SparkSession, data_dir: str, m: int = 200, seed: int = 0) -> DataFrame:
    """m bootstrap draws of each class's true-class calibration scores."""
    val = labelled(predictions(spark, data_dir), "val").select(
        "row_id", "model_id", "label", (1.0 - F.get("probs", F.col("label"))).alias("score"))
    return bootstrap(val, ["model_id", "label"], "score", m, seed)


def bootstrap(rows: DataFrame, keys: list[str], value: str, m: int, seed: int = 0, row_id: str = "row_id") -> DataFrame:
    """(keys..., draw, value): m draws with replacement from each group's values."""
    pos = positions_within(rows, keys, keyed_uniform("epos", seed, F.col(row_id)), row_id)
    sizes = pos.select(*keys, "_n").distinct()
    draws = indexed_draws(sizes, keys, m, "edraw", seed)
    return draws.join(pos.select(*keys, "_pos", value), keys + ["_pos"]).select(*keys, "draw", value)
