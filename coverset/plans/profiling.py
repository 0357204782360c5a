"""Profiling queries: class distributions, imbalance, calibration counts and class tables.

Unless a function says otherwise, the input is the validated predictions table; calibration
rows are its labelled 'val' rows and alpha = 0.1.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coverset.operators import profile
from coverset.operators.calibrate import min_calibration_size
from coverset.operators.order_stats import linear_quantiles
from coverset.plans.common import ALPHA, MODEL, models_and_grid
from coverset.sources.predictions import labelled, predictions
from coverset.sources.tables import class_grid, dimension, read_table

EMBEDDING_LEVELS = [0.5, 0.6, 0.7, 0.8, 0.9]
LESION_CLASSES = ["MEL", "NV", "BCC", "AK", "BKL", "DF", "VASC", "SCC"]


def _cal_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    _, grid = models_and_grid(spark, data_dir)
    return profile.class_counts(labelled(predictions(spark, data_dir), "val"), MODEL, grid)


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (model_id, split) present: n and pct per class 0..K-1, plus a total row."""
    lab = labelled(predictions(spark, data_dir))
    models, _ = models_and_grid(spark, data_dir)
    groups = lab.select("model_id", "split").distinct().join(models.select("model_id", "num_classes"), MODEL)
    grid = dimension(groups.select(
        "model_id", "split", F.explode(F.sequence(F.lit(0), F.col("num_classes") - 1)).alias("class_id")))
    counts = profile.class_counts(lab, ["model_id", "split"], grid)
    return profile.distribution(counts, ["model_id", "split"]).select("model_id", "split", "class_id", "n", "pct")


def imbalance_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Imbalance ratio, normalised entropy, majority/minority shares and grade per model."""
    _, grid = models_and_grid(spark, data_dir)
    counts = profile.class_counts(labelled(predictions(spark, data_dir)), MODEL, grid)
    return profile.imbalance(counts, MODEL)


def split_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation and test class counts and shares side by side per model and class."""
    lab = labelled(predictions(spark, data_dir)).where(F.col("split").isin("val", "test"))
    _, grid = models_and_grid(spark, data_dir)
    present = dimension(lab.select("model_id").distinct())
    per = lab.groupBy("model_id", F.col("label").alias("class_id")).agg(
        F.count_if(F.col("split") == "val").alias("n_val"), F.count_if(F.col("split") == "test").alias("n_test"))
    out = grid.join(present, MODEL).join(per, ["model_id", "class_id"], "left").fillna(0, ["n_val", "n_test"])
    w = Window.partitionBy("model_id")

    def pct(c):
        return F.coalesce(F.try_divide(F.col(c) * 100.0, F.sum(c).over(w)), F.lit(0.0))

    return out.select("model_id", "class_id", F.col("n_val").cast("bigint").alias("n_val"), pct("n_val").alias("pct_val"),
                      F.col("n_test").cast("bigint").alias("n_test"), pct("n_test").alias("pct_test"))


def calibration_counts(spark: SparkSession, data_dir: str, alpha: float = ALPHA) -> DataFrame:
    """Smallest and largest per-class calibration counts and whether all classes calibrate."""
    c = _cal_counts(spark, data_dir).groupBy("model_id").agg(
        F.min("n").alias("min_count"), F.max("n").alias("max_count"), F.sum("n").cast("bigint").alias("n_total"))
    return c.withColumn("all_calibratable", F.col("min_count") >= min_calibration_size(alpha))


def rare_classes(spark: SparkSession, data_dir: str, alpha: float = ALPHA) -> DataFrame:
    """Classes with fewer calibration rows than a finite threshold needs (absent ones too)."""
    return _cal_counts(spark, data_dir).where(F.col("n") < min_calibration_size(alpha)).select("model_id", "class_id", "n")


def remap_classes(spark: SparkSession, data_dir: str, alpha: float = ALPHA) -> DataFrame:
    """New class ids after excluding rare classes, numbered by first appearance (smallest row_id)."""
    _, grid = models_and_grid(spark, data_dir)
    val = labelled(predictions(spark, data_dir), "val")
    per = val.groupBy("model_id", F.col("label").alias("class_id")).agg(
        F.count(F.lit(1)).alias("n"), F.min("row_id").alias("first_row"))
    all_classes = grid.join(per, ["model_id", "class_id"], "left").fillna(0, ["n"])
    kept = profile.first_appearance_ids(all_classes.where(F.col("n") >= min_calibration_size(alpha)), MODEL)
    return all_classes.join(kept.select("model_id", "class_id", "new_class_id"), ["model_id", "class_id"], "left").select(
        "model_id", "class_id", "new_class_id")


def remove_rare_classes(spark: SparkSession, data_dir: str, thresh: int = 250) -> DataFrame:
    """Drop classes with fewer than ``thresh`` labelled rows, renumber the rest by first
    appearance and renormalise each row's probabilities over the kept classes.

    Where all of a row's kept probabilities are 0, they become null.
    """
    lab = labelled(predictions(spark, data_dir))
    per = lab.groupBy("model_id", F.col("label").alias("class_id")).agg(
        F.count(F.lit(1)).alias("n"), F.min("row_id").alias("first_row"))
    kept = profile.first_appearance_ids(per.where(F.col("n") >= thresh), MODEL)
    order = kept.groupBy("model_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("new_class_id", "class_id"))), lambda s: s["class_id"]).alias("_keep"))
    rows = lab.join(dimension(order), MODEL).where(F.array_contains("_keep", F.col("label")))
    sub = F.transform("_keep", lambda c: F.get(F.col("probs"), c))
    total = F.aggregate(sub, F.lit(0.0), lambda a, x: a + x)
    return rows.select(
        "row_id", "model_id",
        (F.array_position("_keep", F.col("label")) - 1).cast("int").alias("label"),
        F.transform(sub, lambda x: F.try_divide(x, total)).alias("probs"),
    )


def clustering_params(spark: SparkSession, data_dir: str, alpha: float = ALPHA) -> DataFrame:
    """How many clusters to form and what share of calibration rows to spend on clustering."""
    return clustering_params_from_counts(_cal_counts(spark, data_dir), MODEL, alpha)


def clustering_params_from_counts(counts: DataFrame, keys: list[str], alpha: float = ALPHA) -> DataFrame:
    """The automatic clustering heuristic over zero-filled class counts (keys..., class_id, n)."""
    t = min_calibration_size(alpha)
    g = counts.groupBy(*keys).agg(
        F.min("n").alias("_min"), F.collect_list("n").alias("_ns"), F.count(F.lit(1)).alias("_k"),
        F.count_if(F.col("n") < t).alias("_rare"))
    n_min = F.greatest(F.col("_min"), F.lit(t)).cast("bigint")
    k_rem = F.size(F.filter("_ns", lambda c: c >= n_min))
    g = g.withColumn("n_min", n_min).withColumn("k_rem", k_rem.cast("int"))
    g = g.withColumn("n_clustering", F.floor(F.col("n_min") * F.col("k_rem") / (F.lit(75) + F.col("k_rem"))).cast("bigint"))
    g = g.withColumn("num_clusters", F.floor(F.col("n_clustering") / 2).cast("int"))
    skipped = ~(((F.col("_k") - F.col("_rare")) > F.col("num_clusters")) & (F.col("num_clusters") > 1))
    return g.select(*keys, "n_min", "k_rem", "n_clustering", "num_clusters",
                    (F.col("n_clustering") / F.col("n_min")).alias("frac"), skipped.alias("clustering_skipped"))


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inverse-frequency weights of each model's training classes, summing to K."""
    return class_weights_table(spark, data_dir)


def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled 'train' rows of image_features, each feat_id once."""
    feats = read_table(spark, data_dir, "image_features")
    return feats.where((F.col("split") == "train") & F.col("label").isNotNull()).dropDuplicates(["feat_id"])


def class_weights_table(spark: SparkSession, data_dir: str) -> DataFrame:
    models, _ = models_and_grid(spark, data_dir)
    train = training_rows(spark, data_dir)
    present = train.select("model_id").distinct().join(models.select("model_id", "num_classes"), MODEL)
    counts = profile.class_counts(train, MODEL, class_grid(present))
    return profile.inverse_frequency_weights(counts, MODEL)


def label_exclusivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per split of the raw lesion manifest: labelled rows and how many are not one-hot."""
    m = read_table(spark, data_dir, "lesion_manifest")
    cols = [F.col(c) for c in LESION_CLASSES]
    complete = F.lit(True)
    for c in cols:
        complete = complete & c.isNotNull()
    total = sum(cols[1:], cols[0])
    return m.where(complete).groupBy("split").agg(
        F.count(F.lit(1)).alias("n_labelled"), F.count_if(total != 1).alias("n_not_one")
    ).withColumn("exclusive", F.col("n_not_one") == 0)


def calibration_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """(row_id, model_id, label, true_score) of calibration rows with score 1 - p."""
    val = labelled(predictions(spark, data_dir), "val")
    return val.select("row_id", "model_id", "label", (1.0 - F.get("probs", F.col("label"))).alias("true_score"))


def class_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each class as five linear quantiles (0.5 .. 0.9) of its true-class calibration scores."""
    return embed_classes(calibration_scores(spark, data_dir), MODEL)


def embed_classes(scores: DataFrame, keys: list[str], label: str = "label", score: str = "true_score") -> DataFrame:
    rows = scores.withColumnRenamed(label, "class_id")
    q = linear_quantiles(rows, keys + ["class_id"], score, EMBEDDING_LEVELS, out="embedding")
    return q.select(*keys, F.col("class_id").cast("int").alias("class_id"), "n", "embedding")


def class_embeddings_approx(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate class embeddings over all labelled predictions (rank error about n / accuracy)."""
    lab = labelled(predictions(spark, data_dir))
    s = 1.0 - F.get("probs", F.col("label"))
    return lab.groupBy("model_id", F.col("label").alias("class_id")).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(s, EMBEDDING_LEVELS, accuracy).alias("embedding"),
    )
