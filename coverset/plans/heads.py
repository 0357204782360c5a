"""Linear classifier heads over image features: batch scoring with stored heads, and training
new heads.

A head maps a feature vector to K logits (bias + weights . features); probabilities are a
temperature-scaled softmax.  Heads are bounded by models x classes x feature size, so they are
broadcast to the feature rows and scoring is a row-local array expression.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coverset.functions.arrays import argmax, softmax
from coverset.operators.calibrate import blended_thresholds
from coverset.operators.head_training import FEATURES, Head, train_heads
from coverset.plans.profiling import class_weights_table
from coverset.plans.training import CA_SETTINGS, class_names
from coverset.session import materialize, shared_dir
from coverset.sources.tables import class_grid, dimension, model_info, read_table

HEAD_SCHEMA = "model_id bigint, class_id int, bias double, weights array<double>"
EPOCH_SCHEMA = """model_id bigint, epoch int, train_loss double, val_loss double, train_acc double, train_f1 double,
train_auc double, val_acc double, val_f1 double, val_auc double, thresholds map<string, double>"""


def clean_features(feats: DataFrame) -> DataFrame:
    """Each feat_id once; rows with null features or a NaN feature dropped."""
    f = feats.dropDuplicates(["feat_id"])
    return f.where(F.col("features").isNotNull() & ~F.exists("features", lambda x: F.isnan(x)))


def head_arrays(heads: DataFrame) -> DataFrame:
    """(model_id, _heads): each model's (bias, weights) per class, in class-id order."""
    h = heads.dropDuplicates(["model_id", "class_id"])
    return h.groupBy("model_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("class_id", "bias", "weights"))),
                    lambda s: F.struct(s["bias"].alias("b"), s["weights"].alias("w"))).alias("_heads"))


def head_logits(heads: Column, features: Column) -> Column:
    """bias_k + sum_i weights_k[i] * features[i] for every class k."""
    return F.transform(heads, lambda h: h["b"] + F.aggregate(
        F.zip_with(h["w"], features, lambda w, x: w * x.cast("double")), F.lit(0.0), lambda a, v: a + v))


def score_features(feats: DataFrame, heads: DataFrame, models: DataFrame) -> DataFrame:
    """(feat_id, model_id, split, label, logits, probs, pred) for feature rows with a head."""
    t = dimension(models.select("model_id", "temperature"))
    rows = clean_features(feats).join(dimension(head_arrays(heads)), "model_id").join(t, "model_id")
    logits = head_logits(F.col("_heads"), F.col("features"))
    scored = rows.select("feat_id", "model_id", "split", "label", logits.alias("logits"), "temperature")
    scored = scored.withColumn("probs", softmax(F.col("logits"), F.col("temperature")))
    return scored.select("feat_id", "model_id", "split", "label", "logits", "probs", argmax(F.col("probs")).alias("pred"))


def batch_inference_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperature-scaled class probabilities of every clean feature row from its model's head.

    Probabilities and labels are also exported under the shared checkpoint folder.
    """
    scored = materialize(score_features(
        read_table(spark, data_dir, "image_features"), read_table(spark, data_dir, "model_heads"),
        model_info(spark, data_dir)))
    export_scores(scored, shared_dir(spark, "exported-scores"))
    return scored


def export_scores(scored: DataFrame, folder: str) -> None:
    """Write probabilities and labels, one folder per split."""
    scored.select("feat_id", "model_id", "split", "label", "probs").write.mode("overwrite").partitionBy("split").parquet(folder)


def fit_heads(spark: SparkSession, data_dir: str, loss: str | None = None, weighted: bool = False) -> tuple[DataFrame, DataFrame]:
    """(heads in the ``model_heads`` layout, epoch history) of every model with training features.

    Each model learns with its own loss, or all with the one named by ``loss``; ``weighted`` multiplies
    it by inverse class frequencies.  Rows without a label of the model's classes or with other than
    ``FEATURES`` finite features are passed over.  Heads, their settings and the history are bounded by
    models x classes x features (or epochs) and pass through the driver.
    """
    models = model_info(spark, data_dir)
    clean = clean_features(read_table(spark, data_dir, "image_features")).join(
        dimension(models.select("model_id", "num_classes")), "model_id")
    used = clean.where((F.size("features") == FEATURES) & ~F.exists("features", lambda x: x.isNull())
                       & F.col("label").between(0, F.col("num_classes") - 1) & F.col("split").isin("train", "val"))
    folder = shared_dir(spark, "training-features")
    used.select("split", "model_id", "label", "features").repartition("split", "feat_id").sortWithinPartitions(
        "split", "model_id").write.partitionBy("split").parquet(folder)
    rows = spark.read.parquet(folder)

    names = {r["dataset"]: r["names"] for r in class_names(spark, data_dir).collect()}
    of_class: dict[int, dict[int, float]] = {}
    if weighted:
        for r in class_weights_table(spark, data_dir).collect():
            of_class.setdefault(r["model_id"], {})[r["class_id"]] = r["weight"]
    heads, named = {}, {}
    for r in models.collect():
        m, k = r["model_id"], r["num_classes"]
        weights = np.array([of_class.get(m, {}).get(c) or 0.0 for c in range(k)]) if weighted else None
        heads[m] = Head(k, loss or r["loss"], r["temperature"], CA_SETTINGS.get(r["dataset"], (0.0, 0.0, 1.0)), weights)
        named[m] = names.get(r["dataset"], [str(c) for c in range(k)])
    best, log = train_heads(rows.where("split = 'train'"), rows.where("split = 'val'"), heads)
    found = [(m, c, float(bias[c]), weights[c].tolist()) for m, (bias, weights) in sorted(best.items()) for c in range(len(bias))]
    history = [{**r, "thresholds": dict(zip(named[r["model_id"]], r["thresholds"]))} for r in log]
    return spark.createDataFrame(found, HEAD_SCHEMA), spark.createDataFrame(history, EPOCH_SCHEMA)


def save_heads(heads: DataFrame, folder: str) -> None:
    """Store fitted heads, one folder per model."""
    heads.write.mode("overwrite").partitionBy("model_id").parquet(folder)


def saved_heads(heads: DataFrame) -> DataFrame:
    """The heads after saving them under the shared checkpoint folder."""
    folder = shared_dir(heads.sparkSession, "fitted-heads")
    save_heads(heads, folder)
    return heads.sparkSession.read.schema(HEAD_SCHEMA).parquet(folder).select("model_id", "class_id", "bias", "weights")


def fit_classifier_head(spark: SparkSession, data_dir: str, weighted: bool = False) -> DataFrame:
    """Train a head per model with cross-entropy, save it, and score the clean 'test' feature rows with it."""
    heads, _ = fit_heads(spark, data_dir, "ce", weighted)
    unit = model_info(spark, data_dir).withColumn("temperature", F.lit(1.0))
    test = read_table(spark, data_dir, "image_features").where(F.col("split") == "test")
    return score_features(test, saved_heads(heads), unit).select("feat_id", "model_id", "label", "probs", "pred")


def loss_heads_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heads trained with each model's own loss, and the class thresholds that they call for.

    ``threshold`` follows the rule of conformal-aware training on the validation rows, of which the class
    has ``n_val``.  Heads and the history of epochs (losses, accuracy, macro F1 and AUC, thresholds by
    class name) are saved under the shared checkpoint folder.
    """
    heads, history = fit_heads(spark, data_dir)
    history.write.parquet(shared_dir(spark, "head-history"))
    stored = saved_heads(heads)
    models = model_info(spark, data_dir)
    val = read_table(spark, data_dir, "image_features").where((F.col("split") == "val") & F.col("label").isNotNull())
    scores = score_features(val, stored, models).select(
        "model_id", "label", (1.0 - F.get("probs", F.col("label"))).alias("score"))
    grid = dimension(class_grid(models.join(stored.select("model_id").distinct(), "model_id")))
    thresholds = blended_thresholds(scores, ["model_id"], grid)
    return stored.join(thresholds, ["model_id", "class_id"]).select(
        "model_id", "class_id", "bias", "weights", F.col("n").alias("n_val"), "threshold")
