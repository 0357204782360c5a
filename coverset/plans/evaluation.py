"""Classifier evaluation queries on each model's labelled test predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverset.functions.arrays import argmax
from coverset.operators.metrics import accuracy_f1 as accuracy_f1_op
from coverset.operators.metrics import confusion_rates, macro_auc as macro_auc_op
from coverset.plans.common import MODEL, models_and_grid
from coverset.sources.predictions import labelled, predictions
from coverset.sources.tables import dimension, read_table


def _test_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    t = labelled(predictions(spark, data_dir), "test")
    return t.select("row_id", "model_id", "label", "probs", argmax(F.col("probs")).alias("pred"))


def accuracy_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-1 accuracy and macro F1 (over classes seen as label or prediction) per model."""
    return accuracy_f1_op(_test_pairs(spark, data_dir), MODEL).select("model_id", "n", "accuracy", "macro_f1")


def macro_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-vs-rest macro ROC AUC per model; null when a class lacks positives or negatives."""
    _, grid = models_and_grid(spark, data_dir)
    t = _test_pairs(spark, data_dir)
    present = dimension(t.select("model_id").distinct())
    return macro_auc_op(t, MODEL, grid.join(present, MODEL))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support, then accuracy, macro and weighted rows."""
    models, grid = models_and_grid(spark, data_dir)
    t = _test_pairs(spark, data_dir)
    present = dimension(t.select("model_id").distinct())
    catalog = read_table(spark, data_dir, "class_catalog").dropDuplicates(["dataset", "class_id"])
    names = grid.join(present, MODEL).join(models.select("model_id", "dataset"), MODEL).join(
        dimension(catalog), ["dataset", "class_id"], "left")
    rates = confusion_rates(t, MODEL)
    per = names.join(rates, ["model_id", "class_id"], "left").select(
        "model_id", "class_id", F.col("class_name").alias("row_name"),
        *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in ["precision", "recall", "f1"]],
        F.coalesce(F.col("support"), F.lit(0)).cast("bigint").alias("support"))
    totals = per.groupBy("model_id").agg(
        F.sum("support").cast("bigint").alias("n"),
        F.avg("precision").alias("mp"), F.avg("recall").alias("mr"), F.avg("f1").alias("mf"),
        F.sum(F.col("precision") * F.col("support")).alias("wp"), F.sum(F.col("recall") * F.col("support")).alias("wr"),
        F.sum(F.col("f1") * F.col("support")).alias("wf"))
    acc = accuracy_f1_op(t, MODEL).select("model_id", "accuracy")
    totals = totals.join(acc, MODEL, "left")
    null = F.lit(None).cast("double")
    accuracy_row = totals.select("model_id", F.lit("accuracy").alias("row_name"), null.alias("precision"),
                                 null.alias("recall"), F.col("accuracy").alias("f1"), F.col("n").alias("support"))
    macro_row = totals.select("model_id", F.lit("macro avg").alias("row_name"), F.col("mp").alias("precision"),
                              F.col("mr").alias("recall"), F.col("mf").alias("f1"), F.col("n").alias("support"))
    weighted_row = totals.select("model_id", F.lit("weighted avg").alias("row_name"),
                                 F.try_divide(F.col("wp"), F.col("n")).alias("precision"),
                                 F.try_divide(F.col("wr"), F.col("n")).alias("recall"),
                                 F.try_divide(F.col("wf"), F.col("n")).alias("f1"), F.col("n").alias("support"))
    return per.drop("class_id").unionByName(accuracy_row).unionByName(macro_row).unionByName(weighted_row)
