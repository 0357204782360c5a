"""Shared building blocks of the query plans: scored predictions and calibration inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverset.functions.scores import score_array, score_inputs, true_class
from coverset.sources.predictions import predictions
from coverset.sources.tables import class_grid, dimension, model_info

ALPHA = 0.1
MODEL = ["model_id"]


def class_counts(preds: DataFrame, models: DataFrame) -> DataFrame:
    """(model_id, counts array<bigint>): labelled rows per class over all splits, zero-filled."""
    per = preds.where(F.col("label").isNotNull()).groupBy("model_id", "label").agg(F.count(F.lit(1)).alias("n"))
    grid = class_grid(models).join(per.withColumnRenamed("label", "class_id"), ["model_id", "class_id"], "left")
    return grid.groupBy("model_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("class_id", F.coalesce("n", F.lit(0)).alias("n")))),
                    lambda s: s["n"].cast("bigint")).alias("counts")
    )


def with_scores(preds: DataFrame, models: DataFrame, score: str = "softmax", randomize: bool = True,
                seed: int = 0, **params) -> DataFrame:
    """Predictions with ``scores`` (all classes) and ``true_score`` for score function ``score``."""
    counts = None
    if score in ("TACP_APS", "sTACP_APS", "TACP_RAPS", "sTACP_RAPS", "FRAPS"):
        preds = preds.join(dimension(class_counts(preds, models)), "model_id", "left")
        counts = F.col("counts")
    bound = score_inputs(score, F.col("probs"), F.col("row_id"), randomize, seed)
    for name, col in bound.items():
        preds = preds.withColumn(f"_{name}", col)
    refs = {name: F.col(f"_{name}") for name in bound if name in ("rc", "u")}
    scored = preds.withColumn("scores", score_array(score, F.col("probs"), F.col("row_id"), counts, randomize, seed,
                                                    **refs, **params))
    scored = scored.drop(*[f"_{name}" for name in bound], *(["counts"] if counts is not None else []))
    return scored.withColumn("true_score", true_class(F.col("scores"), F.col("label")))


def scored_predictions(spark: SparkSession, data_dir: str, score: str = "softmax", **params) -> DataFrame:
    return with_scores(predictions(spark, data_dir), model_info(spark, data_dir), score, **params)


def calibration_rows(scored: DataFrame, split: str = "val") -> DataFrame:
    return scored.where((F.col("split") == split) & F.col("label").isNotNull())


def models_and_grid(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    models = dimension(model_info(spark, data_dir))
    return models, dimension(class_grid(models))
