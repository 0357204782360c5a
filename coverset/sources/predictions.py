"""The predictions table: validated, deduplicated class-probability exports.

An export row is valid when its probability vector has exactly K finite entries in [0, 1]
summing to 1 within 1e-3, and its label is null exactly for the 'unlabeled' split and a class id
otherwise.  Invalid rows go to a quarantine table with a reason.  Among valid rows of the same
(model_id, image_key), the latest ``exported_at`` wins, ties going to the larger ``row_id``;
the choice does not depend on arrival order.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coverset.functions.arrays import array_sum
from coverset.session import file_version, shared_dir
from coverset.sources.tables import dimension, model_info, read_table

PREDICTION_COLUMNS = ["row_id", "model_id", "image_key", "split", "label", "probs", "site", "exported_at"]
PREDICTION_SCHEMA = """row_id bigint, model_id bigint, image_key string, split string, label int, probs array<double>,
site string, exported_at timestamp"""
SUM_TOLERANCE = 1e-3


def rejection_reason(probs: Column, label: Column, split: Column, k: Column) -> Column:
    """Why a row is invalid, or null for a valid row."""
    bad_value = F.exists(probs, lambda x: x.isNull() | F.isnan(x) | (x < 0) | (x > 1))
    labelled = split != F.lit("unlabeled")
    return (
        F.when(k.isNull(), F.lit("unknown_model"))
        .when(probs.isNull(), F.lit("null_probs"))
        .when(F.size(probs) != k, F.lit("wrong_length"))
        .when(bad_value, F.lit("bad_value"))
        .when(F.abs(array_sum(probs) - 1.0) > SUM_TOLERANCE, F.lit("bad_sum"))
        .when(~labelled & label.isNotNull(), F.lit("label_on_unlabeled"))
        .when(labelled & (label.isNull() | (label < 0) | (label >= k)), F.lit("bad_label"))
    )


def flag_exports(exports: DataFrame, models: DataFrame) -> DataFrame:
    """Exports with a ``reason`` column (null when valid)."""
    k = dimension(models.select("model_id", F.col("num_classes").alias("_k")))
    joined = exports.join(k, "model_id", "left")
    return joined.withColumn(
        "reason", rejection_reason(F.col("probs"), F.col("label"), F.col("split"), F.col("_k"))
    ).drop("_k")


def latest_valid(flagged: DataFrame) -> DataFrame:
    """One row per (model_id, image_key): the valid row with the latest export."""
    newest = Window.partitionBy("model_id", "image_key").orderBy(F.col("exported_at").desc(), F.col("row_id").desc())
    ranked = flagged.where(F.col("reason").isNull()).select(*PREDICTION_COLUMNS, F.row_number().over(newest).alias("_rank"))
    return ranked.where(F.col("_rank") == 1).drop("_rank")


def quarantined(flagged: DataFrame) -> DataFrame:
    """Rejected rows, once per row_id, with their reason."""
    return flagged.where(F.col("reason").isNotNull()).dropDuplicates(["row_id"]).select(*PREDICTION_COLUMNS, "reason")


def write_predictions(preds: DataFrame, folder: str) -> None:
    """Write a predictions table as Parquet, one folder per model and split.

    Rows are first gathered by folder, so that a folder gets few files; adaptive execution splits
    the tasks of large models.
    """
    preds.hint("rebalance", "model_id", "split").write.partitionBy("model_id", "split").parquet(folder)


def read_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """The table that ``write_predictions`` wrote; filters on model and split skip whole folders."""
    return spark.read.schema(PREDICTION_SCHEMA).parquet(folder).select(*PREDICTION_COLUMNS)


# Folders of the predictions tables written in this process, by application and input version.
_WRITTEN: dict[tuple, str] = {}


def predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current predictions table derived from ``softmax_exports`` and ``model_runs``.

    The table is written once per session and input version, as Parquet in the checkpoint folder;
    every query of the session then scans only the columns, models and splits that it needs.
    """
    key = (spark.sparkContext.applicationId, os.path.abspath(data_dir) if "://" not in data_dir else data_dir,
           file_version(spark, os.path.join(data_dir, "softmax_exports.parquet")),
           file_version(spark, os.path.join(data_dir, "model_runs.parquet")))
    if key not in _WRITTEN:
        folder = shared_dir(spark, "predictions")
        exports = read_table(spark, data_dir, "softmax_exports")
        write_predictions(latest_valid(flag_exports(exports, model_info(spark, data_dir))), folder)
        _WRITTEN[key] = folder
    return read_predictions(spark, _WRITTEN[key])


def labelled(preds: DataFrame, split: str | None = None) -> DataFrame:
    out = preds.where(F.col("label").isNotNull())
    return out.where(F.col("split") == split) if split else out
