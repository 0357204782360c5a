"""Reading the input tables and the small dimension tables derived from them."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


# Largest estimated size of a table that is broadcast on the planner's word alone.
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024


def dimension(df: DataFrame) -> DataFrame:
    """Mark a small table (one row per model, or per model and class) for broadcast.

    Such tables grow with the model registry, not with the data.  The mark is checked: the
    optimizer's size estimate of the plan (no job runs) must be within
    ``BROADCAST_LIMIT_BYTES``; otherwise the table is joined as Spark chooses, and adaptive
    execution broadcasts it only if its materialized size turns out small, shuffling otherwise.
    """
    try:
        estimate = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    except Exception:
        return df
    return F.broadcast(df) if estimate <= BROADCAST_LIMIT_BYTES else df


def model_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """model_id, dataset, loss, num_classes, temperature (1.5 when unset), trained_at."""
    runs = read_table(spark, data_dir, "model_runs")
    return runs.select(
        "model_id", "model_name", "dataset", "loss", "num_classes",
        F.coalesce(F.col("temperature"), F.lit(1.5)).alias("temperature"), "trained_at",
    )



def class_grid(models: DataFrame) -> DataFrame:
    """(model_id, class_id) for every class of each model in a table with num_classes."""
    return models.select("model_id", F.explode(F.sequence(F.lit(0), F.col("num_classes") - 1)).alias("class_id"))
