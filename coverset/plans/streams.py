"""Streaming queries: each runs its stream to completion over the available exports and
returns the table the stream maintains.

Stream state and sinks go to fresh folders under the session's checkpoint folder; production
jobs call ``coverset.streaming.exports`` with long-lived folders and a continuous trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverset.operators import calibrate as cal
from coverset.plans.common import ALPHA, MODEL, models_and_grid
from coverset.session import shared_dir
from coverset.sources.prediction_store import stored_site_counts
from coverset.sources.predictions import labelled, predictions
from coverset.streaming import exports


def predictions_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the exports through validation and quarantine into a store; read the current
    predictions table (latest valid export per model and image)."""
    return exports.predictions_ingest_stream(spark, data_dir)


def classwise_thresholds(spark: SparkSession, data_dir: str, alpha: float = ALPHA) -> DataFrame:
    """qhat per (model_id, class_id) from the 'val' rows of the predictions table, score 1 - p."""
    _, grid = models_and_grid(spark, data_dir)
    val = labelled(predictions(spark, data_dir), "val").select(
        "model_id", "label", (1.0 - F.get("probs", F.col("label"))).alias("true_score"))
    return cal.qhat_classwise(val, MODEL, grid, alpha=alpha)


def prediction_sets_stream(spark: SparkSession, data_dir: str, alpha: float = ALPHA) -> DataFrame:
    """Classwise prediction sets attached to every streamed 'test' and 'unlabeled' export."""
    sink = shared_dir(spark, "prediction-sets")
    exports.run_prediction_sets(spark, data_dir, classwise_thresholds(spark, data_dir, alpha), sink)
    return exports.read_prediction_sets(spark, sink)


def site_class_distribution_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled exports per collecting site, model and class, kept up to date batch by batch."""
    store = shared_dir(spark, "site-counts-store")
    exports.run_ingest(spark, data_dir, store)
    return stored_site_counts(spark, store)
