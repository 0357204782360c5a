"""Structured Streaming over the exports table: ingest, prediction sets and site counts.

Exports arrive out of order and are sometimes re-exported.  Ingest merges each micro-batch into a lasting
store in which the latest export of an image stays, whatever came first.  Prediction sets are appended, and
the latest one per image is chosen when they are read.  Neither depends on arrival order or batching, so a
stream's final result equals the batch job over the final table.

A batch replayed after a restart changes nothing: merging it again gives the same rows, and appended batches
have a folder of their own, named by batch id, which the replay overwrites.  Stream progress lives in a
checkpoint folder that must be shared by all executors (by default under ``spark.checkpoint.dir``).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverset.operators.sets import set_by_class_thresholds
from coverset.session import shared_dir
from coverset.sources.prediction_store import stored_predictions, upsert_predictions
from coverset.sources.predictions import PREDICTION_COLUMNS, flag_exports
from coverset.sources.tables import dimension, model_info


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(p).isDirectory()


def stream_of(spark: SparkSession, path: str) -> DataFrame:
    """A file stream over a Parquet folder, or over a single Parquet file (as a one-file glob)."""
    schema = spark.read.parquet(path).schema
    source = path if _is_dir(spark, path) else f"{path[:-1]}[{path[-1]}]"
    return spark.readStream.schema(schema).parquet(source)


def exports_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_of(spark, os.path.join(data_dir, "softmax_exports.parquet"))


def _batch_folder(root: str, batch_id: int) -> str:
    return f"{root}/batch_id={batch_id}"


def run_ingest(spark: SparkSession, data_dir: str, store: str, checkpoint: str | None = None,
               available_now: bool = True):
    """Merge valid streamed exports into the predictions store at ``store``, with its site counts; rejected
    rows go with their reason to ``store/quarantine``.

    Returns the started query (already finished with ``available_now``).
    """
    models = dimension(model_info(spark, data_dir))
    checkpoint = checkpoint or shared_dir(spark, "ingest-checkpoint")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        flagged = flag_exports(batch, models).persist()
        upsert_predictions(flagged.where(F.col("reason").isNull()), store)
        rejected = flagged.where(F.col("reason").isNotNull()).select(*PREDICTION_COLUMNS, "reason")
        rejected.write.mode("overwrite").parquet(_batch_folder(f"{store}/quarantine", batch_id))
        flagged.unpersist()

    writer = exports_stream(spark, data_dir).writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        query.awaitTermination()
    return query


def read_quarantine(spark: SparkSession, store: str) -> DataFrame:
    """Rejected rows, each row_id once, with the reason."""
    q = spark.read.parquet(f"{store}/quarantine")
    return q.dropDuplicates(["row_id"]).drop("batch_id")


def predictions_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the exports as a stream into a fresh store and read back the predictions table."""
    store = shared_dir(spark, "predictions-store")
    run_ingest(spark, data_dir, store)
    return stored_predictions(spark, store)


def run_prediction_sets(spark: SparkSession, data_dir: str, thresholds: DataFrame, sink: str,
                        checkpoint: str | None = None, available_now: bool = True):
    """Append every valid export, with a classwise prediction set if its split is 'test' or 'unlabeled'.

    Exports of other splits are kept without a set, so that an image which a later export moves out of
    these splits loses its earlier set when the sink is read.
    ``thresholds`` holds one qhat per (model_id, class_id); it is bounded by models x classes
    and broadcast.  Rows go to ``sink`` in batch-id folders (replays overwrite their folder).
    """
    models = dimension(model_info(spark, data_dir))
    qa = thresholds.groupBy("model_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("class_id", "qhat"))), lambda s: s["qhat"]).alias("_qhats"))
    qa = dimension(qa)
    checkpoint = checkpoint or shared_dir(spark, "sets-checkpoint")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        ok = flag_exports(batch, models).where(F.col("reason").isNull())
        scores = F.transform("probs", lambda p: 1.0 - p)
        sets = ok.join(qa, "model_id").select(
            "row_id", "model_id", "image_key", "exported_at",
            F.when(F.col("split").isin("test", "unlabeled"), set_by_class_thresholds(scores, F.col("_qhats"))).alias("pred_set"))
        sets.withColumn("set_size", F.size("pred_set")).write.mode("overwrite").parquet(_batch_folder(sink, batch_id))

    writer = exports_stream(spark, data_dir).writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        query.awaitTermination()
    return query


def read_prediction_sets(spark: SparkSession, sink: str) -> DataFrame:
    """Current sets: for each (model_id, image_key) the set of its latest export, if that has one."""
    s = spark.read.parquet(sink).drop("batch_id")
    cols = ["row_id", "model_id", "image_key", "pred_set", "set_size"]
    best = s.groupBy("model_id", "image_key").agg(
        F.max_by(F.struct(*cols), F.struct("exported_at", "row_id")).alias("_r")).where(F.col("_r.pred_set").isNotNull())
    return best.select(*[F.col("_r")[c].alias(c) for c in cols])


def site_class_distribution(predictions: DataFrame) -> DataFrame:
    """(site, model_id, class_id, n, last_export) over labelled rows of a predictions table."""
    lab = predictions.where(F.col("label").isNotNull())
    return lab.groupBy("site", "model_id", F.col("label").alias("class_id")).agg(
        F.count(F.lit(1)).alias("n"), F.max("exported_at").alias("last_export"))
