"""A lasting predictions table that takes exports batch by batch, with site counts kept up to date.

Rows lie in buckets by model and image, so that all exports of an image meet in one bucket.  A batch rewrites
only the buckets that it has images of, each as the latest export per image.  Counts per collecting site are
kept for each bucket and written anew with it: a re-export leaves its old count and enters the new one without
any subtraction, and a batch that is repeated after a failure changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverset.session import stored
from coverset.sources.predictions import PREDICTION_COLUMNS, PREDICTION_SCHEMA, latest_valid
from coverset.sources.results import path_exists

# Buckets of each model in a new store; choose them so that one holds a few hundred megabytes.
BUCKETS = 8
BUCKET_KEYS = ["model_id", "bucket"]
COUNT_SCHEMA = "site string, class_id int, n long, last_export timestamp, model_id long, bucket int"


def bucket_count(spark: SparkSession, store: str, new: int) -> int:
    """The number of buckets per model that ``store`` was made with; a new store keeps ``new``."""
    folder = f"{store}/buckets"
    if not path_exists(spark, f"{folder}/_SUCCESS"):
        spark.range(1).select(F.lit(new).alias("buckets")).write.mode("overwrite").parquet(folder)
    return spark.read.schema("buckets int").parquet(folder).first()["buckets"]


def bucketed(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """The rows of a bucketed table, none if it doesn't exist yet."""
    return spark.read.schema(schema).parquet(folder) if path_exists(spark, folder) else spark.createDataFrame([], schema)


def replace_buckets(rows: DataFrame, folder: str) -> None:
    """Write ``rows`` in place of the buckets that they fall into, with few files in each."""
    rows.hint("rebalance", *BUCKET_KEYS).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        *BUCKET_KEYS).parquet(folder)


def upsert_predictions(batch: DataFrame, store: str, buckets: int = BUCKETS) -> None:
    """Merge valid exports into ``store``; among exports of one image the latest stays.

    Buckets are read and written only where ``batch`` has images.  One writer at a time.
    """
    spark = batch.sparkSession
    place = F.pmod(F.xxhash64("image_key"), F.lit(bucket_count(spark, store, buckets))).cast("int")
    batch = batch.select(*PREDICTION_COLUMNS).withColumn("bucket", place)
    bucket = F.concat_ws("/", *BUCKET_KEYS)
    touched = [r[0] for r in batch.select(bucket).distinct().collect()]
    if not touched:
        return
    before = bucketed(spark, f"{store}/predictions", f"{PREDICTION_SCHEMA}, bucket int").where(bucket.isin(touched))
    merged = latest_valid(before.unionByName(batch).withColumn("reason", F.lit(None).cast("string")))
    merged = stored(merged.withColumn("bucket", place), "predictions-upsert")
    replace_buckets(merged, f"{store}/predictions")
    # Rows without a label are counted too, so that no bucket keeps old counts for lack of new ones.
    counts = merged.groupBy(*BUCKET_KEYS, "site", F.col("label").alias("class_id")).agg(
        F.count(F.lit(1)).alias("n"), F.max("exported_at").alias("last_export"))
    replace_buckets(counts, f"{store}/site-counts")


def stored_predictions(spark: SparkSession, store: str) -> DataFrame:
    """The latest valid export of every model and image."""
    return bucketed(spark, f"{store}/predictions", f"{PREDICTION_SCHEMA}, bucket int").select(*PREDICTION_COLUMNS)


def stored_site_counts(spark: SparkSession, store: str) -> DataFrame:
    """(site, model_id, class_id, n, last_export) over the labelled rows, from the counts alone."""
    counts = bucketed(spark, f"{store}/site-counts", COUNT_SCHEMA).where("class_id is not null")
    return counts.groupBy("site", "model_id", "class_id").agg(F.sum("n").alias("n"), F.max("last_export").alias("last_export"))
