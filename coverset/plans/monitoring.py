"""Watching deployed models: coverage and class mix per collecting site, monthly recalibration and score drift."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coverset.operators import calibrate as cal
from coverset.operators.metrics import class_coverage, coverage_from_classes
from coverset.operators.order_stats import conformal_rank, in_range, order_statistic_before
from coverset.operators.mixtures import mixture_shares
from coverset.operators.sets import set_by_class_thresholds, threshold_arrays
from coverset.operators.summaries import quantiles_of, write_summaries
from coverset.plans.common import ALPHA, MODEL, calibration_rows, models_and_grid, scored_predictions
from coverset.session import shared_dir, stored
from coverset.sources.predictions import labelled, predictions
from coverset.sources.tables import dimension

# Quantile levels that describe a class's score distribution.
DRIFT_LEVELS = [0.5, 0.6, 0.7, 0.8, 0.9]


def month_of(moment: Column) -> Column:
    """The first day of a timestamp's calendar month in UTC."""
    return F.to_date(F.date_trunc("month", F.to_utc_timestamp(moment, F.current_timezone())))


def coverage_by_site(spark: SparkSession, data_dir: str, alpha: float = ALPHA) -> DataFrame:
    """Coverage of the classwise sets of labelled 'test' rows per model, site and class.

    The row with a null class is the site's total.  Both levels come from one aggregate: rows are counted
    per class, and grouping sets add the classes up.  Thresholds are those of all sites together.
    """
    _, grid = models_and_grid(spark, data_dir)
    scored = scored_predictions(spark, data_dir)
    q = cal.qhat_classwise(calibration_rows(scored), MODEL, grid, alpha=alpha)
    test = calibration_rows(scored, "test").select("model_id", "site", F.col("label").alias("class_id"), "true_score")
    # A set holds the true class exactly when that class's score is within its threshold.
    classes = test.join(dimension(q.select("model_id", "class_id", "qhat")), ["model_id", "class_id"]).groupBy(
        "model_id", "site", "class_id").agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("true_score") <= F.col("qhat")).alias("covered"))
    model, site, class_id = F.col("model_id"), F.col("site"), F.col("class_id")
    levels = classes.groupingSets([[model, site, class_id], [model, site]], model, site, class_id)
    return levels.agg(F.sum("n").alias("n"), F.sum("covered").alias("covered")).withColumn(
        "coverage", F.col("covered") / F.col("n"))


def monthly_recalibration(spark: SparkSession, data_dir: str, alpha: float = ALPHA) -> DataFrame:
    """Each month's 'test' rows under class thresholds from all 'val' rows exported before that month.

    A class with too few earlier rows has no finite threshold and is in every set; ``n_uncalibrated``
    counts such classes.
    """
    _, grid = models_and_grid(spark, data_dir)
    scored = scored_predictions(spark, data_dir).withColumn("month", month_of(F.col("exported_at")))
    test = calibration_rows(scored, "test").select("model_id", "month", "label", "scores")
    months = test.select("model_id", "month").distinct()
    val = calibration_rows(scored).select("model_id", F.col("label").alias("class_id"), "month", "true_score")
    found = order_statistic_before(val, ["model_id", "class_id"], "true_score", "month", dimension(months),
                                   lambda n: in_range(conformal_rank(n, alpha), n), "qhat")
    keys = ["model_id", "month"]
    q = months.join(grid, "model_id").join(found, keys + ["class_id"], "left").select(
        *keys, "class_id", F.coalesce("n", F.lit(0)).alias("n"), F.coalesce("qhat", F.lit(cal.INF)).alias("qhat"))
    used = q.groupBy(*keys).agg(F.sum("n").alias("n_cal"), F.count_if(F.col("qhat") == cal.INF).cast("int").alias("n_uncalibrated"))
    sets = test.join(dimension(threshold_arrays(q, keys, ["qhat"])), keys).withColumn(
        "pred_set", set_by_class_thresholds(F.col("scores"), F.col("qhats")))
    classes = class_coverage(sets, keys)
    size = classes.groupBy(*keys).agg(F.sum("n").alias("n_test"), (F.sum("sum_set_size") / F.sum("n")).alias("mean_setsize"))
    return used.join(size, keys).join(coverage_from_classes(classes, keys, alpha), keys).select(
        *keys, "n_cal", "n_test", "n_uncalibrated", "marginal_cov", "mean_class_cov_gap", "mean_setsize")


def score_drift_by_month(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """How far each month's true-class scores are from those of all earlier months, per model and class.

    Monthly summaries go to ``store`` (default: a fresh shared folder); both sides of the comparison are
    read from them.  Values are actual scores, about 0.2 % of a group's rows off their exact place at most.
    The first month of a class has no earlier scores and a null drift.
    """
    store = store or shared_dir(spark, "monthly-scores")
    rows = labelled(predictions(spark, data_dir)).select(
        "model_id", F.col("label").alias("class_id"), month_of(F.col("exported_at")).alias("month"),
        (1.0 - F.get("probs", F.col("label"))).alias("true_score"))
    write_summaries(rows, ["model_id", "class_id"], "true_score", "month", store)
    earlier = Window.partitionBy("model_id", "class_id").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    both = spark.read.parquet(store).select(
        "model_id", "class_id", "month", "n", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("n_before"),
        quantiles_of(F.col("sketch"), DRIFT_LEVELS).alias("embedding"), F.kll_merge_agg_double("sketch").over(earlier).alias("_s"))
    drift = both.withColumn("embedding_before", F.when(F.col("n_before") > 0, quantiles_of(F.col("_s"), DRIFT_LEVELS))).drop("_s")
    return drift.withColumn("drift", F.array_max(F.zip_with("embedding", "embedding_before", lambda a, b: F.abs(a - b))))


def site_class_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each site's share of every class, estimated from the probabilities of 'test' and 'unlabeled' rows.

    A classifier's probabilities carry the class mix that it was calibrated on.  Divided by that mix
    (``val`` rows, one added to each class) they are likelihoods, and the shares returned make the site's
    rows most likely.  ``labelled_share`` is what the labels among these rows say, for comparison only.
    """
    models, grid = models_and_grid(spark, data_dir)
    table = predictions(spark, data_dir)
    counts = labelled(table, "val").groupBy("model_id", F.col("label").alias("class_id")).agg(F.count(F.lit(1)).alias("_n"))
    priors = grid.join(counts, ["model_id", "class_id"], "left").select("model_id", "class_id", (F.coalesce("_n", F.lit(0)) + 1).alias("p"))
    prior = priors.groupBy("model_id").agg(F.sum("p").alias("total"), F.array_sort(F.collect_list(F.struct("class_id", "p"))).alias("ps"))
    prior = stored(prior, "priors")
    rows = table.where(F.col("split").isin("test", "unlabeled"))
    likely = rows.join(dimension(prior), "model_id").select("model_id", "site", F.zip_with(
        "probs", "ps", lambda p, q: p * F.col("total") / q["p"]).alias("likelihoods"))
    keys = ["model_id", "site"]
    shares = mixture_shares(likely, keys, "likelihoods").select(*keys, "n", F.posexplode("shares").alias("class_id", "share"))
    seen = labelled(rows).groupBy(*keys, F.col("label").alias("class_id")).agg(F.count(F.lit(1)).alias("k"))
    total = seen.groupBy(*keys).agg(F.sum("k").alias("all"))
    return shares.join(total, keys, "left").join(seen, [*keys, "class_id"], "left").select(
        *keys, "class_id", "n", "share", (F.coalesce("k", F.lit(0)) / F.col("all")).alias("labelled_share"))
