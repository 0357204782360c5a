"""Repeated calibration runs of every model, kept in a store."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverset.operators import calibrate as cal
from coverset.operators.metrics import METRIC_COLUMNS
from coverset.operators.runs import (
    first_in_order, judged, models_runs, run_coverage, run_metrics, with_score_arrays,
)
from coverset.plans.common import ALPHA, MODEL, models_and_grid
from coverset.session import materialize, shared_dir
from coverset.sources.predictions import labelled, predictions
from coverset.sources.results import replace_runs, upsert_results
from coverset.sources.tables import dimension, read_table

SAMPLINGS = ["random", "balanced"]
SIZES = [50, 100, 150]
SCORES = ["softmax", "APS", "RAPS"]
SEEDS = [0, 1, 2, 3, 4]
METHODS = ["standard", "classwise", "exact_coverage_classwise"]
SAMPLE = ["model_id", "sampling", "n_avg", "seed"]
SCORED = [*SAMPLE, "score"]
RUN = [*SCORED, "method"]


def each(df: DataFrame, **values: list) -> DataFrame:
    """``df`` once for every combination of the values, which become columns."""
    for name, some in values.items():
        df = df.withColumn(name, F.explode(F.array(*map(F.lit, some))))
    return df


def calibration_samples(rows: DataFrame, models: DataFrame, sizes: list[int], seeds: list[int],
                        samplings: list[str] = SAMPLINGS) -> DataFrame:
    """(model_id, sampling, n_avg, seed, row_id, label, draw) of every sample that can be filled.

    'random' takes the first n_avg * K rows of a model in the order of a seed, 'balanced' the first n_avg
    rows of each class.
    """
    known = rows.select("row_id", "model_id", "label").join(dimension(models.select("model_id", "num_classes")), MODEL)
    most = max(sizes)
    of = {"random": (["model_id"], most * F.col("num_classes")), "balanced": (["model_id", "label"], F.lit(most))}
    ranked = reduce(DataFrame.unionByName, [
        first_in_order(known, *of[name], seeds).withColumn("sampling", F.lit(name)) for name in samplings])
    quota = F.col("n_avg") * F.when(F.col("sampling") == "random", F.col("num_classes")).otherwise(1)
    samples = each(ranked, n_avg=sizes).where(F.col("place") <= quota)
    full = samples.groupBy(*SAMPLE).agg(F.count(F.lit(1)).alias("_have"), F.first("num_classes").alias("_k")).where(
        F.col("_have") == F.col("n_avg") * F.col("_k")).select(*SAMPLE)
    return materialize(samples.join(dimension(full), SAMPLE, "left_semi").select(*SAMPLE, "row_id", "label", "draw"))


def sample_scores(rows: DataFrame, samples: DataFrame, scores: list[str]) -> DataFrame:
    """(sample keys..., score, row_id, label, true_score) of the rows of every sample."""
    chosen = rows.drop("label").join(dimension(samples), ["row_id", "model_id"])
    true = [F.struct(F.lit(s).alias("score"), F.get(F.col(s), F.col("label")).alias("true_score")) for s in scores]
    return materialize(with_score_arrays(chosen, scores).select(
        *SAMPLE, "row_id", "label", F.explode(F.array(*true)).alias("_s")).select(*SAMPLE, "row_id", "label", "_s.*"))


def fixed(q: DataFrame, method: str, qhat: str = "qhat") -> DataFrame:
    """Threshold rows by class as ``models_runs`` takes them."""
    q = q.withColumnsRenamed({qhat: "low"}).withColumns({"high": F.col("low"), "mix": F.lit(1.0), "method": F.lit(method)})
    return q.select(*RUN, "class_id", "low", "high", "mix")


def mixed(q: DataFrame, method: str) -> DataFrame:
    """The same from the pairs of thresholds of exact coverage."""
    return q.withColumn("method", F.lit(method)).select(
        *RUN, "class_id", F.col("q_a").alias("low"), F.col("q_b").alias("high"), F.col("gamma").alias("mix"))


def run_thresholds(known: DataFrame, grid: DataFrame, alpha: float) -> DataFrame:
    """(run keys..., class_id, low, high, mix) of every run on the ``sample_scores``."""
    runs = known.select(*SCORED).distinct()
    classes = dimension(runs.join(grid, MODEL))
    return fixed(cal.qhat_standard(known, SCORED, alpha=alpha, groups=runs).join(grid, MODEL), "standard").unionByName(
        fixed(cal.qhat_classwise(known, SCORED, classes, alpha=alpha), "classwise")).unionByName(
        mixed(cal.exact_params_classwise(known, SCORED, classes, alpha=alpha), "exact_coverage_classwise"))


def judged_runs(rows: DataFrame, samples: DataFrame, thresholds: DataFrame, grid: DataFrame, seeds: list[int],
                scores: list[str]) -> tuple[DataFrame, DataFrame]:
    """(counts of every run by class, set size and hit; the keys of all runs that have a sample).

    Thresholds pass through the driver; there are a few for each model, run and class.
    """
    cuts = samples.groupBy(*SAMPLE, F.when(F.col("sampling") == "balanced", F.col("label")).alias("_class")).agg(
        F.max("draw").alias("cut")).join(grid, MODEL).where(F.coalesce("_class", "class_id") == F.col("class_id"))
    runs, names = models_runs(thresholds.toPandas(), cuts.drop("_class").toPandas(), seeds, scores)
    named = rows.sparkSession.createDataFrame(
        [tuple(r) for r in names[["model_id", "run", *RUN[1:]]].itertuples(index=False)],
        "model_id long, run long, sampling string, n_avg int, seed int, score string, method string")
    counts = judged(rows, runs, seeds, scores).join(dimension(named), ["model_id", "run"]).drop("run")
    return materialize(counts), named.select(*RUN)


def stored_metrics(every: DataFrame, counts: DataFrame, alpha: float, store: str) -> DataFrame:
    """Metrics of the runs ``every`` lists, null for those without counts, after merging them into a store."""
    metrics = every.select(*RUN).join(run_metrics(counts, RUN, alpha), RUN, "left").withColumns({
        "alpha": F.lit(alpha), "written_at": F.current_timestamp()}).withColumn("result_id", F.xxhash64(*RUN, "alpha", "written_at"))
    metrics = materialize(metrics.select("result_id", *RUN, "alpha", *METRIC_COLUMNS, "written_at"))
    upsert_results(every.sparkSession, metrics, store)
    return metrics


def conformal_runs_store(spark: SparkSession, data_dir: str, store: str | None = None, sizes: list[int] = SIZES,
                         seeds: list[int] = SEEDS, alpha: float = ALPHA) -> DataFrame:
    """Calibrate every model on random and balanced samples, and store how each run covers each class.

    A run takes a sampling, a size (rows per class on average), a score, a seed and a method, and is judged
    on all labelled rows outside its sample.  A run whose sample cannot be filled has rows without results.
    ``store`` is the folder of a lasting store: runs made again replace themselves there and all others
    stay; by default a new one is made under the shared checkpoint folder.
    """
    store = store or shared_dir(spark, "runs-store")
    models, grid = models_and_grid(spark, data_dir)
    rows = labelled(predictions(spark, data_dir)).select("row_id", "model_id", "label", "probs")
    samples = calibration_samples(rows, models, sizes, seeds)
    thresholds = run_thresholds(sample_scores(rows, samples, SCORES), grid, alpha)
    counts, named = judged_runs(rows, samples, thresholds, grid, seeds, SCORES)
    every = each(models.select("model_id", "dataset"), sampling=SAMPLINGS, n_avg=sizes, score=SCORES, seed=seeds, method=METHODS)
    metrics = stored_metrics(every, counts, alpha, f"{store}/metrics")

    catalog = dimension(read_table(spark, data_dir, "class_catalog").dropDuplicates(["dataset", "class_id"]))
    filled = named.select(*RUN, F.lit(True).alias("_filled"))
    zero = F.when(F.col("_filled"), F.lit(0).cast("long"))
    classes = every.join(grid, MODEL).join(catalog, ["dataset", "class_id"], "left").join(filled, RUN, "left").join(
        run_coverage(counts, RUN), [*RUN, "class_id"], "left").select(
        *RUN, "class_id", "class_name", F.coalesce("n", zero).alias("n_val"), "coverage",
        F.coalesce("sum_set_size", zero).alias("sum_set_size"))
    classes = materialize(classes)
    replace_runs(spark, classes.join(metrics.select("result_id", *RUN, "alpha"), RUN), f"{store}/classes")
    return classes.select("model_id", "sampling", "n_avg", "score", "seed", "method", "class_id", "class_name", "n_val",
                          "coverage", "sum_set_size")
