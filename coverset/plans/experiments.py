"""The conformal experiment grid: every score, method, calibration size and seed per model.

Each (calibration size, seed) draws its own random calibration sample of every model, which all scores and
methods share.  Thresholds come from these small samples, and all runs are judged on the other rows in one
pass (``coverset.operators.runs``).  The results are merged into a results store.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverset.functions.scores import SCORE_NAMES
from coverset.operators import calibrate as cal
from coverset.operators.metrics import METRIC_COLUMNS
from coverset.plans.clustering import CLUSTER_METHODS, clustered_thresholds
from coverset.plans.common import ALPHA, MODEL, class_counts, models_and_grid
from coverset.plans.runs import (
    RUN, SCORED, calibration_samples, each, fixed, judged_runs, mixed, sample_scores, stored_metrics,
)
from coverset.session import shared_dir
from coverset.sources.predictions import labelled, predictions
from coverset.sources.tables import dimension

GRID_SIZES = [10, 20, 30]
GRID_SEEDS = [0, 1, 2]
FALLBACK_METHODS = {"classwise": "qhat_inf", "classwise_default_standard": "qhat_standard", "classwise_default_max": "qhat_max"}
GRID_METHODS = ["standard", *FALLBACK_METHODS, *CLUSTER_METHODS, "regularized_classwise",
                "exact_coverage_standard", "exact_coverage_classwise", "exact_coverage_cluster"]


def grid_thresholds(known: DataFrame, grid: DataFrame, methods: list[str], alpha: float) -> DataFrame:
    """Class thresholds of every run of the methods on the ``sample_scores``."""
    runs = known.select(*SCORED).distinct()
    classes = dimension(runs.join(grid, MODEL))
    out = []
    if "standard" in methods:
        out.append(fixed(cal.qhat_standard(known, SCORED, alpha=alpha, groups=runs).join(grid, MODEL), "standard"))
    if used := [m for m in FALLBACK_METHODS if m in methods]:
        q = cal.classwise_fallbacks(known, SCORED, classes, alpha=alpha)
        out += [fixed(q, m, FALLBACK_METHODS[m]) for m in used]
    if "exact_coverage_standard" in methods or "exact_coverage_classwise" in methods:
        pooled = cal.exact_params(known, SCORED, alpha=alpha, groups=runs)
        if "exact_coverage_standard" in methods:
            out.append(mixed(pooled.join(grid, MODEL), "exact_coverage_standard"))
        if "exact_coverage_classwise" in methods:
            out.append(mixed(cal.exact_params_classwise(known, SCORED, classes, alpha=alpha, pooled=pooled), "exact_coverage_classwise"))
    if "regularized_classwise" in methods:
        out.append(fixed(cal.qhat_regularized(known, SCORED, classes, alpha=alpha), "regularized_classwise"))
    if clustered := {m: mode for m, mode in CLUSTER_METHODS.items() if m in methods}:
        q = clustered_thresholds(known, SCORED, classes, clustered, False, alpha, seed=F.col("seed"))
        out += [fixed(q.where(F.col("method") == m), m) for m in clustered]
    if "exact_coverage_cluster" in methods:
        q = clustered_thresholds(known, SCORED, classes, {"exact_coverage_cluster": "random"}, True, alpha, seed=F.col("seed"))
        out.append(mixed(q, "exact_coverage_cluster"))
    return reduce(DataFrame.unionByName, out)


def run_grid(preds: DataFrame, models: DataFrame, grid: DataFrame, sizes: list[int] = GRID_SIZES,
             seeds: list[int] = GRID_SEEDS, scores: list[str] = SCORE_NAMES, methods: list[str] = GRID_METHODS,
             alpha: float = ALPHA, store: str | None = None) -> DataFrame:
    """Metrics of every (model, n_avg, seed, score, method) run in the results-store layout.

    Every run has a row.  Its metrics are null where the model has too few labelled rows to fill
    the calibration sample, or none left to evaluate.  The rows are merged into the store at ``store``, by
    default a new one under the shared checkpoint folder.
    """
    rows = labelled(preds).select("row_id", "model_id", "label", "probs").join(dimension(class_counts(preds, models)), MODEL)
    samples = calibration_samples(rows, models, sizes, seeds, ["random"])
    thresholds = grid_thresholds(sample_scores(rows, samples, scores), grid, methods, alpha)
    counts, _ = judged_runs(rows, samples, thresholds, grid, seeds, scores)
    every = each(models.select("model_id"), sampling=["random"], n_avg=sizes, seed=seeds, score=scores, method=methods)
    metrics = stored_metrics(every, counts, alpha, store or shared_dir(preds.sparkSession, "grid-results"))
    return metrics.select("model_id", "sampling", "n_avg", "score", "seed", "method", "alpha", *METRIC_COLUMNS)


def conformal_experiment_grid(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Coverage and set-size metrics of every score, method, calibration size and seed."""
    models, grid = models_and_grid(spark, data_dir)
    return run_grid(predictions(spark, data_dir), models, grid, store=store)
