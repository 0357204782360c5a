"""Conformal prediction queries: scores, thresholds, prediction sets and their evaluation.

Each function takes a Spark session and the folder holding the input tables and returns a
lazy DataFrame.  Calibration uses the 'val' split of the predictions table and evaluation
its 'test' split, with miscoverage alpha = 0.1 unless a parameter says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverset.functions.arrays import argmax, ranks_and_cums
from coverset.operators import calibrate as cal
from coverset.operators.metrics import METRIC_COLUMNS, class_coverage, coverage_metrics, evaluate_sets, set_size_stats
from coverset.operators.sets import (
    set_by_class_thresholds, set_by_threshold, set_exact_classwise, set_exact_standard, threshold_arrays,
)
from coverset.plans.common import ALPHA, MODEL, calibration_rows, models_and_grid, scored_predictions, with_scores
from coverset.sources.predictions import predictions
from coverset.sources.tables import dimension, model_info

SCORE_COLUMNS = ["row_id", "model_id", "label", "scores", "true_score"]
SET_COLUMNS = ["row_id", "model_id", "label", "pred_set"]


def predictions_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest valid export per (model_id, image_key); see ``coverset.sources.predictions``."""
    return predictions(spark, data_dir)


def true_class_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """1 - probs[label] of every labelled prediction."""
    p = predictions(spark, data_dir).where(F.col("label").isNotNull())
    return p.select("row_id", "model_id", "split", "label", (1.0 - F.get("probs", F.col("label"))).alias("true_score"))


def scores(spark: SparkSession, data_dir: str, score: str = "softmax", **params) -> DataFrame:
    """Scores of every class of every prediction for one of the nine score functions."""
    return scored_predictions(spark, data_dir, score, **params).select(*SCORE_COLUMNS)


def rank_cumsum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank of each class by descending probability and the running total down to it."""
    p = predictions(spark, data_dir)
    rc = ranks_and_cums(F.col("probs"))
    return p.select("row_id", "model_id", rc["ranks"].alias("ranks"), rc["cums"].alias("cums"))


def argmax_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-1 class, its probability and whether it matches the label."""
    p = predictions(spark, data_dir)
    pred = argmax(F.col("probs"))
    return p.select(
        "row_id", "model_id", pred.alias("pred"), F.array_max("probs").alias("confidence"),
        (pred == F.col("label")).alias("correct"),
    )


def _cal(spark, data_dir, score, **params):
    scored = scored_predictions(spark, data_dir, score, **params)
    return scored, calibration_rows(scored)


def qhat_standard(spark: SparkSession, data_dir: str, score: str = "softmax", alpha: float = ALPHA) -> DataFrame:
    """One pooled threshold per model from its 'val' rows."""
    models, _ = models_and_grid(spark, data_dir)
    _, rows = _cal(spark, data_dir, score)
    return cal.qhat_standard(rows, MODEL, alpha=alpha, groups=models)


def qhat_classwise(spark: SparkSession, data_dir: str, score: str = "softmax", alpha: float = ALPHA,
                   fallback="inf") -> DataFrame:
    """Per-class thresholds per model with a fallback for classes too small to calibrate."""
    _, grid = models_and_grid(spark, data_dir)
    _, rows = _cal(spark, data_dir, score)
    return cal.qhat_classwise(rows, MODEL, grid, alpha=alpha, fallback=fallback)


def qhat_regularized(spark: SparkSession, data_dir: str, score: str = "softmax", alpha: float = ALPHA,
                     seed: int = 0) -> DataFrame:
    """Classwise thresholds shrunk toward the pooled one and shifted on a reserved sample."""
    _, grid = models_and_grid(spark, data_dir)
    _, rows = _cal(spark, data_dir, score)
    return cal.qhat_regularized(rows, MODEL, grid, alpha=alpha, seed=seed)


def exact_params(spark: SparkSession, data_dir: str, score: str = "softmax", alpha: float = ALPHA) -> DataFrame:
    models, _ = models_and_grid(spark, data_dir)
    _, rows = _cal(spark, data_dir, score)
    return cal.exact_params(rows, MODEL, alpha=alpha, groups=models)


def exact_params_classwise(spark: SparkSession, data_dir: str, score: str = "softmax", alpha: float = ALPHA) -> DataFrame:
    _, grid = models_and_grid(spark, data_dir)
    _, rows = _cal(spark, data_dir, score)
    return cal.exact_params_classwise(rows, MODEL, grid, alpha=alpha)


def _test_rows(scored: DataFrame) -> DataFrame:
    return scored.where(F.col("split") == "test")


def sets_standard(spark: SparkSession, data_dir: str, score: str = "softmax", alpha: float = ALPHA) -> DataFrame:
    """Sets of 'test' rows from each model's pooled threshold."""
    models, _ = models_and_grid(spark, data_dir)
    scored, rows = _cal(spark, data_dir, score)
    q = cal.qhat_standard(rows, MODEL, alpha=alpha, groups=models)
    t = _test_rows(scored).join(dimension(q.select("model_id", "qhat")), MODEL)
    return t.select("row_id", "model_id", "label", set_by_threshold(F.col("scores"), F.col("qhat")).alias("pred_set"))


def sets_exact_standard(spark: SparkSession, data_dir: str, score: str = "softmax", alpha: float = ALPHA) -> DataFrame:
    models, _ = models_and_grid(spark, data_dir)
    scored, rows = _cal(spark, data_dir, score)
    q = cal.exact_params(rows, MODEL, alpha=alpha, groups=models).drop("n_cal")
    t = _test_rows(scored).join(dimension(q), MODEL)
    s = set_exact_standard(F.col("scores"), F.col("q_a"), F.col("q_b"), F.col("gamma"), F.col("row_id"))
    return t.select("row_id", "model_id", "label", s.alias("pred_set"))


def sets_exact_classwise(spark: SparkSession, data_dir: str, score: str = "softmax", alpha: float = ALPHA) -> DataFrame:
    _, grid = models_and_grid(spark, data_dir)
    scored, rows = _cal(spark, data_dir, score)
    q = threshold_arrays(cal.exact_params_classwise(rows, MODEL, grid, alpha=alpha), MODEL, ["q_a", "q_b", "gamma"])
    t = _test_rows(scored).join(dimension(q), MODEL)
    s = set_exact_classwise(F.col("scores"), F.col("q_as"), F.col("q_bs"), F.col("gammas"), F.col("row_id"))
    return t.select("row_id", "model_id", "label", s.alias("pred_set"))


def classwise_sets(scored: DataFrame, thresholds: DataFrame, keys: list[str] = MODEL) -> DataFrame:
    """Sets from per-class thresholds, each candidate class judged by its own threshold."""
    arr = threshold_arrays(thresholds, keys, ["qhat"])
    return scored.join(dimension(arr), keys).withColumn(
        "pred_set", set_by_class_thresholds(F.col("scores"), F.col("qhats"))
    ).drop("qhats")


def prediction_sets(spark: SparkSession, data_dir: str, alpha: float = ALPHA) -> DataFrame:
    """Classwise sets (score 1 - p) for every 'test' and 'unlabeled' prediction."""
    _, grid = models_and_grid(spark, data_dir)
    scored, rows = _cal(spark, data_dir, "softmax")
    q = cal.qhat_classwise(rows, MODEL, grid, alpha=alpha)
    target = scored.where(F.col("split").isin("test", "unlabeled"))
    s = classwise_sets(target, q)
    return s.select("row_id", "model_id", "image_key", "pred_set", F.size("pred_set").alias("set_size"))


def coverage_evaluation_report(spark: SparkSession, data_dir: str, alpha: float = ALPHA) -> DataFrame:
    """Per model and class: classwise threshold from 'val', then coverage and set sizes on 'test'."""
    _, grid = models_and_grid(spark, data_dir)
    scored, rows = _cal(spark, data_dir, "softmax")
    q = cal.qhat_classwise(rows, MODEL, grid, alpha=alpha)
    t = classwise_sets(_test_rows(scored).where(F.col("label").isNotNull()), q)
    cov = class_coverage(t, MODEL)
    out = q.join(cov.select("model_id", "class_id", F.col("n").alias("n_val"), "covered", "sum_set_size"),
                 ["model_id", "class_id"], "left")
    return out.select(
        "model_id", "class_id", "n_cal", "qhat",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ["n_val", "covered", "sum_set_size"]],
    )


def _labelled_test_sets(spark, data_dir, alpha):
    _, grid = models_and_grid(spark, data_dir)
    scored, rows = _cal(spark, data_dir, "softmax")
    return classwise_sets(calibration_rows(scored, "test"), cal.qhat_classwise(rows, MODEL, grid, alpha=alpha))


def coverage_metrics_query(spark: SparkSession, data_dir: str, alpha: float = ALPHA) -> DataFrame:
    """Marginal coverage and class-coverage gaps of the classwise sets of labelled 'test' rows."""
    return coverage_metrics(_labelled_test_sets(spark, data_dir, alpha), MODEL, alpha=alpha)


def set_size_stats_query(spark: SparkSession, data_dir: str, alpha: float = ALPHA) -> DataFrame:
    """Mean and quantiles of classwise set sizes over labelled 'test' rows."""
    return set_size_stats(_labelled_test_sets(spark, data_dir, alpha), MODEL)


def _evaluated(sets: DataFrame, method: str, keys: list[str] = MODEL, alpha: float = ALPHA) -> DataFrame:
    ev = evaluate_sets(sets, keys, alpha=alpha)
    return ev.select(*keys, F.lit(method).alias("method"), *METRIC_COLUMNS)


def conformal_standard_eval(spark: SparkSession, data_dir: str, alpha: float = ALPHA) -> DataFrame:
    return _evaluated(sets_standard(spark, data_dir, alpha=alpha), "standard")


def conformal_classwise_eval(spark: SparkSession, data_dir: str, alpha: float = ALPHA) -> DataFrame:
    """'classwise', 'classwise_default_standard' and 'classwise_default_max' on 'test' rows.

    The three fallbacks share one pass over the class scores; each test row is evaluated
    under every method in one aggregate keyed by (model_id, method).
    """
    _, grid = models_and_grid(spark, data_dir)
    scored, rows = _cal(spark, data_dir, "softmax")
    test = _test_rows(scored).where(F.col("label").isNotNull())
    q = cal.classwise_fallbacks(rows, MODEL, grid, alpha=alpha)
    arr = threshold_arrays(q, MODEL, ["qhat_inf", "qhat_standard", "qhat_max"])
    methods = F.array(
        F.struct(F.lit("classwise").alias("method"), F.col("qhat_infs").alias("qhats")),
        F.struct(F.lit("classwise_default_standard").alias("method"), F.col("qhat_standards").alias("qhats")),
        F.struct(F.lit("classwise_default_max").alias("method"), F.col("qhat_maxs").alias("qhats")),
    )
    per = test.join(dimension(arr), MODEL).select("row_id", "model_id", "label", "scores", F.explode(methods).alias("_m"))
    sets = per.select("row_id", "model_id", "label", F.col("_m.method").alias("method"),
                      set_by_class_thresholds(F.col("scores"), F.col("_m.qhats")).alias("pred_set"))
    keys = ["model_id", "method"]
    return evaluate_sets(sets, keys, alpha=alpha).select(*keys, *METRIC_COLUMNS)


def conformal_exact_eval(spark: SparkSession, data_dir: str, alpha: float = ALPHA) -> DataFrame:
    """'exact_coverage_standard' (one coin per row) and 'exact_coverage_classwise' (one coin
    per row and candidate class), sharing the pooled parameters and one evaluation."""
    models, grid = models_and_grid(spark, data_dir)
    scored, rows = _cal(spark, data_dir, "softmax")
    pooled = cal.exact_params(rows, MODEL, alpha=alpha, groups=models)
    per_class = threshold_arrays(cal.exact_params_classwise(rows, MODEL, grid, alpha=alpha, pooled=pooled),
                                 MODEL, ["q_a", "q_b", "gamma"])
    test = _test_rows(scored).where(F.col("label").isNotNull())
    t = test.join(dimension(pooled.drop("n_cal")), MODEL).join(dimension(per_class), MODEL)
    std = set_exact_standard(F.col("scores"), F.col("q_a"), F.col("q_b"), F.col("gamma"), F.col("row_id"))
    cw = set_exact_classwise(F.col("scores"), F.col("q_as"), F.col("q_bs"), F.col("gammas"), F.col("row_id"))
    both = F.array(F.struct(F.lit("exact_coverage_standard").alias("method"), std.alias("pred_set")),
                   F.struct(F.lit("exact_coverage_classwise").alias("method"), cw.alias("pred_set")))
    sets = t.select("row_id", "model_id", "label", F.explode(both).alias("_m")).select(
        "row_id", "model_id", "label", "_m.method", "_m.pred_set")
    keys = ["model_id", "method"]
    return evaluate_sets(sets, keys, alpha=alpha).select(*keys, *METRIC_COLUMNS)


def conformal_regularized_eval(spark: SparkSession, data_dir: str, alpha: float = ALPHA) -> DataFrame:
    _, grid = models_and_grid(spark, data_dir)
    scored, rows = _cal(spark, data_dir, "softmax")
    q = cal.qhat_regularized(rows, MODEL, grid, alpha=alpha)
    test = _test_rows(scored).where(F.col("label").isNotNull())
    return _evaluated(classwise_sets(test, q), "regularized_classwise", alpha=alpha)


def score_softmax(spark: SparkSession, data_dir: str) -> DataFrame:
    """1 - p for every class of every prediction."""
    return scores(spark, data_dir, "softmax")


def score_aps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomised adaptive prediction set scores, cum_k - u_k p_k."""
    return scores(spark, data_dir, "APS")


def score_raps(spark: SparkSession, data_dir: str) -> DataFrame:
    """APS plus a penalty for classes ranked beyond kreg = 2 (lambda 0.01)."""
    return scores(spark, data_dir, "RAPS")


def score_saps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top probability plus a rank penalty (lambda 0.2)."""
    return scores(spark, data_dir, "SAPS")


def score_tacp_aps(spark: SparkSession, data_dir: str) -> DataFrame:
    """APS with a rank penalty on head classes only."""
    return scores(spark, data_dir, "TACP_APS")


def score_stacp_aps(spark: SparkSession, data_dir: str) -> DataFrame:
    """APS with a rank penalty scaled by n_k / n_max."""
    return scores(spark, data_dir, "sTACP_APS")


def score_tacp_raps(spark: SparkSession, data_dir: str) -> DataFrame:
    """RAPS with a rank penalty on head classes only."""
    return scores(spark, data_dir, "TACP_RAPS")


def score_stacp_raps(spark: SparkSession, data_dir: str) -> DataFrame:
    """RAPS with a rank penalty scaled by n_k / n_max."""
    return scores(spark, data_dir, "sTACP_RAPS")


def score_fraps(spark: SparkSession, data_dir: str) -> DataFrame:
    """RAPS whose penalty weight per candidate class is lambda (n_k / n_max)^beta."""
    return scores(spark, data_dir, "FRAPS")
