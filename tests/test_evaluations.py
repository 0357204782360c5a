"""The combined evaluations agree with evaluating each method's sets on their own."""

from pyspark.sql import functions as F

from coverset.operators import calibrate as cal
from coverset.operators.metrics import METRIC_COLUMNS, evaluate_sets
from coverset.plans import conformal
from coverset.plans.common import MODEL, calibration_rows, models_and_grid, scored_predictions
from tests.conftest import assert_frames_equal


def _one(sets, method):
    return evaluate_sets(sets, MODEL).select("model_id", F.lit(method).alias("method"), *METRIC_COLUMNS)


def test_classwise_eval_matches_each_fallback(spark, sf001):
    _, grid = models_and_grid(spark, sf001)
    scored = scored_predictions(spark, sf001, "softmax")
    rows = calibration_rows(scored)
    test = scored.where((F.col("split") == "test") & F.col("label").isNotNull())
    want = None
    for method, fb in [("classwise", "inf"), ("classwise_default_standard", "standard"), ("classwise_default_max", "max")]:
        q = cal.qhat_classwise(rows, MODEL, grid, fallback=fb)
        ev = _one(conformal.classwise_sets(test, q), method)
        want = ev if want is None else want.unionByName(ev)
    assert_frames_equal(conformal.conformal_classwise_eval(spark, sf001), want, ["model_id", "method"])


def test_exact_eval_matches_each_method(spark, sf001):
    want = _one(conformal.sets_exact_standard(spark, sf001), "exact_coverage_standard").unionByName(
        _one(conformal.sets_exact_classwise(spark, sf001), "exact_coverage_classwise"))
    assert_frames_equal(conformal.conformal_exact_eval(spark, sf001), want, ["model_id", "method"])


def test_classwise_sets_contain_fallback_sets(spark, sf001):
    ev = {(r["model_id"], r["method"]): r["mean_setsize"] for r in conformal.conformal_classwise_eval(spark, sf001).collect()}
    for (m, method), size in ev.items():
        assert ev[(m, "classwise")] >= size - 1e-12
