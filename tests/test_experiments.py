"""Laws of the experiment grid on a small grid."""

from pyspark.sql import functions as F

from coverset.operators.metrics import METRIC_COLUMNS
from coverset.plans import experiments
from coverset.plans.common import models_and_grid
from coverset.sources.predictions import labelled, predictions


def test_grid_runs_every_method_with_sane_metrics(spark, sf001):
    models, grid = models_and_grid(spark, sf001)
    out = experiments.run_grid(predictions(spark, sf001), models, grid, sizes=[10], seeds=[0, 1],
                               scores=["softmax", "RAPS"])
    rows = out.collect()
    runs = {}
    for r in rows:
        runs.setdefault((r["model_id"], r["n_avg"], r["seed"], r["score"]), {})[r["method"]] = r
    assert runs and all(set(m) == set(experiments.GRID_METHODS) for m in runs.values())
    for m in runs.values():
        for fb in ("classwise_default_standard", "classwise_default_max"):
            assert m["classwise"]["mean_setsize"] >= m[fb]["mean_setsize"] - 1e-12
        assert all(0.0 <= r["marginal_cov"] <= 1.0 for r in m.values())
    std = [m["standard"]["marginal_cov"] for m in runs.values()]
    assert 0.85 <= sum(std) / len(std) <= 0.97
    assert out.where(F.col("sampling") != "random").count() == 0


def test_grid_keeps_models_too_small_for_a_sample(spark, sf001):
    models, grid = models_and_grid(spark, sf001)
    preds = predictions(spark, sf001)
    out = experiments.run_grid(preds, models, grid, sizes=[10, 30], seeds=[0], scores=["softmax"],
                               methods=["standard", "classwise"]).collect()
    have = {r["model_id"]: r["count"] for r in labelled(preds).groupBy("model_id").count().collect()}
    left = {(r["model_id"], n): have.get(r["model_id"], 0) - n * r["num_classes"] for r in models.collect() for n in (10, 30)}
    assert min(left.values()) < 0 < max(left.values())
    assert sorted((r["model_id"], r["n_avg"], r["method"]) for r in out) == sorted(
        (*run, m) for run in left for m in ("standard", "classwise"))
    for r in out:
        assert {r[c] is None for c in METRIC_COLUMNS if c not in ("undercov_gap", "overcov_gap")} == {
            left[r["model_id"], r["n_avg"]] <= 0}
