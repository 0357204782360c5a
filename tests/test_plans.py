"""Plan checks: row-local work stays in the JVM, scans read only what they need."""

import pytest

from coverset.plans import conformal, evaluation, profiling
from coverset.sources.predictions import labelled, predictions

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("fn", [conformal.score_raps, conformal.score_fraps, conformal.qhat_classwise,
                                conformal.prediction_sets, conformal.conformal_exact_eval, evaluation.accuracy_f1],
                         ids=lambda f: f.__name__)
def test_no_python_in_scores_thresholds_and_sets(spark, sf001, fn):
    plan = _plan(fn(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_split_filter_reaches_the_scan(spark, sf001):
    plan = _plan(profiling.training_rows(spark, sf001))
    scan = [line for line in plan.split("\n") if "FileScan parquet" in line][0]
    assert "EqualTo(split,train)" in scan and "IsNotNull(label)" in scan


def test_predictions_scan_reads_one_split_and_the_columns_asked_for(spark, sf001):
    plan = _plan(labelled(predictions(spark, sf001), "val").select("row_id"))
    scan = [line for line in plan.split("\n") if "FileScan parquet" in line][0]
    assert "PartitionFilters: [isnotnull(split" in scan and "= val)" in scan
    assert "ReadSchema: struct<row_id:bigint,label:int>" in scan
