import pytest
from pyspark.sql import functions as F

from coverset.plans import conformal as C
from coverset.plans import conformal_sql as S
from tests.conftest import assert_same_rows

CASES = [
    (C.predictions_table, S.PREDICTIONS_SQL, ["row_id"]),
    (C.true_class_score, S.TRUE_CLASS_SCORE_SQL, ["row_id"]),
    (C.qhat_standard, S.QHAT_STANDARD_SQL, ["model_id"]),
    (C.qhat_classwise, S.QHAT_CLASSWISE_SQL, ["model_id", "class_id"]),
    (C.exact_params, S.EXACT_PARAMS_SQL, ["model_id"]),
    (C.exact_params_classwise, S.EXACT_PARAMS_CLASSWISE_SQL, ["model_id", "class_id"]),
    (C.coverage_evaluation_report, S.COVERAGE_EVALUATION_REPORT_SQL, ["model_id", "class_id"]),
    (C.prediction_sets, S.PREDICTION_SETS_SQL, ["row_id"]),
    (C.argmax_predict, S.ARGMAX_PREDICT_SQL, ["row_id"]),
    (C.rank_cumsum, S.RANK_CUMSUM_SQL, ["row_id"]),
    (C.sets_standard, S.SETS_STANDARD_SQL, ["row_id"]),
    (C.sets_exact_standard, S.SETS_EXACT_STANDARD_SQL, ["row_id"]),
    (C.sets_exact_classwise, S.SETS_EXACT_CLASSWISE_SQL, ["row_id"]),
    (C.coverage_metrics_query, S.COVERAGE_METRICS_SQL, ["model_id"]),
    (C.set_size_stats_query, S.SET_SIZE_STATS_SQL, ["model_id"]),
    (C.conformal_standard_eval, S.CONFORMAL_STANDARD_EVAL_SQL, ["model_id", "method"]),
    (C.conformal_classwise_eval, S.CONFORMAL_CLASSWISE_EVAL_SQL, ["model_id", "method"]),
    (C.conformal_exact_eval, S.CONFORMAL_EXACT_EVAL_SQL, ["model_id", "method"]),
    (C.qhat_regularized, S.QHAT_REGULARIZED_SQL, ["model_id", "class_id"]),
    (C.conformal_regularized_eval, S.CONFORMAL_REGULARIZED_EVAL_SQL, ["model_id", "method"]),
]


@pytest.mark.parametrize("fn,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, fn, sql, key):
    assert_same_rows(fn(spark, sf001), sql, sf001, key)


SCORES = [("softmax", S.SCORE_SOFTMAX_SQL), ("APS", S.SCORE_APS_SQL), ("RAPS", S.SCORE_RAPS_SQL),
          ("SAPS", S.SCORE_SAPS_SQL), ("TACP_APS", S.SCORE_TACP_APS_SQL), ("sTACP_APS", S.SCORE_STACP_APS_SQL),
          ("TACP_RAPS", S.SCORE_TACP_RAPS_SQL), ("sTACP_RAPS", S.SCORE_STACP_RAPS_SQL), ("FRAPS", S.SCORE_FRAPS_SQL)]


@pytest.mark.parametrize("name,sql", SCORES, ids=[s[0] for s in SCORES])
def test_scores_match_reference_sql(spark, sf001, name, sql):
    assert_same_rows(C.scores(spark, sf001, name), sql, sf001, ["row_id"])
