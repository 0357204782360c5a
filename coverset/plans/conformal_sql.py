"""Reference SQL (DuckDB dialect) stating what the conformal queries return.

Each constant is a complete query over tables registered under their own names; tests run it
next to the Spark query and compare rows.  Order statistics are written as positions in sorted
lists, which is the plain definition the bucketed Spark operators must agree with.
"""

# The predictions table: valid exports, latest per (model_id, image_key).
PREDICTIONS_CTE = """
predictions AS (
  SELECT row_id, model_id, image_key, split, label, probs, site, exported_at FROM (
    SELECT e.*, row_number() OVER (PARTITION BY e.model_id, e.image_key
                                   ORDER BY e.exported_at DESC, e.row_id DESC) AS rn_
    FROM softmax_exports e JOIN model_runs m USING (model_id)
    WHERE e.probs IS NOT NULL AND len(e.probs) = m.num_classes
      AND list_bool_and(list_transform(e.probs, lambda x: isfinite(x) AND x >= 0 AND x <= 1))
      AND abs(list_reduce(e.probs, lambda a, b: a + b) - 1) <= 1e-3
      AND ((e.split = 'unlabeled' AND e.label IS NULL)
           OR (e.split <> 'unlabeled' AND e.label IS NOT NULL AND e.label BETWEEN 0 AND m.num_classes - 1))
  ) WHERE rn_ = 1
),
grid AS (
  SELECT model_id, unnest(range(num_classes)) AS class_id FROM model_runs
),
cal AS (
  SELECT model_id, label, 1 - probs[label + 1] AS s FROM predictions WHERE split = 'val' AND label IS NOT NULL
)"""

PREDICTIONS_SQL = "WITH " + PREDICTIONS_CTE + " SELECT * FROM predictions"

TRUE_CLASS_SCORE_SQL = "WITH " + PREDICTIONS_CTE + """
SELECT row_id, model_id, split, label, 1 - probs[label + 1] AS true_score FROM predictions WHERE label IS NOT NULL"""

QHAT_STANDARD_SQL = "WITH " + PREDICTIONS_CTE + """,
g AS (SELECT model_id, count(*) AS n, list_sort(list(s)) AS xs FROM cal GROUP BY model_id)
SELECT m.model_id, coalesce(g.n, 0) AS n_cal,
       CASE WHEN g.n IS NULL OR ceil((g.n + 1) * 0.9::DECIMAL(18,6)) > g.n THEN 'inf'::DOUBLE
            ELSE g.xs[ceil((g.n + 1) * 0.9::DECIMAL(18,6))::BIGINT] END AS qhat
FROM model_runs m LEFT JOIN g USING (model_id)"""

QHAT_CLASSWISE_SQL = "WITH " + PREDICTIONS_CTE + """,
g AS (SELECT model_id, label AS class_id, count(*) AS n, list_sort(list(s)) AS xs FROM cal GROUP BY ALL),
r AS (SELECT grid.model_id, grid.class_id, coalesce(n, 0) AS n, xs,
             ceil((coalesce(n, 0) + 1) * 0.9::DECIMAL(18,6))::BIGINT AS r FROM grid LEFT JOIN g USING (model_id, class_id))
SELECT model_id, class_id, n AS n_cal,
       CASE WHEN n = 0 OR r > n THEN 'inf'::DOUBLE ELSE xs[r] END AS qhat,
       (n = 0 OR r > n) AS used_fallback
FROM r"""

EXACT_PARAMS_SQL = "WITH " + PREDICTIONS_CTE + """,
g AS (SELECT model_id, count(*) AS n, list_sort(list(s)) AS xs FROM cal GROUP BY model_id),
r AS (SELECT m.model_id, coalesce(n, 0) AS n, xs, (coalesce(n, 0) + 1) * 0.9::DECIMAL(18,6) AS lv
      FROM model_runs m LEFT JOIN g USING (model_id))
SELECT model_id, n AS n_cal,
       CASE WHEN n = 0 OR ceil(lv) > n THEN 'inf'::DOUBLE ELSE xs[ceil(lv)::BIGINT] END AS q_a,
       CASE WHEN n = 0 OR ceil(lv) < 2 THEN 'inf'::DOUBLE ELSE xs[ceil(lv)::BIGINT - 1] END AS q_b,
       CASE WHEN n = 0 THEN 1.0 ELSE (lv - (ceil(lv) - 1))::DOUBLE END AS gamma
FROM r"""

EXACT_PARAMS_CLASSWISE_SQL = "WITH " + PREDICTIONS_CTE + """,
g AS (SELECT model_id, count(*) AS n, list_sort(list(s)) AS xs FROM cal GROUP BY model_id),
pr AS (SELECT m.model_id, coalesce(n, 0) AS n, xs, (coalesce(n, 0) + 1) * 0.9::DECIMAL(18,6) AS lv
       FROM model_runs m LEFT JOIN g USING (model_id)),
pooled AS (SELECT model_id,
       CASE WHEN n = 0 OR ceil(lv) > n THEN 'inf'::DOUBLE ELSE xs[ceil(lv)::BIGINT] END AS q_a,
       CASE WHEN n = 0 OR ceil(lv) < 2 THEN 'inf'::DOUBLE ELSE xs[ceil(lv)::BIGINT - 1] END AS q_b,
       CASE WHEN n = 0 THEN 1.0 ELSE (lv - (ceil(lv) - 1))::DOUBLE END AS gamma FROM pr),
c AS (SELECT model_id, label AS class_id, count(*) AS n, list_sort(list(s)) AS xs FROM cal GROUP BY ALL),
cr AS (SELECT grid.model_id, grid.class_id, coalesce(n, 0) AS n, xs, (coalesce(n, 0) + 1) * 0.9::DECIMAL(18,6) AS lv
       FROM grid LEFT JOIN c USING (model_id, class_id))
SELECT cr.model_id, cr.class_id, cr.n AS n_cal,
       CASE WHEN cr.n = 0 THEN p.q_a WHEN ceil(cr.lv) > cr.n THEN 'inf'::DOUBLE ELSE cr.xs[ceil(cr.lv)::BIGINT] END AS q_a,
       CASE WHEN cr.n = 0 THEN p.q_b WHEN ceil(cr.lv) < 2 THEN 'inf'::DOUBLE ELSE cr.xs[ceil(cr.lv)::BIGINT - 1] END AS q_b,
       CASE WHEN cr.n = 0 THEN p.gamma ELSE (cr.lv - (ceil(cr.lv) - 1))::DOUBLE END AS gamma
FROM cr JOIN pooled p USING (model_id)"""

# Classwise thresholds (fallback +inf) and their test-split coverage per class.
COVERAGE_EVALUATION_REPORT_SQL = "WITH " + PREDICTIONS_CTE + """,
g AS (SELECT model_id, label AS class_id, count(*) AS n, list_sort(list(s)) AS xs FROM cal GROUP BY ALL),
r AS (SELECT grid.model_id, grid.class_id, coalesce(n, 0) AS n, xs,
             ceil((coalesce(n, 0) + 1) * 0.9::DECIMAL(18,6))::BIGINT AS r FROM grid LEFT JOIN g USING (model_id, class_id)),
q AS (SELECT model_id, class_id, n AS n_cal, CASE WHEN n = 0 OR r > n THEN 'inf'::DOUBLE ELSE xs[r] END AS qhat FROM r),
qa AS (SELECT model_id, list(qhat ORDER BY class_id) AS qs FROM q GROUP BY model_id),
t AS (SELECT p.row_id, p.model_id, p.label,
             list_filter(range(len(p.probs)), lambda k: 1 - p.probs[k + 1] <= qa.qs[k + 1]) AS pred_set
      FROM predictions p JOIN qa USING (model_id) WHERE p.split = 'test' AND p.label IS NOT NULL),
e AS (SELECT model_id, label AS class_id, count(*) AS n_val,
             sum(CASE WHEN list_contains(pred_set, label) THEN 1 ELSE 0 END) AS covered,
             sum(len(pred_set)) AS sum_set_size FROM t GROUP BY ALL)
SELECT q.model_id, q.class_id, q.n_cal, q.qhat, coalesce(e.n_val, 0)::BIGINT AS n_val,
       coalesce(e.covered, 0)::BIGINT AS covered, coalesce(e.sum_set_size, 0)::BIGINT AS sum_set_size
FROM q LEFT JOIN e USING (model_id, class_id)"""

PREDICTION_SETS_SQL = "WITH " + PREDICTIONS_CTE + """,
g AS (SELECT model_id, label AS class_id, count(*) AS n, list_sort(list(s)) AS xs FROM cal GROUP BY ALL),
r AS (SELECT grid.model_id, grid.class_id, coalesce(n, 0) AS n, xs,
             ceil((coalesce(n, 0) + 1) * 0.9::DECIMAL(18,6))::BIGINT AS r FROM grid LEFT JOIN g USING (model_id, class_id)),
q AS (SELECT model_id, class_id, CASE WHEN n = 0 OR r > n THEN 'inf'::DOUBLE ELSE xs[r] END AS qhat FROM r),
qa AS (SELECT model_id, list(qhat ORDER BY class_id) AS qs FROM q GROUP BY model_id)
SELECT row_id, model_id, image_key, pred_set, len(pred_set)::INTEGER AS set_size FROM (
  SELECT p.row_id, p.model_id, p.image_key,
         list_filter(range(len(p.probs)), lambda k: 1 - p.probs[k + 1] <= qa.qs[k + 1])::INTEGER[] AS pred_set
  FROM predictions p JOIN qa USING (model_id) WHERE p.split IN ('test', 'unlabeled'))"""

ARGMAX_PREDICT_SQL = "WITH " + PREDICTIONS_CTE + """
SELECT row_id, model_id, (list_position(probs, list_max(probs)) - 1)::INTEGER AS pred, list_max(probs) AS confidence,
       (list_position(probs, list_max(probs)) - 1) = label AS correct FROM predictions"""

RANK_CUMSUM_SQL = "WITH " + PREDICTIONS_CTE + """,
ex AS (SELECT row_id, model_id, unnest(probs) AS p, unnest(range(len(probs))) AS k FROM predictions),
rk AS (SELECT row_id, model_id, k, row_number() OVER (PARTITION BY row_id ORDER BY p DESC, k) AS rank,
              sum(p) OVER (PARTITION BY row_id ORDER BY p DESC, k ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum
       FROM ex)
SELECT row_id, model_id, list(rank::INTEGER ORDER BY k) AS ranks, list(cum ORDER BY k) AS cums FROM rk GROUP BY ALL"""

SCORE_SOFTMAX_SQL = "WITH " + PREDICTIONS_CTE + """
SELECT row_id, model_id, label, list_transform(probs, lambda x: 1 - x) AS scores,
       CASE WHEN label IS NULL THEN NULL ELSE 1 - probs[label + 1] END AS true_score FROM predictions"""

# U(key) in DuckDB: the first 13 hex digits of md5 as an integer over 2^52.
SCORE_APS_SQL = "WITH " + PREDICTIONS_CTE + """,
ex AS (SELECT row_id, model_id, label, unnest(probs) AS p, unnest(range(len(probs))) AS k FROM predictions),
rk AS (SELECT *, sum(p) OVER (PARTITION BY row_id ORDER BY p DESC, k ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
              ('0x' || substr(md5('score:0:' || row_id || ':' || k), 1, 13))::BIGINT / 4503599627370496.0 AS u
       FROM ex),
sc AS (SELECT row_id, model_id, label, list(cum - u * p ORDER BY k) AS scores FROM rk GROUP BY ALL)
SELECT row_id, model_id, label, scores, CASE WHEN label IS NULL THEN NULL ELSE scores[label + 1] END AS true_score FROM sc"""

SCORE_RAPS_SQL = "WITH " + PREDICTIONS_CTE + """,
ex AS (SELECT row_id, model_id, label, unnest(probs) AS p, unnest(range(len(probs))) AS k FROM predictions),
rk AS (SELECT *, sum(p) OVER (PARTITION BY row_id ORDER BY p DESC, k ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
              row_number() OVER (PARTITION BY row_id ORDER BY p DESC, k) AS rank,
              ('0x' || substr(md5('score:0:' || row_id || ':' || k), 1, 13))::BIGINT / 4503599627370496.0 AS u
       FROM ex),
sc AS (SELECT row_id, model_id, label, list(cum + greatest(0, 0.01 * (rank - 2)) - u * p ORDER BY k) AS scores FROM rk GROUP BY ALL)
SELECT row_id, model_id, label, scores, CASE WHEN label IS NULL THEN NULL ELSE scores[label + 1] END AS true_score FROM sc"""

SCORE_SAPS_SQL = "WITH " + PREDICTIONS_CTE + """,
ex AS (SELECT row_id, model_id, label, list_max(probs) AS pmax, unnest(probs) AS p, unnest(range(len(probs))) AS k FROM predictions),
rk AS (SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY p DESC, k) AS rank,
              ('0x' || substr(md5('score:0:' || row_id || ':' || k), 1, 13))::BIGINT / 4503599627370496.0 AS u
       FROM ex),
sc AS (SELECT row_id, model_id, label,
              list(CASE WHEN rank = 1 THEN pmax - u * pmax ELSE pmax + 0.2 * (rank - 1) - u * 0.2 END ORDER BY k) AS scores
       FROM rk GROUP BY ALL)
SELECT row_id, model_id, label, scores, CASE WHEN label IS NULL THEN NULL ELSE scores[label + 1] END AS true_score FROM sc"""

# Class counts over all splits and the shared per-class rank penalty inputs.
_FREQ_CTE = """,
cnt AS (SELECT grid.model_id, grid.class_id, count(p.row_id) AS n
        FROM grid LEFT JOIN predictions p ON p.model_id = grid.model_id AND p.label = grid.class_id GROUP BY ALL),
mx AS (SELECT model_id, max(n) AS n_max, quantile_cont(n, 0.5) AS t FROM cnt GROUP BY model_id),
ex AS (SELECT row_id, model_id, label, unnest(probs) AS p, unnest(range(len(probs))) AS k FROM predictions),
rk AS (SELECT ex.*, cnt.n, mx.n_max, mx.t,
              sum(p) OVER (PARTITION BY row_id ORDER BY p DESC, k ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
              row_number() OVER (PARTITION BY row_id ORDER BY p DESC, k) AS rank,
              ('0x' || substr(md5('score:0:' || row_id || ':' || k), 1, 13))::BIGINT / 4503599627370496.0 AS u
       FROM ex JOIN cnt ON cnt.model_id = ex.model_id AND cnt.class_id = ex.k JOIN mx ON mx.model_id = ex.model_id)"""

_SCORE_TAIL = """
SELECT row_id, model_id, label, scores, CASE WHEN label IS NULL THEN NULL ELSE scores[label + 1] END AS true_score FROM sc"""

SCORE_TACP_APS_SQL = "WITH " + PREDICTIONS_CTE + _FREQ_CTE + """,
sc AS (SELECT row_id, model_id, label,
              list(cum - u * p + CASE WHEN n >= t THEN 0.01 * rank ELSE 0 END ORDER BY k) AS scores FROM rk GROUP BY ALL)""" + _SCORE_TAIL

SCORE_STACP_APS_SQL = "WITH " + PREDICTIONS_CTE + _FREQ_CTE + """,
sc AS (SELECT row_id, model_id, label, list(cum - u * p + 0.01 * rank * n / n_max ORDER BY k) AS scores FROM rk GROUP BY ALL)""" + _SCORE_TAIL

SCORE_TACP_RAPS_SQL = "WITH " + PREDICTIONS_CTE + _FREQ_CTE + """,
sc AS (SELECT row_id, model_id, label,
              list(cum + greatest(0, 0.01 * (rank - 2)) - u * p + CASE WHEN n >= t THEN 0.01 * rank ELSE 0 END ORDER BY k) AS scores
       FROM rk GROUP BY ALL)""" + _SCORE_TAIL

SCORE_STACP_RAPS_SQL = "WITH " + PREDICTIONS_CTE + _FREQ_CTE + """,
sc AS (SELECT row_id, model_id, label,
              list(cum + greatest(0, 0.01 * (rank - 2)) - u * p + 0.01 * rank * n / n_max ORDER BY k) AS scores
       FROM rk GROUP BY ALL)""" + _SCORE_TAIL

SCORE_FRAPS_SQL = "WITH " + PREDICTIONS_CTE + _FREQ_CTE + """,
sc AS (SELECT row_id, model_id, label,
              list(cum + greatest(0, 0.01 * pow(n / n_max, 1.0) * (rank - 2)) - u * p ORDER BY k) AS scores
       FROM rk GROUP BY ALL)""" + _SCORE_TAIL

_U = "('0x' || substr(md5({key}), 1, 13))::BIGINT / 4503599627370496.0"

SETS_STANDARD_SQL = "WITH " + PREDICTIONS_CTE + ", q AS (" + QHAT_STANDARD_SQL + """)
SELECT p.row_id, p.model_id, p.label,
       list_filter(range(len(p.probs)), lambda k: 1 - p.probs[k + 1] <= q.qhat)::INTEGER[] AS pred_set
FROM predictions p JOIN q USING (model_id) WHERE p.split = 'test'"""

SETS_EXACT_STANDARD_SQL = "WITH " + PREDICTIONS_CTE + ", e AS (" + EXACT_PARAMS_SQL + """),
t AS (SELECT p.row_id, p.model_id, p.label, p.probs,
             CASE WHEN """ + _U.format(key="'coin:0:' || p.row_id") + """ < e.gamma THEN e.q_a ELSE e.q_b END AS thr
      FROM predictions p JOIN e USING (model_id) WHERE p.split = 'test')
SELECT row_id, model_id, label, list_filter(range(len(probs)), lambda k: 1 - probs[k + 1] <= thr)::INTEGER[] AS pred_set
FROM t"""

SETS_EXACT_CLASSWISE_SQL = "WITH " + PREDICTIONS_CTE + ", e AS (" + EXACT_PARAMS_CLASSWISE_SQL + """),
ea AS (SELECT model_id, list(q_a ORDER BY class_id) AS qa, list(q_b ORDER BY class_id) AS qb,
              list(gamma ORDER BY class_id) AS gm FROM e GROUP BY model_id)
SELECT p.row_id, p.model_id, p.label,
       list_filter(range(len(p.probs)), lambda k: 1 - p.probs[k + 1] <=
           CASE WHEN """ + _U.format(key="'coin:0:' || p.row_id || ':' || k") + """ < ea.gm[k + 1]
                THEN ea.qa[k + 1] ELSE ea.qb[k + 1] END)::INTEGER[] AS pred_set
FROM predictions p JOIN ea USING (model_id) WHERE p.split = 'test'"""

# Classwise sets of labelled test rows, shared by the coverage and set-size statements.
_LABELLED_TEST_SETS = "WITH " + PREDICTIONS_CTE + ", s AS (" + PREDICTION_SETS_SQL + """),
lab AS (SELECT s.model_id, s.pred_set, p.label FROM s JOIN predictions p USING (row_id)
        WHERE p.split = 'test' AND p.label IS NOT NULL)"""

COVERAGE_METRICS_SQL = _LABELLED_TEST_SETS + """,
pc AS (SELECT model_id, label, count(*) AS n, sum(CASE WHEN list_contains(pred_set, label) THEN 1 ELSE 0 END) AS cov
       FROM lab GROUP BY ALL),
c AS (SELECT model_id, n, cov, cov / n AS cv FROM pc)
SELECT model_id, sum(cov) / sum(n) AS marginal_cov,
       avg(abs(cv - 0.9::DOUBLE)) AS mean_class_cov_gap,
       avg(CASE WHEN cv < 0.9::DOUBLE THEN 0.9::DOUBLE - cv END) AS undercov_gap,
       avg(CASE WHEN cv > 0.9::DOUBLE THEN cv - 0.9::DOUBLE END) AS overcov_gap,
       max(abs(cv - 0.9::DOUBLE)) AS max_gap,
       avg(CASE WHEN cv < 0.9::DOUBLE - 0.1::DOUBLE THEN 1.0 ELSE 0.0 END) AS very_undercovered
FROM c GROUP BY model_id"""

SET_SIZE_STATS_SQL = _LABELLED_TEST_SETS + """
SELECT model_id, avg(len(pred_set)) AS mean_setsize, quantile_cont(len(pred_set), 0.25) AS setsize_q25,
       quantile_cont(len(pred_set), 0.5) AS setsize_q50, quantile_cont(len(pred_set), 0.75) AS setsize_q75,
       quantile_cont(len(pred_set), 0.9) AS setsize_q90
FROM lab GROUP BY model_id"""


def _classwise_test_sets(fallback: str) -> str:
    """Classwise sets of labelled test rows with the given fallback for small classes:
    'inf', 'standard' (the pooled threshold) or 'max' (the class's largest score)."""
    fb = {"inf": "'inf'::DOUBLE", "standard": "coalesce(pq.qhat, 'inf'::DOUBLE)",
          "max": "coalesce(xs[n], 'inf'::DOUBLE)"}[fallback]
    return "WITH " + PREDICTIONS_CTE + ", pq AS (" + QHAT_STANDARD_SQL + """),
g AS (SELECT model_id, label AS class_id, count(*) AS n, list_sort(list(s)) AS xs FROM cal GROUP BY ALL),
r AS (SELECT grid.model_id, grid.class_id, coalesce(n, 0) AS n, xs,
             ceil((coalesce(n, 0) + 1) * 0.9::DECIMAL(18,6))::BIGINT AS r FROM grid LEFT JOIN g USING (model_id, class_id)),
q AS (SELECT r.model_id, r.class_id, CASE WHEN n = 0 OR r > n THEN """ + fb + """ ELSE xs[r] END AS qhat
      FROM r LEFT JOIN pq USING (model_id)),
qa AS (SELECT model_id, list(qhat ORDER BY class_id) AS qs FROM q GROUP BY model_id)
SELECT p.row_id, p.model_id, p.label,
       list_filter(range(len(p.probs)), lambda k: 1 - p.probs[k + 1] <= qa.qs[k + 1])::INTEGER[] AS pred_set
FROM predictions p JOIN qa USING (model_id) WHERE p.split = 'test' AND p.label IS NOT NULL"""


def _evaluation(sets_sql: str, method: str) -> str:
    """Coverage and set-size metrics of the labelled rows of a sets statement."""
    return "WITH s AS (" + sets_sql + """),
lab AS (SELECT * FROM s WHERE label IS NOT NULL),
pc AS (SELECT model_id, label, count(*) AS n, sum(CASE WHEN list_contains(pred_set, label) THEN 1 ELSE 0 END) AS cov
       FROM lab GROUP BY ALL),
c AS (SELECT model_id, n, cov, cov / n AS cv FROM pc),
m AS (SELECT model_id, sum(cov) / sum(n) AS marginal_cov, avg(abs(cv - 0.9::DOUBLE)) AS mean_class_cov_gap,
             avg(CASE WHEN cv < 0.9::DOUBLE THEN 0.9::DOUBLE - cv END) AS undercov_gap,
             avg(CASE WHEN cv > 0.9::DOUBLE THEN cv - 0.9::DOUBLE END) AS overcov_gap,
             max(abs(cv - 0.9::DOUBLE)) AS max_gap,
             avg(CASE WHEN cv < 0.9::DOUBLE - 0.1::DOUBLE THEN 1.0 ELSE 0.0 END) AS very_undercovered
      FROM c GROUP BY model_id),
z AS (SELECT model_id, avg(len(pred_set)) AS mean_setsize, quantile_cont(len(pred_set), 0.25) AS setsize_q25,
             quantile_cont(len(pred_set), 0.5) AS setsize_q50, quantile_cont(len(pred_set), 0.75) AS setsize_q75,
             quantile_cont(len(pred_set), 0.9) AS setsize_q90
      FROM lab GROUP BY model_id)
SELECT model_id, '""" + method + """' AS method, marginal_cov, mean_class_cov_gap, undercov_gap, overcov_gap, max_gap,
       very_undercovered, mean_setsize, setsize_q25, setsize_q50, setsize_q75, setsize_q90
FROM m JOIN z USING (model_id)"""


CONFORMAL_STANDARD_EVAL_SQL = _evaluation(SETS_STANDARD_SQL, "standard")

CONFORMAL_CLASSWISE_EVAL_SQL = "\nUNION ALL\n".join(
    "(" + _evaluation(_classwise_test_sets(fb), method) + ")"
    for method, fb in [("classwise", "inf"), ("classwise_default_standard", "standard"), ("classwise_default_max", "max")])

CONFORMAL_EXACT_EVAL_SQL = "(" + _evaluation(SETS_EXACT_STANDARD_SQL, "exact_coverage_standard") + ")\nUNION ALL\n(" + \
    _evaluation(SETS_EXACT_CLASSWISE_SQL, "exact_coverage_classwise") + ")"

SITE_CLASS_DISTRIBUTION_SQL = "WITH " + PREDICTIONS_CTE + """
SELECT site, model_id, label AS class_id, count(*) AS n, max(exported_at) AS last_export
FROM predictions WHERE label IS NOT NULL GROUP BY ALL"""

# Regularised classwise thresholds: reserve the m = min(1000, n // 2) rows with the smallest
# U('reserve:0:<row_id>'), shrink classwise thresholds of the other rows toward the pooled one,
# shift by the ceil(0.9 m)-th smallest reserved residual clamped to [-1, 1].
QHAT_REGULARIZED_SQL = "WITH " + PREDICTIONS_CTE + ", d AS (" + QHAT_STANDARD_SQL + """),
c AS (SELECT row_id, model_id, label, 1 - probs[label + 1] AS s FROM predictions WHERE split = 'val' AND label IS NOT NULL),
o AS (SELECT c.*, row_number() OVER (PARTITION BY model_id ORDER BY """ + _U.format(key="'reserve:0:' || row_id") + """, row_id) AS rk,
             count(*) OVER (PARTITION BY model_id) AS n FROM c),
r AS (SELECT *, rk <= least(1000, n // 2) AS reserved FROM o),
g AS (SELECT model_id, label AS class_id, count(*) AS nk, list_sort(list(s)) AS xs FROM r WHERE NOT reserved GROUP BY ALL),
qk AS (SELECT grid.model_id, grid.class_id, coalesce(nk, 0) AS nk, d.qhat AS dd,
              CASE WHEN coalesce(nk, 0) = 0 OR ceil((coalesce(nk, 0) + 1) * 0.9::DECIMAL(18,6)) > nk THEN d.qhat
                   ELSE xs[ceil((nk + 1) * 0.9::DECIMAL(18,6))::BIGINT] END AS q
       FROM grid LEFT JOIN g USING (model_id, class_id) JOIN d USING (model_id)),
sh AS (SELECT model_id, class_id,
              CASE WHEN q = dd THEN dd ELSE dd + least(1.0, 0.03::DOUBLE * greatest(nk, 1)) * (q - dd) END AS sk FROM qk),
res AS (SELECT r.model_id, r.s - sh.sk AS e FROM r JOIN sh ON sh.model_id = r.model_id AND sh.class_id = r.label
        WHERE r.reserved),
m AS (SELECT model_id, count(*) AS mm, list_sort(list(e)) AS es FROM res GROUP BY model_id),
dl AS (SELECT model_id, greatest(-1.0, least(1.0, es[ceil(mm * 0.9::DECIMAL(18,6))::BIGINT])) AS delta FROM m)
SELECT sh.model_id, sh.class_id::INTEGER AS class_id, sh.sk + coalesce(dl.delta, 0.0) AS qhat
FROM sh LEFT JOIN dl USING (model_id)"""

CONFORMAL_REGULARIZED_EVAL_SQL = _evaluation("WITH " + PREDICTIONS_CTE + ", q AS (" + QHAT_REGULARIZED_SQL + """),
qa AS (SELECT model_id, list(qhat ORDER BY class_id) AS qs FROM q GROUP BY model_id)
SELECT p.row_id, p.model_id, p.label,
       list_filter(range(len(p.probs)), lambda k: 1 - p.probs[k + 1] <= qa.qs[k + 1])::INTEGER[] AS pred_set
FROM predictions p JOIN qa USING (model_id) WHERE p.split = 'test' AND p.label IS NOT NULL""", "regularized_classwise")
