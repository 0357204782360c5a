"""Reference SQL (DuckDB dialect) of the monitoring queries."""

from coverset.plans.conformal_sql import PREDICTIONS_CTE, QHAT_CLASSWISE_SQL

COVERAGE_BY_SITE_SQL = "WITH " + PREDICTIONS_CTE + ", q AS (" + QHAT_CLASSWISE_SQL + """),
t AS (SELECT p.model_id, p.site, p.label AS class_id, 1 - p.probs[p.label + 1] <= q.qhat AS hit
      FROM predictions p JOIN q ON q.model_id = p.model_id AND q.class_id = p.label
      WHERE p.split = 'test' AND p.label IS NOT NULL)
SELECT model_id, site, class_id::INTEGER AS class_id, count(*) AS n, sum(hit::INT)::BIGINT AS covered, sum(hit::INT) / count(*) AS coverage
FROM t GROUP BY model_id, site, class_id
UNION ALL
SELECT model_id, site, NULL, count(*), sum(hit::INT)::BIGINT, sum(hit::INT) / count(*) FROM t GROUP BY model_id, site"""

MONTHLY_RECALIBRATION_SQL = "WITH " + PREDICTIONS_CTE + """,
p AS (SELECT *, date_trunc('month', exported_at)::DATE AS month FROM predictions WHERE label IS NOT NULL),
m AS (SELECT DISTINCT model_id, month FROM p WHERE split = 'test'),
g AS (SELECT m.model_id, m.month, grid.class_id, count(v.row_id) AS n, list_sort(list(1 - v.probs[v.label + 1])) AS xs
      FROM m JOIN grid USING (model_id) LEFT JOIN p v ON v.model_id = m.model_id AND v.label = grid.class_id
           AND v.split = 'val' AND v.month < m.month GROUP BY ALL),
q AS (SELECT *, CASE WHEN ceil((n + 1) * 0.9::DECIMAL(18,6)) > n THEN 'inf'::DOUBLE
                     ELSE xs[ceil((n + 1) * 0.9::DECIMAL(18,6))::BIGINT] END AS qhat FROM g),
qa AS (SELECT model_id, month, sum(n)::BIGINT AS n_cal, sum(isinf(qhat)::INT)::INTEGER AS n_uncalibrated,
              list(qhat ORDER BY class_id) AS qs FROM q GROUP BY ALL),
t AS (SELECT p.model_id, p.month, p.label, list_filter(range(len(p.probs)), lambda k: 1 - p.probs[k + 1] <= qa.qs[k + 1]) AS s
      FROM p JOIN qa USING (model_id, month) WHERE p.split = 'test'),
c AS (SELECT model_id, month, label, count(*) AS n, sum(list_contains(s, label)::INT) AS covered, sum(len(s)) AS size FROM t GROUP BY ALL),
e AS (SELECT model_id, month, sum(n)::BIGINT AS n_test, sum(covered) / sum(n) AS marginal_cov,
             avg(abs(covered / n - 0.9)) AS mean_class_cov_gap, sum(size) / sum(n) AS mean_setsize FROM c GROUP BY ALL)
SELECT model_id, month, n_cal, n_test, n_uncalibrated, marginal_cov, mean_class_cov_gap, mean_setsize
FROM qa JOIN e USING (model_id, month)"""
