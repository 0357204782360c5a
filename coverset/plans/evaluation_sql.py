"""Reference SQL (DuckDB dialect) stating what the classifier evaluation queries return."""

from coverset.plans.conformal_sql import PREDICTIONS_CTE

_TEST = """,
t AS (SELECT model_id, label, probs, (list_position(probs, list_max(probs)) - 1) AS pred
      FROM predictions WHERE split = 'test' AND label IS NOT NULL)"""

ACCURACY_F1_SQL = "WITH " + PREDICTIONS_CTE + _TEST + """,
cm AS (SELECT model_id, label, pred, count(*) AS c FROM t GROUP BY ALL),
cls AS (SELECT model_id, label AS k FROM cm UNION SELECT model_id, pred FROM cm),
per AS (SELECT cls.model_id, cls.k,
               coalesce(sum(c) FILTER (WHERE label = k AND pred = k), 0) AS tp,
               coalesce(sum(c) FILTER (WHERE label = k), 0) AS sup,
               coalesce(sum(c) FILTER (WHERE pred = k), 0) AS pr
        FROM cls JOIN cm USING (model_id) GROUP BY ALL),
f AS (SELECT *, CASE WHEN pr = 0 THEN 0 ELSE tp / pr END AS p, CASE WHEN sup = 0 THEN 0 ELSE tp / sup END AS r FROM per)
SELECT model_id, sum(sup)::BIGINT AS n, sum(tp) / sum(sup) AS accuracy,
       avg(CASE WHEN p + r = 0 THEN 0 ELSE 2 * p * r / (p + r) END) AS macro_f1
FROM f GROUP BY model_id"""

MACRO_AUC_SQL = "WITH " + PREDICTIONS_CTE + _TEST + """,
ex AS (SELECT model_id, label, unnest(probs) AS p, unnest(range(len(probs))) AS k FROM t),
v AS (SELECT model_id, k, p, count(*) FILTER (WHERE label = k) AS pos, count(*) FILTER (WHERE label <> k) AS neg
      FROM ex GROUP BY ALL),
w AS (SELECT *, coalesce(sum(neg) OVER (PARTITION BY model_id, k ORDER BY p
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM v),
a AS (SELECT model_id, k, sum(pos * below + 0.5 * pos * neg) AS wins, sum(pos) AS np, sum(neg) AS nn FROM w GROUP BY ALL),
g AS (SELECT grid.model_id, CASE WHEN np > 0 AND nn > 0 THEN wins / (np * nn) END AS auc
      FROM grid JOIN (SELECT DISTINCT model_id FROM t) USING (model_id)
      LEFT JOIN a ON a.model_id = grid.model_id AND a.k = grid.class_id)
SELECT model_id, CASE WHEN count(*) FILTER (WHERE auc IS NULL) > 0 THEN NULL ELSE avg(auc) END AS macro_auc
FROM g GROUP BY model_id"""

CLASSIFICATION_REPORT_SQL = "WITH " + PREDICTIONS_CTE + _TEST + """,
pm AS (SELECT DISTINCT model_id FROM t),
names AS (SELECT grid.model_id, grid.class_id, c.class_name
          FROM grid JOIN pm USING (model_id) JOIN model_runs m USING (model_id)
          LEFT JOIN (SELECT DISTINCT dataset, class_id, class_name FROM class_catalog) c
            ON c.dataset = m.dataset AND c.class_id = grid.class_id),
cm AS (SELECT model_id, label, pred, count(*) AS c FROM t GROUP BY ALL),
per AS (SELECT n.model_id, n.class_id, n.class_name,
               coalesce(sum(c) FILTER (WHERE label = n.class_id AND pred = n.class_id), 0) AS tp,
               coalesce(sum(c) FILTER (WHERE label = n.class_id), 0) AS sup,
               coalesce(sum(c) FILTER (WHERE pred = n.class_id), 0) AS pr
        FROM names n LEFT JOIN cm ON cm.model_id = n.model_id GROUP BY ALL),
f AS (SELECT *, CASE WHEN pr = 0 THEN 0 ELSE tp / pr END AS p, CASE WHEN sup = 0 THEN 0 ELSE tp / sup END AS r FROM per),
g AS (SELECT *, CASE WHEN p + r = 0 THEN 0 ELSE 2 * p * r / (p + r) END AS f1 FROM f),
tot AS (SELECT model_id, sum(sup) AS n, avg(p) AS mp, avg(r) AS mr, avg(f1) AS mf,
               sum(p * sup) / sum(sup) AS wp, sum(r * sup) / sum(sup) AS wr, sum(f1 * sup) / sum(sup) AS wf,
               sum(tp) / sum(sup) AS acc
        FROM g GROUP BY model_id)
SELECT model_id, class_name AS row_name, p AS precision, r AS recall, f1, sup::BIGINT AS support FROM g
UNION ALL SELECT model_id, 'accuracy', NULL, NULL, acc, n::BIGINT FROM tot
UNION ALL SELECT model_id, 'macro avg', mp, mr, mf, n::BIGINT FROM tot
UNION ALL SELECT model_id, 'weighted avg', wp, wr, wf, n::BIGINT FROM tot"""
