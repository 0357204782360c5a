"""Reference SQL (DuckDB dialect) stating what the profiling queries return.

Each constant is a complete query over tables registered under their own names; the tests run
it next to the Spark query and compare rows.
"""

from coverset.plans.conformal_sql import PREDICTIONS_CTE

_CAL_COUNTS = """,
cc AS (SELECT grid.model_id, grid.class_id, count(cal.s) AS n
       FROM grid LEFT JOIN cal ON cal.model_id = grid.model_id AND cal.label = grid.class_id GROUP BY ALL)"""

CLASS_DISTRIBUTION_SQL = "WITH " + PREDICTIONS_CTE + """,
lab AS (SELECT * FROM predictions WHERE label IS NOT NULL),
g AS (SELECT DISTINCT l.model_id, l.split, m.num_classes FROM lab l JOIN model_runs m USING (model_id)),
gc AS (SELECT model_id, split, unnest(range(num_classes)) AS class_id FROM g),
c AS (SELECT model_id, split, label AS class_id, count(*) AS n FROM lab GROUP BY ALL),
t AS (SELECT model_id, split, count(*) AS total FROM lab GROUP BY ALL)
SELECT gc.model_id, gc.split, gc.class_id::INTEGER AS class_id, coalesce(c.n, 0)::BIGINT AS n,
       100.0 * coalesce(c.n, 0) / t.total AS pct
FROM gc LEFT JOIN c USING (model_id, split, class_id) JOIN t USING (model_id, split)
UNION ALL
SELECT model_id, split, NULL::INTEGER, total::BIGINT, 100.0 FROM t"""

IMBALANCE_METRICS_SQL = "WITH " + PREDICTIONS_CTE + """,
cnt AS (SELECT grid.model_id, grid.class_id, count(p.row_id) AS n
        FROM grid LEFT JOIN (SELECT * FROM predictions WHERE label IS NOT NULL) p
          ON p.model_id = grid.model_id AND p.label = grid.class_id GROUP BY ALL),
b AS (SELECT model_id, n, sum(n) OVER (PARTITION BY model_id) AS tot FROM cnt),
a AS (SELECT model_id, max(tot) AS tot, count(*) AS k, max(n) AS mx, min(n) AS mn,
             count(*) FILTER (WHERE n > 0) AS m,
             sum(CASE WHEN n > 0 THEN -(n / tot) * ln(n / tot) ELSE 0 END) AS h
      FROM b GROUP BY model_id),
r AS (SELECT *, CASE WHEN mn = 0 THEN 'inf'::DOUBLE ELSE mx / mn END AS ratio FROM a)
SELECT model_id, tot::BIGINT AS n, k::INTEGER AS n_classes, ratio,
       CASE WHEN m <= 1 THEN 0.0 ELSE h / ln(m) END AS entropy,
       100.0 * mx / tot AS majority_pct, 100.0 * mn / tot AS minority_pct,
       CASE WHEN ratio < 2 THEN 'LOW' WHEN ratio < 10 THEN 'MODERATE' WHEN ratio < 50 THEN 'HIGH' ELSE 'EXTREME' END AS severity
FROM r"""

SPLIT_COMPARISON_SQL = "WITH " + PREDICTIONS_CTE + """,
lab AS (SELECT * FROM predictions WHERE label IS NOT NULL AND split IN ('val', 'test')),
pm AS (SELECT DISTINCT model_id FROM lab),
c AS (SELECT grid.model_id, grid.class_id,
             count(lab.row_id) FILTER (WHERE lab.split = 'val') AS n_val,
             count(lab.row_id) FILTER (WHERE lab.split = 'test') AS n_test
      FROM grid JOIN pm USING (model_id)
      LEFT JOIN lab ON lab.model_id = grid.model_id AND lab.label = grid.class_id GROUP BY ALL)
SELECT model_id, class_id::INTEGER AS class_id,
       n_val::BIGINT AS n_val, coalesce(100.0 * n_val / nullif(sum(n_val) OVER (PARTITION BY model_id), 0), 0) AS pct_val,
       n_test::BIGINT AS n_test, coalesce(100.0 * n_test / nullif(sum(n_test) OVER (PARTITION BY model_id), 0), 0) AS pct_test
FROM c"""

CALIBRATION_COUNTS_SQL = "WITH " + PREDICTIONS_CTE + _CAL_COUNTS + """
SELECT model_id, min(n)::BIGINT AS min_count, max(n)::BIGINT AS max_count, sum(n)::BIGINT AS n_total,
       min(n) >= 9 AS all_calibratable
FROM cc GROUP BY model_id"""

RARE_CLASSES_SQL = "WITH " + PREDICTIONS_CTE + _CAL_COUNTS + """
SELECT model_id, class_id::INTEGER AS class_id, n::BIGINT AS n FROM cc WHERE n < 9"""

REMAP_CLASSES_SQL = "WITH " + PREDICTIONS_CTE + """,
v AS (SELECT model_id, label, count(*) AS n, min(row_id) AS first_row
      FROM predictions WHERE split = 'val' AND label IS NOT NULL GROUP BY ALL),
c AS (SELECT grid.model_id, grid.class_id, coalesce(v.n, 0) AS n, v.first_row
      FROM grid LEFT JOIN v ON v.model_id = grid.model_id AND v.label = grid.class_id),
k AS (SELECT model_id, class_id,
             (row_number() OVER (PARTITION BY model_id ORDER BY first_row, class_id) - 1)::INTEGER AS new_class_id
      FROM c WHERE n >= 9)
SELECT c.model_id, c.class_id::INTEGER AS class_id, k.new_class_id FROM c LEFT JOIN k USING (model_id, class_id)"""

CLUSTERING_PARAMS_SQL = "WITH " + PREDICTIONS_CTE + _CAL_COUNTS + """,
a AS (SELECT model_id, greatest(min(n), 9) AS n_min, list(n) AS ns, count(*) AS k,
             count(*) FILTER (WHERE n < 9) AS rare FROM cc GROUP BY model_id),
b AS (SELECT model_id, n_min, len(list_filter(ns, lambda x: x >= n_min)) AS k_rem, k, rare FROM a),
d AS (SELECT *, floor(n_min * k_rem / (75 + k_rem))::BIGINT AS n_clustering FROM b)
SELECT model_id, n_min::BIGINT AS n_min, k_rem::INTEGER AS k_rem, n_clustering,
       (n_clustering // 2)::INTEGER AS num_clusters, n_clustering / n_min AS frac,
       NOT ((k - rare) > (n_clustering // 2) AND (n_clustering // 2) > 1) AS clustering_skipped
FROM d"""

CLASS_WEIGHTS_SQL = """
WITH t AS (SELECT DISTINCT ON (feat_id) * FROM image_features WHERE split = 'train' AND label IS NOT NULL),
pm AS (SELECT DISTINCT t.model_id, m.num_classes FROM t JOIN model_runs m USING (model_id)),
g AS (SELECT model_id, unnest(range(num_classes)) AS class_id FROM pm),
c AS (SELECT g.model_id, g.class_id, count(t.feat_id) AS n
      FROM g LEFT JOIN t ON t.model_id = g.model_id AND t.label = g.class_id GROUP BY ALL),
r AS (SELECT *, 1.0 / greatest(n, 1) AS raw FROM c)
SELECT model_id, class_id::INTEGER AS class_id, n::BIGINT AS n,
       count(*) OVER (PARTITION BY model_id) * raw / sum(raw) OVER (PARTITION BY model_id) AS weight
FROM r"""

LABEL_EXCLUSIVITY_SQL = """
SELECT split, count(*) AS n_labelled,
       count(*) FILTER (WHERE MEL + NV + BCC + AK + BKL + DF + VASC + SCC <> 1) AS n_not_one,
       count(*) FILTER (WHERE MEL + NV + BCC + AK + BKL + DF + VASC + SCC <> 1) = 0 AS exclusive
FROM lesion_manifest
WHERE MEL IS NOT NULL AND NV IS NOT NULL AND BCC IS NOT NULL AND AK IS NOT NULL AND BKL IS NOT NULL
  AND DF IS NOT NULL AND VASC IS NOT NULL AND SCC IS NOT NULL
GROUP BY split"""

CLASS_EMBEDDINGS_SQL = "WITH " + PREDICTIONS_CTE + """
SELECT model_id, label::INTEGER AS class_id, count(*)::BIGINT AS n,
       [quantile_cont(s, 0.5), quantile_cont(s, 0.6), quantile_cont(s, 0.7), quantile_cont(s, 0.8),
        quantile_cont(s, 0.9)] AS embedding
FROM cal GROUP BY ALL"""

REMOVE_RARE_CLASSES_SQL = "WITH " + PREDICTIONS_CTE + """,
lab AS (SELECT * FROM predictions WHERE label IS NOT NULL),
c AS (SELECT model_id, label AS class_id, count(*) AS n, min(row_id) AS first_row FROM lab GROUP BY ALL),
k AS (SELECT model_id, class_id, row_number() OVER (PARTITION BY model_id ORDER BY first_row, class_id) AS new_id
      FROM c WHERE n >= 250),
keep AS (SELECT model_id, list(class_id ORDER BY new_id) AS keep FROM k GROUP BY model_id)
SELECT row_id, model_id, (list_position(keep, label) - 1)::INTEGER AS label,
       list_transform(keep, lambda c: probs[c + 1] / list_sum(list_transform(keep, lambda c2: probs[c2 + 1]))) AS probs
FROM lab JOIN keep USING (model_id) WHERE list_contains(keep, label)"""
