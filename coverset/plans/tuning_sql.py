"""Reference SQL (DuckDB dialect) of the parameter search."""

from coverset.plans.conformal_sql import PREDICTIONS_CTE

RAPS_PARAMETER_SEARCH_SQL = "WITH " + PREDICTIONS_CTE + """,
o AS (SELECT row_id, model_id, split, label, len(probs) AS k, probs,
             list_transform(range(len(probs)), lambda c: 1 + len(list_filter(range(len(probs)),
                 lambda j: probs[j + 1] > probs[c + 1] OR (probs[j + 1] = probs[c + 1] AND j < c)))) AS ranks
      FROM predictions WHERE split IN ('val', 'test') AND label IS NOT NULL),
c AS (SELECT o.*, unnest(range(k)) AS class_id FROM o),
s AS (SELECT row_id, model_id, split, label, k, class_id, ranks[class_id + 1] AS rank,
             list_sum(list_transform(range(k), lambda j: CASE WHEN ranks[j + 1] <= ranks[class_id + 1] THEN probs[j + 1] ELSE 0 END))
             - ('0x' || md5('score:0:' || row_id || ':' || class_id)[1:13])::BIGINT / 4503599627370496.0 * probs[class_id + 1] AS base,
             CASE WHEN split = 'test' THEN 'test'
                  WHEN ('0x' || md5('tune:0:' || row_id)[1:13])::BIGINT / 4503599627370496.0 < 0.3 THEN 'tune' ELSE 'cal' END AS part FROM c),
p AS (SELECT m.model_id, lam, unnest(range(1, num_classes + 1)) AS kreg FROM model_runs m, (SELECT unnest([0.001, 0.01, 0.1, 0.2, 0.5]) AS lam)),
x AS (SELECT s.*, lam, kreg, base + greatest(0, lam::DOUBLE * (rank - kreg)) AS score FROM s JOIN p USING (model_id)),
l AS (SELECT model_id, lam, kreg, part, list_sort(list(score)) AS xs, count(*) AS n FROM x WHERE class_id = label AND part <> 'test' GROUP BY ALL),
q AS (SELECT p.*, j.part, CASE WHEN n IS NULL OR ceil((n + 1) * 0.9::DECIMAL(18,6)) > n THEN 'inf'::DOUBLE
                               ELSE xs[ceil((n + 1) * 0.9::DECIMAL(18,6))::BIGINT] END AS qhat
      FROM p CROSS JOIN (VALUES ('tune', 'tune'), ('cal', 'test')) j(source, part)
      LEFT JOIN l ON l.model_id = p.model_id AND l.lam = p.lam AND l.kreg = p.kreg AND l.part = j.source),
r AS (SELECT x.model_id, x.lam, x.kreg, x.part, label, row_id, count_if(score <= qhat + 1e-12) AS size,
             count_if(score <= qhat + 1e-12 AND class_id = label) AS hit FROM x JOIN q USING (model_id, lam, kreg, part) GROUP BY ALL),
k AS (SELECT model_id, lam, kreg, part, label, count(*) AS n, sum(hit) AS hit, sum(size) AS size FROM r GROUP BY ALL),
e AS (SELECT model_id, lam, kreg, part, sum(hit) / sum(n) AS cov, avg(abs(hit / n - 0.9)) AS gap, sum(size) / sum(n) AS size FROM k GROUP BY ALL)
SELECT t.model_id, t.lam::DOUBLE AS lam, t.kreg::INTEGER AS kreg, u.size AS tune_size, q.qhat, t.cov AS marginal_cov, t.gap AS mean_class_cov_gap,
       t.size AS mean_setsize, row_number() OVER (PARTITION BY t.model_id ORDER BY u.size NULLS LAST, t.lam, t.kreg) = 1 AS is_best
FROM (SELECT * FROM e WHERE part = 'test') t LEFT JOIN (SELECT * FROM e WHERE part = 'tune') u USING (model_id, lam, kreg)
JOIN q ON q.model_id = t.model_id AND q.lam = t.lam AND q.kreg = t.kreg AND q.part = 'test'"""
