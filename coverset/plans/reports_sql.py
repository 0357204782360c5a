"""Reference SQL (DuckDB dialect) stating what the reporting queries return.

NaN is tested as "neither finite nor infinite", which also holds for NaN payloads that
``isnan`` does not recognise.
"""

_GROUP = "model_id, sampling, n_avg, score, method"
_METRICS = ["marginal_cov", "mean_class_cov_gap", "undercov_gap", "overcov_gap", "max_gap", "very_undercovered",
            "mean_setsize", "setsize_q25", "setsize_q50", "setsize_q75", "setsize_q90"]
_GAPS = ["mean_class_cov_gap", "max_gap", "undercov_gap", "overcov_gap"]
_SUMMARY = _GAPS + ["marginal_cov", "very_undercovered", "mean_setsize"]

CURRENT_CTE = """
cur AS (
  SELECT result_id, model_id, sampling, n_avg, score, seed, method, alpha, """ + ", ".join(_METRICS) + """, written_at
  FROM (SELECT *, row_number() OVER (PARTITION BY model_id, sampling, n_avg, score, seed, method, alpha
                                     ORDER BY written_at DESC, result_id DESC) AS rn_ FROM run_metrics)
  WHERE rn_ = 1
)"""

RELOAD_CTE = CURRENT_CTE + """,
rr AS (
  SELECT c.result_id, c.model_id, m.dataset, c.sampling, c.n_avg, c.score, c.seed, c.method,
         k.class_id, k.class_name, k.coverage, k.n_val
  FROM cur c JOIN (SELECT DISTINCT ON (result_id, class_id) * FROM run_class_coverage) k USING (result_id)
  LEFT JOIN model_runs m USING (model_id)
)"""

RESULTS_UPSERT_SQL = "WITH " + CURRENT_CTE + " SELECT * FROM cur"

RESULTS_RELOAD_SQL = "WITH " + RELOAD_CTE + " SELECT * FROM rr"


def _summary_columns() -> str:
    cols = []
    for m in _SUMMARY:
        v = f"(CASE WHEN isfinite({m}) OR isinf({m}) THEN {m} END){' * 100' if m in _GAPS else ''}"
        cols.append(f"avg({v}) AS {m}_mean")
        cols.append(f"stddev_pop({v}) / sqrt(count({v})) AS {m}_se")
    return ",\n       ".join(cols)


SEED_SUMMARY_SQL = "WITH " + CURRENT_CTE + f"""
SELECT {_GROUP}, count(*) AS n_seeds,
       {_summary_columns()}
FROM cur GROUP BY {_GROUP}"""

BEST_WORST_SEED_SQL = "WITH " + CURRENT_CTE + f""",
ok AS (SELECT * FROM cur WHERE isfinite(mean_class_cov_gap) OR isinf(mean_class_cov_gap)),
b AS (SELECT *, row_number() OVER (PARTITION BY {_GROUP} ORDER BY mean_class_cov_gap, seed) AS rb,
                row_number() OVER (PARTITION BY {_GROUP} ORDER BY mean_class_cov_gap DESC, seed) AS rw FROM ok)
SELECT {_GROUP},
       max(seed) FILTER (WHERE rb = 1) AS best_seed, max(mean_class_cov_gap) FILTER (WHERE rb = 1) AS best_gap,
       max(seed) FILTER (WHERE rw = 1) AS worst_seed, max(mean_class_cov_gap) FILTER (WHERE rw = 1) AS worst_gap
FROM b GROUP BY {_GROUP}"""

CLASS_COVERAGE_SUMMARY_SQL = "WITH " + RELOAD_CTE + f""",
seeds AS (SELECT {_GROUP}, count(DISTINCT seed) AS s FROM rr GROUP BY ALL)
SELECT {_GROUP}, class_id, max(class_name) AS class_name, count(coverage) AS n_seeds,
       avg(coverage) * 100 AS mean_cov, stddev_pop(coverage) * 100 / sqrt(max(s)) AS se_cov
FROM rr JOIN seeds USING ({_GROUP}) GROUP BY ALL"""

COVERAGE_HISTOGRAM_SQL = "WITH " + RELOAD_CTE + f""",
seeds AS (SELECT {_GROUP}, count(DISTINCT seed) AS s FROM rr GROUP BY ALL),
bins AS (SELECT {_GROUP}, s, unnest(range(1, 31)) AS bin FROM seeds),
c AS (SELECT {_GROUP},
             least(floor((coverage - 0.6::DOUBLE) / ((1.0::DOUBLE - 0.6::DOUBLE) / 30))::INTEGER + 1, 30) AS bin,
             count(*) AS c
      FROM rr WHERE coverage IS NOT NULL AND coverage >= 0.6 AND coverage <= 1.0 GROUP BY ALL)
SELECT {_GROUP}, bin::INTEGER AS bin, 0.6::DOUBLE + (bin - 1) * ((1.0::DOUBLE - 0.6::DOUBLE) / 30) AS bin_low,
       coalesce(c.c, 0) / s AS avg_classes
FROM bins LEFT JOIN c USING ({_GROUP}, bin)"""

METRIC_CURVE_SQL = """
WITH ss AS (""" + SEED_SUMMARY_SQL + """),
j AS (SELECT ss.*, m.dataset, m.loss, m.trained_at FROM ss JOIN model_runs m USING (model_id)
      WHERE sampling = 'random' AND score = 'RAPS'),
n AS (SELECT *, max(trained_at) OVER (PARTITION BY dataset, loss) AS newest FROM j)
SELECT dataset, loss, method, n_avg, mean_class_cov_gap_mean AS value, mean_class_cov_gap_se AS se,
       mean_class_cov_gap_mean - 1.96 * mean_class_cov_gap_se AS lower,
       mean_class_cov_gap_mean + 1.96 * mean_class_cov_gap_se AS upper
FROM n WHERE trained_at = newest"""


def _cell(metric: str, n: int) -> str:
    return (f"max(CASE WHEN n_avg = {n} AND latest AND {metric}_mean IS NOT NULL THEN printf('%.1f (%.1f)', "
            f"round_even({metric}_mean, 1), round_even({metric}_se, 1)) END)")


RESULTS_PIVOT_SQL = """
WITH ss AS (""" + SEED_SUMMARY_SQL + """),
j AS (SELECT ss.*, m.dataset, m.loss,
             row_number() OVER (PARTITION BY dataset, loss, score, method, n_avg ORDER BY trained_at DESC, model_id DESC) = 1 AS latest
      FROM ss JOIN model_runs m USING (model_id) WHERE sampling = 'random')
SELECT dataset, loss, score, method, """ + ", ".join(
    f"{_cell('mean_class_cov_gap', n)} AS covgap_{n}, {_cell('mean_setsize', n)} AS avgsize_{n}" for n in (50, 100, 150)) + """
FROM j GROUP BY ALL"""

PER_SEED_REPORT_SQL = "WITH " + RELOAD_CTE + """,
sizes AS (SELECT model_id, sampling, n_avg, score, count(*) AS rows_ FROM rr GROUP BY ALL),
conf AS (SELECT * FROM sizes ORDER BY rows_ DESC, model_id, sampling, n_avg, score LIMIT 1),
res AS (SELECT cur.* FROM cur JOIN conf USING (model_id, sampling, n_avg, score)),
cls AS (SELECT method, seed, list(round_even(coverage * 100, 2) ORDER BY class_id) AS class_cov
        FROM rr JOIN conf USING (model_id, sampling, n_avg, score) GROUP BY ALL),
per AS (SELECT res.method, res.seed, round_even(mean_class_cov_gap * 100, 2) AS cov_gap,
               round_even(mean_setsize, 2) AS avg_size, cls.class_cov
        FROM res LEFT JOIN cls USING (method, seed)),
fin AS (SELECT *, CASE WHEN isfinite(cov_gap) OR isinf(cov_gap) THEN cov_gap END AS g FROM per)
SELECT method, seed, cov_gap, avg_size, class_cov, NULL::DOUBLE AS se_cov_gap, NULL::DOUBLE AS se_avg_size FROM per
UNION ALL
SELECT method, NULL, avg(g), avg(avg_size), NULL, stddev_pop(g) / sqrt(count(g)), stddev_pop(avg_size) / sqrt(count(avg_size))
FROM fin GROUP BY method"""

LOSS_COMPARISON_SQL = "WITH " + CURRENT_CTE + """,
newest AS (SELECT dataset, loss, model_id FROM (
  SELECT *, row_number() OVER (PARTITION BY dataset, loss ORDER BY trained_at DESC, model_id DESC) AS rn_ FROM model_runs)
  WHERE rn_ = 1),
r AS (SELECT * FROM cur JOIN newest USING (model_id)),
d AS (SELECT a.dataset, a.sampling, a.n_avg, a.score, a.method, a.alpha, a.loss,
             100 * (b.mean_class_cov_gap - a.mean_class_cov_gap) AS g, b.mean_setsize - a.mean_setsize AS z
      FROM r a JOIN r b ON b.loss = 'ce' AND a.loss <> 'ce' AND (a.dataset, a.sampling, a.n_avg, a.score, a.method, a.alpha, a.seed)
           = (b.dataset, b.sampling, b.n_avg, b.score, b.method, b.alpha, b.seed)),
f AS (SELECT * EXCLUDE (g, z), CASE WHEN isfinite(g) OR isinf(g) THEN g END AS g, CASE WHEN isfinite(z) OR isinf(z) THEN z END AS z FROM d)
SELECT dataset, sampling, n_avg, score, method, alpha, loss, count(*) AS n_pairs,
       avg(g) AS gap_gain, stddev_pop(g) / sqrt(nullif(count(g), 0)) AS gap_gain_se,
       avg(z) AS size_gain, stddev_pop(z) / sqrt(nullif(count(z), 0)) AS size_gain_se
FROM f GROUP BY ALL"""


BEST_TRADEOFFS_SQL = "WITH s AS (" + SEED_SUMMARY_SQL + """),
r AS (SELECT m.dataset, s.sampling, s.n_avg, s.model_id, m.loss, s.score, s.method,
             s.mean_class_cov_gap_mean AS gap, s.mean_setsize_mean AS size
      FROM s JOIN model_runs m USING (model_id) WHERE s.mean_class_cov_gap_mean IS NOT NULL AND s.mean_setsize_mean IS NOT NULL),
b AS (SELECT w.model_id AS wm, w.score AS ws, w.method AS wt, w.sampling, w.n_avg, l.model_id AS lm, l.score AS ls, l.method AS lt
      FROM r w JOIN r l ON w.dataset = l.dataset AND w.sampling = l.sampling AND w.n_avg = l.n_avg
           AND w.gap <= l.gap AND w.size <= l.size AND (w.gap < l.gap OR w.size < l.size))
SELECT r.*, (SELECT count(*) FROM b WHERE (wm, ws, wt, b.sampling, b.n_avg) = (r.model_id, r.score, r.method, r.sampling, r.n_avg)) AS n_beaten
FROM r WHERE NOT EXISTS (SELECT 1 FROM b WHERE (lm, ls, lt, b.sampling, b.n_avg) = (r.model_id, r.score, r.method, r.sampling, r.n_avg))"""
