"""Reference SQL (DuckDB dialect) stating which rows the keyed-draw samples pick.

Rows of a group are taken in the order of U(key), the first 13 hex digits of md5(key) over
2^52, ties broken by the row id.
"""

from coverset.plans.conformal_sql import PREDICTIONS_CTE


def _u(key: str) -> str:
    return f"('0x' || substr(md5({key}), 1, 13))::BIGINT / 4503599627370496.0"


STRATIFIED_SPLIT_SQL = """
WITH t AS (SELECT DISTINCT ON (feat_id) feat_id, model_id, label FROM image_features
           WHERE split = 'train' AND label IS NOT NULL),
c AS (SELECT model_id, label, count(*) AS n FROM t GROUP BY ALL),
q AS (SELECT *, n // 5 AS base, n % 5 AS rem, ceil(sum(n) OVER (PARTITION BY model_id) / 5)::BIGINT AS total,
             sum(n // 5) OVER (PARTITION BY model_id) AS sb FROM c),
r AS (SELECT *, row_number() OVER (PARTITION BY model_id ORDER BY rem DESC, label) AS rk FROM q),
quota AS (SELECT model_id, label, base + CASE WHEN rk <= total - sb THEN 1 ELSE 0 END AS quota FROM r),
o AS (SELECT t.*, row_number() OVER (PARTITION BY model_id, label ORDER BY """ + _u("'strat:42:' || feat_id") + """, feat_id) - 1
             AS pos FROM t)
SELECT feat_id, model_id, label, CASE WHEN pos < quota THEN 'val' ELSE 'train' END AS part
FROM o JOIN quota USING (model_id, label)"""

CLUSTERING_SPLIT_SQL = "WITH " + PREDICTIONS_CTE + """,
v AS (SELECT row_id, model_id, label FROM predictions WHERE split = 'val' AND label IS NOT NULL),
o AS (SELECT *, row_number() OVER (PARTITION BY model_id, label ORDER BY """ + _u("'clsplit:0:' || row_id") + """, row_id) - 1
             AS pos, count(*) OVER (PARTITION BY model_id, label) AS n FROM v)
SELECT row_id, model_id, label, pos < floor(n * 0.3) AS in_clustering, NOT (pos < floor(n * 0.3)) AS in_calibration
FROM o"""

EMPIRICAL_RESAMPLE_SQL = "WITH " + PREDICTIONS_CTE + """,
v AS (SELECT row_id, model_id, label, 1 - probs[label + 1] AS score FROM predictions
      WHERE split = 'val' AND label IS NOT NULL),
o AS (SELECT *, row_number() OVER (PARTITION BY model_id, label ORDER BY """ + _u("'epos:0:' || row_id") + """, row_id) - 1
             AS pos, count(*) OVER (PARTITION BY model_id, label) AS n FROM v),
g AS (SELECT DISTINCT model_id, label, n FROM o),
d AS (SELECT model_id, label, n, unnest(range(200)) AS draw FROM g),
dp AS (SELECT model_id, label, draw,
              floor(""" + _u("'edraw:0:' || model_id || ':' || label || ':' || draw") + """ * n)::BIGINT AS pos FROM d)
SELECT dp.model_id, dp.label, dp.draw::INTEGER AS draw, o.score FROM dp JOIN o USING (model_id, label, pos)"""

# Each draw d of a model picks a class uniformly among the classes present (in label order),
# then a row uniformly within it; rows of a class are indexed in U('wpos:0:<feat_id>') order,
# draw numbers are the rows' positions in U('wdraw:0:<feat_id>') order.
WEIGHTED_RESAMPLE_SQL = """
WITH t AS (SELECT DISTINCT ON (feat_id) feat_id, model_id, label FROM image_features
           WHERE split = 'train' AND label IS NOT NULL),
ic AS (SELECT *, row_number() OVER (PARTITION BY model_id, label ORDER BY """ + _u("'wpos:0:' || feat_id") + """, feat_id) - 1
              AS pos, count(*) OVER (PARTITION BY model_id, label) AS n FROM t),
cl AS (SELECT model_id, list({'label': label, 'n': n} ORDER BY label) AS classes
       FROM (SELECT DISTINCT model_id, label, n FROM ic) GROUP BY model_id),
dr AS (SELECT model_id, row_number() OVER (PARTITION BY model_id ORDER BY """ + _u("'wdraw:0:' || feat_id") + """, feat_id) - 1
              AS draw FROM t),
pk AS (SELECT dr.model_id, dr.draw,
              cl.classes[floor(""" + _u("'wclass:0:' || dr.model_id || ':' || dr.draw") + """ * len(cl.classes))::BIGINT + 1] AS c,
              """ + _u("'widx:0:' || dr.model_id || ':' || dr.draw") + """ AS u
       FROM dr JOIN cl USING (model_id)),
j AS (SELECT model_id, draw, c.label AS label, floor(u * c.n)::BIGINT AS pos FROM pk)
SELECT j.model_id, j.draw::BIGINT AS draw, ic.feat_id, j.label FROM j JOIN ic USING (model_id, label, pos)"""
