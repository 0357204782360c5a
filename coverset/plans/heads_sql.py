"""Reference SQL (DuckDB dialect) stating what linear-head batch inference returns.

NaN features are found as "neither finite nor infinite".
"""

BATCH_INFERENCE_HEAD_SQL = """
WITH f AS (SELECT DISTINCT ON (feat_id) * FROM image_features),
ok AS (SELECT * FROM f WHERE features IS NOT NULL
         AND list_bool_and(list_transform(features, lambda x: isfinite(x) OR isinf(x)))),
h AS (SELECT DISTINCT ON (model_id, class_id) * FROM model_heads),
ha AS (SELECT model_id, list(bias ORDER BY class_id) AS bs, list(weights ORDER BY class_id) AS ws FROM h GROUP BY model_id),
lg AS (SELECT ok.feat_id, ok.model_id, ok.split, ok.label, coalesce(m.temperature, 1.5) AS t,
              list_transform(range(len(ha.bs)),
                             lambda i: ha.bs[i + 1] + list_dot_product(ha.ws[i + 1], ok.features::DOUBLE[])) AS logits
       FROM ok JOIN ha USING (model_id) JOIN model_runs m USING (model_id)),
sc AS (SELECT *, list_transform(logits, lambda z: z / t) AS zs FROM lg),
e AS (SELECT *, list_transform(zs, lambda z: exp(z - list_max(zs))) AS ex FROM sc),
p AS (SELECT *, list_transform(ex, lambda v: v / list_sum(ex)) AS probs FROM e)
SELECT feat_id, model_id, split, label, logits, probs, (list_position(probs, list_max(probs)) - 1)::INTEGER AS pred
FROM p"""
