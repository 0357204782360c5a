"""Reference SQL (DuckDB dialect) stating what the training-log queries return."""

_LOGITS = """
lg AS (SELECT *, list_transform(logits, lambda z: z::DOUBLE) AS zl FROM logit_snapshots),
ce AS (SELECT *, list_max(zl) + ln(list_sum(list_transform(zl, lambda z: exp(z - list_max(zl))))) - zl[label + 1] AS ce FROM lg)"""

LOSS_CE_SQL = "WITH " + _LOGITS + " SELECT snap_id, run_id, epoch, split, ce AS loss FROM ce"

LOSS_FOCAL_SQL = "WITH " + _LOGITS + " SELECT snap_id, run_id, epoch, split, pow(1 - exp(-ce), 2) * ce AS loss FROM ce"

TEMPERATURE_SOFTMAX_SQL = """
WITH runs AS (SELECT DISTINCT run_id, model_id FROM epoch_log),
s AS (SELECT l.snap_id, l.run_id, l.epoch, l.label,
             list_transform(l.logits, lambda z: z::DOUBLE / coalesce(m.temperature, 1.5)) AS sc
      FROM logit_snapshots l JOIN runs USING (run_id) JOIN model_runs m USING (model_id)),
e AS (SELECT *, list_transform(sc, lambda z: exp(z - list_max(sc))) AS ex FROM s)
SELECT snap_id, run_id, epoch, label, list_transform(ex, lambda v: v / list_sum(ex)) AS probs FROM e"""

_HISTORY = """
k AS (SELECT * EXCLUDE rn_ FROM (
        SELECT run_id, model_id, epoch, train_loss, val_loss, train_acc, train_f1, train_auc, val_acc, val_f1, val_auc,
               thresholds, logged_at,
               row_number() OVER (PARTITION BY run_id, epoch ORDER BY logged_at DESC) AS rn_
        FROM epoch_log) WHERE rn_ = 1)"""

TRAINING_HISTORY_SQL = "WITH " + _HISTORY + """
SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY val_loss ASC NULLS LAST, epoch) = 1 AS is_best FROM k"""

# Early stopping on val_loss with patience 10; NaN never improves.
EARLY_STOPPING_SQL = "WITH " + _HISTORY + """,
v AS (SELECT run_id, epoch, CASE WHEN isfinite(val_loss) OR isinf(val_loss) THEN val_loss END AS v FROM k),
p AS (SELECT *, min(v) OVER (PARTITION BY run_id ORDER BY epoch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
      FROM v),
i AS (SELECT *, v IS NOT NULL AND (prior IS NULL OR v < prior) AS imp FROM p),
l AS (SELECT *, max(CASE WHEN imp THEN epoch END) OVER (PARTITION BY run_id ORDER BY epoch
                                                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS last
      FROM i),
s AS (SELECT run_id, min(epoch) FILTER (WHERE last IS NOT NULL AND epoch - last >= 10) AS stop_epoch FROM l GROUP BY run_id),
b AS (SELECT l.run_id, max(l.epoch) AS best_epoch FROM l JOIN s USING (run_id)
      WHERE imp AND (s.stop_epoch IS NULL OR l.epoch <= s.stop_epoch) GROUP BY l.run_id)
SELECT s.run_id, b.best_epoch::INTEGER AS best_epoch, v.v AS best_value, s.stop_epoch::INTEGER AS stop_epoch
FROM s LEFT JOIN b USING (run_id) LEFT JOIN v ON v.run_id = b.run_id AND v.epoch = b.best_epoch"""

_VAL_SCORES = """
runs AS (SELECT DISTINCT run_id, model_id FROM epoch_log),
snap AS (SELECT * EXCLUDE rn_ FROM (
           SELECT *, row_number() OVER (PARTITION BY run_id, epoch, image_key ORDER BY logged_at DESC) AS rn_
           FROM logit_snapshots WHERE split = 'val') WHERE rn_ = 1),
sc AS (SELECT s.run_id, s.epoch, s.label, m.num_classes,
              list_transform(s.logits, lambda z: z::DOUBLE / coalesce(m.temperature, 1.5)) AS zs
       FROM snap s JOIN runs USING (run_id) JOIN model_runs m USING (model_id)),
val AS (SELECT run_id, epoch, label, num_classes,
               1 - list_transform(zs, lambda z: exp(z - list_max(zs)))[label + 1]
                   / list_sum(list_transform(zs, lambda z: exp(z - list_max(zs)))) AS s
        FROM sc),
g AS (SELECT run_id, epoch, count(*) AS n, list_sort(list(s)) AS xs, max(num_classes) AS k FROM val GROUP BY ALL),
c AS (SELECT run_id, epoch, label AS class_id, count(*) AS n, list_sort(list(s)) AS xs FROM val GROUP BY ALL),
grid AS (SELECT run_id, epoch, unnest(range(k)) AS class_id FROM g)"""

# 'higher' quantile at level min(1, ceil((n+1)(1-eps))/n): the value at 0-based position
# ceil(v (n-1)), here (r (n-1) + n - 1) // n in integers.
BLENDED_THRESHOLDS_SQL = "WITH " + _VAL_SCORES + """,
gq AS (SELECT run_id, epoch, xs[CASE WHEN r >= n THEN n - 1 ELSE (r * (n - 1) + n - 1) // n END + 1] AS gv
       FROM (SELECT *, ceil((n + 1) * 0.9::DECIMAL(18, 6))::BIGINT AS r FROM g)),
cq AS (SELECT run_id, epoch, class_id, n,
              xs[CASE WHEN r >= n THEN n - 1 ELSE (r * (n - 1) + n - 1) // n END + 1] AS cv
       FROM (SELECT *, ceil((n + 1) * 0.9::DECIMAL(18, 6))::BIGINT AS r FROM c))
SELECT grid.run_id, grid.epoch, grid.class_id::INTEGER AS class_id, coalesce(cq.n, 0)::BIGINT AS n,
       CASE WHEN coalesce(cq.n, 0) < 10 THEN coalesce(gq.gv, 0.5)
            ELSE least(1.0, cq.n / 200.0) * cq.cv + (1 - least(1.0, cq.n / 200.0)) * coalesce(gq.gv, 0.5) END AS threshold
FROM grid LEFT JOIN cq USING (run_id, epoch, class_id) LEFT JOIN gq USING (run_id, epoch)"""

# Linear quantiles: global at 0.9, class at min(1, 0.9 (1 + 1/n)) with position h = num / den,
# num = 9 (n+1)(n-1), den = 10 n, capped at n - 1.
BLENDED_THRESHOLDS_LINEAR_SQL = "WITH " + _VAL_SCORES + """,
gq AS (SELECT run_id, epoch, quantile_cont(s, 0.9) AS gv FROM val GROUP BY ALL),
cp AS (SELECT *, 9 * (n + 1) >= 10 * n AS capped, 9 * (n + 1) * (n - 1) AS num, 10 * n AS den FROM c),
cq AS (SELECT run_id, epoch, class_id, n,
              CASE WHEN capped THEN xs[n]
                   ELSE xs[num // den + 1] + ((num % den)::DOUBLE / den) * (xs[least(num // den + 2, n)] - xs[num // den + 1])
              END AS cv
       FROM cp)
SELECT grid.run_id, grid.epoch, grid.class_id::INTEGER AS class_id, coalesce(cq.n, 0)::BIGINT AS n,
       CASE WHEN coalesce(cq.n, 0) < 10 THEN coalesce(gq.gv, 0.99)
            ELSE least(1.0, cq.n / 200.0) * cq.cv + (1 - least(1.0, cq.n / 200.0)) * coalesce(gq.gv, 0.99) END AS threshold
FROM grid LEFT JOIN cq USING (run_id, epoch, class_id) LEFT JOIN gq USING (run_id, epoch)"""

EPOCH_METRICS_SQL = """
WITH snap AS (SELECT * EXCLUDE rn_ FROM (
                SELECT *, row_number() OVER (PARTITION BY run_id, epoch, image_key, split ORDER BY logged_at DESC) AS rn_
                FROM logit_snapshots) WHERE rn_ = 1),
lg AS (SELECT *, list_transform(logits, lambda z: z::DOUBLE) AS zl FROM snap),
e AS (SELECT run_id, epoch, split, label, zl,
             list_max(zl) + ln(list_sum(list_transform(zl, lambda z: exp(z - list_max(zl))))) - zl[label + 1] AS ce,
             list_position(zl, list_max(zl)) - 1 AS pred,
             list_transform(zl, lambda z: exp(z - list_max(zl))) AS ex FROM lg),
p AS (SELECT *, list_transform(ex, lambda v: v / list_sum(ex)) AS probs FROM e),
base AS (SELECT run_id, epoch, split, count(*) AS n, avg(ce) AS loss, max(len(zl)) AS k FROM p GROUP BY ALL),
cm AS (SELECT run_id, epoch, split, label, pred, count(*) AS c FROM p GROUP BY ALL),
cls AS (SELECT run_id, epoch, split, label AS k FROM cm UNION SELECT run_id, epoch, split, pred FROM cm),
per AS (SELECT cls.run_id, cls.epoch, cls.split, cls.k,
               coalesce(sum(c) FILTER (WHERE label = k AND pred = k), 0) AS tp,
               coalesce(sum(c) FILTER (WHERE label = k), 0) AS sup,
               coalesce(sum(c) FILTER (WHERE pred = k), 0) AS pr
        FROM cls JOIN cm USING (run_id, epoch, split) GROUP BY ALL),
f AS (SELECT *, CASE WHEN pr = 0 THEN 0 ELSE tp / pr END AS pp, CASE WHEN sup = 0 THEN 0 ELSE tp / sup END AS rr FROM per),
acc AS (SELECT run_id, epoch, split, sum(tp) / sum(sup) AS accuracy,
               avg(CASE WHEN pp + rr = 0 THEN 0 ELSE 2 * pp * rr / (pp + rr) END) AS macro_f1
        FROM f GROUP BY ALL),
ex2 AS (SELECT run_id, epoch, split, label, unnest(probs) AS pv, unnest(range(len(probs))) AS kk FROM p),
v AS (SELECT run_id, epoch, split, kk, pv, count(*) FILTER (WHERE label = kk) AS pos, count(*) FILTER (WHERE label <> kk) AS neg
      FROM ex2 GROUP BY ALL),
w AS (SELECT *, coalesce(sum(neg) OVER (PARTITION BY run_id, epoch, split, kk ORDER BY pv
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM v),
a AS (SELECT run_id, epoch, split, kk, sum(pos * below + 0.5 * pos * neg) AS wins, sum(pos) AS np, sum(neg) AS nn
      FROM w GROUP BY ALL),
gk AS (SELECT run_id, epoch, split, unnest(range(k)) AS kk FROM base),
au AS (SELECT gk.run_id, gk.epoch, gk.split, CASE WHEN np > 0 AND nn > 0 THEN wins / (np * nn) END AS auc
       FROM gk LEFT JOIN a USING (run_id, epoch, split, kk)),
m AS (SELECT run_id, epoch, split, CASE WHEN count(*) FILTER (WHERE auc IS NULL) > 0 THEN NULL ELSE avg(auc) END AS macro_auc
      FROM au GROUP BY ALL)
SELECT base.run_id, base.epoch, base.split, base.n, base.loss, acc.accuracy, acc.macro_f1, m.macro_auc
FROM base LEFT JOIN acc USING (run_id, epoch, split) LEFT JOIN m USING (run_id, epoch, split)"""

LOSS_FOCAL_WEIGHTED_SQL = """
WITH t AS (SELECT DISTINCT ON (feat_id) * FROM image_features WHERE split = 'train' AND label IS NOT NULL),
pm AS (SELECT DISTINCT t.model_id, m.num_classes FROM t JOIN model_runs m USING (model_id)),
g AS (SELECT model_id, unnest(range(num_classes)) AS class_id FROM pm),
c AS (SELECT g.model_id, g.class_id, count(t.feat_id) AS n
      FROM g LEFT JOIN t ON t.model_id = g.model_id AND t.label = g.class_id GROUP BY ALL),
r AS (SELECT *, 1.0 / greatest(n, 1) AS raw FROM c),
w AS (SELECT model_id, class_id, count(*) OVER (PARTITION BY model_id) * raw / sum(raw) OVER (PARTITION BY model_id) AS weight
      FROM r),
runs AS (SELECT DISTINCT run_id, model_id FROM epoch_log),""" + _LOGITS + """
SELECT ce.snap_id, ce.run_id, ce.epoch, ce.split, w.weight * pow(1 - exp(-ce.ce), 2) * -ln(exp(-ce.ce) + 1e-8) AS loss
FROM ce JOIN runs USING (run_id) LEFT JOIN w ON w.model_id = runs.model_id AND w.class_id = ce.label"""

# Conformal-aware loss settings per collection (margin weight a, set-size weight g, temperature T).
CONFORMAL_AWARE_LOSS_SQL = "WITH " + _HISTORY + """,
runs AS (SELECT DISTINCT run_id, model_id FROM epoch_log),
names AS (SELECT dataset, list(class_name ORDER BY class_id) AS names
          FROM (SELECT DISTINCT dataset, class_id, class_name FROM class_catalog) GROUP BY dataset),
st AS (SELECT * FROM (VALUES ('foot4', 1.5, 0.15, 1.5), ('eye5', 0.6, 0.6, 1.2), ('skin8', 0.4, 0.15, 1.1))
       AS v(dataset, a, g, t)),
base AS (SELECT l.snap_id, l.run_id, l.epoch, l.split, l.label, list_transform(l.logits, lambda z: z::DOUBLE) AS zl,
                st.a::DOUBLE AS a, st.g::DOUBLE AS g, st.t::DOUBLE AS t,
                list_transform(names.names, lambda n: map_extract_value(k.thresholds, n)) AS th
         FROM logit_snapshots l JOIN runs USING (run_id) JOIN model_runs m USING (model_id)
         LEFT JOIN st ON st.dataset = m.dataset LEFT JOIN names ON names.dataset = m.dataset
         LEFT JOIN k ON k.run_id = l.run_id AND k.epoch = l.epoch),
ce AS (SELECT *, list_max(zl) + ln(list_sum(list_transform(zl, lambda z: exp(z - list_max(zl))))) - zl[label + 1] AS ce,
              list_transform(zl, lambda z: z / t) AS zs FROM base),
pr AS (SELECT *, list_transform(zs, lambda z: exp(z - list_max(zs))) AS ex FROM ce),
pp AS (SELECT *, list_transform(ex, lambda v: v / list_sum(ex)) AS p FROM pr),
lo AS (SELECT *, a * greatest(0, 1 - p[label + 1] - th[label + 1]) AS margin,
              list_sum(list_transform(range(len(p)), lambda i: 1 / (1 + exp(-50 * (th[i + 1] - (1 - p[i + 1])))))) AS size,
              least(1, greatest(0, (epoch - 3) / 7)) AS w
       FROM pp)
SELECT snap_id, run_id, epoch, split, ce + w * (margin + g * greatest(0, size - len(zl) / 2)) AS loss FROM lo"""
