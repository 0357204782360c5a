"""Evaluation: coverage and set-size metrics of prediction sets, and classifier metrics.

All metrics are two-level aggregates: a map-side combined count per (group, class) or
(group, value), then a second small aggregate per group, so a hot model or class never lands
whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coverset.operators.order_stats import level_position, value_bucket

GAP_COLUMNS = ["marginal_cov", "mean_class_cov_gap", "undercov_gap", "overcov_gap", "max_gap", "very_undercovered"]
SIZE_COLUMNS = ["mean_setsize", "setsize_q25", "setsize_q50", "setsize_q75", "setsize_q90"]
METRIC_COLUMNS = GAP_COLUMNS + SIZE_COLUMNS
SIZE_LEVELS = [0.25, 0.5, 0.75, 0.9]


def class_coverage(sets: DataFrame, keys: list[str], label: str = "label", pred_set: str = "pred_set") -> DataFrame:
    """(keys..., class_id, n, covered, coverage) over classes with rows."""
    return (
        sets.where(F.col(label).isNotNull())
        .groupBy(*keys, F.col(label).alias("class_id"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum(F.array_contains(pred_set, F.col(label)).cast("long")).alias("covered"),
            F.sum(F.size(pred_set).cast("long")).alias("sum_set_size"),
        )
        .withColumn("coverage", F.col("covered") / F.col("n"))
    )


def coverage_from_classes(per_class: DataFrame, keys: list[str], alpha: float = 0.1) -> DataFrame:
    """Marginal coverage and class-coverage gap metrics from per-class coverage rows."""
    t = 1.0 - alpha
    cov = F.col("coverage")
    gap = F.abs(cov - F.lit(t))
    return per_class.groupBy(*keys).agg(
        (F.sum("covered") / F.sum("n")).alias("marginal_cov"),
        F.avg(gap).alias("mean_class_cov_gap"),
        F.avg(F.when(cov < t, F.lit(t) - cov)).alias("undercov_gap"),
        F.avg(F.when(cov > t, cov - F.lit(t))).alias("overcov_gap"),
        F.max(gap).alias("max_gap"),
        F.avg(F.when(cov < t - 0.1, 1.0).otherwise(0.0)).alias("very_undercovered"),
    )


def coverage_metrics(sets: DataFrame, keys: list[str], label: str = "label", pred_set: str = "pred_set",
                     alpha: float = 0.1) -> DataFrame:
    return coverage_from_classes(class_coverage(sets, keys, label, pred_set), keys, alpha)


def discrete_quantiles(counts: DataFrame, keys: list[str], value: str, count: str, levels: list[float],
                       names: list[str]) -> DataFrame:
    """Linear-interpolated quantiles of a value given as (keys..., value, count) rows.

    Meant for values with few distinct levels (set sizes): the per-group list of
    (value, running count) is short, and each quantile is read from it.
    """
    w = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = counts.withColumn("_cum", F.sum(count).over(w))
    packed = cum.groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct(F.col(value).alias("v"), F.col("_cum").alias("c")))).alias("_h"),
        F.sum(count).alias("_n"),
    )

    def at(pos):
        return F.filter("_h", lambda s: s["c"] > pos)[0]["v"].cast("double")

    cols = []
    for q, name in zip(levels, names):
        lo, frac = level_position(F.col("_n"), q)
        hi = F.least(lo + 1, F.col("_n") - 1)
        cols.append((at(lo) + frac * (at(hi) - at(lo))).alias(name))
    return packed.select(*keys, *cols)


def set_size_stats(sets: DataFrame, keys: list[str], pred_set: str = "pred_set") -> DataFrame:
    """Mean set size and linear quantiles at 0.25, 0.5, 0.75 and 0.9 per group."""
    sized = sets.groupBy(*keys, F.size(pred_set).alias("size")).agg(F.count(F.lit(1)).alias("c"))
    mean = sized.groupBy(*keys).agg((F.sum(F.col("size") * F.col("c")) / F.sum("c")).alias("mean_setsize"))
    qs = discrete_quantiles(sized, keys, "size", "c", SIZE_LEVELS, SIZE_COLUMNS[1:])
    return mean.join(qs, keys)


def evaluate_sets(sets: DataFrame, keys: list[str], label: str = "label", pred_set: str = "pred_set",
                  alpha: float = 0.1) -> DataFrame:
    """Coverage and set-size metrics of labelled sets per group (the METRIC_COLUMNS)."""
    lab = sets.where(F.col(label).isNotNull())
    return coverage_metrics(lab, keys, label, pred_set, alpha).join(set_size_stats(lab, keys, pred_set), keys)


def confusion_rates(pairs: DataFrame, keys: list[str], label: str = "label", pred: str = "pred") -> DataFrame:
    """Per (keys..., class_id) appearing as label or prediction: tp, fp, fn, support,
    precision, recall and F1 (0 on zero denominators)."""
    cm = pairs.groupBy(*keys, label, pred).agg(F.count(F.lit(1)).alias("c"))
    as_label = cm.groupBy(*keys, F.col(label).alias("class_id")).agg(
        F.sum(F.when(F.col(label) == F.col(pred), F.col("c")).otherwise(0)).alias("tp"),
        F.sum("c").alias("support"),
    )
    as_pred = cm.groupBy(*keys, F.col(pred).alias("class_id")).agg(F.sum("c").alias("predicted"))
    per = as_label.join(as_pred, keys + ["class_id"], "full").fillna(0, ["tp", "support", "predicted"])
    precision = F.coalesce(F.try_divide(F.col("tp"), F.col("predicted")), F.lit(0.0))
    recall = F.coalesce(F.try_divide(F.col("tp"), F.col("support")), F.lit(0.0))
    per = per.withColumn("precision", precision.cast("double")).withColumn("recall", recall.cast("double"))
    f1 = F.coalesce(F.try_divide(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")), F.lit(0.0))
    return per.withColumn("f1", f1.cast("double"))


def accuracy_f1(pairs: DataFrame, keys: list[str], label: str = "label", pred: str = "pred") -> DataFrame:
    """(keys..., n, accuracy, macro_f1) over classes appearing as label or prediction."""
    per = confusion_rates(pairs, keys, label, pred)
    return per.groupBy(*keys).agg(
        F.sum("support").alias("n"),
        (F.sum("tp") / F.sum("support")).alias("accuracy"),
        F.avg("f1").alias("macro_f1"),
    )


def one_vs_rest_auc(rows: DataFrame, keys: list[str], label: str = "label", probs: str = "probs",
                    grid: DataFrame | None = None) -> DataFrame:
    """(keys..., class_id, auc) for every class: P(score of a positive > a negative), ties 1/2.

    Exact rank-sum without sorting a class in one task: values are counted per distinct value,
    negatives below each value are found from per-bucket running totals (a short window per
    class) plus a running total inside the value's bucket.
    """
    ex = rows.select(*keys, F.col(label).alias("_y"), F.posexplode(probs).alias("class_id", "_p"))
    vc = ex.groupBy(*keys, "class_id", "_p").agg(
        F.sum((F.col("_y") == F.col("class_id")).cast("long")).alias("_pos"),
        F.sum((F.col("_y") != F.col("class_id")).cast("long")).alias("_neg"),
    ).withColumn("_b", value_bucket(F.col("_p")))
    ck = keys + ["class_id"]
    bk = vc.groupBy(*ck, "_b").agg(F.sum("_neg").alias("_bneg"))
    wb = Window.partitionBy(*ck).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    bk = bk.withColumn("_below_b", F.coalesce(F.sum("_bneg").over(wb), F.lit(0)))
    wv = Window.partitionBy(*ck, "_b").orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    vc = vc.withColumn("_below_in", F.coalesce(F.sum("_neg").over(wv), F.lit(0)))
    vc = vc.join(bk.select(*ck, "_b", "_below_b"), ck + ["_b"])
    wins = F.col("_pos") * (F.col("_below_b") + F.col("_below_in")) + 0.5 * F.col("_pos") * F.col("_neg")
    per = vc.groupBy(*ck).agg(F.sum(wins).alias("_w"), F.sum("_pos").alias("_P"), F.sum("_neg").alias("_N"))
    per = per.withColumn("auc", F.when((F.col("_P") > 0) & (F.col("_N") > 0), F.col("_w") / (F.col("_P") * F.col("_N"))))
    per = per.select(*ck, "auc", F.col("_P").alias("positives"), F.col("_N").alias("negatives"))
    if grid is not None:
        per = grid.join(per, ck, "left")
    return per


def macro_auc(rows: DataFrame, keys: list[str], grid: DataFrame, label: str = "label", probs: str = "probs") -> DataFrame:
    """(keys..., macro_auc): mean one-vs-rest AUC over all classes in ``grid``; null when any
    class lacks positives or negatives."""
    per = one_vs_rest_auc(rows, keys, label, probs, grid)
    return per.groupBy(*keys).agg(
        F.when(F.count_if(F.col("auc").isNull()) > 0, F.lit(None).cast("double")).otherwise(F.avg("auc")).alias("macro_auc")
    )
