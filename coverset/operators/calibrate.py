"""Conformal calibration: thresholds from true-class calibration scores.

Inputs are long tables of calibration rows ``(keys..., label, score)``; ``keys`` are the run
keys (a model, or a whole experiment grid), so every threshold of a grid comes out of one plan.
Outputs are small threshold tables, one row per group or per (group, class), which later steps
broadcast (they are bounded by groups times classes, never by rows).
"""

from __future__ import annotations

from decimal import ROUND_CEILING, Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverset.functions.random import keyed_uniform
from coverset.operators.order_stats import (
    conformal_rank, fill_groups, in_range, interpolated, level_position, one_minus, order_statistics,
)
from coverset.sources.tables import dimension

INF = float("inf")


def min_calibration_size(alpha: float) -> int:
    """Smallest n with a finite threshold: ceil((n+1)(1-alpha)) <= n (9 at alpha 0.1)."""
    lv = one_minus(alpha)
    n = 0
    while (Decimal(n + 1) * lv).to_integral_value(rounding=ROUND_CEILING) > n:
        n += 1
    return n


def _inf_if_null(c: Column) -> Column:
    return F.coalesce(c, F.lit(INF))


def qhat_standard(cal: DataFrame, keys: list[str], score: str = "true_score", alpha: float = 0.1,
                  groups: DataFrame | None = None) -> DataFrame:
    """(keys..., n_cal, qhat): r-th smallest score, r = ceil((n+1)(1-alpha)); +inf if r > n."""
    st = order_statistics(cal, keys, score, {"_q": lambda n: in_range(conformal_rank(n, alpha), n)})
    st = fill_groups(st, keys, groups)
    return st.select(*keys, F.col("n").alias("n_cal"), _inf_if_null(F.col("_q")).alias("qhat"))


def qhat_classwise(cal: DataFrame, keys: list[str], grid: DataFrame, label: str = "label",
                   score: str = "true_score", alpha: float = 0.1, fallback="inf",
                   pooled: DataFrame | None = None) -> DataFrame:
    """(keys..., class_id, n_cal, qhat, used_fallback) for every class listed in ``grid``.

    ``fallback`` for classes too small to calibrate: 'inf', a number, 'standard' (the pooled
    threshold of the group; ``pooled`` may pass one already computed) or 'max' (the class's
    largest score, +inf for an empty class).
    """
    ck = keys + ["class_id"]
    rows = cal.withColumnRenamed(label, "class_id")
    ranks = {"_q": lambda n: in_range(conformal_rank(n, alpha), n)}
    if fallback == "max":
        ranks["_fb"] = lambda n: n
    got = fill_groups(order_statistics(rows, ck, score, ranks), ck, grid)
    used = F.col("_q").isNull()
    if fallback == "inf":
        fb = F.lit(INF)
    elif fallback == "standard":
        pooled = pooled if pooled is not None else qhat_standard(cal, keys, score, alpha, grid.select(*keys).distinct())
        got = got.join(dimension(pooled.select(*keys, F.col("qhat").alias("_fb"))), keys, "left")
        fb = _inf_if_null(F.col("_fb"))
    elif fallback == "max":
        fb = _inf_if_null(F.col("_fb"))
    else:
        fb = F.lit(float(fallback))
    return got.select(
        *ck, F.col("n").alias("n_cal"), F.when(used, fb).otherwise(F.col("_q")).alias("qhat"), used.alias("used_fallback")
    )


def _exact_ranks(alpha: float) -> dict:
    return {
        "_qa": lambda n: in_range(conformal_rank(n, alpha), n),
        "_qb": lambda n: in_range(conformal_rank(n, alpha) - 1, n),
    }


def _exact_columns(keys: list[str], alpha: float) -> list[Column]:
    level = (F.col("n") + 1).cast("decimal(20,0)") * F.lit(one_minus(alpha))
    r = F.ceil(level)
    return [
        *keys,
        F.col("n").alias("n_cal"),
        _inf_if_null(F.col("_qa")).alias("q_a"),
        _inf_if_null(F.col("_qb")).alias("q_b"),
        F.when(F.col("n") == 0, F.lit(1.0)).otherwise((level - (r - 1)).cast("double")).alias("gamma"),
    ]


def exact_params(cal: DataFrame, keys: list[str], score: str = "true_score", alpha: float = 0.1,
                 groups: DataFrame | None = None) -> DataFrame:
    """(keys..., n_cal, q_a, q_b, gamma) for randomised exact coverage.

    q_a = s(r) (+inf if r > n), q_b = s(r-1), gamma = (n+1)(1-alpha) - (r-1); n = 0 gives
    (+inf, +inf, 1).
    """
    st = fill_groups(order_statistics(cal, keys, score, _exact_ranks(alpha)), keys, groups)
    return st.select(*_exact_columns(keys, alpha))


def classwise_fallbacks(cal: DataFrame, keys: list[str], grid: DataFrame, label: str = "label",
                        score: str = "true_score", alpha: float = 0.1) -> DataFrame:
    """(keys..., class_id, n_cal, qhat_inf, qhat_standard, qhat_max): classwise thresholds
    under the three fallbacks of ``qhat_classwise``, from one pass over the class scores."""
    ck = keys + ["class_id"]
    rows = cal.withColumnRenamed(label, "class_id")
    st = fill_groups(order_statistics(rows, ck, score, {"_q": lambda n: in_range(conformal_rank(n, alpha), n),
                                                         "_max": lambda n: n}), ck, grid)
    pooled = qhat_standard(cal, keys, score, alpha, grid.select(*keys).distinct())
    st = st.join(dimension(pooled.select(*keys, F.col("qhat").alias("_p"))), keys, "left")
    q = F.col("_q")
    return st.select(*ck, F.col("n").alias("n_cal"), _inf_if_null(q).alias("qhat_inf"),
                     F.coalesce(q, F.col("_p"), F.lit(INF)).alias("qhat_standard"),
                     F.coalesce(q, F.col("_max"), F.lit(INF)).alias("qhat_max"))


def exact_params_classwise(cal: DataFrame, keys: list[str], grid: DataFrame, label: str = "label",
                           score: str = "true_score", alpha: float = 0.1, pooled: DataFrame | None = None) -> DataFrame:
    """Per (keys..., class_id); a class without rows takes the group's pooled parameters
    (``pooled`` may pass ``exact_params`` already computed)."""
    ck = keys + ["class_id"]
    rows = cal.withColumnRenamed(label, "class_id")
    per_class = fill_groups(order_statistics(rows, ck, score, _exact_ranks(alpha)), ck, grid).select(
        *_exact_columns(ck, alpha))
    if pooled is None:
        pooled = exact_params(cal, keys, score, alpha, grid.select(*keys).distinct())
    pooled = pooled.select(
        *keys, F.col("q_a").alias("_pa"), F.col("q_b").alias("_pb"), F.col("gamma").alias("_pg")
    )
    out = per_class.join(dimension(pooled), keys, "left")
    empty = F.col("n_cal") == 0
    return out.select(
        *ck, "n_cal",
        F.when(empty, F.col("_pa")).otherwise(F.col("q_a")).alias("q_a"),
        F.when(empty, F.col("_pb")).otherwise(F.col("q_b")).alias("q_b"),
        F.when(empty, F.col("_pg")).otherwise(F.col("gamma")).alias("gamma"),
    )


def qhat_cluster(cal: DataFrame, keys: list[str], assignments: DataFrame, label: str = "label",
                 score: str = "true_score", alpha: float = 0.1, pooled_cal: DataFrame | None = None,
                 exact: bool = False) -> DataFrame:
    """Thresholds pooled over clusters of classes and mapped back to each class.

    ``assignments`` is (keys..., class_id, cluster_id), -1 being the null cluster, whose
    classes take the pooled threshold over ``pooled_cal`` (default ``cal``).  With
    ``exact`` the result carries q_a, q_b and gamma instead of qhat.
    """
    amap = dimension(assignments.withColumnRenamed("class_id", label))
    rows = cal.join(amap, keys + [label]).where(F.col("cluster_id") >= 0)
    ckeys = keys + ["cluster_id"]
    clusters = assignments.where(F.col("cluster_id") >= 0).select(*ckeys).distinct()
    pool_rows = pooled_cal if pooled_cal is not None else cal
    groups = assignments.select(*keys).distinct()
    if exact:
        per = exact_params(rows, ckeys, score, alpha, clusters)
        pooled = exact_params(pool_rows, keys, score, alpha, groups)
        cols = ["q_a", "q_b", "gamma"]
    else:
        per = qhat_standard(rows, ckeys, score, alpha, clusters)
        pooled = qhat_standard(pool_rows, keys, score, alpha, groups)
        cols = ["qhat"]
    mapped = assignments.join(dimension(per.drop("n_cal")), ckeys, "left")
    mapped = mapped.join(dimension(pooled.select(*keys, *[F.col(c).alias("_p_" + c) for c in cols])), keys, "left")
    return mapped.select(
        *keys, "class_id", "cluster_id",
        *[F.when(F.col("cluster_id") < 0, F.col("_p_" + c)).otherwise(F.col(c)).alias(c) for c in cols],
    )


def qhat_regularized(cal: DataFrame, keys: list[str], grid: DataFrame, label: str = "label",
                     score: str = "true_score", row_id: str = "row_id", alpha: float = 0.1,
                     seed: int = 0, reserve_cap: int = 1000, shrink: float = 0.03) -> DataFrame:
    """Classwise thresholds shrunk toward the pooled one, then shifted on a reserved sample.

    d is the pooled threshold over all n rows.  m = min(reserve_cap, floor(n/2)) rows, those
    with the smallest U('reserve:<seed>:<row_id>'), are reserved; on the rest, class
    thresholds q_k (fallback d) are shrunk: s_k = d + min(1, shrink * max(n_k, 1)) (q_k - d).
    The shift delta is the ceil(m(1-alpha))-th smallest residual score - s_label over reserved
    rows, clamped to [-1, 1]; the result is s_k + delta.
    """
    groups = grid.select(*keys).distinct()
    u = cal.withColumn("_u", keyed_uniform("reserve", seed, F.col(row_id)))
    # d, n and the reservation cut (the m-th smallest draw) come out of one pass over the draws.
    d = fill_groups(order_statistics(cal, keys, score, {"d": lambda n: in_range(conformal_rank(n, alpha), n)}),
                    keys, groups).select(*keys, "n", _inf_if_null(F.col("d")).alias("d"))
    cut = order_statistics(u, keys, "_u", {"_cut": lambda n: in_range(F.least(F.lit(reserve_cap), F.floor(n / 2)), n)})
    u = u.join(dimension(cut.select(*keys, "_cut")), keys, "left").withColumn(
        "_res", F.coalesce(F.col("_u") <= F.col("_cut"), F.lit(False)))
    rest = u.where(~F.col("_res"))
    reserved = u.where(F.col("_res"))
    qk = qhat_classwise(rest, keys, grid, label, score, alpha, "standard", pooled=d.select(*keys, F.col("d").alias("qhat")))
    qk = qk.join(dimension(d), keys)
    w = F.least(F.lit(1.0), F.lit(shrink) * F.greatest(F.col("n_cal"), F.lit(1)))
    s = F.when(F.col("qhat") == F.col("d"), F.col("d")).otherwise(F.col("d") + w * (F.col("qhat") - F.col("d")))
    shrunk = qk.select(*keys, "class_id", s.alias("s"))
    resid = reserved.join(dimension(shrunk.select(*keys, F.col("class_id").alias(label), "s")), keys + [label]).withColumn(
        "_e", F.col(score) - F.col("s"))
    lv = F.lit(one_minus(alpha))
    delta = order_statistics(resid, keys, "_e", {"_delta": lambda n: in_range(F.ceil(n.cast("decimal(20,0)") * lv), n)})
    delta = delta.select(*keys, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col("_delta"))).alias("delta"))
    out = shrunk.join(dimension(delta), keys, "left")
    return out.select(*keys, "class_id", (F.col("s") + F.coalesce(F.col("delta"), F.lit(0.0))).alias("qhat"))


def higher_position(n: Column, eps: float) -> Column:
    """1-based rank of the 'higher' quantile at level v = min(1, r/n), r = ceil((n+1)(1-eps)):
    position ceil(v(n-1)), computed as an exact fraction."""
    r = conformal_rank(n, eps)
    n38 = n.cast("decimal(38,0)")
    num = r.cast("decimal(38,0)") * (n38 - 1) + n38 - 1
    pos = F.when(r >= n, n - 1).otherwise(((num - F.pmod(num, n38)) / n38).cast("bigint"))
    return F.when(n > 0, pos + 1)


def _finite_sample_position(n: Column, lv: Decimal) -> tuple[Column, Column]:
    """(lo, frac) of h = min(1, lv (n+1)/n) (n-1), exact: lv = p / q."""
    p, q = lv.as_integer_ratio()
    n38 = n.cast("decimal(38,0)")
    num = F.lit(p).cast("decimal(38,0)") * (n38 + 1) * (n38 - 1)
    den = F.lit(q).cast("decimal(38,0)") * n38
    rem = F.pmod(num, den)
    capped = F.lit(p) * (n38 + 1) >= F.lit(q) * n38
    lo = F.when(capped, n - 1).otherwise(((num - rem) / den).cast("bigint"))
    frac = F.when(capped, F.lit(0.0)).otherwise(rem.cast("double") / den.cast("double"))
    return lo, frac


def blended_thresholds(scores: DataFrame, keys: list[str], grid: DataFrame, label: str = "label",
                       score: str = "score", eps: float = 0.1, linear: bool = False,
                       min_class: int = 10, full_weight: int = 200) -> DataFrame:
    """Per (keys..., class_id): blend of a class quantile and the global quantile of scores.

    Default ('higher' quantiles): level min(1, ceil((n+1)(1-eps))/n), global 0.5 when empty.
    ``linear``: interpolated quantiles, global at 1-eps (0.99 when empty) and class level
    min(1, (1-eps)(1 + 1/n_k)).  Classes with fewer than ``min_class`` rows take the global
    value; others get w * class + (1 - w) * global with w = min(1, n_k / full_weight).
    """
    groups = grid.select(*keys).distinct()
    ck = keys + ["class_id"]
    rows = scores.withColumnRenamed(label, "class_id")
    lv = one_minus(eps)
    if not linear:
        g = order_statistics(scores, keys, score, {"g": lambda n: higher_position(n, eps)})
        c = order_statistics(rows, ck, score, {"cq": lambda n: higher_position(n, eps)})
        empty_g = 0.5
    else:
        g = interpolated(scores, keys, score, {"g": lambda n: level_position(n, lv)})
        c = interpolated(rows, ck, score, {"cq": lambda n: _finite_sample_position(n, lv)})
        empty_g = 0.99
    g = fill_groups(g, keys, groups).select(*keys, F.coalesce(F.col("g"), F.lit(empty_g)).alias("g"))
    c = fill_groups(c, ck, grid)
    w = F.least(F.lit(1.0), F.col("n") / F.lit(float(full_weight)))
    out = c.join(dimension(g), keys, "left")
    thr = F.when(F.col("n") < min_class, F.col("g")).otherwise(w * F.col("cq") + (1 - w) * F.col("g"))
    return out.select(*ck, "n", thr.alias("threshold"))
