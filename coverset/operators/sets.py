"""Prediction sets: the classes whose score is within the calibrated threshold.

Thresholds arrive as small per-group tables; they are turned into one array per group
(``threshold_arrays``) so that set construction is a row-local ``filter`` over class ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverset.functions.random import keyed_uniform


def class_ids(scores: Column) -> Column:
    return F.sequence(F.lit(0), F.size(scores) - 1)


def set_by_threshold(scores: Column, qhat: Column) -> Column:
    """Ascending class ids k with scores[k] <= qhat (inclusive; +inf admits every class)."""
    return F.filter(class_ids(scores), lambda k: F.get(scores, k) <= qhat)


def set_by_class_thresholds(scores: Column, qhats: Column) -> Column:
    """Ascending class ids k with scores[k] <= qhats[k], the candidate class's threshold."""
    return F.filter(class_ids(scores), lambda k: F.get(scores, k) <= F.get(qhats, k))


def set_exact_standard(scores: Column, q_a: Column, q_b: Column, gamma: Column, row_id: Column,
                       seed: int = 0) -> Column:
    """One coin per row: threshold q_a when U('coin:<seed>:<row_id>') < gamma, else q_b."""
    coin = keyed_uniform("coin", seed, row_id)
    return set_by_threshold(scores, F.when(coin < gamma, q_a).otherwise(q_b))


def set_exact_classwise(scores: Column, q_as: Column, q_bs: Column, gammas: Column, row_id: Column,
                        seed: int = 0) -> Column:
    """One coin per (row, candidate class) against that class's q_a / q_b / gamma."""
    def keep(k):
        coin = keyed_uniform("coin", seed, row_id, k)
        thr = F.when(coin < F.get(gammas, k), F.get(q_as, k)).otherwise(F.get(q_bs, k))
        return F.get(scores, k) <= thr
    return F.filter(class_ids(scores), keep)


def threshold_arrays(thresholds: DataFrame, keys: list[str], cols: list[str], suffix: str = "s") -> DataFrame:
    """(keys..., <col><suffix> arrays in class-id order) from per-class threshold rows."""
    packed = thresholds.groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct("class_id", *cols))).alias("_t")
    )

    def field(name):
        return F.transform("_t", lambda s: s[name]).alias(name + suffix)

    return packed.select(*keys, *[field(c) for c in cols])
