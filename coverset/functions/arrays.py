"""Row-local array functions on class-probability and logit vectors.

All of these are built from Spark's higher-order functions, so they run inside whole-stage
code generation on the executors; class ids are 0-based positions in the arrays.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def array_sum(arr: Column) -> Column:
    """Left-to-right sum of a double array."""
    return F.aggregate(arr, F.lit(0.0).cast("double"), lambda acc, x: acc + x)


def softmax(logits: Column, temperature: Column | float = 1.0) -> Column:
    """softmax(logits / T), shifted by the maximum first for numerical stability."""
    t = temperature if isinstance(temperature, Column) else F.lit(float(temperature))
    scaled = F.transform(logits, lambda z: z.cast("double") / t)
    top = F.array_max(scaled)
    exps = F.transform(scaled, lambda z: F.exp(z - top))
    total = array_sum(exps)
    return F.transform(exps, lambda e: e / total)


def log_sum_exp(logits: Column) -> Column:
    """ln(sum_k exp(z_k)), computed as max + ln(sum exp(z - max))."""
    top = F.array_max(F.transform(logits, lambda z: z.cast("double")))
    return top + F.log(F.aggregate(logits, F.lit(0.0).cast("double"), lambda acc, z: acc + F.exp(z.cast("double") - top)))


def argmax(arr: Column) -> Column:
    """0-based position of the largest entry; the smallest position on ties."""
    return F.array_position(arr, F.array_max(arr)).cast("int") - 1


def computed_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` or readers of its fields name it.

    The value is bound as the only element of an array; written out, it would be repeated for each mention.
    """
    return F.get(F.transform(F.array(value), use), F.lit(0))


def rank_order(probs: Column) -> Column:
    """Classes ordered by descending probability, ties by smaller class id.

    Returns an array of structs ``(neg_p, k)`` in that order.
    """
    return F.array_sort(F.transform(probs, lambda p, k: F.struct((-p).alias("neg_p"), k.alias("k"))))


def ranks_and_cums(probs: Column) -> Column:
    """Struct of ``ranks`` (1-based rank of each class) and ``cums`` (running total down to it).

    Both arrays are in class-id order.  The running total is summed in rank order.
    """
    order = rank_order(probs)
    return ranks_and_cums_of_order(order)


def ranks_and_cums_of_order(order: Column) -> Column:
    """``ranks_and_cums`` from an already sorted ``rank_order`` array."""
    # running totals in rank order, carried as (total, list)
    running = F.aggregate(
        order,
        F.struct(F.lit(0.0).cast("double").alias("t"), F.array().cast("array<double>").alias("c")),
        lambda acc, s: F.struct(
            (acc["t"] - s["neg_p"]).alias("t"),
            F.array_append(acc["c"], acc["t"] - s["neg_p"]).alias("c"),
        ),
    )["c"]
    # back to class order
    placed = F.transform(
        F.arrays_zip(order.alias("at"), running.alias("cum")),
        lambda s, i: F.struct(s["at"]["k"].alias("k"), (i + 1).cast("int").alias("rank"), s["cum"].alias("cum")))
    return computed_once(F.array_sort(placed), lambda by_class: F.struct(
        by_class["rank"].alias("ranks"), by_class["cum"].alias("cums")))
