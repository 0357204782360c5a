"""Nonconformity scores: one score per (prediction, candidate class); higher is less conforming.

Each builder maps array columns to an array column in class-id order, so a score is computed
row-locally inside code generation and never needs a shuffle.  The frequency-aware scores take
per-model class counts as an array column, produced once by a small aggregate and joined in.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from coverset.functions.arrays import computed_once, rank_order, ranks_and_cums, ranks_and_cums_of_order
from coverset.functions.random import keyed_uniform

# The nine score names, as stored in experiment results.
SCORE_NAMES = ["softmax", "APS", "RAPS", "SAPS", "TACP_APS", "sTACP_APS", "TACP_RAPS", "sTACP_RAPS", "FRAPS"]

# Default parameters of the scores (penalty weights and the rank below which RAPS is free).
RAPS_LAMBDA = 0.01
RAPS_KREG = 2
SAPS_LAMBDA = 0.2
TACP_LAMBDA = 0.01
TACP_ETA = 0.5
FRAPS_BETA = 1.0


def score_uniforms(row_id: Column, probs: Column, randomize: bool = True, seed: int = 0) -> Column:
    """u_k = U('score:<seed>:<row_id>:<k>') per class, or all ones when not randomised."""
    if not randomize:
        return F.transform(probs, lambda p: F.lit(1.0))
    return F.transform(probs, lambda p, k: keyed_uniform("score", seed, row_id, k))


def softmax_scores(probs: Column) -> Column:
    return F.transform(probs, lambda p: 1.0 - p)


def for_each_class(score: Callable[[Column], Column], **arrays: Column) -> Column:
    """``score`` of every class, from a struct that holds the class's value of each array.

    The arrays are computed once a row.  An array that ``score`` indexed itself would be computed anew for
    every class, also if it is a column of its own: the optimizer puts the expression back in.
    """
    return F.transform(F.arrays_zip(*[values.alias(name) for name, values in arrays.items()]), score)


def aps_scores(probs: Column, rc: Column, u: Column) -> Column:
    return for_each_class(lambda c: c["cum"] - c["u"] * c["p"], p=probs, cum=rc["cums"], u=u)


def raps_scores(probs: Column, rc: Column, u: Column, lmbda: float = RAPS_LAMBDA, kreg: int = RAPS_KREG,
                lambdas: Column | None = None) -> Column:
    """RAPS; ``lambdas`` gives a per-class weight array (FRAPS) instead of one ``lmbda``."""
    weights = {} if lambdas is None else {"lam": lambdas}

    def score(c: Column) -> Column:
        lam = F.lit(lmbda) if lambdas is None else c["lam"]
        return c["cum"] + F.greatest(F.lit(0.0), lam * (c["rank"] - F.lit(kreg))) - c["u"] * c["p"]
    return for_each_class(score, p=probs, cum=rc["cums"], rank=rc["ranks"], u=u, **weights)


def saps_scores(probs: Column, rc: Column, u: Column, lmbda: float = SAPS_LAMBDA) -> Column:
    return for_each_class(
        lambda c: F.when(c["rank"] == 1, c["top"] - c["u"] * c["top"]).otherwise(
            c["top"] + F.lit(lmbda) * (c["rank"] - 1) - c["u"] * F.lit(lmbda)),
        rank=rc["ranks"], u=u, top=F.array_repeat(F.array_max(probs), F.size(probs)))


def rank_penalty(base: Column, rc: Column, weights: Column, lmbda: float = TACP_LAMBDA) -> Column:
    """base_k + lambda * rank_k * weight_k; weights are 0/1 head flags or n_k / n_max."""
    return for_each_class(lambda c: c["base"] + F.lit(lmbda) * c["rank"] * c["weight"], base=base, rank=rc["ranks"], weight=weights)


def head_mask(counts: Column, eta: float = TACP_ETA) -> Column:
    """1.0 for classes whose count reaches the eta-quantile (linear) of the K counts, else 0.0."""
    n = F.size(counts)
    h = F.lit(eta) * (n - 1)
    lo = F.floor(h).cast("int")
    hi = F.ceil(h).cast("int")
    t = computed_once(F.array_sort(counts), lambda srt: F.get(srt, lo) + (h - lo) * (F.get(srt, hi) - F.get(srt, lo)))
    return for_each_class(lambda c: F.when(c["n"] >= c["t"], 1.0).otherwise(0.0), n=counts, t=F.array_repeat(t, n))


def smooth_weights(counts: Column) -> Column:
    """n_k / n_max per class."""
    return for_each_class(lambda c: c["n"].cast("double") / c["top"], n=counts, top=F.array_repeat(F.array_max(counts), F.size(counts)))


def score_inputs(name: str, probs: Column, row_id: Column, randomize: bool = True, seed: int = 0) -> dict[str, Column]:
    """The shared per-row arrays a score reads many times: ranks and running sums, and draws.

    Bind them to columns once, in order (``withColumn("_<name>", ...)``; ``rc`` reads the bound
    ``_order``), and pass the column references to ``score_array``, so that scores share them.
    """
    if name == "softmax":
        return {}
    return {"order": rank_order(probs), "rc": ranks_and_cums_of_order(F.col("_order")),
            "u": score_uniforms(row_id, probs, randomize, seed)}


def score_array(name: str, probs: Column, row_id: Column, counts: Column | None = None,
                randomize: bool = True, seed: int = 0, rc: Column | None = None, u: Column | None = None,
                **params) -> Column:
    """Scores of every class for score function ``name`` (one of ``SCORE_NAMES``).

    ``counts`` is the per-model class-count array (needed by the TACP, sTACP and FRAPS scores);
    ``rc`` and ``u`` are the bound columns of ``score_inputs`` (computed inline when absent).
    """
    if name == "softmax":
        return softmax_scores(probs)
    rc = rc if rc is not None else ranks_and_cums(probs)
    u = u if u is not None else score_uniforms(row_id, probs, randomize, seed)
    lam = params.get("lmbda")
    kreg = params.get("kreg", RAPS_KREG)
    if name == "APS":
        return aps_scores(probs, rc, u)
    if name == "RAPS":
        return raps_scores(probs, rc, u, RAPS_LAMBDA if lam is None else lam, kreg)
    if name == "SAPS":
        return saps_scores(probs, rc, u, SAPS_LAMBDA if lam is None else lam)
    if counts is None:
        raise ValueError(f"score {name} needs per-class counts")
    plam = TACP_LAMBDA if lam is None else lam
    if name == "TACP_APS":
        return rank_penalty(aps_scores(probs, rc, u), rc, head_mask(counts, params.get("eta", TACP_ETA)), plam)
    if name == "sTACP_APS":
        return rank_penalty(aps_scores(probs, rc, u), rc, smooth_weights(counts), plam)
    if name == "TACP_RAPS":
        return rank_penalty(raps_scores(probs, rc, u), rc, head_mask(counts, params.get("eta", TACP_ETA)), plam)
    if name == "sTACP_RAPS":
        return rank_penalty(raps_scores(probs, rc, u), rc, smooth_weights(counts), plam)
    if name == "FRAPS":
        beta = params.get("beta", FRAPS_BETA)
        base = RAPS_LAMBDA if lam is None else lam
        lambdas = F.transform(smooth_weights(counts), lambda w: F.lit(base) * F.pow(w, F.lit(beta)))
        return raps_scores(probs, rc, u, kreg=kreg, lambdas=lambdas)
    raise ValueError(f"unknown score {name!r}; expected one of {SCORE_NAMES}")


def true_class(scores: Column, label: Column) -> Column:
    """The score of the true class, null without a label."""
    return F.get(scores, label)
