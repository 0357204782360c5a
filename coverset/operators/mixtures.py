"""Maximum-likelihood shares of a mixture for many groups of rows at once.

Each row gives its likelihood under every component; a group's shares maximise the product of the rows'
mixed likelihoods.  One pass over the rows sums, for every group, the log-likelihood with its slope and
curvature at the shares on trial.  A small quadratic problem per group then gives the next ones (sequential
quadratic programming; Kim et al., "A fast algorithm for maximum likelihood estimation of mixture
proportions", 2020), so that ten to twenty passes are enough where plain EM takes hundreds.

Rows are written once with those of a group next to each other, a hot group in several files.  Tasks combine the
sums of the rows that they read, so a pass shuffles little more than one set of sums for each group, however many
rows there are.  Groups that are done leave the passes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverset.session import materialize, stored
from coverset.sources.tables import dimension

# Shares are accepted when no component's mean ratio of own to mixed likelihood exceeds 1 by more.
TOLERANCE = 5e-4
SWEEPS = 200


def quadratic_minimum(curve: np.ndarray, slope: np.ndarray, start: np.ndarray) -> np.ndarray:
    """For each group the x >= 0 of least x'Cx / 2 - s'x, by coordinate descent from ``start``."""
    x = start.copy()
    for _ in range(SWEEPS):
        for k in range(x.shape[1]):
            own = curve[:, k, k] + 1e-12
            rest = slope[:, k] - np.einsum("gj,gj->g", curve[:, k], x) + curve[:, k, k] * x[:, k]
            x[:, k] = np.maximum(rest / own, 0)
    return x


def sums_on_trial(likelihoods: np.ndarray, shares: np.ndarray) -> np.ndarray:
    """Per row: log of the mixed likelihood, each component's ratio to it, and the ratios' products."""
    with np.errstate(divide="ignore", invalid="ignore"):
        mixed = np.einsum("nk,nk->n", likelihoods, shares)
        ratio = np.where(mixed[:, None] > 0, likelihoods / mixed[:, None], 0)
        return np.column_stack([np.log(mixed), ratio, np.einsum("nj,nk->njk", ratio, ratio).reshape(len(ratio), -1)])


def combined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of (group, likelihoods, shares) rows by group and place in the list of sums."""
    for batch in batches:
        widths = np.diff(batch.column(1).offsets.to_numpy())
        for width in np.unique(widths):
            part = batch.filter(pa.array(widths == width))
            likelihoods, shares = (part.column(i).flatten().to_numpy().reshape(-1, width) for i in (1, 2))
            groups, code = np.unique(part.column(0).to_numpy(), return_inverse=True)
            order = np.argsort(code, kind="stable")
            sums = np.add.reduceat(sums_on_trial(likelihoods, shares)[order], np.searchsorted(code[order], np.arange(len(groups))))
            yield pa.record_batch({
                "group": pa.array(np.repeat(groups, sums.shape[1])),
                "at": pa.array(np.tile(np.arange(sums.shape[1]), len(groups))), "total": pa.array(sums.ravel())})


def next_trial(groups: pd.DataFrame) -> pd.DataFrame:
    """Accept or shorten each group's step and choose its next shares; all groups have equally many."""
    n = groups["n"].to_numpy(dtype=float)
    best, goal, trial = (np.stack(groups[c].to_numpy()) for c in ("shares", "goal", "trial"))
    sums = np.stack(groups["sums"].to_numpy()) / n[:, None]
    k = best.shape[1]
    value, ratio, curve = sums[:, 0], sums[:, 1:k + 1], sums[:, k + 1:].reshape(-1, k, k)
    better = value >= groups["value"].to_numpy() - 1e-13
    best = np.where(better[:, None], trial, best)
    goal = np.where(better[:, None], quadratic_minimum(curve, 2 * ratio - 1, trial), goal)
    step = np.where(better, 1.0, groups["step"].to_numpy() / 2)
    onward = best + step[:, None] * (goal - best)
    onward = np.where(onward.sum(1, keepdims=True) > 0, onward, best)
    return groups[["group", "n"]].assign(
        shares=list(best), goal=list(goal), step=step, value=np.where(better, value, groups["value"]),
        trial=list(onward / onward.sum(1, keepdims=True)), done=better & (ratio.max(1) <= 1 + TOLERANCE))


def mixture_shares(rows: DataFrame, keys: list[str], likelihoods: str) -> DataFrame:
    """(keys..., n, shares) for every group of ``rows``.

    ``likelihoods`` holds one number >= 0 for each component, some of them positive; all rows of a group
    have equally many.  Where several mixtures are equally likely, one of them is returned.
    """
    table = rows.select(F.xxhash64(*keys).alias("group"), *keys, F.col(likelihoods).alias("likelihoods"))
    table = stored(table.hint("rebalance", "group").sortWithinPartitions("group"), "likelihoods")
    names = materialize(table.groupBy("group", *keys).agg(F.count(F.lit(1)).alias("n"), F.max(F.size("likelihoods")).alias("k")))
    even = F.transform(F.sequence(F.lit(1), "k"), lambda i: 1.0 / F.col("k"))
    state = names.select("group", "n", even.alias("shares"), even.alias("goal"), F.lit(1.0).alias("step"),
                         F.lit(float("-inf")).alias("value"), even.alias("trial"), F.lit(False).alias("done"))
    kind = "group long, n long, shares array<double>, goal array<double>, step double, value double, trial array<double>, done boolean"

    def step(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, alike in batch.groupby(batch["shares"].str.len()):
                yield next_trial(alike)

    finished = None
    while not state.isEmpty():
        trials = dimension(state.select("group", "trial"))
        sums = table.select("group", "likelihoods").join(trials, "group").mapInArrow(
            combined, "group long, at long, total double").groupBy("group", "at").agg(F.sum("total").alias("total"))
        listed = sums.groupBy("group").agg(F.transform(F.array_sort(F.collect_list(F.struct("at", "total"))), lambda s: s["total"]).alias("sums"))
        # Parquet, since a checkpoint would keep an estimate of its size whose digits double with every pass.
        state = stored(state.join(listed, "group").mapInPandas(step, kind), "mixture-trials")
        done = state.where("done").select("group", "shares")
        finished = done if finished is None else finished.union(done)
        state = state.where("not done")
    shares = finished if finished is not None else state.select("group", "shares")
    return names.join(shares, "group").select(*keys, "n", "shares")
