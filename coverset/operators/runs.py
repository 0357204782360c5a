"""Many calibration runs on few passes over the predictions.

A run calibrates on a random sample and is judged on all other rows.  Rows are put in a random order per
seed by a keyed draw, and a sample is what lies below a cut-off in that order, so one draw per row and seed
serves every sample size.  Samples are small whatever the table's size.  All runs are then judged in one
pass: each task scores its rows in batches, compares them with the thresholds of all runs at once and keeps
only counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coverset.functions.random import keyed_uniform
from coverset.functions.score_batches import batch_scores, class_uniforms, uniforms
from coverset.functions.scores import score_array, score_inputs
from coverset.operators.metrics import SIZE_COLUMNS, SIZE_LEVELS, coverage_from_classes, discrete_quantiles
from coverset.session import materialize, stored
from coverset.sources.tables import dimension

# The method whose thresholds are mixed by one coin for the whole row.
ONE_COIN_METHOD = "exact_coverage_standard"
# Rows of one model that a task compares with all runs at a time.
ROWS_AT_ONCE = 8192
# Models whose counts a task holds before it passes them on.
MODELS_AT_ONCE = 64


def draws(row_id: Column, seeds: list[int]) -> Column:
    """A uniform draw of the row for each seed."""
    return F.array(*[keyed_uniform("split", s, row_id) for s in seeds])


def first_in_order(rows: DataFrame, groups: list[str], most: Column, seeds: list[int]) -> DataFrame:
    """The ``most`` rows with the smallest draws of each group and seed, or all: adds seed, draw and place.

    Only rows with small draws are ranked.  As many as are wanted lie below a bound taken with a wide
    margin; should a group come up short, the bound is doubled.
    """
    # Read back from its own small file, it is broadcast; planned from the size of all rows, these would be shuffled.
    sizes = stored(rows.groupBy(*groups).agg(F.count(F.lit(1)).alias("_n"), F.first(most).alias("_most")), "group-sizes")
    each = rows.join(dimension(sizes), groups).select(
        "*", F.posexplode(draws(F.col("row_id"), seeds)).alias("_at", "draw")).withColumn(
        "seed", F.get(F.array(*map(F.lit, seeds)), "_at")).drop("_at")
    place = F.row_number().over(Window.partitionBy(*groups, "seed").orderBy("draw", "row_id"))
    margin = 1.0
    while True:
        near = F.col("draw") * F.col("_n") <= margin * (F.col("_most") + 10 * F.sqrt("_most") + 10)
        found = materialize(each.where(near).withColumn("place", place).where(F.col("place") <= F.col("_most")))
        full = found.groupBy(*groups, "seed").agg(F.count(F.lit(1)).alias("_have"))
        wanted = sizes.withColumn("seed", F.explode(F.array(*map(F.lit, seeds)))).join(full, [*groups, "seed"], "left")
        if wanted.where(F.coalesce("_have", F.lit(0)) < F.least("_n", "_most")).isEmpty():
            return found.drop("_n", "_most")
        margin *= 2


def with_score_arrays(rows: DataFrame, scores: list[str]) -> DataFrame:
    """``rows`` with a column of every class's scores for each score function, named as the function.

    Scores that weigh classes by frequency read the model's class counts from an array column ``counts``.
    """
    counts = F.col("counts") if "counts" in rows.columns else None
    for name, column in score_inputs("APS", F.col("probs"), F.col("row_id")).items():
        rows = rows.withColumn(f"_{name}", column)
    for name in scores:
        rows = rows.withColumn(name, score_array(name, F.col("probs"), F.col("row_id"), counts, rc=F.col("_rc"), u=F.col("_u")))
    return rows.drop("_order", "_rc", "_u")


@dataclass
class ModelRuns:
    """The runs of one model.

    ``cuts[i]`` holds sample i's largest draw for each class, and ``seeds[i]`` the position of its seed.  A
    run is (sample, score, method) with its class thresholds; where ``mix`` is not 1, a class's threshold
    is ``low`` for that share of coins and ``high`` for the others.  Coins are thrown for each class, or
    once for the whole row in runs with ``one_coin``.
    """

    cuts: np.ndarray
    seeds: np.ndarray
    runs: list[tuple[int, int]]
    low: np.ndarray
    high: np.ndarray
    mix: np.ndarray
    one_coin: list[bool]

    def counts(self, y: np.ndarray, draw: np.ndarray, coins: np.ndarray, scores: list[np.ndarray]) -> np.ndarray:
        """How many rows each run has by class, size of the set, and whether the set holds the class.

        ``draw`` has a column for each seed, ``coins`` one for each class and a last one for the whole row, and a
        score one for each class.  All runs on a score meet a class's scores at once.  Rows are taken in the order
        of their classes, so that those of a class lie next to each other.
        """
        k = self.cuts.shape[1]
        draw, coins, scores = draw.T, coins.T, [s.T for s in scores]
        order = np.argsort(y, kind="stable")
        y, draw, coins = y[order], draw[:, order], coins[:, order]
        of_class = [slice(*np.searchsorted(y, (c, c + 1))) for c in range(k)]
        sampled = np.array([~(draw[s] > cut[y]) for s, cut in zip(self.seeds, self.cuts)])
        out = np.zeros((len(self.runs), k, 2 * (k + 1)), dtype=np.int64)
        sample, score = np.array(self.runs).T
        mixed, one_coin = (self.mix != 1).any(axis=1), np.array(self.one_coin)
        for s in np.unique(score):
            # Runs with fixed thresholds, those with a coin for each class, and those with one for the row.
            kinds = [np.flatnonzero((score == s) & kind) for kind in (~mixed, mixed & ~one_coin, mixed & one_coin)]
            runs, fixed, own = np.concatenate(kinds), len(kinds[0]), len(kinds[0]) + len(kinds[1])
            size = np.zeros((len(runs), len(y)), dtype=np.uint8 if k < 126 else np.uint32)
            hit = np.zeros((len(runs), len(y)), dtype=bool)
            for c in range(k):
                values = scores[s][c][order]
                within = values <= self.low[runs, c, None]
                for part, coin in ((slice(fixed, own), coins[c]), (slice(own, None), coins[k])):
                    low = coin < self.mix[runs[part], c, None]
                    within[part] = low & within[part] | ~low & (values <= self.high[runs[part], c, None])
                size += within.view(np.uint8)
                hit[:, of_class[c]] = within[:, of_class[c]]
            place = 2 * size + hit
            # Rows of a run's own sample go to a last place, which is dropped.
            places = 2 * (k + 1) + 1
            some = np.flatnonzero(sampled.any(axis=0))
            place[:, some] = np.where(sampled[:, some][sample[runs]], places - 1, place[:, some])
            first = np.arange(len(runs))[:, None] * places
            for c in range(k):
                found = np.bincount((place[:, of_class[c]] + first).ravel(), minlength=len(runs) * places)
                out[runs, c] = found.reshape(len(runs), places)[:, :-1]
        return out.reshape(len(self.runs), -1)


def models_runs(thresholds: pd.DataFrame, cuts: pd.DataFrame, seeds: list[int], scores: list[str]) -> tuple[dict, pd.DataFrame]:
    """({model: ModelRuns}, table of (model_id, run, keys...)) from threshold and cut-off rows by class."""
    out, names = {}, []
    sample_keys, run_keys = ["sampling", "n_avg", "seed"], ["sampling", "n_avg", "seed", "score", "method"]
    by_model = dict(list(thresholds.groupby("model_id")))
    for m, own in cuts.groupby("model_id"):
        cut = own.pivot(index=sample_keys, columns="class_id", values="cut").sort_index()
        table = {c: by_model[m].pivot(index=run_keys, columns="class_id", values=c).sort_index() for c in ("low", "high", "mix")}
        index = table["low"].index.to_frame(index=False)
        sample = cut.index.get_indexer(pd.MultiIndex.from_frame(index[sample_keys]))
        out[int(m)] = ModelRuns(
            cut.to_numpy(), np.array([seeds.index(s) for s in cut.index.get_level_values("seed")]),
            list(zip(sample.tolist(), [scores.index(s) for s in index["score"]])), *(table[c].to_numpy() for c in ("low", "high", "mix")),
            (index["method"] == ONE_COIN_METHOD).tolist())
        names.append(index.assign(model_id=m, run=np.arange(len(index))))
    return out, pd.concat(names) if names else pd.DataFrame(columns=["model_id", "run", *run_keys])


def judged(rows: DataFrame, runs: dict[int, ModelRuns], seeds: list[int], scores: list[str]) -> DataFrame:
    """(model_id, run, class_id, size, hit, n) over all rows (row_id, model_id, label, probs) outside each
    run's sample.

    ``runs`` is broadcast; it has a few numbers for each model, run and class.
    """
    shared = rows.sparkSession.sparkContext.broadcast(runs)
    weighed = ["counts"] if "counts" in rows.columns else []
    columns = rows.where(F.col("row_id").isNotNull()).select("model_id", F.col("label").cast("long"), "row_id", "probs", *weighed)

    def draws_and_scores(some: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
        ids = some.column(2).to_pylist()
        probs = np.ascontiguousarray(some.column(3).flatten().to_numpy().reshape(len(some), -1).T)
        counts = np.array(some.column(4)[0].as_py()) if weighed else None
        draw = np.array([uniforms([f"split:{s}:{r}" for r in ids]) for s in seeds])
        coins = np.vstack([class_uniforms("coin", 0, ids, len(probs)), uniforms([f"coin:0:{r}" for r in ids])])
        return draw.T, coins.T, [s.T for s in batch_scores(scores, probs, ids, counts)]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}

        def found() -> Iterator[pa.RecordBatch]:
            for m, counts in total.items():
                run, place = np.nonzero(counts)
                size = shared.value[int(m)].cuts.shape[1] + 1
                yield pa.record_batch({
                    "model_id": pa.array(np.full(len(run), m)), "run": pa.array(run), "class_id": pa.array(place // 2 // size),
                    "size": pa.array(place // 2 % size), "hit": pa.array(place % 2), "n": pa.array(counts[run, place])})
            total.clear()

        for batch in batches:
            if len(total) >= MODELS_AT_ONCE:
                yield from found()
            model = batch.column(0).to_numpy()
            for m in np.unique(model):
                if (own := shared.value.get(int(m))) is None:
                    continue
                part = batch.filter(pa.array(model == m))
                for start in range(0, len(part), ROWS_AT_ONCE):
                    some = part.slice(start, ROWS_AT_ONCE)
                    total[m] = total.get(m, 0) + own.counts(some.column(1).to_numpy(), *draws_and_scores(some))
        yield from found()

    kind = "model_id long, run long, class_id long, size long, hit long, n long"
    return columns.mapInArrow(count, kind).groupBy("model_id", "run", "class_id", "size", "hit").agg(F.sum("n").alias("n"))


def run_coverage(counts: DataFrame, keys: list[str]) -> DataFrame:
    """(keys..., class_id, n, covered, sum_set_size, coverage) from ``judged`` rows."""
    n = F.col("n")
    return counts.groupBy(*keys, "class_id").agg(
        F.sum(n * F.col("hit")).alias("covered"), F.sum(n * F.col("size")).alias("sum_set_size"), F.sum(n).alias("n")).withColumn(
        "coverage", F.col("covered") / F.col("n"))


def run_metrics(counts: DataFrame, keys: list[str], alpha: float) -> DataFrame:
    """Coverage and set-size metrics of each run from ``judged`` rows."""
    classes = run_coverage(counts, keys)
    sizes = counts.groupBy(*keys, "size").agg(F.sum("n").alias("n"))
    mean = classes.groupBy(*keys).agg((F.sum("sum_set_size") / F.sum("n")).alias("mean_setsize"))
    quantiles = discrete_quantiles(sizes, keys, "size", "n", SIZE_LEVELS, SIZE_COLUMNS[1:])
    return coverage_from_classes(classes, keys, alpha).join(mean, keys).join(quantiles, keys)
