"""Training linear classifier heads of many models at once by gradient descent on the executors.

An epoch is one Spark job over the training rows of all models, a step, and one job over the validation
rows.  Each task sums what the rows of a model contribute: the gradient of its loss, and counts from which
the epoch's metrics and class thresholds follow.  Only these sums, a few thousand numbers per model, reach
the driver, which takes the step and ends the training of models that no longer improve.  Heads start as
linear discriminants, from the class means.

While heads are trained, AUC and thresholds are read from histograms of ``RANK_BINS`` and ``SCORE_BINS``
equal steps.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverset.operators.losses import FOCAL_GAMMA, SET_SHARPNESS

FEATURES = 32
EPOCHS = 50
PATIENCE = 10
LEARNING_RATE = 0.02
SCORE_BINS = 1024
RANK_BINS = 256
# Rows that each class mean is drawn toward the overall mean by.
MEAN_SHRINKAGE = 2.0
WARMUP_EPOCHS, RAMP_EPOCHS = 3, 7


def softmax_rows(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


@dataclass
class Head:
    """A model's head while it is trained, on features with mean 0 and deviation 1.

    ``weights`` has a row for each class, the bias last.  ``loss`` is ``ce``, ``focal`` or ``ca``, whose
    margin weight, set-size weight and temperature are ``settings``.
    """

    classes: int
    loss: str
    temperature: float = 1.0
    settings: tuple[float, float, float] = (0.0, 0.0, 1.0)
    class_weights: np.ndarray | None = None
    mean: np.ndarray | None = None
    scale: np.ndarray | None = None
    weights: np.ndarray | None = None
    thresholds: np.ndarray | None = None
    epoch: int = 1
    moments: list[np.ndarray] = field(default_factory=list)

    def inputs(self, x: np.ndarray) -> np.ndarray:
        return np.c_[(x - self.mean) / self.scale, np.ones(len(x))]

    def losses(self, logits: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each row's loss and its gradient by the logits."""
        at, p = np.arange(len(y)), softmax_rows(logits)
        true = np.maximum(p[at, y], 1e-300)
        slope = p.copy()
        slope[at, y] -= 1
        loss = -np.log(true)
        if self.loss == "focal":
            g, rest = FOCAL_GAMMA, 1 - true
            slope *= (rest ** g + g * rest ** (g - 1) * true * loss)[:, None]
            loss = rest ** g * loss
        elif self.loss == "ca":
            ramp = min(1.0, max(0.0, (self.epoch - WARMUP_EPOCHS) / RAMP_EPOCHS))
            margin, size, temperature = self.settings
            q, t = softmax_rows(logits / temperature), self.thresholds
            short = 1 - q[at, y] - t[y]
            within = 1 / (1 + np.exp(np.clip(-SET_SHARPNESS * (t - 1 + q), -500, 500)))
            over = within.sum(1) - self.classes / 2
            loss = loss + ramp * (margin * np.maximum(short, 0) + size * np.maximum(over, 0))
            by_q = size * (over > 0)[:, None] * SET_SHARPNESS * within * (1 - within)
            by_q[at, y] -= margin * (short > 0)
            slope += ramp * q * (by_q - (q * by_q).sum(1, keepdims=True)) / temperature
        if self.class_weights is not None:
            w = self.class_weights[y]
            loss, slope = loss * w, slope * w[:, None]
        return loss, slope

    def raw(self) -> tuple[np.ndarray, np.ndarray]:
        """(biases, weights) for features as they are."""
        weights = self.weights[:, :-1] / self.scale
        return self.weights[:, -1] - weights @ self.mean, weights


Sums = dict[str, np.ndarray]


def class_sums(head: Head, x: np.ndarray, y: np.ndarray) -> Sums:
    """Row counts, sums and squares of the features by class."""
    one = np.zeros((len(y), head.classes))
    one[np.arange(len(y)), y] = 1
    return {"n": one.sum(0), "x": one.T @ x, "xx": one.T @ (x * x)}


def epoch_sums(head: Head, x: np.ndarray, y: np.ndarray) -> Sums:
    """The gradient of the loss, and counts for the metrics and thresholds."""
    k, inputs = head.classes, head.inputs(x)
    logits = inputs @ head.weights.T
    loss, slope = head.losses(logits, y)
    p = softmax_rows(logits)
    rank = np.minimum((p * RANK_BINS).astype(int), RANK_BINS - 1)
    place = ((y[:, None] == np.arange(k)) * k + np.arange(k)) * RANK_BINS + rank
    score = 1 - softmax_rows(logits / head.temperature)[np.arange(len(y)), y]
    bins = np.minimum((score * SCORE_BINS).astype(int), SCORE_BINS - 1)
    return {
        "slope": slope.T @ inputs, "loss": np.array([loss.sum()]),
        "confusion": np.bincount(y * k + logits.argmax(1), minlength=k * k).reshape(k, k),
        "ranks": np.bincount(place.ravel(), minlength=2 * k * RANK_BINS).reshape(2, k, RANK_BINS),
        "scores": np.bincount(y * SCORE_BINS + bins, minlength=k * SCORE_BINS).reshape(k, SCORE_BINS)}


def summed(rows: DataFrame, heads: dict[int, Head], sums: Callable[..., Sums]) -> dict[int, Sums]:
    """``sums`` over all rows (model_id, label, features) of each model in ``heads``.

    Rows are best sorted by model, as a task holds one model's sums at a time.
    """
    shared = rows.sparkSession.sparkContext.broadcast(heads)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def parts() -> Iterator[tuple[int, Sums]]:
            for batch in batches:
                model, y = batch.column(0).to_numpy(), batch.column(1).to_numpy()
                x = batch.column(2).flatten().to_numpy().reshape(len(batch), -1).astype(np.float64)
                for m in np.unique(model):
                    if int(m) in shared.value:
                        own = model == m
                        yield int(m), sums(shared.value[int(m)], x[own], y[own])

        for m, group in groupby(parts(), key=lambda part: part[0]):
            total: Sums = {}
            for _, part in group:
                total = {name: total.get(name, 0) + values for name, values in part.items()}
            for name, values in total.items():
                flat = values.ravel().astype(np.float64)
                some = np.flatnonzero(flat)
                yield pa.record_batch({
                    "model_id": pa.array(np.full(len(some), m)), "name": pa.array([name] * len(some), pa.string()),
                    "place": pa.array(some), "value": pa.array(flat[some])})

    found = rows.select("model_id", "label", "features").mapInArrow(
        add, "model_id long, name string, place long, value double").groupBy("model_id", "name", "place").agg(
        F.sum("value").alias("value")).toPandas()
    none = np.zeros((0, FEATURES)), np.zeros(0, dtype=int)
    out = {m: sums(head, *none) for m, head in heads.items()}
    for (m, name), part in found.groupby(["model_id", "name"]):
        shape = out[m][name].shape
        out[m][name] = np.bincount(part["place"], part["value"], math.prod(shape)).reshape(shape)
    return out


def discriminant(head: Head, sums: Sums) -> None:
    """Sets the scales of the features and a head from class means with a common deviation."""
    n, total = sums["n"], max(sums["n"].sum(), 1)
    head.mean = sums["x"].sum(0) / total
    head.scale = np.sqrt(np.maximum(sums["xx"].sum(0) / total - head.mean ** 2, 0)) + 1e-9
    means = (sums["x"] - n[:, None] * head.mean) / head.scale / (n + MEAN_SHRINKAGE)[:, None]
    # Squared deviations from the shrunk means, from sums alone.
    centred = (sums["x"] - n[:, None] * head.mean) / head.scale
    within = np.maximum((total - 2 * (means * centred).sum(0) + (n[:, None] * means ** 2).sum(0)) / total, 1e-3)
    prior = np.log((n + 1) / (n.sum() + head.classes))
    head.weights = np.c_[means / within, prior - (means ** 2 / within).sum(1) / 2]
    head.thresholds = np.ones(head.classes)
    head.moments = [np.zeros_like(head.weights), np.zeros_like(head.weights)]


def blended_from_counts(counts: np.ndarray, eps: float = 0.1, min_class: int = 10, full_weight: int = 200) -> np.ndarray:
    """The rule of ``calibrate.blended_thresholds`` on histograms of scores by class."""
    def quantile(histogram: np.ndarray) -> float:
        n = int(histogram.sum())
        r = math.ceil(round((n + 1) * (1 - eps), 9))
        place = n - 1 if r >= n else -(-r * (n - 1) // n)
        return (int(np.searchsorted(np.cumsum(histogram), place + 1)) + 0.5) / SCORE_BINS

    overall = quantile(counts.sum(0)) if counts.sum() else 0.5
    out = []
    for own in counts:
        n = own.sum()
        w = min(1.0, n / full_weight)
        out.append(overall if n < min_class else w * quantile(own) + (1 - w) * overall)
    return np.array(out)


def metrics(split: str, sums: Sums) -> dict[str, float | None]:
    """Loss, accuracy, macro F1 and macro AUC of a split; null without rows, or for AUC if a class has none."""
    confusion, (no, yes) = sums["confusion"], sums["ranks"]
    n, hits, used = confusion.sum(), np.diag(confusion), confusion.sum(0) + confusion.sum(1)
    pairs = yes.sum(1) * no.sum(1)
    wins = (yes * (np.cumsum(no, axis=1) - no / 2)).sum(1)
    return {
        f"{split}_loss": float(sums["loss"][0] / n) if n else None, f"{split}_acc": float(hits.sum() / n) if n else None,
        f"{split}_f1": float((2 * hits[used > 0] / used[used > 0]).mean()) if n else None,
        f"{split}_auc": float((wins / pairs).mean()) if (pairs > 0).all() else None}


def take_step(head: Head, slope: np.ndarray) -> None:
    """One step of Adam on the mean gradient."""
    mean, square = head.moments
    mean += 0.1 * (slope - mean)
    square += 0.01 * (slope ** 2 - square)
    t = head.epoch
    head.weights = head.weights - LEARNING_RATE * (mean / (1 - 0.9 ** t)) / (np.sqrt(square / (1 - 0.99 ** t)) + 1e-8)


def train_heads(train: DataFrame, val: DataFrame, heads: dict[int, Head], epochs: int = EPOCHS,
                patience: int = PATIENCE) -> tuple[dict[int, tuple[np.ndarray, np.ndarray]], list[dict]]:
    """({model: (biases, weights)}, one record per model and epoch) from rows as ``summed`` takes them.

    A model's best head is that of the epoch with the lowest validation loss, or the last one if it has
    no validation rows; training ends ``patience`` epochs after it.  Models without training rows are
    left out.  Training metrics are those before an epoch's step, thresholds those that its loss used.
    """
    active = {}
    for m, sums in summed(train, heads, class_sums).items():
        if sums["n"].sum():
            discriminant(heads[m], sums)
            active[m] = heads[m]
    best: dict[int, tuple] = {}
    lowest: dict[int, tuple[float, int]] = {}
    log: list[dict] = []
    for epoch in range(1, epochs + 1):
        if not active:
            break
        for head in active.values():
            head.epoch = epoch
        before = summed(train, active, epoch_sums)
        for m, head in active.items():
            take_step(head, before[m]["slope"] / before[m]["confusion"].sum())
        after = summed(val, active, epoch_sums)
        for m, head in list(active.items()):
            found = metrics("train", before[m]) | metrics("val", after[m])
            log.append({"model_id": m, "epoch": epoch, **found, "thresholds": head.thresholds.tolist()})
            loss = found["val_loss"]
            if loss is None:
                best[m] = head.raw()
                continue
            head.thresholds = blended_from_counts(after[m]["scores"])
            if loss < lowest.get(m, (math.inf, 0))[0]:
                best[m], lowest[m] = head.raw(), (loss, epoch)
            elif epoch - lowest[m][1] >= patience:
                del active[m]
    return best, log
