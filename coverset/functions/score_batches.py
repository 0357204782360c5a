"""Draws and nonconformity scores of whole batches, for tasks that compare them right away.

The values are those of ``coverset.functions.random`` and ``coverset.functions.scores`` to the last bit, worked
out for a batch of one model's rows at a time.  Matrices have a row for each class.
"""

from __future__ import annotations

from collections.abc import Iterable
from hashlib import md5

import numpy as np

from coverset.functions.random import TWO_POW_52
from coverset.functions.scores import (
    FRAPS_BETA, RAPS_KREG, RAPS_LAMBDA, SAPS_LAMBDA, TACP_ETA, TACP_LAMBDA,
)


def uniforms(keys: Iterable[str]) -> np.ndarray:
    """U(key) of each text key."""
    digests = b"".join([md5(key.encode(), usedforsecurity=False).digest() for key in keys])
    return (np.frombuffer(digests, ">u8")[::2] >> 12) / TWO_POW_52


def class_uniforms(purpose: str, seed: int, row_ids: list[int], k: int) -> np.ndarray:
    """U('purpose:seed:row_id:class') of every class and row."""
    return np.array([uniforms([f"{purpose}:{seed}:{r}:{c}" for r in row_ids]) for c in range(k)])


def ranks_and_totals(probs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each class's rank by descending probability, ties by smaller class id, and the running total down to it."""
    by_row = np.ascontiguousarray(probs.T)
    order = np.argsort(-by_row, axis=1, kind="stable")
    ranks, totals = np.empty(by_row.shape), np.empty(by_row.shape)
    np.put_along_axis(ranks, order, np.arange(1.0, len(probs) + 1)[None, :], axis=1)
    np.put_along_axis(totals, order, np.cumsum(np.take_along_axis(by_row, order, axis=1), axis=1), axis=1)
    return np.ascontiguousarray(ranks.T), np.ascontiguousarray(totals.T)


def batch_scores(names: list[str], probs: np.ndarray, row_ids: list[int], counts: np.ndarray | None = None) -> list[np.ndarray]:
    """Scores of every class and row for each named score function, with its default parameters.

    ``counts`` has the model's labelled rows by class, for the scores that weigh classes by frequency.
    """
    if set(names) <= {"softmax"}:
        return [1.0 - probs for _ in names]
    ranks, totals = ranks_and_totals(probs)
    u = class_uniforms("score", 0, row_ids, len(probs))
    part = u * probs

    def raps(weight: float | np.ndarray) -> np.ndarray:
        return totals + np.maximum(0.0, weight * (ranks - RAPS_KREG)) - part

    def saps() -> np.ndarray:
        top = probs.max(axis=0)
        return np.where(ranks == 1, top - u * top, top + SAPS_LAMBDA * (ranks - 1) - u * SAPS_LAMBDA)

    base = {"APS": totals - part, "RAPS": raps(RAPS_LAMBDA)}
    if counts is not None:
        smooth = (counts / counts.max())[:, None] if counts.max() else np.full((len(counts), 1), np.nan)
        ordered, at = np.sort(counts), TACP_ETA * (len(counts) - 1)
        low, high = ordered[int(np.floor(at))], ordered[int(np.ceil(at))]
        head = (counts >= low + (at - np.floor(at)) * (high - low)).astype(float)[:, None]

    def scores(name: str) -> np.ndarray:
        if name == "softmax":
            return 1.0 - probs
        if name in base:
            return base[name]
        if name == "SAPS":
            return saps()
        if counts is None:
            raise ValueError(f"score {name} needs per-class counts")
        if name == "FRAPS":
            return raps(RAPS_LAMBDA * smooth ** FRAPS_BETA)
        kind, inner = name.split("_")
        return base[inner] + TACP_LAMBDA * ranks * {"TACP": head, "sTACP": smooth}[kind]
    return [scores(name) for name in names]
