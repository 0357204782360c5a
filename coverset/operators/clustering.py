"""Clustering classes by their score distributions.

A class is embedded as a few quantiles of its true-class scores (one short vector per class),
so the points to cluster number K per group: bounded by the class count, never by the rows.
Each group's points are clustered by ``groupBy(...).applyInPandas`` with a small weighted
k-means (k-means++ starts, Lloyd iterations, best of several starts), and scored by silhouette
the same way.  Starts are seeded from the group's keys, so results are reproducible.
"""

from __future__ import annotations

import math
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverset.session import materialize, stored

N_STARTS = 10
MAX_ITER = 100
# Classes up to which the cheapest partition is searched among all.
EXACT_CLASSES = 12


def _seed_of(*parts) -> int:
    return zlib.crc32(":".join(str(p) for p in parts).encode())


def weighted_kmeans(points: np.ndarray, weights: np.ndarray, k: int, seed: int, starts: int = N_STARTS) -> np.ndarray:
    """Labels minimising the weighted sum of squared distances to cluster means (best of
    ``starts`` k-means++ starts)."""
    n = len(points)
    if k >= n:
        return np.arange(n)
    rng = np.random.default_rng(seed)
    best, best_cost = None, np.inf
    for _ in range(starts):
        centers = [points[rng.choice(n, p=weights / weights.sum())]]
        for _ in range(1, k):
            d2 = np.min(((points[:, None, :] - np.array(centers)[None]) ** 2).sum(-1), axis=1) * weights
            total = d2.sum()
            centers.append(points[rng.choice(n, p=d2 / total)] if total > 0 else points[rng.choice(n)])
        centers = np.array(centers)
        labels = None
        for _ in range(MAX_ITER):
            new = np.argmin(((points[:, None, :] - centers[None]) ** 2).sum(-1), axis=1)
            if labels is not None and np.array_equal(new, labels):
                break
            labels = new
            for j in range(k):
                m = labels == j
                if m.any():
                    centers[j] = np.average(points[m], axis=0, weights=weights[m])
        cost = float((weights * ((points - centers[labels]) ** 2).sum(-1)).sum())
        if cost < best_cost - 1e-15:
            best, best_cost = labels.copy(), cost
    return best


def cheapest_partitions(points: np.ndarray, weights: np.ndarray) -> dict[int, np.ndarray]:
    """For every number of groups below the number of points, labels with the least weighted sum of
    squared distances to the groups' weighted means.

    Every subset's cost is worked out once, and the best way to cut a subset into m groups follows from
    those into m - 1: three to the power of n steps for each m.
    """
    n = len(points)
    x = points - np.average(points, axis=0, weights=weights) if n else points
    members = (np.arange(1 << n)[:, None] >> np.arange(n)) & 1
    weight = np.maximum(members @ weights, 1e-300)
    cost = members @ (weights * (x ** 2).sum(1)) - ((members @ (x * weights[:, None])) ** 2).sum(1) / weight
    cost = np.maximum(cost, 0).tolist()
    best, labels = cost, {}
    cuts: list[list[int]] = [list(range(1 << n))]
    for m in range(2, n):
        now, cut = [math.inf] * (1 << n), [0] * (1 << n)
        for whole in range(1, 1 << n):
            # The group of the smallest member, tried as every subset that has it.
            first = whole & -whole
            rest = part = whole ^ first
            while part:
                part = (part - 1) & rest
                group = part | first
                if (found := cost[group] + best[whole ^ group]) < now[whole]:
                    now[whole], cut[whole] = found, group
        best = now
        cuts.append(cut)
        label, left = np.zeros(n, dtype=int), (1 << n) - 1
        for i in range(m - 1, -1, -1):
            group = cuts[i][left]
            label[[j for j in range(n) if group >> j & 1]] = i
            left ^= group
        labels[m] = label
    return labels


def renumber(labels: np.ndarray, class_ids: np.ndarray) -> np.ndarray:
    """Cluster ids 0.. in order of each cluster's smallest member class id."""
    first = {}
    for lab, cid in sorted(zip(labels, class_ids), key=lambda t: t[1]):
        first.setdefault(lab, len(first))
    return np.array([first[lab] for lab in labels])


def silhouette(points: np.ndarray, labels: np.ndarray) -> float:
    """Mean Euclidean silhouette; 0 for members of single-point clusters and for a single cluster."""
    if len(set(labels)) < 2:
        return 0.0
    d = np.sqrt(((points[:, None, :] - points[None]) ** 2).sum(-1))
    s = np.zeros(len(points))
    for i in range(len(points)):
        own = labels == labels[i]
        if own.sum() <= 1:
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, labels == c].mean() for c in set(labels) if c != labels[i])
        s[i] = (b - a) / max(a, b) if max(a, b) > 0 else 0.0
    return float(s.mean())


def spread(embedded: DataFrame, keys: list[str]) -> DataFrame:
    """``embedded`` with its groups dealt to as many tasks as the cluster has cores.

    Clustering takes long for the few bytes that it reads; dealt by size, all groups would end up in one task.
    The rows are read back from a file, since Spark leaves out a repartition that repeats how a join dealt them.
    """
    return stored(embedded, "class-points").repartition(embedded.sparkSession.sparkContext.defaultParallelism, *keys)


def assign_clusters(embedded: DataFrame, keys: list[str]) -> DataFrame:
    """(keys..., class_id, cluster_id) for rows (keys..., class_id, n, embedding, num_clusters,
    clustered): classes with ``clustered`` false, and all classes of a group whose
    num_clusters is below 2, get -1; the others are clustered with weights sqrt(n)."""
    schema = ", ".join([f"{f.name} {f.dataType.simpleString()}" for f in embedded.schema.fields if f.name in keys]
                       + ["class_id int", "cluster_id int"])

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("class_id", ignore_index=True)  # the seeded starts depend on the order
        out = pdf[keys + ["class_id"]].copy()
        out["cluster_id"] = -1
        use = pdf["clustered"].fillna(False).astype(bool).to_numpy()
        k = int(pdf["num_clusters"].iloc[0]) if pd.notna(pdf["num_clusters"].iloc[0]) else 0
        if k >= 2 and use.sum() > k:
            pts = np.array([np.asarray(e, dtype=float) for e in pdf.loc[use, "embedding"]])
            w = np.sqrt(pdf.loc[use, "n"].to_numpy(dtype=float))
            cids = pdf.loc[use, "class_id"].to_numpy()
            seed = _seed_of(*[pdf[c].iloc[0] for c in keys])
            labels = renumber(weighted_kmeans(pts, w, k, seed), cids)
            out.loc[use, "cluster_id"] = labels
        out["class_id"] = out["class_id"].astype("int32")
        out["cluster_id"] = out["cluster_id"].astype("int32")
        return out

    cols = keys + ["class_id", "n", "embedding", "num_clusters", "clustered"]
    return materialize(spread(embedded.select(*cols), keys).groupBy(*keys).applyInPandas(fit, schema))


def partitions_by_count(embedded: DataFrame, keys: list[str]) -> DataFrame:
    """(keys..., num_clusters, class_id, cluster_id): the cheapest clusters of each group's classes for every
    number of clusters from 2 to one less than its classes, weights being sqrt(n).

    The search is exact up to ``EXACT_CLASSES`` classes; larger groups are clustered by k-means.
    """
    schema = ", ".join([f"{f.name} {f.dataType.simpleString()}" for f in embedded.schema.fields if f.name in keys]
                       + ["num_clusters int", "class_id int", "cluster_id int"])

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("class_id", ignore_index=True)
        pts, w = np.array(pdf["embedding"].tolist(), dtype=float), np.sqrt(pdf["n"].to_numpy(dtype=float))
        if len(pts) <= EXACT_CLASSES:
            found = cheapest_partitions(pts, w)
        else:
            seed = _seed_of(*[pdf[c].iloc[0] for c in keys])
            found = {m: weighted_kmeans(pts, w, m, seed + m) for m in range(2, len(pts))}
        parts = [pdf[keys + ["class_id"]].assign(num_clusters=m, cluster_id=renumber(labels, pdf["class_id"].to_numpy()))
                 for m, labels in found.items()]
        out = pd.concat(parts) if parts else pdf[keys + ["class_id"]].iloc[:0].assign(num_clusters=0, cluster_id=0)
        return out[[*keys, "num_clusters", "class_id", "cluster_id"]]

    return materialize(spread(embedded.select(*keys, "class_id", "n", "embedding"), keys).groupBy(*keys).applyInPandas(fit, schema))


def silhouette_scores(embedded: DataFrame, keys: list[str]) -> DataFrame:
    """(keys..., k, silhouette) for k = 2..m-1 over each group's m embedded classes
    (unweighted k-means, best of several starts)."""
    schema = ", ".join([f"{f.name} {f.dataType.simpleString()}" for f in embedded.schema.fields if f.name in keys]
                       + ["k int", "silhouette double"])

    def sweep(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("class_id")
        pts = np.array([np.asarray(e, dtype=float) for e in pdf["embedding"]])
        rows = []
        seed = _seed_of(*[pdf[c].iloc[0] for c in keys])
        for k in range(2, len(pts)):
            labels = weighted_kmeans(pts, np.ones(len(pts)), k, seed + k)
            rows.append([pdf[c].iloc[0] for c in keys] + [k, silhouette(pts, labels)])
        return pd.DataFrame(rows, columns=keys + ["k", "silhouette"]).astype({"k": "int32"})

    return spread(embedded.select(*keys, "class_id", "embedding"), keys).groupBy(*keys).applyInPandas(sweep, schema)


def cluster_members(assignments: DataFrame, counts: DataFrame, keys: list[str]) -> DataFrame:
    """(keys..., cluster_id, members, n_classes, n_rows) per cluster present, -1 included."""
    a = assignments.join(counts.select(*keys, "class_id", "n"), keys + ["class_id"], "left")
    return a.groupBy(*keys, "cluster_id").agg(
        F.array_sort(F.collect_list("class_id")).alias("members"),
        F.count(F.lit(1)).cast("int").alias("n_classes"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_rows"))
