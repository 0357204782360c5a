"""Training-log laws, early stopping, the results store and class clustering."""

import itertools
import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from coverset.operators.clustering import renumber, weighted_kmeans
from coverset.plans import clustering, conformal, profiling
from tests.conftest import assert_frames_equal


def _cost(points, weights, labels):
    total = 0.0
    for c in set(labels):
        m = labels == c
        center = np.average(points[m], axis=0, weights=weights[m])
        total += float((weights[m] * ((points[m] - center) ** 2).sum(-1)).sum())
    return total


def test_weighted_kmeans_reaches_the_best_partition():
    rng = np.random.default_rng(0)
    pts = np.vstack([rng.normal(0, 0.05, (3, 5)), rng.normal(1, 0.05, (2, 5)), rng.normal(3, 0.3, (2, 5))])
    w = np.sqrt(rng.integers(9, 400, len(pts)).astype(float))
    for k in (2, 3):
        labels = weighted_kmeans(pts, w, k, seed=1)
        best = min(_cost(pts, w, np.array(lab)) for lab in itertools.product(range(k), repeat=len(pts))
                   if len(set(lab)) == k)
        assert _cost(pts, w, labels) <= best * 1.01 + 1e-12
        centers = {c: np.average(pts[labels == c], axis=0, weights=w[labels == c]) for c in set(labels)}
        for i, p in enumerate(pts):
            d = {c: ((p - m) ** 2).sum() for c, m in centers.items()}
            assert d[labels[i]] <= min(d.values()) + 1e-12


def test_renumber_by_smallest_member():
    assert list(renumber(np.array([2, 0, 2, 1]), np.array([0, 1, 2, 3]))) == [0, 1, 0, 2]


def test_clustered_methods_equal_pooled_when_clustering_is_skipped(spark, sf001):
    params = {r["model_id"]: r["clustering_skipped"] for r in
              profiling.clustering_params(spark, sf001).collect()}
    skipped = [m for m, s in params.items() if s]
    ev = clustering.conformal_clustered_eval(spark, sf001).where(F.col("model_id").isin(skipped))
    std = conformal.conformal_standard_eval(spark, sf001).where(F.col("model_id").isin(skipped))
    for method in clustering.CLUSTER_METHODS:
        got = ev.where(F.col("method") == method).drop("method")
        assert_frames_equal(got, std.drop("method"), ["model_id"], tol=1e-12)


def test_cluster_thresholds_pool_their_members(spark, sf001):
    q = clustering.qhat_cluster(spark, sf001)
    per = q.groupBy("model_id", "cluster_id").agg(F.countDistinct("qhat").alias("d")).collect()
    assert all(r["d"] == 1 for r in per)
    pooled = conformal.qhat_standard(spark, sf001).select("model_id", F.col("qhat").alias("p"))
    null = q.where(F.col("cluster_id") == -1).join(pooled, "model_id")
    assert null.where(F.col("qhat") != F.col("p")).count() == 0


def test_given_cluster_count_assigns_nearest_clusters(spark, sf001):
    grid = clustering.models_and_grid(spark, sf001)[1]
    scores = clustering.calibration_scores(spark, sf001)
    k = scores.select("model_id").distinct().withColumn("num_clusters", F.lit(2))
    a = clustering.clusters_for(scores, ["model_id"], grid, num_clusters=k)
    emb = {(r["model_id"], r["class_id"]): r for r in clustering.embed_classes(scores, ["model_id"]).collect()}
    by_model = {}
    for r in a.collect():
        by_model.setdefault(r["model_id"], []).append((r["class_id"], r["cluster_id"]))
    clustered_models = 0
    for m, rows in by_model.items():
        ids = sorted({c for _, c in rows if c >= 0})
        if not ids:
            continue
        clustered_models += 1
        assert ids == [0, 1]
        first = {}
        for cls, c in sorted(rows):
            if c >= 0:
                first.setdefault(c, cls)
        assert first[0] < first[1]
        pts = {cls: (np.array(emb[(m, cls)]["embedding"]), np.sqrt(emb[(m, cls)]["n"])) for cls, c in rows if c >= 0}
        means = {}
        for c in ids:
            members = [cls for cls, cc in rows if cc == c]
            w = np.array([pts[x][1] for x in members])
            means[c] = np.average(np.array([pts[x][0] for x in members]), axis=0, weights=w)
        for cls, c in rows:
            if c >= 0:
                d = {cc: ((pts[cls][0] - mu) ** 2).sum() for cc, mu in means.items()}
                assert d[c] <= min(d.values()) + 1e-12
    assert clustered_models > 0


def test_approximate_embeddings_are_scores_near_the_exact_rank(spark, sf001):
    approx = {(r["model_id"], r["class_id"]): r for r in profiling.class_embeddings_approx(spark, sf001).collect()}
    lab = profiling.labelled(profiling.predictions(spark, sf001)).select(
        "model_id", "label", (1.0 - F.get("probs", F.col("label"))).alias("s")).collect()
    groups = {}
    for r in lab:
        groups.setdefault((r["model_id"], r["label"]), []).append(r["s"])
    assert approx.keys() == groups.keys()
    for key, vals in groups.items():
        xs = sorted(vals)
        n = len(xs)
        assert approx[key]["n"] == n
        for q, v in zip(profiling.EMBEDDING_LEVELS, approx[key]["embedding"]):
            ranks = [i for i, x in enumerate(xs) if x == v]
            assert ranks, (key, v)
            # an actual score sits at an integer rank, so a fractional position q(n-1) of a small
            # group is at least a fraction of a rank away from every score: allow that one rank
            assert min(abs(i - q * (n - 1)) for i in ranks) <= 0.01 * n + 1
