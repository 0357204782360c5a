"""Clusters for chosen counts: the partition search against all partitions, and the whole query in plain Python."""

import hashlib
import itertools
import math
from collections import defaultdict

import numpy as np
import pytest

from coverset.operators.clustering import cheapest_partitions
from coverset.plans.clustering import cluster_count_eval
from coverset.sources.predictions import predictions


def spread(points, weights, labels):
    total = 0.0
    for c in set(labels):
        at = np.array(labels) == c
        total += (weights[at, None] * (points[at] - np.average(points[at], axis=0, weights=weights[at])) ** 2).sum()
    return total


def test_partitions_are_the_cheapest_of_all():
    rng = np.random.default_rng(1)
    for n in (1, 2, 3, 6):
        points, weights = rng.random((n, 5)), rng.random(n) + 0.1
        found = cheapest_partitions(points, weights)
        assert list(found) == list(range(2, n))
        for m, labels in found.items():
            least = min(spread(points, weights, x) for x in itertools.product(range(m), repeat=n) if len(set(x)) == m)
            assert len(set(labels)) == m and spread(points, weights, labels) == pytest.approx(least)


def threshold(scores, alpha=0.1):
    r = math.ceil(round((len(scores) + 1) * (1 - alpha), 9))
    return sorted(scores)[r - 1] if r <= len(scores) else math.inf


def test_evaluation_matches_plain_python(spark, tmp_path):
    """Made-up predictions of one model whose six classes fall into clear groups."""
    import datetime

    rng = np.random.default_rng(9)
    k, rows = 6, []
    for i in range(1400):
        label = int(rng.choice(k, p=[0.24, 0.22, 0.2, 0.16, 0.17, 0.01]))
        p = rng.dirichlet(np.ones(k) + (np.arange(k) == label) * (12 if label % 2 else 3))
        rows.append((i, 1, f"img{i}", "val" if i % 3 else "test", label, p.tolist(), "s", datetime.datetime(2026, 3, 1)))
    spark.createDataFrame(rows, """row_id long, model_id long, image_key string, split string, label int, probs array<double>,
        site string, exported_at timestamp""").write.parquet(str(tmp_path / "softmax_exports.parquet"))
    spark.createDataFrame([(1, "m", "d", "ce", "b", 1.0, k, datetime.datetime(2026, 1, 1))], """model_id long, model_name string,
        dataset string, loss string, backbone string, temperature double, num_classes int, trained_at timestamp""").write.parquet(
        str(tmp_path / "model_runs.parquet"))
    got = {r["num_clusters"]: r for r in cluster_count_eval(spark, str(tmp_path)).collect()}
    assert sorted(got) == [2, 3, 4, 5]

    first, second, test = defaultdict(list), defaultdict(list), []
    for r in predictions(spark, str(tmp_path)).collect():
        score = 1.0 - r["probs"][r["label"]]
        u = int(hashlib.md5(f"cluster:0:{r['row_id']}".encode()).hexdigest()[:13], 16) / 2 ** 52
        if r["split"] == "test":
            test.append((r["label"], r["probs"]))
        else:
            (first if u < 0.3 else second)[r["label"]].append(score)
    used = [c for c in range(k) if len(first[c]) >= 9]
    points = np.array([np.quantile(first[c], [0.5, 0.6, 0.7, 0.8, 0.9]) for c in used])
    weights = np.sqrt([len(first[c]) for c in used])
    pooled = threshold([s for c in range(k) for s in second[c]])
    for m, row in got.items():
        assert row["n_unclustered"] == k - len(used) == 1 and row["clustered"] == (len(used) > m)
        q = [pooled] * k
        if len(used) > m:
            best = min((x for x in itertools.product(range(m), repeat=len(used)) if len(set(x)) == m),
                       key=lambda x: spread(points, weights, x))
            for g in range(m):
                own = [c for c, label in zip(used, best) if label == g]
                for c in own:
                    q[c] = threshold([s for o in own for s in second[o]])
        sets = [(y, [c for c in range(k) if 1.0 - p[c] <= q[c]]) for y, p in test]
        assert row["marginal_cov"] == pytest.approx(np.mean([y in s for y, s in sets]))
        assert row["mean_setsize"] == pytest.approx(np.mean([len(s) for _, s in sets]))
