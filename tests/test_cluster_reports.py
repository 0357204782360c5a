"""Cluster summaries, silhouettes, stability and feasibility as whole queries."""

import numpy as np
import pytest

from coverset.operators.clustering import silhouette, weighted_kmeans
from coverset.plans import clustering as C
from coverset.plans.common import models_and_grid
from coverset.sources.predictions import labelled, predictions


@pytest.fixture(scope="module")
def counts(spark, sf001):
    """Labelled rows of each model, and its number of classes."""
    have = {r[0]: r[1] for r in labelled(predictions(spark, sf001)).groupBy("model_id").count().collect()}
    return {r["model_id"]: (have.get(r["model_id"], 0), r["num_classes"]) for r in models_and_grid(spark, sf001)[0].collect()}


def test_summaries_hold_every_class_and_row(spark, sf001, counts):
    val = {r[0]: r[1] for r in labelled(predictions(spark, sf001), "val").groupBy("model_id").count().collect()}
    found = {}
    for r in C.cluster_summary(spark, sf001).collect():
        own = found.setdefault(r["model_id"], [[], 0])
        own[0] += r["members"]
        own[1] += r["n_rows"]
        assert r["n_classes"] == len(r["members"])
    assert {m: (sorted(c), n) for m, (c, n) in found.items()} == {m: (list(range(k)), val.get(m, 0)) for m, (_, k) in counts.items()}


def test_sweeps_name_one_best_count(spark, sf001):
    best = {}
    for r in C.silhouette_sweep(spark, sf001).collect():
        assert -1 <= r["silhouette"] <= 1 and r["k"] >= 2
        best.setdefault(r["model_id"], []).append((r["silhouette"], -r["k"], r["is_best"]))
    assert best and all([x for x in own if x[2]] == [max(own)] for own in best.values())


def test_silhouette_prefers_the_real_groups():
    points = np.array([[0, 0], [0, 1], [9, 9], [9, 10], [20, 0.0]])
    scores = {k: silhouette(points, weighted_kmeans(points, np.ones(5), k, 1)) for k in (2, 3, 4)}
    assert max(scores, key=scores.get) == 3


def test_small_models_have_stable_embeddings(spark, sf001, counts):
    rows = C.embedding_stability(spark, sf001, n_avg=40, trials=4).collect()
    assert {r["model_id"] for r in rows} == set(counts)
    for r in rows:
        n, k = counts[r["model_id"]]
        assert r["class_std"] >= 0 and (n > 40 * k or r["class_std"] == pytest.approx(0))


def test_feasibility_has_a_row_for_every_model_and_size(spark, sf001, counts):
    rows = C.clustering_feasibility(spark, sf001, sizes=[10, 400]).collect()
    assert sorted((r["model_id"], r["n_avg"]) for r in rows) == sorted((m, n) for m in counts for n in (10, 400))
    assert all(r["n_min"] >= 9 for r in rows)


def test_samples_are_whole_and_nested(spark, sf001, counts):
    """A sample has as many rows as asked for, or all; with all rows, a size is judged as the model's whole table."""
    sizes = {(r["model_id"], r["seed"]): r["count"] for r in C._samples(spark, sf001, 30, [0, 5]).groupBy("model_id", "seed").count().collect()}
    assert sizes == {(m, s): min(30 * k, n) for m, (n, k) in counts.items() for s in (0, 5) if n}
    rows = {(r["model_id"], r["n_avg"]): r for r in C.clustering_feasibility(spark, sf001, sizes=[5, 10**6]).collect()}
    whole = labelled(predictions(spark, sf001)).groupBy("model_id", "label").count().toPandas()
    for m, (_, k) in counts.items():
        own = whole[whole["model_id"] == m]["count"]
        assert rows[m, 10**6]["n_min"] == max(9, own.min() if len(own) == k else 0)
