"""Calibration runs against plain Python, and the store that keeps them.  The predictions are made up."""

import datetime
import hashlib
import math

import numpy as np
import pytest

from coverset.plans import runs as R

K = 3


def u(*parts):
    return int(hashlib.md5(":".join(map(str, parts)).encode()).hexdigest()[:13], 16) / 2 ** 52


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("runs")
    rng, rows = np.random.default_rng(4), []
    for m, n in ((1, 240), (2, 12)):
        for i in range(n):
            label = int(rng.choice(K, p=[0.6, 0.3, 0.1]))
            p = rng.dirichlet(np.ones(K) + 2 * (np.arange(K) == label))
            rows.append((1000 * m + i, m, f"{m}-{i}", "val" if i % 2 else "test", label, p.tolist(), "s", datetime.datetime(2026, 3, 1)))
    spark.createDataFrame(rows, """row_id long, model_id long, image_key string, split string, label int, probs array<double>,
        site string, exported_at timestamp""").write.parquet(f"{path}/softmax_exports.parquet")
    day = datetime.datetime(2026, 1, 1)
    spark.createDataFrame([(m, "m", "d", "ce", "b", 1.0, K, day) for m in (1, 2)], """model_id long, model_name string,
        dataset string, loss string, backbone string, temperature double, num_classes int, trained_at timestamp""").write.parquet(
        f"{path}/model_runs.parquet")
    spark.createDataFrame([("d", c, f"class {c}") for c in range(K)], "dataset string, class_id int, class_name string").write.parquet(
        f"{path}/class_catalog.parquet")
    return str(path), [r for r in rows if r[1] == 1]


def scores_of(row, name):
    p = row[5]
    order = sorted(range(K), key=lambda k: (-p[k], k))
    out = [0.0] * K
    for rank, k in enumerate(order, 1):
        above = sum(p[j] for j in order[:rank])
        penalty = max(0.0, 0.01 * (rank - 2)) if name == "RAPS" else 0.0
        out[k] = 1 - p[k] if name == "softmax" else above + penalty - u("score", 0, row[0], k) * p[k]
    return out


def ranked(scores, r):
    return sorted(scores)[r - 1] if 1 <= r <= len(scores) else math.inf


def expected(rows, sampling, n_avg, seed, score, method):
    """{class: (rows judged, covered, sum of set sizes)} of one run."""
    order = sorted(rows, key=lambda r: u("split", seed, r[0]))
    sample = order[:n_avg * K] if sampling == "random" else [r for c in range(K) for r in [x for x in order if x[4] == c][:n_avg]]
    chosen = {r[0] for r in sample}
    true = {c: [scores_of(r, score)[c] for r in sample if r[4] == c] for c in range(K)}
    everything = [s for own in true.values() for s in own]
    level = [0.9 * (len(true[c]) + 1) for c in range(K)]
    r = [math.ceil(round(x, 9)) for x in level]
    out = {c: [0, 0, 0] for c in range(K)}
    for row in rows:
        if row[0] in chosen:
            continue
        own, found = scores_of(row, score), []
        for c in range(K):
            if method == "standard":
                q = ranked(everything, math.ceil(round(0.9 * (len(everything) + 1), 9)))
            elif method == "classwise":
                q = ranked(true[c], r[c])
            else:
                q = ranked(true[c], r[c] if u("coin", 0, row[0], c) < level[c] - (r[c] - 1) else r[c] - 1)
            found += [c] if own[c] <= q else []
        out[row[4]][0] += 1
        out[row[4]][1] += row[4] in found
        out[row[4]][2] += len(found)
    return out


def test_runs_match_plain_python_and_stay_in_the_store(spark, folder, tmp_path):
    path, rows = folder
    store = str(tmp_path / "store")
    got = {tuple(r[:7]): r for r in R.conformal_runs_store(spark, path, store, sizes=[4, 10], seeds=[0, 1]).collect()}
    assert len(got) == 2 * 2 * 2 * 3 * 2 * 3 * K
    for sampling in R.SAMPLINGS:
        for n_avg in (4, 10):
            for score in R.SCORES:
                for method in R.METHODS:
                    want = expected(rows, sampling, n_avg, 1, score, method)
                    for c, (n, covered, size) in want.items():
                        r = got[1, sampling, n_avg, score, 1, method, c]
                        assert (r["n_val"], r["sum_set_size"], r["class_name"]) == (n, size, f"class {c}"), (sampling, n_avg, score, method)
                        assert r["coverage"] == (pytest.approx(covered / n) if n else None)
    # Model 2 has 12 rows: they fill a random sample of 4 rows per class and leave none, and no larger one.
    left, short = got[2, "random", 4, "APS", 0, "classwise", 0], got[2, "random", 10, "APS", 0, "classwise", 0]
    assert (left["n_val"], left["coverage"], left["sum_set_size"]) == (0, None, 0)
    assert (short["n_val"], short["coverage"], short["sum_set_size"]) == (None, None, None)

    def stored(name):
        return {(r["model_id"], r["sampling"], r["n_avg"], r["score"], r["seed"], r["method"], r["class_id"] if name == "classes" else 0): r["result_id"]
                for r in spark.read.parquet(f"{store}/{name}").collect()}

    before = {name: stored(name) for name in ("metrics", "classes")}
    R.conformal_runs_store(spark, path, store, sizes=[10], seeds=[1])
    for name, old in before.items():
        new = stored(name)
        assert new.keys() == old.keys() and len(new) == len(old)
        assert {k for k in new if new[k] != old[k]} == {k for k in old if k[2] == 10 and k[4] == 1}
