"""Hand-worked cases and brute-force checks of the core operators on small built tables."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from coverset.functions.scores import score_array
from coverset.operators import calibrate as cal
from coverset.operators import profile
from coverset.operators.metrics import coverage_from_classes
from coverset.operators.order_stats import linear_quantiles, order_statistics, value_bucket
from coverset.operators.positions import positions_within
from coverset.operators.sets import set_by_threshold

INF = float("inf")


def _scores(spark, name, probs, counts=None):
    df = spark.createDataFrame([(1, probs, counts)], "row_id bigint, probs array<double>, counts array<bigint>")
    c = F.col("counts") if counts is not None else None
    return df.select(score_array(name, F.col("probs"), F.col("row_id"), c, randomize=False).alias("s")).first()["s"]


@pytest.mark.parametrize("name,counts,expected", [
    ("APS", None, [0.8, 0.0, 0.5]),
    ("RAPS", None, [0.81, 0.0, 0.5]),
    ("SAPS", None, [0.7, 0.0, 0.5]),
    ("FRAPS", [10, 100, 50], [0.801, 0.0, 0.5]),
])
def test_scores_without_randomisation(spark, name, counts, expected):
    got = _scores(spark, name, [0.2, 0.5, 0.3], counts)
    assert got == pytest.approx(expected, abs=1e-12)


def test_fraps_with_beta_zero_is_raps(spark):
    df = spark.createDataFrame([(7, [0.1, 0.6, 0.05, 0.25], [5, 80, 1, 40])],
                               "row_id bigint, probs array<double>, counts array<bigint>")
    raps = score_array("RAPS", F.col("probs"), F.col("row_id"))
    fraps = score_array("FRAPS", F.col("probs"), F.col("row_id"), F.col("counts"), beta=0.0)
    r = df.select(raps.alias("a"), fraps.alias("b")).first()
    assert r["a"] == pytest.approx(r["b"], abs=1e-12)


def _values(spark, groups):
    rows = [(g, float(v)) for g, vals in groups.items() for v in vals]
    return spark.createDataFrame(rows, "g string, v double")


@pytest.mark.parametrize("n,expected", [(0, INF), (8, INF), (9, 9.0), (100, 91.0)])
def test_pooled_threshold_examples(spark, n, expected):
    df = _values(spark, {"a": range(1, n + 1)}) if n else spark.createDataFrame([], "g string, v double")
    groups = spark.createDataFrame([("a",)], "g string")
    q = cal.qhat_standard(df, ["g"], "v", 0.1, groups).first()
    assert q["qhat"] == expected and q["n_cal"] == n


def test_exact_params_examples(spark):
    df = _values(spark, {"a": range(1, 101), "b": range(1, 9)})
    got = {r["g"]: r for r in cal.exact_params(df, ["g"], "v", 0.1).collect()}
    assert (got["a"]["q_a"], got["a"]["q_b"]) == (91.0, 90.0) and got["a"]["gamma"] == pytest.approx(0.9)
    assert (got["b"]["q_a"], got["b"]["q_b"]) == (INF, 8.0) and got["b"]["gamma"] == pytest.approx(0.1)


def test_min_calibration_size():
    assert cal.min_calibration_size(0.1) == 9
    assert cal.min_calibration_size(0.05) == 19


def test_order_statistics_match_sorting(spark):
    """A hot group with a third of the rows, repeated values, infinities, negatives and nulls."""
    rnd = random.Random(3)
    groups = {
        "hot": [rnd.choice([0.0, 0.25, 1.0]) if rnd.random() < 0.3 else rnd.gauss(0, 1) for _ in range(3000)],
        "tiny": [5.0],
        "inf": [INF, 1.0, -INF, 2.0, 2.0],
        "neg": [-rnd.random() * 1e-9 for _ in range(50)],
    }
    rows = [(g, v) for g, vals in groups.items() for v in vals] + [("hot", None), ("tiny", None)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(7)
    ranks = {"first": lambda n: F.lit(1), "last": lambda n: n, "r90": lambda n: F.ceil((n + 1) * 0.9),
             "mid": lambda n: F.floor(n / 2) + 1, "out": lambda n: n + 1}
    got = {r["g"]: r for r in order_statistics(df, ["g"], "v", ranks).collect()}
    for g, vals in groups.items():
        s = sorted(vals)
        n = len(s)
        assert got[g]["n"] == n
        assert got[g]["first"] == s[0] and got[g]["last"] == s[-1]
        r90 = math.ceil((n + 1) * 0.9)
        assert got[g]["r90"] == (s[r90 - 1] if r90 <= n else None)
        assert got[g]["mid"] == s[n // 2]
        assert got[g]["out"] is None


def test_order_statistic_among_a_million_values_of_one_bucket(spark):
    values = spark.range(1_000_000).select((1.0 + F.col("id") / 2e9).alias("v"), F.lit(1).alias("g"))
    assert values.select(value_bucket(F.col("v"))).distinct().count() == 1
    row = order_statistics(values, ["g"], "v", {"x": lambda n: F.lit(765_433)}).first()
    assert row["n"] == 1_000_000 and row["x"] == 1.0 + 765_432 / 2e9


def test_linear_quantiles_match_numpy(spark):
    rnd = random.Random(5)
    vals = [round(rnd.random(), 3) for _ in range(777)]
    df = spark.createDataFrame([("a", v) for v in vals], "g string, v double")
    levels = [0.5, 0.6, 0.7, 0.8, 0.9]
    got = linear_quantiles(df, ["g"], "v", levels).first()["quantiles"]
    assert got == pytest.approx(list(np.quantile(vals, levels)), abs=1e-12)


def test_blended_threshold_examples(spark):
    df = spark.createDataFrame([("r", 0, float(v)) for v in range(1, 101)], "run string, label int, score double")
    grid = spark.createDataFrame([("r", 0)], "run string, class_id int")
    higher = cal.blended_thresholds(df, ["run"], grid, full_weight=1).first()
    linear = cal.blended_thresholds(df, ["run"], grid, linear=True, full_weight=1).first()
    assert higher["threshold"] == pytest.approx(92.0)
    assert linear["threshold"] == pytest.approx(90.991)


def test_sets_by_threshold_examples(spark):
    df = spark.createDataFrame([([0.2, 0.5, 0.7], q) for q in (0.5, 0.1, INF)], "s array<double>, q double")
    got = [r["p"] for r in df.select(set_by_threshold(F.col("s"), F.col("q")).alias("p")).collect()]
    assert got == [[0, 1], [], [0, 1, 2]]


def test_coverage_gap_example(spark):
    per = spark.createDataFrame([("m", 0, 100, 100), ("m", 1, 95, 100), ("m", 2, 70, 100)],
                                "m string, class_id int, covered bigint, n bigint").withColumn(
        "coverage", F.col("covered") / F.col("n"))
    r = coverage_from_classes(per, ["m"], 0.1).first()
    assert r["mean_class_cov_gap"] == pytest.approx(0.116666, abs=1e-5)
    assert r["overcov_gap"] == pytest.approx(0.075) and r["undercov_gap"] == pytest.approx(0.2)
    assert r["max_gap"] == pytest.approx(0.2) and r["very_undercovered"] == pytest.approx(1 / 3)


def test_imbalance_example(spark):
    counts = spark.createDataFrame([("m", 0, 90), ("m", 1, 10)], "m string, class_id int, n bigint")
    r = profile.imbalance(counts, ["m"]).first()
    assert r["ratio"] == pytest.approx(9.0) and r["entropy"] == pytest.approx(0.469, abs=5e-4)
    assert r["severity"] == "MODERATE"


def test_positions_within_are_exact_ranks(spark):
    rnd = random.Random(11)
    rows = [(("hot" if i % 3 else f"g{i % 5}"), i, rnd.random()) for i in range(2000)]
    rows += [("ties", 10_000 + i, 0.5) for i in range(20)]
    df = spark.createDataFrame(rows, "g string, id bigint, d double").repartition(5)
    got = positions_within(df, ["g"], F.col("d"), "id").select("g", "id", "_pos", "_n").collect()
    by_group = {}
    for g, i, d in rows:
        by_group.setdefault(g, []).append((d, i))
    want = {}
    for g, items in by_group.items():
        for pos, (_, i) in enumerate(sorted(items)):
            want[(g, i)] = (pos, len(items))
    assert {(r["g"], r["id"]): (r["_pos"], r["_n"]) for r in got} == want


@pytest.mark.parametrize("name", ["APS", "TACP_APS", "TACP_RAPS"])
def test_scores_take_one_draw_for_each_class(spark, name):
    """Draws, ranks and class weights are computed once a row, not again for every class."""
    from coverset.operators.runs import with_score_arrays

    rows = spark.createDataFrame([(1, [0.5, 0.3, 0.2], [4, 2, 1])], "row_id long, probs array<double>, counts array<long>")
    plan = with_score_arrays(rows, [name])._jdf.queryExecution().optimizedPlan().toString()
    assert "md5" in plan
    # An index taken for each class would bring the whole array's computation with it.
    assert "[lambda" not in plan


@pytest.mark.parametrize("name", ["RAPS", "TACP_APS", "FRAPS"])
def test_scores_sum_up_probabilities_once(spark, name):
    """Scores that read both ranks and running totals share one computation of them."""
    from coverset.operators.runs import with_score_arrays

    rows = spark.createDataFrame([(1, [0.5, 0.3, 0.2], [4, 2, 1])], "row_id long, probs array<double>, counts array<long>")
    plan = with_score_arrays(rows, [name])._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("aggregate(") == 1


def test_runs_are_counted_by_class_size_and_hit():
    """Counts of a few runs against a plain loop over rows, with infinite thresholds and both kinds of coins."""
    from coverset.operators.runs import ModelRuns

    rng = np.random.default_rng(0)
    n, k = 50, 3
    y, draw, coins = rng.integers(0, k, n), rng.random((n, 2)), rng.random((n, k + 1))
    scores = [rng.random((n, k)) for _ in range(2)]
    low, high, mix = rng.random((4, k)), rng.random((4, k)), np.array([[1.0] * k, [0.5] * k, [0.3] * k, [1.0] * k])
    low[3] = np.inf
    runs = ModelRuns(rng.random((2, k)) / 2, np.array([1, 0]), [(0, 0), (1, 1), (0, 1), (1, 0)], low, high, mix, [False, True, False, False])
    want = np.zeros((4, 2 * k * (k + 1)), dtype=np.int64)
    for i, (sample, score) in enumerate(runs.runs):
        for r in range(n):
            if draw[r, runs.seeds[sample]] > runs.cuts[sample][y[r]]:
                coin = [coins[r, -1] if runs.one_coin[i] else coins[r, c] for c in range(k)]
                held = [scores[score][r, c] <= (low if coin[c] < mix[i, c] else high)[i, c] for c in range(k)]
                want[i, (y[r] * (k + 1) + sum(held)) * 2 + held[y[r]]] += 1
    assert (runs.counts(y, draw, coins, scores) == want).all()
