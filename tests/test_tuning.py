"""The parameter search against reference SQL, and its order statistic against sorting."""

import os
import random

import pytest

from coverset.operators.order_stats import order_statistic_of_copies
from coverset.plans.tuning import raps_parameter_search, sets_of_pairs
from coverset.plans.tuning_sql import RAPS_PARAMETER_SEARCH_SQL
from tests.conftest import assert_same_rows


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_search_matches_reference_sql(spark, size):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], size)
    assert_same_rows(raps_parameter_search(spark, folder), RAPS_PARAMETER_SEARCH_SQL, folder, ["model_id", "lam", "kreg"])


def test_order_statistic_of_copies_matches_sorting(spark):
    rng = random.Random(4)
    rows = [(rng.choice("ab"), rng.choice([-0.5, 0.0, 0.25, 0.2501, rng.random()])) for _ in range(200)]
    table = spark.createDataFrame([*rows, ("a", None), ("c", None), ("d", 1.0)], "g string, v double")
    for share in (0.1, 0.5, 1.0):
        got = order_statistic_of_copies(table, ["g"], "v", lambda n: (n * share).cast("long"), "at").collect()
        want = {g: sorted(v for h, v in rows if h == g) for g in "ab"} | {"d": [1.0]}
        assert {r["g"]: (r["n"], r["at"]) for r in got} == {
            g: (len(v), v[int(len(v) * share) - 1] if int(len(v) * share) else None) for g, v in want.items()}


def test_sets_are_counted_once_for_each_pair_and_class(spark):
    rows = spark.createDataFrame(
        [(1, "test", 0, ([1, 2], [0.7, 1.0]), [0.1, 0.1]), (1, "test", 1, ([2, 1], [1.0, 0.6]), [0.0, 0.0]), (1, "tune", 1, ([1, 2], [0.9, 1.0]), [0.0, 0.0])],
        "model_id long, part string, label int, _rc struct<ranks: array<int>, cums: array<double>>, _draw array<double>")
    limits = spark.createDataFrame(
        [(1, "test", 0, 0.5, 1, 0.9), (1, "test", 1, 0.5, 2, 0.9), (1, "tune", 0, 0.5, 1, float("inf"))],
        "model_id long, part string, pair int, lam double, kreg int, qhat double")
    got = {tuple(r) for r in sets_of_pairs(rows, limits).collect()}
    assert got == {(1, "test", 0, 0, 1, 1, 1), (1, "test", 0, 1, 1, 1, 1), (1, "test", 1, 0, 1, 1, 2), (1, "test", 1, 1, 1, 1, 1),
                   (1, "tune", 0, 1, 1, 1, 2)}
