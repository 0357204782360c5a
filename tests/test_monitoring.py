"""Monitoring queries against reference SQL, and the order statistic of earlier periods against sorting."""

import math
import os
import random

import pytest

from coverset.operators.order_stats import order_statistic_before
from coverset.plans.monitoring_sql import COVERAGE_BY_SITE_SQL, MONTHLY_RECALIBRATION_SQL


def test_order_statistic_before_matches_sorting(spark):
    rng = random.Random(2)
    rows = [(rng.choice("ab"), rng.choice("xy"), rng.randint(1, 5), rng.choice([0.1, 0.25, rng.random()])) for _ in range(300)]
    values = spark.createDataFrame([*rows, ("a", "x", 1, None)], "m string, k string, p int, v double")
    moments = [("a", 1), ("a", 3), ("a", 9), ("b", 4)]
    got = order_statistic_before(values, ["m", "k"], "v", "p", spark.createDataFrame(moments, "m string, p int"),
                                 lambda n: (n + 1) / 2, "middle")
    want = {}
    for m, p in moments:
        for k in "xy":
            earlier = sorted(r[3] for r in rows if r[:2] == (m, k) and r[2] < p)
            if earlier:
                want[m, k, p] = len(earlier), earlier[math.floor((len(earlier) + 1) / 2) - 1]
    assert {(r["m"], r["k"], r["p"]): (r["n"], r["middle"]) for r in got.collect()} == want
