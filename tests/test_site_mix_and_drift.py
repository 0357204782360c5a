"""Class mixes and monthly score summaries, checked by what defines them."""

import datetime
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from coverset.operators.mixtures import mixture_shares
from coverset.operators.summaries import span_quantiles, write_summaries
from coverset.plans.monitoring import DRIFT_LEVELS, score_drift_by_month, site_class_mix
from tests.conftest import duck
from coverset.plans.conformal_sql import PREDICTIONS_CTE


def near_place(values, level, value, slack):
    """Whether ``value`` is one of the values, at most ``slack`` places from its level's."""
    values = np.sort(values)
    first, last = np.searchsorted(values, value, "left"), np.searchsorted(values, value, "right") - 1
    place = level * (len(values) - 1)
    return first <= last and first - slack <= place <= last + slack


@pytest.mark.parametrize("size", ["sf0.1", "odd"])
def test_drift_compares_each_month_with_all_earlier_ones(spark, size):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], size)
    rows = duck(folder).execute("WITH " + PREDICTIONS_CTE + """ SELECT model_id, label, date_trunc('month', exported_at)::DATE AS month,
        1 - probs[label + 1] AS s FROM predictions WHERE label IS NOT NULL""").df()
    rows["month"] = [d.date() if hasattr(d, "date") else d for d in rows["month"]]
    by_class = dict(list(rows.groupby(["model_id", "label"])))
    got = score_drift_by_month(spark, folder).collect()
    assert len(got) == len(rows.drop_duplicates(["model_id", "label", "month"])) > 0
    for r in got:
        own = by_class[r["model_id"], r["class_id"]]
        now, before = own[own["month"] == r["month"]]["s"], own[own["month"] < r["month"]]["s"]
        assert (r["n"], r["n_before"]) == (len(now), len(before))
        for values, found in ((now, r["embedding"]), (before, r["embedding_before"])):
            assert (found is None) == (len(values) == 0)
            assert all(near_place(values, q, v, 1 + 0.01 * len(values)) for q, v in zip(DRIFT_LEVELS, found or []))
        want = None if len(before) == 0 else max(abs(a - b) for a, b in zip(r["embedding"], r["embedding_before"]))
        assert r["drift"] == want


def test_stored_months_answer_for_any_span(spark, tmp_path):
    store = str(tmp_path / "months")
    months = [datetime.date(2026, m, 1) for m in (1, 2, 3)]
    scores = spark.range(90000).select(
        F.lit(1).alias("model"), F.get(F.array(*map(F.lit, months)), (F.col("id") % 3).cast("int")).alias("month"),
        ((F.col("id") * 7919 % 90000) + F.col("id") % 3 * 90000).cast("double").alias("s"))
    write_summaries(scores.where(F.col("month") < months[2]), ["model"], "s", "month", store)
    kept = {f: os.path.getmtime(os.path.join(store, f)) for f in os.listdir(store) if f.startswith("month=")}
    write_summaries(scores.where(F.col("month") == months[2]), ["model"], "s", "month", store)
    assert all(os.path.getmtime(os.path.join(store, f)) == t for f, t in kept.items()) and len(kept) == 2
    values = {tuple(r) for r in scores.select("month", "s").collect()}
    for first, last in ((None, None), (months[1], None), (None, months[1]), (months[1], months[1])):
        want = [s for m, s in values if (first or m) <= m <= (last or m)]
        r = span_quantiles(spark, store, ["model"], "month", [0.1, 0.5, 0.9], first, last).first()
        assert r["n"] == len(want)
        assert all(near_place(want, q, v, 1 + 0.01 * len(want)) for q, v in zip([0.1, 0.5, 0.9], r["quantiles"]))


def most_excess(likelihoods, shares):
    """By how much the best component's mean ratio exceeds 1; at most 0 for the most likely shares."""
    return (likelihoods / (likelihoods @ shares)[:, None]).mean(0).max() - 1


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_site_mix_is_the_most_likely_one(spark, size):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], size)
    con = duck(folder)
    rows = con.execute("WITH " + PREDICTIONS_CTE + """, v AS (SELECT grid.model_id, class_id, count(p.row_id) + 1 AS n FROM grid
        LEFT JOIN predictions p ON p.model_id = grid.model_id AND p.label = class_id AND p.split = 'val' GROUP BY ALL),
        w AS (SELECT model_id, list(n ORDER BY class_id) AS ns FROM v GROUP BY ALL)
        SELECT model_id, site, label, probs, ns FROM predictions JOIN w USING (model_id) WHERE split IN ('test', 'unlabeled')""").df()
    got = site_class_mix(spark, folder).toPandas().sort_values("class_id")
    found = dict(list(got.groupby(["model_id", "site"])))
    groups = dict(list(rows.groupby(["model_id", "site"])))
    assert found.keys() == groups.keys()
    for key, own in groups.items():
        prior = np.array(own["ns"].iloc[0]) / sum(own["ns"].iloc[0])
        shares, labels = found[key]["share"].to_numpy(), own["label"].dropna()
        assert len(shares) == len(prior) and (shares >= 0).all() and abs(shares.sum() - 1) < 1e-9
        assert most_excess(np.stack(own["probs"]) / prior, shares) <= 1e-3 and set(found[key]["n"]) == {len(own)}
        seen = found[key]["labelled_share"].to_numpy(dtype=float)
        assert np.allclose(seen, [(labels == k).mean() for k in range(len(prior))]) if len(labels) else np.isnan(seen).all()


def test_shares_of_made_up_mixtures(spark):
    rng = np.random.default_rng(5)
    groups = {"one row": rng.random((1, 4)), "only one fits": np.eye(3)[[1] * 50], "two certain": np.eye(3)[[0] * 30 + [2] * 10],
              "all alike": np.ones((40, 5)), "peaked": rng.dirichlet([0.05] * 6, 3000), "flat": 1 + 1e-3 * rng.random((500, 8)),
              "tiny and huge": np.exp(rng.normal(0, 12, (400, 4)))}
    table = spark.createDataFrame([(g, r.tolist()) for g, x in groups.items() for r in x], "g string, x array<double>").repartition(5)
    got = {r["g"]: r for r in mixture_shares(table, ["g"], "x").collect()}
    assert got.keys() == groups.keys()
    for g, x in groups.items():
        assert got[g]["n"] == len(x) and most_excess(x, np.array(got[g]["shares"])) <= 1e-3
    assert np.allclose(got["two certain"]["shares"], [0.75, 0, 0.25], atol=1e-3)
    assert mixture_shares(table.where("false"), ["g"], "x").count() == 0


def test_rows_of_a_group_are_written_together(spark, monkeypatch):
    """A pass then gets the sums of a group from one task, not from every task."""
    from coverset.operators import mixtures

    written, store = {}, mixtures.stored
    monkeypatch.setattr(mixtures, "stored", lambda df, purpose: written.setdefault(purpose, store(df, purpose)))
    monkeypatch.setattr(mixtures, "materialize", lambda df: (_ for _ in ()).throw(InterruptedError))
    rows = spark.range(400, numPartitions=8).select(
        (F.col("id") % 5).alias("site"), F.array(F.lit(0.5), F.lit(1.5)).alias("likelihoods"))
    with pytest.raises(InterruptedError):
        mixture_shares(rows, ["site"], "likelihoods")
    places = written["likelihoods"].select("site", F.input_file_name().alias("file")).distinct().collect()
    assert sorted(r["site"] for r in places) == list(range(5))
