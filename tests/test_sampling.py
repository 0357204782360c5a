"""Laws of the exact-size splits and resampling: sizes, disjointness, reproducibility."""

import pytest
from pyspark.sql import functions as F

from coverset.operators.sampling import largest_remainder, quota_split
from coverset.plans import sampling


def _rows(spark):
    # a hot group holding most rows, small groups, and one group too small for its quota
    rows = [("hot", i) for i in range(3000)] + [("a", 10_000 + i) for i in range(40)] + [("b", 20_000 + i) for i in range(7)]
    return spark.createDataFrame(rows, "g string, row_id bigint")


def test_quota_split_exact_and_reproducible(spark):
    df = _rows(spark).where(F.col("g") != "b")
    quota = F.when(F.col("g") == "hot", 500).otherwise(13)
    a = quota_split(df, ["g"], quota, "cal", 0, "row_id")
    b = quota_split(df.repartition(9), ["g"], quota, "cal", 0, "row_id")
    counts = {r["g"]: r["c"] for r in a.where("in_sample").groupBy("g").agg(F.count("*").alias("c")).collect()}
    assert counts == {"hot": 500, "a": 13}
    assert a.count() == df.count()
    pick = lambda d: sorted(r["row_id"] for r in d.where("in_sample").select("row_id").collect())
    assert pick(a) == pick(b)
    other = quota_split(df, ["g"], quota, "cal", 1, "row_id")
    assert pick(other) != pick(a)


def test_quota_split_fails_for_short_group(spark):
    with pytest.raises(Exception, match="fewer rows than its quota"):
        quota_split(_rows(spark), ["g"], F.lit(10), "cal", 0, "row_id").collect()


def test_largest_remainder_sums_to_ceiling(spark):
    counts = spark.createDataFrame([("m", 0, 7), ("m", 1, 3), ("m", 2, 11), ("m", 3, 1)],
                                   "model_id string, class_id int, n bigint")
    q = {r["class_id"]: r["quota"] for r in largest_remainder(counts, ["model_id"], 1, 5).collect()}
    assert sum(q.values()) == 5  # ceil(0.2 * 22)
    assert q == {0: 2, 1: 1, 2: 2, 3: 0}  # floors 1, 0, 2, 0; remainders .4 and .6 get the two extra


def test_stratified_split_sizes(spark, sf001):
    s = sampling.stratified_split(spark, sf001)
    per = s.groupBy("model_id").agg(F.count("*").alias("n"), F.count_if(F.col("part") == "val").alias("v")).collect()
    for r in per:
        assert r["v"] == -(-r["n"] // 5)


def test_clustering_split_modes(spark, sf001):
    prop = sampling.clustering_split(spark, sf001, frac=0.3, mode="proportional")
    chk = prop.groupBy("model_id", "label").agg(F.count("*").alias("n"), F.count_if("in_clustering").alias("c")).collect()
    assert all(r["c"] == int(0.3 * r["n"]) for r in chk)
    assert prop.where(F.col("in_clustering") == F.col("in_calibration")).count() == 0
    dd = sampling.clustering_split(spark, sf001, mode="doubledip")
    assert dd.where(~F.col("in_clustering") | ~F.col("in_calibration")).count() == 0


def test_weighted_resample_balances_classes(spark, sf001):
    draws = sampling.weighted_resample(spark, sf001)
    per_model = draws.groupBy("model_id").agg(F.count("*").alias("n"), F.countDistinct("label").alias("k")).collect()
    train = sampling.training_rows(spark, sf001).groupBy("model_id").count().collect()
    assert {r["model_id"]: r["n"] for r in per_model} == {r["model_id"]: r["count"] for r in train}
    shares = draws.groupBy("model_id", "label").count().collect()
    k = {r["model_id"]: r["k"] for r in per_model}
    n = {r["model_id"]: r["n"] for r in per_model}
    for r in shares:
        p = 1 / k[r["model_id"]]
        se = (p * (1 - p) / n[r["model_id"]]) ** 0.5
        assert abs(r["count"] / n[r["model_id"]] - p) <= 4 * se + 1e-12


def test_bootstrap_draws_come_from_the_group(spark, sf001):
    draws = sampling.empirical_resample(spark, sf001, m=50)
    val = sampling.labelled(sampling.predictions(spark, sf001), "val").select(
        "model_id", "label", (1.0 - F.get("probs", F.col("label"))).alias("score"))
    assert draws.join(val, ["model_id", "label", "score"], "left_anti").count() == 0
    per = draws.groupBy("model_id", "label").agg(F.count("*").alias("c"), F.countDistinct("draw").alias("d")).collect()
    assert all(r["c"] == 50 and r["d"] == 50 for r in per)


@pytest.fixture(scope="module")
def common_classes(spark, sf001, tmp_path_factory):
    """The tables without the models that lack rows of some class, which no sample per class can be drawn from."""
    from coverset.plans.common import models_and_grid
    from coverset.sources.predictions import labelled, predictions

    folder = str(tmp_path_factory.mktemp("common"))
    models, _ = models_and_grid(spark, sf001)
    have = labelled(predictions(spark, sf001)).groupBy("model_id", "label").count().where("count >= 2").groupBy("model_id").count()
    kept = models.join(have, "model_id").where("count = num_classes").select("model_id")
    assert not kept.isEmpty()
    for name in ("softmax_exports", "model_runs"):
        spark.read.parquet(f"{sf001}/{name}.parquet").join(kept, "model_id", "left_semi").write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_split_queries_fill_their_quotas(spark, common_classes):
    from coverset.plans.common import models_and_grid

    k = {r["model_id"]: r["num_classes"] for r in models_and_grid(spark, common_classes)[0].collect()}

    def sizes(df, *keys):
        return {tuple(r[:-1]): r[-1] for r in df.where("part = 'cal'").groupBy(*keys).count().collect()}

    def part(df):
        (name,) = [c for c in df.columns if c not in ("row_id", "model_id", "label")]
        return df.withColumnRenamed(name, "part")

    drawn = part(sampling.random_split(spark, common_classes, n_avg=3))
    assert sizes(drawn, "model_id") == {(m,): 3 * n for m, n in k.items()}
    even = part(sampling.balanced_split(spark, common_classes, n=2))
    assert sizes(even, "model_id", "label") == {(m, c): 2 for m, n in k.items() for c in range(n)}
    scaled = part(sampling.proportional_split(spark, common_classes, n=2))
    every = {tuple(r[:2]): r[2] for r in scaled.groupBy("model_id", "label").count().collect()}
    least = {m: min(n for (x, _), n in every.items() if x == m) for m in k}
    assert sizes(scaled, "model_id", "label") == {(m, c): 2 * n // least[m] for (m, c), n in every.items()}
    assert drawn.count() == even.count() == scaled.count() == sum(every.values())
