"""Choosing score parameters by the size of the prediction sets that they give."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coverset.functions.random import keyed_uniform
from coverset.functions.scores import score_inputs
from coverset.operators.metrics import coverage_from_classes
from coverset.operators.order_stats import conformal_rank, order_statistic_of_copies
from coverset.plans.common import ALPHA, models_and_grid
from coverset.session import stored
from coverset.sources.predictions import labelled, predictions
from coverset.sources.tables import dimension

LAMBDAS = [0.001, 0.01, 0.1, 0.2, 0.5]
TUNING_SHARE = 0.3


def penalties(rank: Column, k: Column, lambdas: list[float]) -> Column:
    """What the regularised score adds at ``rank``, for every lambda and free rank 1..k, lambda by lambda."""
    free = F.sequence(F.lit(1), k)
    return F.flatten(F.transform(F.array(*map(F.lit, lambdas)), lambda lam: F.transform(
        free, lambda kreg: F.greatest(F.lit(0.0), lam * (rank - kreg)))))


def sets_of_pairs(rows: DataFrame, limits: DataFrame) -> DataFrame:
    """(model_id, part, pair, class_id, n, covered, sum_set_size): the sets that every parameter pair gives to ``rows``.

    ``limits`` (model_id, part, pair, lam, kreg, qhat) has a few numbers for each model and is broadcast.
    Tasks compare all rows of a batch at once and pass on only sums.
    """
    listed = {key: own[["pair", "lam", "kreg", "qhat"]].to_numpy(float) for key, own in limits.toPandas().groupby(["model_id", "part"])}
    shared = rows.sparkSession.sparkContext.broadcast(listed)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[tuple, np.ndarray] = {}
        for batch in batches:
            for (model, part), pairs in shared.value.items():
                own = batch.filter(pc.and_(pc.equal(batch.column(0), model), pc.equal(batch.column(1), part)))
                if not len(own):
                    continue
                label = own.column(2).to_numpy()
                rank, cum, draw = (c.flatten().to_numpy().reshape(len(own), -1) for c in own.columns[3:])
                k, each = rank.shape[1], np.arange(len(own))
                sums = total.setdefault((model, part), np.zeros((len(pairs), 3, k), np.int64))
                sums[:, 0] += np.bincount(label, minlength=k)
                for i, (_, lam, kreg, limit) in enumerate(pairs):
                    held = cum + np.maximum(0.0, lam * (rank - kreg)) - draw <= limit
                    sums[i, 1] += np.bincount(label, held[each, label], k).astype(np.int64)
                    sums[i, 2] += np.bincount(label, held.sum(1), k).astype(np.int64)
        for (model, part), sums in total.items():
            at, class_id = np.nonzero(sums[:, 0])
            n, covered, size = sums[at, :, class_id].T
            yield pa.record_batch({
                "model_id": pa.array(np.full(len(at), model)), "part": pa.array([part] * len(at)),
                "pair": pa.array(shared.value[model, part][at, 0].astype(np.int32)), "class_id": pa.array(class_id.astype(np.int32)),
                "n": pa.array(n), "covered": pa.array(covered), "sum_set_size": pa.array(size)})

    kind = "model_id long, part string, pair int, class_id int, n long, covered long, sum_set_size long"
    counted = rows.select("model_id", "part", "label", "_rc.ranks", "_rc.cums", "_draw").mapInArrow(count, kind)
    return counted.groupBy("model_id", "part", "pair", "class_id").agg(
        *[F.sum(c).alias(c) for c in ("n", "covered", "sum_set_size")])


def raps_parameter_search(spark: SparkSession, data_dir: str, lambdas: list[float] = LAMBDAS, alpha: float = ALPHA) -> DataFrame:
    """Set sizes and coverage for every rank penalty (lam) and free rank (kreg) of the regularised score.

    A random 30 % of the 'val' rows choose the pair: the one with the smallest mean set on these rows, under
    their own threshold, is marked ``is_best`` for its model.  The other 'val' rows give ``qhat``, with which
    the 'test' rows are judged, so that the choice doesn't spoil the coverage.

    Rows aren't copied for each pair in a shuffle: tasks count true-class scores of all pairs by bucket, and
    one pass over the tuning and test rows counts the sets of all pairs.
    """
    models, _ = models_and_grid(spark, data_dir)
    rows = labelled(predictions(spark, data_dir)).where(F.col("split").isin("val", "test")).join(
        dimension(models.select("model_id", F.col("num_classes").alias("k"))), "model_id")
    tuning = F.when(F.col("split") == "test", "test").when(keyed_uniform("tune", 0, F.col("row_id")) < TUNING_SHARE, "tune").otherwise("cal")
    rows = rows.withColumn("part", tuning)
    for name, column in score_inputs("RAPS", F.col("probs"), F.col("row_id")).items():
        rows = rows.withColumn(f"_{name}", column)
    rows = stored(rows.select("model_id", "part", "label", "k", "_rc", F.zip_with("_u", "probs", lambda u, p: u * p).alias("_draw")), "ranked")

    label = F.col("label")
    own = F.transform(penalties(F.get("_rc.ranks", label), F.col("k"), lambdas),
                      lambda extra: F.get("_rc.cums", label) + extra - F.get("_draw", label))
    scores = rows.where("part <> 'test'").select("model_id", "part", F.posexplode(own).alias("pair", "score"))
    found = order_statistic_of_copies(scores, ["model_id", "part", "pair"], "score", lambda n: conformal_rank(n, alpha), "qhat")
    pairs = models.select("model_id", F.col("num_classes").alias("k"), F.explode(
        F.sequence(F.lit(0), F.col("num_classes") * len(lambdas) - 1)).alias("pair"))
    limits = pairs.crossJoin(spark.createDataFrame([("tune", "tune"), ("cal", "test")], "part string, judges string")).join(
        found, ["model_id", "part", "pair"], "left").withColumn("qhat", F.coalesce("qhat", F.lit(float("inf"))))
    lam = F.get(F.array(*map(F.lit, lambdas)), F.floor(F.col("pair") / F.col("k")).cast("int"))
    limits = limits.withColumns({"lam": lam, "kreg": (F.pmod("pair", "k") + 1).cast("int")})
    classes = sets_of_pairs(rows.where("part <> 'cal'"), limits.select("model_id", F.col("judges").alias("part"), "pair", "lam", "kreg", "qhat"))
    classes = classes.withColumn("coverage", F.col("covered") / F.col("n"))
    keys = ["model_id", "pair"]
    classes = stored(classes, "pair-coverage")
    size = F.sum("sum_set_size") / F.sum("n")
    tune = classes.where("part = 'tune'").groupBy(*keys).agg(size.alias("tune_size"))
    test = classes.where("part = 'test'")
    out = test.groupBy(*keys).agg(size.alias("mean_setsize")).join(coverage_from_classes(test, keys, alpha), keys).join(
        tune, keys, "left").join(limits.where("judges = 'test'").select(*keys, "lam", "kreg", "qhat"), keys)
    first = F.row_number().over(Window.partitionBy("model_id").orderBy("tune_size", "lam", "kreg")) == 1
    return out.select("model_id", "lam", "kreg", "tune_size", "qhat", "marginal_cov", "mean_class_cov_gap", "mean_setsize", first.alias("is_best"))
