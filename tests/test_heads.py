"""Head training: gradients by finite differences, metrics by hand, and accuracy on the tables."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from coverset.operators import head_training as T
from coverset.plans import heads


@pytest.mark.parametrize("loss", ["ce", "focal", "ca"])
def test_gradients_match_finite_differences(loss):
    rng = np.random.default_rng(3)
    head = T.Head(4, loss, settings=(1.5, 0.15, 1.5), thresholds=np.array([0.3, 0.6, 0.2, 0.9]), epoch=8,
                  class_weights=np.array([1.0, 2.0, 0.5, 1.0]))
    logits, y = rng.normal(0, 2, (20, 4)), rng.integers(0, 4, 20)
    _, slope = head.losses(logits, y)
    for j in range(4):
        step = np.zeros(4)
        step[j] = 1e-6
        change = (head.losses(logits + step, y)[0] - head.losses(logits - step, y)[0]) / 2e-6
        assert slope[:, j] == pytest.approx(change, abs=1e-4)


def test_histogram_thresholds_are_near_the_exact_rule(spark):
    from coverset.operators.calibrate import blended_thresholds

    rng = np.random.default_rng(5)
    scores = [(0, int(c), float(s)) for c, s in zip(rng.choice(3, 400, p=[0.7, 0.29, 0.01]), rng.random(400))]
    rows = spark.createDataFrame(scores, "model_id int, label int, score double")
    grid = spark.createDataFrame([(0, c) for c in range(3)], "model_id int, class_id int")
    exact = {r["class_id"]: r["threshold"] for r in blended_thresholds(rows, ["model_id"], grid).collect()}
    counts = np.zeros((3, T.SCORE_BINS))
    for _, c, s in scores:
        counts[c, int(s * T.SCORE_BINS)] += 1
    assert T.blended_from_counts(counts) == pytest.approx([exact[c] for c in range(3)], abs=1 / T.SCORE_BINS)


def test_training_ends_and_keeps_the_best_epoch(spark):
    rng = np.random.default_rng(6)
    # Made up: model 1 can be learned, model 2 has no validation rows, model 3 no training rows.
    def some(m, n):
        return [(m, int(c), (rng.normal(0, 1, T.FEATURES) + 3 * (c == np.arange(T.FEATURES))).tolist())
                for c in rng.integers(0, 3, n)]

    kind = "model_id long, label int, features array<float>"
    train = spark.createDataFrame(some(1, 200) + some(2, 100), kind)
    val = spark.createDataFrame(some(1, 80) + some(3, 10), kind)
    best, log = T.train_heads(train, val, {m: T.Head(3, "ce") for m in (1, 2, 3)}, epochs=14, patience=3)
    assert set(best) == {1, 2}
    assert max(r["epoch"] for r in log if r["model_id"] == 2) == 14
    own = [r for r in log if r["model_id"] == 1]
    lowest = min(own, key=lambda r: r["val_loss"])
    assert own[-1]["epoch"] in (lowest["epoch"] + 3, 14) and lowest["val_acc"] > 0.9 and lowest["val_auc"] > 0.95
    bias, weights = best[1]
    features, y = np.array([r[2] for r in val.where("model_id = 1").select("model_id", "label", "features").collect()]), np.array(
        [r[0] for r in val.where("model_id = 1").select("label").collect()])
    p = T.softmax_rows(features @ weights.T + bias)
    assert -np.log(p[np.arange(len(y)), y]).mean() == pytest.approx(lowest["val_loss"], abs=1e-6)


def test_heads_keep_their_laws(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    stored = heads.loss_heads_train(spark, folder)
    rows = stored.collect()
    assert all(0 <= r["threshold"] <= 1 and len(r["weights"]) == T.FEATURES for r in rows)
    feats = heads.read_table(spark, folder, "image_features").where("label is not null")
    models = heads.model_info(spark, folder)

    def right(df):
        return {r[0]: r[1] for r in df.where("split = 'test'").groupBy("model_id").agg(F.avg((F.col("pred") == F.col("label")).cast("int"))).collect()}

    own = heads.score_features(feats, spark.createDataFrame(rows, stored.schema), models)
    given = right(heads.batch_inference_head(spark, folder).where("label is not null"))
    assert all(accuracy >= 0.9 * given[m] for m, accuracy in right(own).items())
    ce = -F.log(F.get(heads.softmax(F.col("logits")), F.col("label")))
    losses = own.where("split = 'train'").join(models, "model_id").groupBy("model_id", "num_classes").agg(F.avg(ce).alias("loss"))
    assert all(r["loss"] < math.log(r["num_classes"]) for r in losses.collect())
    fitted = heads.fit_classifier_head(spark, folder).withColumn("split", F.lit("test")).where("label is not null")
    assert all(accuracy >= 0.9 * given[m] for m, accuracy in right(fitted).items())
