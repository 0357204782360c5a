"""Scores of whole batches against the column expressions, and how clustering is dealt to tasks."""

import numpy as np
from pyspark.sql import functions as F

from coverset.functions.random import keyed_uniform
from coverset.functions.score_batches import batch_scores, uniforms
from coverset.functions.scores import SCORE_NAMES, score_array
from coverset.operators.clustering import assign_clusters


def test_batch_scores_equal_the_column_expressions(spark):
    rng = np.random.default_rng(5)
    for counts in ([40, 7, 7, 0, 19], [3, 0, 12, 5]):
        k = len(counts)
        probs = [[1.0] + [0.0] * (k - 1), [1 / k] * k, *rng.dirichlet(np.full(k, 0.4), 60).tolist()]
        rows = spark.createDataFrame([(1000 + i, p, counts) for i, p in enumerate(probs)], "row_id long, probs array<double>, counts array<long>")
        want = rows.orderBy("row_id").select(keyed_uniform("split", 2, F.col("row_id")).alias("draw"), *[
            score_array(name, F.col("probs"), F.col("row_id"), F.col("counts")).alias(name) for name in SCORE_NAMES]).collect()
        ids = [1000 + i for i in range(len(probs))]
        got = batch_scores(SCORE_NAMES, np.array(probs).T.copy(), ids, np.array(counts))
        for name, scores in zip(SCORE_NAMES, got):
            assert scores.T.tolist() == [r[name] for r in want], name
        assert uniforms([f"split:2:{i}" for i in ids]).tolist() == [r["draw"] for r in want]


def test_groups_are_clustered_in_several_tasks(spark):
    points = [(g, c, 20, [float(c % 3), float(c)], 2, True) for g in range(40) for c in range(5)]
    embedded = spark.createDataFrame(points, "model_id long, class_id int, n long, embedding array<double>, num_clusters int, clustered boolean")
    gathered = embedded.groupBy("model_id").agg(F.collect_list(F.struct(*embedded.columns[1:])).alias("_r"))
    found = assign_clusters(gathered.select("model_id", F.inline("_r")), ["model_id"])
    assert found.count() == len(points)
    assert found.select(F.spark_partition_id()).distinct().count() > 1
