"""Clustered conformal calibration: class embeddings, clusters, cluster thresholds and their
evaluation, plus diagnostics of how stable and how separable the clusters are.

Calibration rows are the labelled 'val' predictions with score 1 - p and alpha = 0.1.  Run
keys (model, method, trial or calibration size) are ordinary columns, so every variant of a
diagnostic is one plan rather than a driver-side loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coverset.functions.random import keyed_uniform
from coverset.operators import calibrate as cal
from coverset.operators import profile
from coverset.operators.clustering import assign_clusters, cluster_members, partitions_by_count, silhouette_scores
from coverset.operators.metrics import METRIC_COLUMNS, evaluate_sets
from coverset.operators.runs import first_in_order
from coverset.operators.sets import set_by_class_thresholds, set_exact_classwise, threshold_arrays
from coverset.plans.common import ALPHA, MODEL, models_and_grid
from coverset.plans.profiling import calibration_scores, clustering_params_from_counts, embed_classes
from coverset.plans.sampling import clustering_split_rows
from coverset.sources.predictions import labelled, predictions
from coverset.session import materialize
from coverset.sources.tables import dimension

CLUSTER_METHODS = {"cluster_proportional": "proportional", "cluster_doubledip": "doubledip", "cluster_random": "random"}
STABILITY_TRIALS = 20
FEASIBILITY_SIZES = [50, 100, 150, 200, 250, 300, 350, 400]


def clusters_for(scores: DataFrame, keys: list[str], grid: DataFrame, num_clusters: DataFrame | None = None,
                 alpha: float = ALPHA) -> DataFrame:
    """(keys..., class_id, cluster_id) for every class of ``grid`` from calibration scores
    (keys..., label, true_score).

    The cluster count is the automatic heuristic over these rows unless ``num_clusters``
    (keys..., num_clusters) gives it.  Rare classes (too few of these rows for a finite
    threshold) go to the null cluster -1, and nothing is clustered unless more classes than
    clusters remain and there are at least two clusters.
    """
    t = cal.min_calibration_size(alpha)
    counts = profile.class_counts(scores, keys, grid)
    if num_clusters is None:
        params = clustering_params_from_counts(counts, keys, alpha).select(*keys, "num_clusters")
    else:
        params = num_clusters.select(*keys, F.col("num_clusters").cast("int").alias("num_clusters"))
    emb = embed_classes(scores, keys)
    points = counts.join(emb.drop("n"), keys + ["class_id"], "left").join(dimension(params), keys)
    points = points.withColumn("clustered", (F.col("n") >= t) & F.col("embedding").isNotNull())
    return assign_clusters(points, keys)


def cluster_classes(spark: SparkSession, data_dir: str, alpha: float = ALPHA) -> DataFrame:
    """Clusters of each model's non-rare classes by their calibration score quantiles."""
    _, grid = models_and_grid(spark, data_dir)
    return clusters_for(calibration_scores(spark, data_dir), MODEL, grid, alpha=alpha)


def cluster_summary(spark: SparkSession, data_dir: str, alpha: float = ALPHA) -> DataFrame:
    """Members, class count and calibration rows of each cluster, the null cluster included."""
    _, grid = models_and_grid(spark, data_dir)
    scores = calibration_scores(spark, data_dir)
    assignments = clusters_for(scores, MODEL, grid, alpha=alpha)
    return cluster_members(assignments, profile.class_counts(scores, MODEL, grid), MODEL)


def qhat_cluster(spark: SparkSession, data_dir: str, alpha: float = ALPHA) -> DataFrame:
    """Thresholds pooled over each cluster of classes; the null cluster takes the pooled one."""
    _, grid = models_and_grid(spark, data_dir)
    scores = calibration_scores(spark, data_dir)
    assignments = clusters_for(scores, MODEL, grid, alpha=alpha)
    return cal.qhat_cluster(scores, MODEL, assignments, alpha=alpha).select("model_id", "class_id", "cluster_id", "qhat")


def silhouette_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean Euclidean silhouette of k-means clusterings of class embeddings for k = 2..m-1."""
    emb = embed_classes(calibration_scores(spark, data_dir), MODEL)
    s = silhouette_scores(emb, MODEL)
    w = Window.partitionBy("model_id").orderBy(F.col("silhouette").desc(), F.col("k"))
    return s.withColumn("is_best", F.row_number().over(w) == 1)


def _labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    lab = labelled(predictions(spark, data_dir))
    return lab.select("row_id", "model_id", "label", (1.0 - F.get("probs", F.col("label"))).alias("true_score"))


def _samples(spark: SparkSession, data_dir: str, n_avg: int, seeds: list[int]) -> DataFrame:
    """The first n_avg * K labelled rows of each model (or all) in the random order of each seed, with their place."""
    models, _ = models_and_grid(spark, data_dir)
    rows = _labelled_scores(spark, data_dir).join(dimension(models.select("model_id", F.col("num_classes").alias("k"))), "model_id")
    return first_in_order(rows, MODEL, n_avg * F.col("k"), seeds)


def embedding_stability(spark: SparkSession, data_dir: str, n_avg: int = 100, trials: int = STABILITY_TRIALS) -> DataFrame:
    """Spread of class embeddings over repeated random calibration samples (trial t, seed t).

    A model with fewer than n_avg * K labelled rows has all of them in every trial.
    """
    sample = _samples(spark, data_dir, n_avg, list(range(trials))).withColumnRenamed("seed", "trial")
    emb = embed_classes(sample, ["trial", "model_id"])
    per_dim = emb.select("trial", "model_id", "class_id", F.posexplode("embedding").alias("dim", "v"))
    g = per_dim.groupBy("model_id", "class_id", "dim").agg(F.stddev_pop("v").alias("sd"), F.countDistinct("trial").alias("_t"))
    per_class = g.groupBy("model_id", "class_id").agg(F.avg("sd").alias("class_std"), F.min("_t").alias("_t")).where(
        F.col("_t") == trials)
    w = Window.partitionBy("model_id")
    return per_class.select("model_id", "class_id", "class_std", F.avg("class_std").over(w).alias("mean_std"))


def clustering_feasibility(spark: SparkSession, data_dir: str, sizes: list[int] = FEASIBILITY_SIZES,
                           alpha: float = ALPHA) -> DataFrame:
    """For each calibration size, the automatic heuristic's cluster count on a random sample.

    Samples are nested: one random order of a model's rows serves every size.
    A model with fewer than n_avg * K labelled rows at a size is judged by all of them.
    """
    _, grid = models_and_grid(spark, data_dir)
    each = F.array(*map(F.lit, sizes))
    sample = _samples(spark, data_dir, max(sizes), [0]).withColumn(
        "n_avg", F.explode(F.filter(each, lambda n: F.col("place") <= n * F.col("k"))))
    g = dimension(grid).withColumn("n_avg", F.explode(each))
    counts = profile.class_counts(sample, ["n_avg", "model_id"], g)
    p = clustering_params_from_counts(counts, ["n_avg", "model_id"], alpha)
    return p.select("model_id", F.col("n_avg").cast("int").alias("n_avg"), "n_min", "num_clusters", "clustering_skipped")


def clustered_thresholds(val: DataFrame, keys: list[str], grid: DataFrame, methods: dict[str, str], exact: bool,
                         alpha: float = ALPHA, seed=0) -> DataFrame:
    """Clustered calibration thresholds per (keys..., method, class_id).

    ``val`` holds the calibration rows (keys..., row_id, label, true_score) and ``grid`` the
    classes (keys..., class_id); ``methods`` maps a method name to its clustering split mode.
    Per group: the automatic heuristic over all calibration rows gives the cluster count and the
    clustering share; the split (keyed by ``seed``, a number or a column) separates clustering
    and calibration rows; classes are clustered on the clustering part (rare ones to the null
    cluster); thresholds pool the calibration part by cluster, and the null cluster takes the
    pooled threshold over all calibration rows.  ``exact`` gives q_a, q_b and gamma instead.
    """
    mkeys = keys + ["method"]
    counts = profile.class_counts(val, keys, grid)
    params = dimension(clustering_params_from_counts(counts, keys, alpha).select(*keys, "frac", "num_clusters"))
    mlist = F.array(*[F.struct(F.lit(m).alias("method"), F.lit(mode).alias("mode")) for m, mode in methods.items()])
    rows = val.select(*keys, "row_id", "label", "true_score").join(params, keys).withColumn(
        "_m", F.explode(mlist)).select("*", "_m.method", "_m.mode").drop("_m")
    parts = None
    for mode in sorted(set(methods.values())):
        sub = clustering_split_rows(rows.where(F.col("mode") == mode), mkeys, F.col("frac"), mode, seed)
        parts = sub if parts is None else parts.unionByName(sub)
    parts = materialize(parts)
    names = F.array(*[F.lit(m) for m in methods])
    mgrid = dimension(grid.withColumn("method", F.explode(names)))
    # The cluster count comes from all calibration rows; rare classes from the clustering part.
    k = params.withColumn("method", F.explode(names)).select(*mkeys, "num_clusters")
    assignments = clusters_for(parts.where("in_clustering"), mkeys, mgrid, num_clusters=k, alpha=alpha)
    calib = parts.where("in_calibration")
    pooled = val.select(*keys, "row_id", "label", "true_score").withColumn("method", F.explode(names))
    return cal.qhat_cluster(calib, mkeys, assignments, alpha=alpha, pooled_cal=pooled, exact=exact)


def _clustered_thresholds(spark: SparkSession, data_dir: str, methods: dict[str, str], exact: bool,
                          alpha: float, seed: int = 0) -> tuple[DataFrame, DataFrame]:
    """Thresholds per (model_id, method, class_id) for clustered calibration and the scored
    test rows."""
    _, grid = models_and_grid(spark, data_dir)
    thresholds = clustered_thresholds(calibration_scores(spark, data_dir), MODEL, grid, methods, exact, alpha, seed)
    test = labelled(predictions(spark, data_dir), "test").select(
        "row_id", "model_id", "label", F.transform("probs", lambda p: 1.0 - p).alias("scores"))
    return thresholds, test


def _evaluate(sets: DataFrame, alpha: float) -> DataFrame:
    keys = ["model_id", "method"]
    return evaluate_sets(sets, keys, alpha=alpha).select(*keys, *METRIC_COLUMNS)


def conformal_clustered_eval(spark: SparkSession, data_dir: str, alpha: float = ALPHA) -> DataFrame:
    """Clustered calibration with proportional, double-dip and random clustering splits,
    evaluated on every model's labelled test rows."""
    q, test = _clustered_thresholds(spark, data_dir, CLUSTER_METHODS, False, alpha)
    arr = dimension(threshold_arrays(q, ["model_id", "method"], ["qhat"]))
    sets = test.join(arr, MODEL).withColumn("pred_set", set_by_class_thresholds(F.col("scores"), F.col("qhats")))
    return _evaluate(sets, alpha)


def conformal_exact_cluster_eval(spark: SparkSession, data_dir: str, alpha: float = ALPHA) -> DataFrame:
    """Randomised exact-coverage thresholds per class cluster (random clustering split), one
    coin per test row and candidate class; the null cluster takes the pooled parameters."""
    q, test = _clustered_thresholds(spark, data_dir, {"exact_coverage_cluster": "random"}, True, alpha)
    arr = dimension(threshold_arrays(q, ["model_id", "method"], ["q_a", "q_b", "gamma"]))
    sets = test.join(arr, MODEL).withColumn(
        "pred_set", set_exact_classwise(F.col("scores"), F.col("q_as"), F.col("q_bs"), F.col("gammas"), F.col("row_id")))
    return _evaluate(sets, alpha)


def cluster_count_eval(spark: SparkSession, data_dir: str, counts: list[int] | None = None, frac: float = 0.3,
                       alpha: float = ALPHA) -> DataFrame:
    """Clustered calibration for chosen numbers of clusters, by default every one from 2 to K - 1.

    A share ``frac`` of the 'val' rows, drawn at random, embeds and clusters the classes; the others give
    the thresholds, pooled over each cluster's classes.  ``n_unclustered`` counts the classes with too few
    rows to be clustered.  These take the threshold of all classes together, and so do all classes of a
    model that has no more others than clusters are asked for (``clustered`` is false).
    """
    models, grid = models_and_grid(spark, data_dir)
    wanted = F.sequence(F.lit(2), F.col("num_classes") - 1) if counts is None else F.array(*map(F.lit, counts))
    asked = models.where("num_classes > 2").select("model_id", F.explode(wanted).alias("num_clusters"))
    val = labelled(predictions(spark, data_dir), "val").select(
        "model_id", "label", (1.0 - F.get("probs", F.col("label"))).alias("true_score"),
        (keyed_uniform("cluster", 0, F.col("row_id")) < frac).alias("clusters"))
    embedded = embed_classes(val.where("clusters"), MODEL).where(F.col("n") >= cal.min_calibration_size(alpha))
    found = partitions_by_count(embedded, MODEL)
    used = embedded.groupBy("model_id").agg(F.count(F.lit(1)).alias("_used"))
    about = asked.join(models.select("model_id", "num_classes"), MODEL).join(used, MODEL, "left").fillna(0, ["_used"]).select(
        "model_id", "num_clusters", (F.col("num_classes") - F.col("_used")).cast("int").alias("n_unclustered"),
        (F.col("_used") > F.col("num_clusters")).alias("clustered"))

    keys = ["model_id", "num_clusters"]
    rows = val.where("not clusters")
    groups = dimension(found.withColumnRenamed("class_id", "label"))
    own = cal.qhat_standard(rows.join(groups, ["model_id", "label"]), [*keys, "cluster_id"], alpha=alpha,
                            groups=found.select(*keys, "cluster_id"))
    pooled = cal.qhat_standard(rows, MODEL, alpha=alpha, groups=models).select("model_id", F.col("qhat").alias("_pooled"))
    q = asked.join(grid, MODEL).join(found, keys + ["class_id"], "left").join(
        own.drop("n_cal"), [*keys, "cluster_id"], "left").join(pooled, MODEL).select(
        *keys, "class_id", F.coalesce("qhat", "_pooled").alias("qhat"))
    test = labelled(predictions(spark, data_dir), "test").select(
        "row_id", "model_id", "label", F.transform("probs", lambda p: 1.0 - p).alias("scores"))
    sets = test.join(dimension(threshold_arrays(q, keys, ["qhat"])), MODEL).select(
        *keys, "label", set_by_class_thresholds(F.col("scores"), F.col("qhats")).alias("pred_set"))
    return about.join(evaluate_sets(sets, keys, alpha=alpha), keys, "left").select(
        *keys, "n_unclustered", "clustered", *METRIC_COLUMNS)
