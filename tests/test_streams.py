"""Streams end where the batch jobs do, and restarts add nothing twice."""

import datetime
import os
import tempfile

from pyspark.sql import functions as F

from coverset.plans import conformal, streams
from coverset.plans.conformal_sql import SITE_CLASS_DISTRIBUTION_SQL
from coverset.sources.prediction_store import stored_predictions, stored_site_counts, upsert_predictions
from coverset.sources.predictions import PREDICTION_SCHEMA, predictions
from coverset.streaming import exports
from tests.conftest import assert_frames_equal, assert_same_rows


def test_prediction_sets_stream_equals_batch(spark, sf001):
    assert_frames_equal(streams.prediction_sets_stream(spark, sf001), conformal.prediction_sets(spark, sf001), ["row_id"])


def test_ingest_restart_adds_no_duplicates(spark, sf001):
    folder = tempfile.mkdtemp(prefix="ingest-")
    store, ck = os.path.join(folder, "store"), os.path.join(folder, "ck")
    exports.run_ingest(spark, sf001, store, ck)
    first = stored_predictions(spark, store).count()
    exports.run_ingest(spark, sf001, store, ck)
    again = stored_predictions(spark, store)
    assert again.count() == first
    assert_frames_equal(again, predictions(spark, sf001), ["model_id", "image_key"])
    q = exports.read_quarantine(spark, store)
    assert q.where(F.col("reason").isNull()).count() == 0 and q.count() > 0


def test_site_counts_match_reference_sql(spark, sf001):
    assert_same_rows(streams.site_class_distribution_stream(spark, sf001), SITE_CLASS_DISTRIBUTION_SQL, sf001,
                     ["site", "model_id", "class_id"])


def test_site_counts_stream_equals_batch(spark, sf001):
    batch = exports.site_class_distribution(predictions(spark, sf001))
    assert_frames_equal(streams.site_class_distribution_stream(spark, sf001), batch, ["site", "model_id", "class_id"])


def test_an_image_that_changes_split_leaves_no_set(spark, tmp_path):
    """Made-up exports of one model: image 'moved' goes from 'test' to 'val', 'back' the other way."""
    def day(d):
        return datetime.datetime(2026, 3, d)

    rows = [(1, 1, "moved", "test", 0, [0.7, 0.3], "s", day(1)), (2, 1, "moved", "val", 0, [0.7, 0.3], "s", day(2)),
            (3, 1, "back", "val", 1, [0.2, 0.8], "s", day(1)), (4, 1, "back", "test", 1, [0.2, 0.8], "s", day(2))]
    spark.createDataFrame(rows, """row_id long, model_id long, image_key string, split string, label int, probs array<double>,
        site string, exported_at timestamp""").coalesce(1).write.parquet(str(tmp_path / "softmax_exports.parquet"))
    spark.createDataFrame([(1, "m", "d", "ce", "b", 1.0, 2, day(1))], """model_id long, model_name string, dataset string,
        loss string, backbone string, temperature double, num_classes int, trained_at timestamp""").write.parquet(
        str(tmp_path / "model_runs.parquet"))
    got = streams.prediction_sets_stream(spark, str(tmp_path)).collect()
    assert [(r["row_id"], r["image_key"], r["pred_set"]) for r in got] == [(4, "back", [0, 1])]


def test_a_batch_touches_only_its_own_buckets(spark, tmp_path):
    """Made-up exports: the second batch re-exports one image with another label and site, and takes the label of a second."""
    def export(row, image, label, site, day):
        return row, 1 + row % 2, image, "val" if label is not None else "unlabeled", label, [0.7, 0.3], site, datetime.datetime(2026, 3, day)

    store = str(tmp_path / "store")
    first = [export(i, f"image-{i}", i % 3 % 2, "north", 1 + i % 5) for i in range(200)]
    second = [export(1000, "image-10", 1, "south", 20), export(1002, "image-12", None, "north", 20), export(1004, "image-14", 1, "late", 1)]
    upsert_predictions(spark.createDataFrame(first, PREDICTION_SCHEMA), store, buckets=16)
    files = {p: p.stat().st_mtime_ns for p in (tmp_path / "store").glob("*/model_id=*/bucket=*/*.parquet")}
    batch = spark.createDataFrame(second, PREDICTION_SCHEMA)
    touched = {f"bucket={r[0]}" for r in batch.select(F.pmod(F.xxhash64("image_key"), F.lit(16))).collect()}
    untouched = [p for p in files if p.parent.parent.name == "model_id=2" or p.parent.name not in touched]
    assert len(files) > len(untouched) > 0
    # An unreadable file in a bucket shows that the second batch doesn't read it.
    spoiled, content = untouched[0], untouched[0].read_bytes()
    spoiled.write_bytes(b"made up for this test")
    files[spoiled] = spoiled.stat().st_mtime_ns
    for _ in range(2):  # a repeated batch changes nothing
        upsert_predictions(batch, store)
        assert all(p.stat().st_mtime_ns == files[p] for p in untouched)
        assert not any(p.exists() for p in files if p not in untouched)
    spoiled.write_bytes(content)
    spoiled.with_name(f".{spoiled.name}.crc").unlink(missing_ok=True)

    latest = {}
    for r in first + second:
        latest[r[1], r[2]] = max(latest.get((r[1], r[2]), r), r, key=lambda x: (x[7], x[0]))
    assert sorted(map(tuple, stored_predictions(spark, store).collect())) == sorted(latest.values())
    table = spark.createDataFrame(list(latest.values()), PREDICTION_SCHEMA)
    assert_frames_equal(stored_site_counts(spark, store), exports.site_class_distribution(table), ["site", "model_id", "class_id"])
