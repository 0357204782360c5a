"""Weighted rendezvous hashing: a stable shard for every record key.

Each shard draws a score from the record key, and the highest score wins.  A record's shard
depends on its key and the shards alone, so one more shard takes its share of the records from
all others and moves no record between those.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coverset.session import materialize


def rendezvous_shard(key: Column, weights: list[float]) -> Column:
    """The shard (0-based position in ``weights``) of each key; shares follow the weights.

    A score is -weight / ln(u) with u drawn uniformly from (key, shard).  Shards of weight 0 get
    no records.  Null keys count as one key of their own.
    """
    scores = []
    for shard, weight in enumerate(weights):
        if weight > 0:
            bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11)
            u = (bits.cast("double") + F.lit(0.5)) / F.lit(float(1 << 53))
            scores.append(F.struct((F.lit(-float(weight)) / F.log(u)).alias("score"), F.lit(shard).alias("shard")))
    if not scores:
        raise ValueError("at least one shard must have a positive weight")
    return (F.greatest(*scores) if len(scores) > 1 else scores[0])["shard"]


def sharded(records: DataFrame, key: str, weights: list[float]) -> DataFrame:
    """``records`` with ``shard`` and ``slot``, the record's place in its shard, gapless from 0.

    Slots follow the order in which tasks read the records: rows are numbered within each task
    and shard, and the counts of the tasks before are added.  No task holds more rows than one
    read of the input, whatever the keys.  The rows are written to the checkpoint folder first,
    so both passes see the same tasks; select narrow columns.  Repeated rows share a shard and
    have slots of their own.  Columns named ``shard`` or ``slot`` are replaced.
    """
    rows = materialize(
        records.drop("slot").withColumn("shard", rendezvous_shard(F.col(key), weights))
        .withColumns({"_task": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}))
    before = Window.partitionBy("shard").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("shard", "_task").agg(F.count(F.lit(1)).alias("_n")).select(
        "shard", "_task", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    place = F.row_number().over(Window.partitionBy("shard", "_task").orderBy("_row")) - 1
    return rows.join(starts, ["shard", "_task"]).withColumn("slot", F.col("_start") + place).drop("_task", "_row", "_start")
