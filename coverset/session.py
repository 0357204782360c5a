"""Spark session helpers shared by jobs and tests."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: adaptive execution re-plans joins and skewed shuffles from
# runtime sizes, and the group-limit threshold lets top-k windows trim rows before a shuffle.
JOB_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.optimizer.windowGroupLimitThreshold": "5000",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.session.timeZone": "UTC",
}


def local_session(cpus: int = 8, shuffle_partitions: int = 8, scratch: str | None = None) -> SparkSession:
    """A local session for tests and timing runs.

    ``scratch`` becomes ``spark.checkpoint.dir`` when given; clusters set their own shared
    folder and this helper is not used there.
    """
    builder = (
        SparkSession.builder.master(f"local[{cpus}]")
        .appName("coverset")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in JOB_CONF.items():
        builder = builder.config(key, value)
    if scratch:
        builder = builder.config("spark.checkpoint.dir", scratch)
    spark = builder.getOrCreate()
    for key, value in JOB_CONF.items():
        spark.conf.set(key, value)
    if scratch and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(scratch)
    return spark


def shared_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the cluster's shared checkpoint directory.

    The folder comes from ``spark.checkpoint.dir`` (or the context's checkpoint dir), so that
    staged tables and stream checkpoints survive the loss of any executor.
    """
    return os.path.join(checkpoint_folder(spark), f"{purpose}-{uuid.uuid4().hex[:12]}")


def checkpoint_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder, set on the context if only the setting names it.

    A local session without one gets a fresh temporary folder; a cluster must name a shared
    folder in ``spark.checkpoint.dir``, since machine-local folders do not survive the loss of
    an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
        folder = tempfile.mkdtemp(prefix="coverset-checkpoints-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the checkpoint folder and return it with its lineage cut.

    Later plans read the written rows instead of recomputing (and re-analysing) the whole
    lineage, and a lost executor costs a re-read rather than a recomputation.
    """
    checkpoint_folder(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet under the checkpoint folder and read it back.

    For tables that grow with the data: later readers scan only the columns they need, and a lost
    executor costs a re-read.
    """
    folder = shared_dir(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def file_version(spark: SparkSession, path: str) -> tuple[int, int]:
    """(modification time, length) of a file or folder, to notice changed inputs."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    summary = fs.getContentSummary(p)
    return int(fs.getFileStatus(p).getModificationTime()), int(summary.getLength())
