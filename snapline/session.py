"""Spark session settings the jobs are written for.

On a cluster the session comes from the platform; these settings are the ones
that matter for the jobs: adaptive execution (runtime join choice, skew
splitting, partition coalescing toward a target partition size), scan splits
that keep a task's input bounded, UTC session time, and a shared checkpoint
folder for lineage cuts and the warehouse tables. ``spark.sql.shuffle.partitions``
should be set per cluster so that the largest shuffle (a load's snapshot)
gives partitions near the adaptive target; adaptive execution then merges
the small ones.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

JOB_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
}


def local_session(cores: int = 8, shuffle_partitions: int | None = None, checkpoint_dir: str | None = None) -> SparkSession:
    """A local session for development runs and tests.

    ``checkpoint_dir`` is only applied when the session has none configured.
    """
    builder = SparkSession.builder.master(f"local[{cores}]").appName("snapline")
    for k, v in JOB_CONF.items():
        builder = builder.config(k, v)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
    builder = builder.config("spark.driver.memory", "8g")
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not (spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark
