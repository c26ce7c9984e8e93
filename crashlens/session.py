"""Session helpers: the shared work folder and a session for the command line."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Jobs that need to cut lineage or stage intermediate tables write under
    this folder, never under a machine-local temporary folder, so that any
    executor (and a restarted driver) can read what was written.  The folder
    comes from ``SparkContext.setCheckpointDir`` or ``spark.checkpoint.dir``;
    the caller must set one of them.
    """
    found = spark.sparkContext.getCheckpointDir()
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None)
        if found:
            spark.sparkContext.setCheckpointDir(found)
            found = spark.sparkContext.getCheckpointDir()
    if not found:
        raise RuntimeError(
            "no shared folder: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to a folder every executor can reach"
        )
    return found.rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared folder, unique to this call."""
    return f"{shared_dir(spark)}/crashlens/{name}-{uuid.uuid4().hex[:12]}"


def build_session(app_name: str = "crashlens", shuffle_partitions: int | None = None) -> SparkSession:
    """A session for command-line runs.

    Adaptive execution re-plans joins and shuffle sizes from run-time
    statistics: it turns a join whose side turns out small into a broadcast
    join (size-checked against ``spark.sql.autoBroadcastJoinThreshold``),
    coalesces small shuffle partitions and splits skewed ones.  Day
    boundaries are computed in UTC independently of the session time zone.

    ``shuffle_partitions`` is the number of partitions a shuffle starts
    with; size it so that the largest shuffle's partitions hold a few
    hundred megabytes (total shuffle bytes / 256 MB).  Adaptive execution
    then merges partitions down towards the advisory size.
    """
    builder = SparkSession.builder.appName(app_name)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return (
        builder
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", "256m")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
