"""Session construction and shared-folder settings."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app_name: str = "tidewatch", driver_memory: str | None = None) -> SparkSession:
    """A session tuned for these jobs: UTC, AQE with skew-join splitting, no UI.

    Stream state lives in RocksDB, not in executor memory. The number of shuffle partitions stays as the cluster sets it
    unless given.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return (builder
            .config("spark.sql.session.timeZone", "UTC")
            .config("spark.sql.streaming.stateStore.providerClass",
                    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
            .config("spark.sql.variant.allowDuplicateKeys", "true")  # of repeated fields in a payload the last counts
            .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
            .config("spark.sql.adaptive.enabled", "true")
            .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
            .config("spark.sql.adaptive.skewJoin.enabled", "true")
            .config("spark.sql.execution.arrow.pyspark.enabled", "true")
            .config("spark.ui.enabled", "false")
            .getOrCreate())


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for lineage cuts and job state.

    Uses the cluster's ``spark.checkpoint.dir`` when it is set. A local run without it gets a private temporary folder;
    on a cluster executors could not see such a folder, so the setting is required there.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="tidewatch-ckpt-")
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir()


def materialize(df):
    """Write ``df`` to the shared checkpoint folder and continue from the written copy.

    Cuts lineage at a job's stage boundary: later steps that read the table
    several times scan the written copy instead of re-running its plan, and a
    lost executor does not send the job back to the raw input.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
