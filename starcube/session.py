"""Session settings and shared scratch locations.

Jobs that write intermediate or result files need a folder every executor
can reach. The cluster names one in ``spark.checkpoint.dir``; this module
reads it from the session and never falls back to a machine-local folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs are tuned for. Adaptive execution re-plans joins and
# shuffle partition counts from runtime sizes and splits skewed join
# partitions; broadcasting stays bounded by Spark's size threshold. On a
# large cluster set spark.sql.shuffle.partitions (or
# spark.sql.adaptive.coalescePartitions.initialPartitionNum) high enough
# that the largest shuffle, the credits, splits into partitions near the
# advisory size; adaptive execution merges the small ones.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 * 1024 * 1024),
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": str(10 * 1024 * 1024),
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "starcube",
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and scratch data."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that write scratch data need "
            "a folder shared by all executors")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``DataFrame.checkpoint`` at the configured shared folder."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder path under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/starcube/{label}-{uuid.uuid4().hex}"
