"""Spark session settings and the shared working folder of the jobs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# SQL settings the operators rely on. Duplicate JSON keys keep their last
# value, as in the documents' producers; all times are UTC.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Manifests are flattened by a recursive query, whatever their number and depth.
    "spark.sql.cteRecursionRowLimit": "-1",
    "spark.sql.cteRecursionLevelLimit": "-1",
    # Capture folders hold one or two files each. By default, Spark lists them with a task per folder.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
    # Manifests are small files. By default, Spark reads no more than 32 of them in a task.
    "spark.sql.files.openCostInBytes": "65536",
    # Rows kept for several uses take as many partitions as their size asks for, not one per shuffle partition.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}

# Settings for a good plan at scale; callers may override them.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # Size shuffle partitions by bytes (advisory 64 MB) rather than keeping the
    # default parallelism: large shuffles keep many partitions, tiny ones fold.
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.sql.parquet.filterPushdown": "true",
}


def ensure_conf(spark: SparkSession) -> SparkSession:
    """Apply the SQL settings the operators need to an existing session."""
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)
    return spark


def build_session(master: str | None = None, app_name: str = "capflow",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with capflow's settings (UI off)."""
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **REQUIRED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return ensure_conf(builder.getOrCreate())


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Read from ``spark.checkpoint.dir`` or the context's checkpoint folder. When
    neither is set (a local session, as in tests) a fresh local folder is
    created and registered, so lineage cuts and job outputs have a home.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        if not spark.sparkContext.master.startswith("local") or spark.sparkContext.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        configured = tempfile.mkdtemp(prefix="capflow-ckpt-")
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared checkpoint folder for one job run."""
    return f"{checkpoint_root(spark)}/capflow/{name}-{uuid.uuid4().hex[:12]}"
