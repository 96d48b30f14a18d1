"""Session helpers: recommended configuration and shared storage location."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Settings the jobs are designed around. AQE re-plans joins from runtime sizes
# (broadcasting a side only once its measured size is under the threshold),
# coalesces small shuffle partitions and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split a join partition once it is 5x the median and over 64 MB, so a
    # hot customer or product is spread over several tasks.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64MB",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "strata",
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended configuration."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def side_by_side(step: Callable, items: Iterable) -> list:
    """The results of ``step`` for every item, run at the same time, so that the cores
    one small job leaves idle serve the others. If any fail, the first one's error is
    raised once all have ended."""
    items = list(items)
    inherit = inheritable_thread_target(SparkSession.active())
    with ThreadPoolExecutor(max(1, len(items))) as pool:
        running = [pool.submit(inherit(step), item) for item in items]
    return [r.result() for r in running]


def storage_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job storage.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint directory
    when it was set programmatically). Jobs write their tables, stream
    checkpoints and models below it, so every executor can reach them.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example an HDFS or object-store path) before running jobs")
    return root.rstrip("/")


def new_workspace(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder below the storage root for one run."""
    return f"{storage_root(spark)}/strata/{name}-{uuid.uuid4().hex[:12]}"
