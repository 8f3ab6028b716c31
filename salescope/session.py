"""Session helpers: a tuned session for local use and the shared folder for durable intermediates."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs rely on: adaptive execution re-plans joins at run time from measured
# shuffle sizes (broadcasting a side only when it proves small, splitting skewed partitions)
# and coalesces small shuffle partitions; streaming state lives in RocksDB, off the JVM heap.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app_name: str = "salescope", shuffle_partitions: int = 8, conf: dict[str, str] | None = None) -> SparkSession:
    """A session with the recommended settings; on a cluster pass the cluster's master."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in {**RECOMMENDED_CONF, "spark.sql.shuffle.partitions": str(shuffle_partitions), **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints (``spark.checkpoint.dir``).

    Every executor must see it, so durable intermediates and job outputs that have no
    location of their own live under it. The configured folder is preferred over the
    context's own checkpoint folder (which Spark makes unique per application), so that a
    later session finds earlier outputs and streaming progress. Raises when neither is set.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; configure a shared checkpoint folder for this session")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
    return root.rstrip("/")


def shared_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint root, unique to this call."""
    return f"{checkpoint_root(spark)}/salescope/{name}-{uuid.uuid4().hex[:12]}"
