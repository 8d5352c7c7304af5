"""Session settings and the shared working folder.

Jobs that cut lineage, keep streaming checkpoints or stage sink snapshots
write below the cluster's shared checkpoint folder (``spark.checkpoint.dir``),
never into a machine-local temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs rely on: UTC wall clock for any timestamp display, AQE for
# runtime re-planning (partition coalescing and skew-join splitting).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Copy-removal state grows with the record count, so it lives in RocksDB
    # (off-heap, spills to local disk) rather than in JVM maps; changelog
    # checkpointing uploads only each batch's changes.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "topupwatch",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as named by the session.

    A cluster must name it (``spark.checkpoint.dir`` pointing at HDFS, S3 or a
    shared mount).  Only a local-mode session without one gets a fresh
    folder of its own, since there every task runs on this machine.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="topupwatch-")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
        return root
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder every executor "
        "can reach (HDFS, S3, a shared mount) before running jobs that "
        "checkpoint or stage tables")


def new_run_dir(spark: SparkSession, job_name: str) -> str:
    """A fresh folder for one run of a job below the shared root."""
    return f"{shared_root(spark)}/topupwatch/{job_name}-{uuid.uuid4().hex[:12]}"
