"""Session settings and shared scratch folders.

Jobs write intermediate and output tables under the folder the cluster names
in ``spark.checkpoint.dir``, which is shared by all executors. Only when a
session has none (a local test session) is a private folder created for it.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are designed for; AQE re-plans joins and partition counts
# from measured sizes and splits skewed shuffle partitions.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # running aggregates keyed by request id hold large state: keep it in RocksDB
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}

# Starting points for a large cluster: many shuffle partitions that AQE
# coalesces to ~256 MB each, and 256 MB input splits.
CLUSTER_CONF = {
    "spark.sql.shuffle.partitions": "8000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, **conf) -> SparkSession:
    """A session with the recommended settings (for local runs and tests)."""
    builder = (
        SparkSession.builder.master(master)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for k, v in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder. A local session without one gets a private folder.

    On a cluster, executors could not see each other's files in such a folder, so
    there ``spark.checkpoint.dir`` must be set.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured and not re.match(r"local(\[|$)", sc.master):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    sc.setCheckpointDir(configured or tempfile.mkdtemp(prefix="reqlake-checkpoints-"))
    return sc.getCheckpointDir().rstrip("/")


def scratch_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one run of a job, under the checkpoint folder."""
    return f"{checkpoint_root(spark)}/reqlake/{name}-{uuid.uuid4().hex}"
