"""Session-level helpers: the shared work folder and recommended settings."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings a deployment should start from. Shuffle partitions and file split
# size must be sized to the cluster; these are the knobs the jobs rely on.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


_LOCAL_ROOT: str | None = None


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    Jobs keep their tables, staging snapshots and stream checkpoints under this
    folder, so it must be on storage every executor can reach. When the
    setting is missing and Spark runs in local mode (tests, notebooks), one
    temporary folder per process is used; on a cluster a missing setting is an
    error. The setting is static: give it when the session is built.
    """
    global _LOCAL_ROOT
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder (HDFS, S3, ...) "
            "that all executors can reach"
        )
    if _LOCAL_ROOT is None:
        _LOCAL_ROOT = tempfile.mkdtemp(prefix="klinika-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(_LOCAL_ROOT)
    return _LOCAL_ROOT


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path under the shared work folder for one run."""
    return f"{checkpoint_root(spark)}/{purpose}/{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` usable and return the folder it writes to."""
    sc = spark.sparkContext
    root = checkpoint_root(spark)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
