"""Session settings the jobs rely on, and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"
# Shuffled bytes that one task takes. Ordered histories fill many times that in memory.
PARTITION_SIZE = "16m"
PARTITION_SIZE_SETTING = "spark.flowmetrics.partitionSize"


def use_utc(spark: SparkSession) -> None:
    """All dates, weeks and months of the marts are UTC calendar values."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def bound_partitions(spark: SparkSession) -> None:
    """Keep what one task sorts small, however large the tables are."""
    size = spark.conf.get(PARTITION_SIZE_SETTING, PARTITION_SIZE)
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", size)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name storage every executor can reach. Only a
    local session without it gets a fresh private folder, as tests do.
    """
    sc = spark.sparkContext
    root = spark.conf.get(_CHECKPOINT_KEY, None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {_CHECKPOINT_KEY} to a shared folder for this cluster")
        root = tempfile.mkdtemp(prefix="flowmetrics-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder under the shared checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/{purpose}/{uuid.uuid4().hex}"
