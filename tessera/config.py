"""Where the library keeps the files it writes, and session helpers.

Jobs that write intermediate or result tables put them under the folder
named by ``spark.checkpoint.dir``: on a cluster that is shared storage
every executor can reach. Only on a local master, and only when the
setting is absent, does the library pick a private folder itself.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def work_root(spark: SparkSession) -> str:
    """Return the shared folder for work files, from ``spark.checkpoint.dir``."""
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if root:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_KEY} to a folder on shared storage before running jobs that write"
        )
    root = tempfile.mkdtemp(prefix="tessera-")
    spark.conf.set(CHECKPOINT_KEY, root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, empty folder for one run of ``name`` under the work root."""
    return f"{work_root(spark)}/tessera/{name}/{uuid.uuid4().hex}"


def build_session(
    master: str = "local[*]", shuffle_partitions: int = 8, app: str = "tessera", driver_memory: str = "16g"
) -> SparkSession:
    """A session with the settings the library assumes: UTC session zone and AQE on.

    ``driver_memory`` only takes effect when this call starts the JVM; in
    local mode the driver's heap is the executors' heap.

    The session zone only matters for displaying instants; every date the
    library derives from epoch seconds is computed in UTC explicitly.
    """
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
