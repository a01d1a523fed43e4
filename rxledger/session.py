"""Session helpers: a local session for development and the shared work folder.

On a cluster the session comes from the platform; jobs only read two settings
from it: ``spark.checkpoint.dir`` (a folder every executor can reach, used for
checkpoints and for tables a job writes between steps) and the session time
zone, which must be UTC so that months and timestamps agree everywhere.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def local_session(app: str = "rxledger", cores: int = 8, shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None, driver_memory: str = "16g") -> SparkSession:
    """A local session with the settings the jobs assume (AQE on, UTC, no UI)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
    )
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Raises when the session names none: writing to a machine-local folder would
    lose data when an executor goes away.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs that write need a shared folder")
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``SparkContext`` checkpoints at the shared root (for ``DataFrame.checkpoint``)."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_root(spark))


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created with ``fresh_dir`` (never a path from an argument or the data)."""
    root = shared_root(spark)
    if not path.startswith(root + "/"):
        raise ValueError(f"{path} is not a run folder under {root}")
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)
