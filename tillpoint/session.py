"""Session helpers: a local session for development and the shared work folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession


def local_session(app_name: str = "tillpoint", cores: int = 8, shuffle_partitions: int = 8,
                  memory: str = "8g") -> SparkSession:
    """A local session with adaptive execution, no UI, UTC session time zone;
    ``memory`` is the heap of the single JVM (applies when it starts here)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.driver.memory", memory)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )


def work_root(spark: SparkSession) -> str:
    """Shared folder for tables written by the batch and streaming jobs.

    It is the cluster's ``spark.checkpoint.dir``. Only when that is unset and
    the session runs in local mode is a fresh temporary folder taken (and set
    as the checkpoint folder); on a cluster an unset value is an error, since a
    machine-local folder would not survive the loss of an executor.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    current = spark.sparkContext.getCheckpointDir()
    if configured and not current:
        spark.sparkContext.setCheckpointDir(configured)
    root = configured or current
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for tillpoint jobs")
    root = tempfile.mkdtemp(prefix="tillpoint-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir().rstrip("/")
