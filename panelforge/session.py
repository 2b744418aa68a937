"""Session helpers: a tuned local session for tests and benchmarks, and the
shared work folder used for checkpoints, streaming state and job outputs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "panelforge") -> SparkSession:
    """Create (or reuse) a session with adaptive execution on and the UI off.

    On a cluster the session is normally created by the launcher; this helper
    only fills in settings that matter for correctness (UTC session time zone)
    and sensible defaults for small local runs.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", os.environ.get("PANELFORGE_DRIVER_MEMORY", "8g"))
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """Folder shared by all executors for checkpoints and job outputs.

    Uses the cluster's ``spark.checkpoint.dir`` when the session names one. If
    it is unset, a local session gets a fresh folder of its own; on a cluster
    that would scatter the files over its machines, so there it is an error.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(conf_dir)
        return conf_dir.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master
    if master != "local" and not master.startswith("local["):
        raise RuntimeError("Set spark.checkpoint.dir to a folder that all executors share")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="panelforge-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def job_dir(spark: SparkSession, name: str) -> str:
    """The lasting folder of one job, which holds the versions of its outputs."""
    return f"{shared_dir(spark)}/{name}"


def fresh_subdir(spark: SparkSession, name: str) -> str:
    """A new, unique path under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str = "stored") -> DataFrame:
    """``df`` written as a table under the shared folder and read back. Later
    steps read only the columns they need and never repeat the work behind it."""
    path = fresh_subdir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
