"""Spark session construction and the shared working folder.

Every job that cuts lineage or keeps intermediate tables (streaming
checkpoints, saved models, checkpointed positions) writes below the folder
the cluster names in ``spark.checkpoint.dir``.  On a cluster that setting
must point at shared storage; only a local session without the setting gets
a private folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
METHOD_LIMIT_CONF = "spark.sql.codegen.hugeMethodLimit"
#: The JVM only interprets methods of more bytes than this, however often they run.
METHOD_LIMIT = 8000


def build_session(master: str | None = None, app_name: str = "sunlit",
                  shuffle_partitions: int | None = None,
                  driver_memory: str = "16g") -> SparkSession:
    """Create (or reuse) a session tuned for the readings jobs.

    AQE stays on so that shuffle partitions are coalesced and skewed joins
    split at run time; the session time zone is UTC because every timestamp
    in the data is UTC.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", driver_memory)
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def compile_in_parts(spark: SparkSession) -> None:
    """Have Spark compile long projections in several methods, which the JVM can then optimise.

    By default a whole stage is one method of up to 64 KB; rows pass through
    one of over 8000 bytes several times more slowly.  A lower limit stays.
    """
    if int(spark.conf.get(METHOD_LIMIT_CONF)) > METHOD_LIMIT:
        spark.conf.set(METHOD_LIMIT_CONF, METHOD_LIMIT)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and intermediate tables.

    Reads ``spark.checkpoint.dir`` (or a directory already set on the
    SparkContext).  Only a local session with neither gets a fresh private
    folder; a cluster session without the setting is an error, because a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        try:
            configured = spark.conf.get(CHECKPOINT_CONF)
        except Exception:
            configured = None
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not _is_local(spark):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at shared storage before running jobs")
    local = tempfile.mkdtemp(prefix="sunlit-ckpt-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder below the checkpoint root."""
    root = checkpoint_root(spark)
    path = f"{root.rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"
    if path.startswith("file:"):
        os.makedirs(path[len("file:"):], exist_ok=True)
    elif "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path
