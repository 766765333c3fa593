"""Session helpers: a local session for command-line use and tests, and
shared scratch folders for jobs that write intermediate tables or files.

Jobs that must cut lineage or write side outputs place them below the folder
named by ``spark.checkpoint.dir``.  On a cluster that setting must point at
shared storage (HDFS, S3, ...); it is only filled in with a local temporary
folder when the session runs in local mode and the setting is absent.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import PySparkRuntimeError
from pyspark.sql import SparkSession


def local_session(cores: str = "*", shuffle_partitions: int = 8, app_name: str = "ledgercube") -> SparkSession:
    """A local session with the settings the jobs are tuned for."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def configured_session(master: str | None = None) -> SparkSession:
    """The session as submitted or configured; a local one only where neither
    ``master`` nor any configuration names a master."""
    if master:
        return SparkSession.builder.master(master).getOrCreate()
    try:
        return SparkSession.builder.getOrCreate()
    except PySparkRuntimeError as error:
        if error.getCondition() != "MASTER_URL_NOT_SET":
            raise
        return local_session()


def scratch_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables, from ``spark.checkpoint.dir``.

    The session's checkpoint folder is also set, so ``DataFrame.checkpoint``
    writes to the same place.  Outside local mode an unset folder is an error:
    a machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage so that "
                "intermediate tables survive the loss of an executor"
            )
        root = tempfile.mkdtemp(prefix="ledgercube-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder below the scratch root (not created yet)."""
    return f"{scratch_root(spark)}/ledgercube/{name}-{uuid.uuid4().hex[:12]}"
