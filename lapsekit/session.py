"""Spark session helpers: building a session and locating shared folders.

Jobs that cut lineage or write intermediate tables put them under the
cluster's shared checkpoint folder (``spark.checkpoint.dir``). A folder of our
own is created only when the session names none, as in local runs and tests.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

STORE_CONF = "lapsekit.store.dir"


def build_session(app_name: str = "lapsekit", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with adaptive execution on and the web UI off."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        # Checkpoints this run made are removed once no longer referenced.
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The reliable checkpoint folder of the session, set up if missing."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("on a cluster, set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="lapsekit-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def store_dir(spark: SparkSession) -> str:
    """Root folder for tables the jobs write when no output path is given."""
    configured = spark.conf.get(STORE_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/lapsekit-store"


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one run of a job, under the store root."""
    return f"{store_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
