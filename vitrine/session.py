"""Spark session settings and the shared work folder.

Every job in this package is a plain DataFrame plan; the session decides how it
runs. ``build_session`` gives the settings the jobs are tuned for: adaptive
query execution (runtime coalescing, skew-join splitting and broadcast
conversion), UTC as the session time zone (money dates and month buckets are
UTC), and no web UI.

Jobs that write tables or streaming checkpoints need a folder that every
executor can reach. ``work_dir`` reads it from the session (the folder named by
``spark.checkpoint.dir`` / ``SparkContext.setCheckpointDir``, else the table
warehouse) rather than inventing a machine-local one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs rely on; callers may override any of them.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "vitrine",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or get) a session with the package's default settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder configured for this application, if any."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    return spark.conf.get("spark.checkpoint.dir", None) or None


def shared_root(spark: SparkSession) -> str:
    """The application's shared folder for tables and checkpoints.

    The checkpoint folder when one is configured, else the session's table
    warehouse (``spark.sql.warehouse.dir``), which a cluster points at shared
    storage as well.
    """
    root = checkpoint_dir(spark) or spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared root for one job run.

    Each call names a new sub-folder, so runs never read or clobber each
    other's output.
    """
    return f"{shared_root(spark)}/vitrine-{purpose}-{uuid.uuid4().hex[:12]}"


def reusable(df: DataFrame) -> DataFrame:
    """``df`` computed once for several consumers, with its lineage cut.

    With a checkpoint folder configured the rows are written there
    (``checkpoint``), so they survive lost executors and hold no executor
    memory; without one they are persisted (memory, spilling to disk).
    """
    if df.sparkSession.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    return df.persist()
