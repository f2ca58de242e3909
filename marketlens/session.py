"""Spark session settings the jobs rely on.

Timestamps in the marketplace tables carry no zone.  The jobs keep them as
``timestamp_ntz`` and pin the session zone to UTC so that hour differences
never shift on a daylight-saving day.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

#: Settings every job session should carry.  Adaptive execution re-plans
#: joins and coalesces small shuffle partitions at run time, and its skew-join
#: handling splits the partitions of hot keys (one seller holds a tenth of all
#: order lines).
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "marketlens",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with :data:`DEFAULT_CONF` plus ``conf`` applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    It comes from ``spark.checkpoint.dir`` (or the context's checkpoint
    directory).  Jobs use it to cut lineage and as the default home of their
    work tables, so it must be storage every executor can reach.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(for example an HDFS or object-store folder) before running jobs "
            "that checkpoint or keep work tables")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder under :func:`checkpoint_root` for one run of ``job``."""
    return f"{checkpoint_root(spark)}/marketlens/{job}/{uuid.uuid4().hex}"
