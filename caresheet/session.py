"""Spark session helpers: a configured builder and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(app_name: str = "caresheet", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Return a session configured for the reports.

    Adaptive execution stays on so that Spark coalesces small shuffles, turns
    joins against small lookups into broadcasts only after measuring them, and
    splits skewed join partitions (the walk-in placeholder patient owns a large
    share of appointments). The session time zone is UTC so that day arithmetic
    never depends on the machine running the job.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_root(spark: SparkSession) -> str:
    """Shared folder for job state (streaming checkpoints, landed tables, lineage cuts).

    It is the folder the cluster names in ``spark.checkpoint.dir`` (or the
    context's checkpoint directory). Only a local session with neither set gets
    a fresh private folder; a cluster session without one is an error, because
    a machine-local folder is invisible to the other executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        current = spark.sparkContext._jsc.sc().getCheckpointDir()
        if current.isDefined():
            root = current.get()
    if not root:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="caresheet-work-")
    if not spark.sparkContext._jsc.sc().getCheckpointDir().isDefined():
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared work root for one run of one job."""
    root = work_root(spark)
    return os.path.join(root, "caresheet", f"{purpose}-{uuid.uuid4().hex[:12]}")
