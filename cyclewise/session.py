"""Session helpers: a shared work folder for job outputs and lineage cuts."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Job outputs (curated tables, model stores, stream checkpoints) live under
    it so that every executor sees them. Only when no folder is configured,
    as in a local session, a private temporary folder is created and set.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="cyclewise-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return root.rstrip("/")


def checkpoint(df):
    """Cut ``df``'s lineage by writing it to the shared checkpoint folder."""
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the work root for one run of one job."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def builder(app: str = "cyclewise", master: str | None = None):
    """Session builder with the settings the jobs are written for."""
    b = (
        SparkSession.builder.appName(app)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    if master:
        b = b.master(master)
    return b


def run_id() -> str:
    return uuid.uuid4().hex[:12]
