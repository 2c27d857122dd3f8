"""Session helpers: the shared work folder and a session builder for the CLI."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from the session.

    Streams keep their checkpoints and results under it, and iterative jobs
    cut lineage there.  It must be set (``spark.checkpoint.dir`` or
    ``SparkContext.setCheckpointDir``); the library never invents a local one."""
    d = spark.sparkContext.getCheckpointDir()
    if not d:
        d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        raise RuntimeError(
            "no checkpoint folder: set spark.checkpoint.dir to a folder shared by the cluster"
        )
    return d.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/moodmill/{name}/{uuid.uuid4().hex}"


def build_session(app: str = "moodmill", master: str | None = None) -> SparkSession:
    """A session with the settings the jobs are written for: UTC time and
    adaptive execution (partition coalescing and skew-join splitting)."""
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    return (
        b.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .getOrCreate()
    )
