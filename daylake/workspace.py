"""Where a job run keeps the lake tables it writes when the caller names no lake root.

The folder is taken from the session's `spark.checkpoint.dir`, which on a cluster names
shared storage every executor can reach. Only a local session without that setting gets
a folder of its own (and the setting is then filled in for it).
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; a local session without one gets a folder of its own."""
    sc = spark.sparkContext
    base = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if base:
        return base.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for job outputs")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="daylake-"))
    return sc.getCheckpointDir().rstrip("/")


def run_root(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the session's checkpoint folder."""
    return f"{checkpoint_root(spark)}/daylake/{name}-{uuid.uuid4().hex[:12]}/"
