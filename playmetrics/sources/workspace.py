"""Where jobs write: folders inside the cluster's shared checkpoint directory.

The shared folder is read from the session (``spark.checkpoint.dir`` or the
context's checkpoint directory).  Only a local-mode session without one gets a
fresh private folder, so a laptop or test run works out of the box; a cluster
session without a shared folder is refused rather than writing to a
machine-local path that other executors cannot see.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_folder(spark: SparkSession) -> str:
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="playmetrics-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def job_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of job ``name``."""
    return f"{shared_folder(spark)}/playmetrics/{name}-{uuid.uuid4().hex[:12]}"
