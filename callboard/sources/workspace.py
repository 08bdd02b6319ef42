"""Where jobs keep files between steps: the cluster's shared checkpoint folder.

Every path comes from ``spark.checkpoint.dir`` (or the SparkContext's
checkpoint directory), so executors on any machine see the same files. Each
job run takes a fresh sub-folder, so it never overwrites what another run reads.
"""

from __future__ import annotations

import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by the session.

    A session without one gets a new temporary folder only when it runs in
    local mode, where driver and executors share one machine; on a cluster
    this raises, because a machine-local folder would not be shared.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir()
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None)
    if not found and sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="callboard-"))
        found = sc.getCheckpointDir()
    if not found:
        raise RuntimeError(
            "set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a folder every executor can reach"
        )
    return found.rstrip("/")


def run_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder for one run of ``purpose``."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_dir(spark)}/callboard/{purpose}/{stamp}-{uuid.uuid4().hex[:12]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created in the same run."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)
