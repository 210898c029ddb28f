"""Session settings and the shared work folder of a job.

Every job reads instants as UTC and writes its intermediate tables, stream
checkpoints and sinks under the folder the cluster names in
``spark.checkpoint.dir``.  Only a local session without that setting gets a
fresh temporary folder, so tests can run anywhere.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def prepare(spark: SparkSession) -> SparkSession:
    """Set the session options every job relies on.

    Instants are stored as UTC and days are UTC days, so the session zone is
    UTC.  A message with a repeated JSON member must not stop a job, so map
    keys keep the last value instead of raising.  The decoder's generated
    methods can exceed 8000 bytes of bytecode, beyond which the JVM only
    interprets them; with this limit Spark splits them instead.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.mapKeyDedupPolicy", "LAST_WIN")
    spark.conf.set("spark.sql.codegen.hugeMethodLimit", "8000")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Uses ``spark.checkpoint.dir`` (or the context's checkpoint folder).  A
    local session without one gets a new temporary folder, which is then set
    as the session's checkpoint folder; a cluster session must name one.
    """
    configured = spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(f"set {CHECKPOINT_KEY} to a folder every executor can reach")
    folder = tempfile.mkdtemp(prefix="wattline-")
    spark.sparkContext.setCheckpointDir(folder)
    spark.conf.set(CHECKPOINT_KEY, folder)
    return spark.sparkContext.getCheckpointDir() or folder


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unused folder below the work root for one run of a job."""
    root = work_root(spark)
    if root.startswith("file:"):
        root = root[len("file:"):]
    return os.path.join(root, "wattline", f"{name}-{uuid.uuid4().hex[:12]}")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether the file or folder exists in whatever store holds it."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller made in this run."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)
