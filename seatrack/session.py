"""Session helpers: the UTC clock and the shared folder for checkpoints and written tables."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def utc(spark: SparkSession) -> SparkSession:
    """Pin the session clock to UTC; all times of the system are UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Only a local session without that setting gets a fresh scratch folder of its
    own; a cluster session without it is a configuration error, because a
    machine-local folder does not survive the loss of an executor.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for this cluster")
    root = tempfile.mkdtemp(prefix="seatrack-ckpt-")
    sc.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return sc.getCheckpointDir() or root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the checkpoint root for one run of one job."""
    return os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def materialize(df):
    """Write a derived table to the checkpoint folder and continue from the written copy.

    Used where one derived table (for example the active vessels of a scoring run)
    feeds many branches of a plan: it is computed once, in one job, and the
    lineage is cut, so a lost executor rereads the written files rather than
    recomputing from the raw scans.  Parquet keeps the copy columnar, so later
    steps prune its columns and push filters into its scan.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "table")
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
