"""Session-level helpers: shared work folders and Spark settings the jobs rely on."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """Return the cluster's shared folder for lineage cuts and intermediate tables.

    The folder named by ``spark.checkpoint.dir`` (or set on the SparkContext)
    is used.  Only a local session without one gets a private temporary
    folder, so that tests and single-machine runs work out of the box; on a
    cluster an unset checkpoint folder is an error, because a machine-local
    folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            sc.setCheckpointDir(root)
            root = sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder on a cluster")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerline-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, never reused folder under the shared root for one job run."""
    return f"{shared_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
