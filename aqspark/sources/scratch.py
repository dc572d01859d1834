"""Shared working folders for job outputs, checkpoints and stream progress.

On a cluster the shared folder is the one named by ``spark.checkpoint.dir``
(or already set on the SparkContext); it is read from the session, never
assumed. Only a local-mode session without that setting gets a fresh folder
of its own, which is then registered as the checkpoint directory.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, set up for local sessions if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder on the cluster")
    local = tempfile.mkdtemp(prefix="aqspark-")
    sc.setCheckpointDir(local)
    return (sc.getCheckpointDir() or local).rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder path under the shared root for one run's output."""
    return f"{shared_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def stored(frame: DataFrame, purpose: str) -> DataFrame:
    """``frame`` written to a fresh folder under the shared root, and read from there.

    For steps that repeat until done. A checkpoint would keep Spark's estimate
    of the frame's size, which a join multiplies: over many rounds its digits
    double each time, until the number alone fills the driver. Files are as
    large as they are.
    """
    path = new_work_dir(frame.sparkSession, purpose)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
