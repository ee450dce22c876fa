"""Session helpers: the shared working folder for checkpoints, models and streaming state."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession


def workspace_dir(spark: SparkSession) -> str:
    """Folder for lineage cuts, saved models and stream checkpoints.

    On a cluster this is the shared folder named by ``spark.checkpoint.dir``. When the setting is
    absent and the master is local (tests, a laptop), one folder below the system temporary folder
    serves every local session, so a model fitted by one process is loaded by the next; stored
    artifacts are keyed by their inputs and the library code, never by the process. On a cluster
    without the setting this raises, because a machine-local folder would not survive the loss of
    an executor.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/") + "/monthwise"
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/") + "/monthwise"
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = os.path.join(tempfile.gettempdir(), "monthwise-local")
    sc.setCheckpointDir(os.path.join(folder, "checkpoints"))
    return os.path.join(folder, "monthwise")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below the working folder."""
    return "/".join([workspace_dir(spark), *parts])


def cut_lineage(df):
    """Materialise ``df`` in the checkpoint folder so later stages and retries start from it.

    The checkpoint keeps the rows' partitioning, so joins and aggregates on the same keys downstream
    need no further shuffle.
    """
    workspace_dir(df.sparkSession)
    return df.checkpoint(eager=True)
