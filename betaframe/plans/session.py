"""Where jobs keep the files they write.

Jobs write under the checkpoint folder the session names
(``spark.checkpoint.dir``), which a cluster points at shared storage so that
every executor and a restarted driver see the same files. Each job run takes
a fresh sub-folder, so runs never overwrite each other.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; raises when the session names none."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of job ``name`` under the checkpoint folder."""
    return f"{checkpoint_root(spark)}/betaframe/{name}-{uuid.uuid4().hex[:12]}"
