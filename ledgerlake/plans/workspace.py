"""Where jobs keep what they write: a folder under the cluster's shared checkpoint directory.

On a cluster ``spark.checkpoint.dir`` names storage every executor can reach; jobs write their
tables, staging folders and stream checkpoints beneath it, never to a machine-local folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at storage shared by all executors")
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder for one run of a job."""
    return f"{shared_root(spark)}/ledgerlake/{label}-{uuid.uuid4().hex}"
