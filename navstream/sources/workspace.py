"""The shared folder where jobs keep checkpoints and intermediate tables.

On a cluster this is the folder named by ``spark.checkpoint.dir``, which every
executor can reach.  Jobs read it from the session and never fall back to a
machine-local temporary folder.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder for this session."""
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder for their state")
    return root


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A folder name under the shared root that no earlier run used."""
    return os.path.join(shared_root(spark), f"{label}-{uuid.uuid4().hex}")
