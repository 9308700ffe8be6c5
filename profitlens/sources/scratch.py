"""The shared folder in which jobs keep progress and intermediate tables.

On a cluster it must be a folder every executor reaches (a distributed file
system or object store). It is taken from ``spark.checkpoint.dir`` or the
context's checkpoint folder; the library never picks a machine-local folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_work_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; an error when none is set."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        try:
            folder = spark.sparkContext.getCheckpointDir()
        except Exception:  # Spark Connect sessions have no SparkContext
            folder = None
    if not folder:
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by all executors; "
            "streaming progress and intermediate tables are kept there"
        )
    return folder.rstrip("/")


def fresh_work_path(spark: SparkSession, label: str) -> str:
    """A new, unused path under the shared folder for one run's output."""
    return f"{shared_work_dir(spark)}/{label}-{uuid.uuid4().hex}"
