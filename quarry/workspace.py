"""Where jobs keep the files and tables they write.

Jobs that write (round trips, saved tables, stream checkpoints) put their output under the shared folder the
cluster names in ``spark.checkpoint.dir``, so every executor can reach it and it survives the loss of one.
Each run takes a fresh, uniquely named sub-folder; nothing is ever written over an existing path.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, without a trailing slash."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "No shared folder configured: set spark.checkpoint.dir (or SparkContext.setCheckpointDir) "
            "to a location every executor can read and write"
        )
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, not yet existing folder under the shared root, named after ``label``."""
    return f"{shared_root(spark)}/quarry/{label}-{uuid.uuid4().hex[:12]}"


def saved(frame: DataFrame, label: str) -> DataFrame:
    """``frame`` written to a new folder under the shared root and read back. What follows starts from those files, so a
    lost executor costs no earlier work and plans stay short."""
    path = fresh_dir(frame.sparkSession, label)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def table_path(data_dir: str, name: str) -> str:
    """Path of the Parquet data set ``name`` inside a folder of tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"
