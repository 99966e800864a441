"""The shared folder where jobs keep checkpoints, stores and report outputs.

Jobs that write (report runs, keyed lookup tables, play stores, streaming
checkpoints) work under the folder the cluster names in
``spark.checkpoint.dir``, which every executor can reach.  It is read from the
session and never invented here: a job refuses to run without it rather than
fall back to a machine-local temporary folder.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs that write need a shared folder")
    return configured.rstrip("/")


def new_run_stamp() -> str:
    """A run stamp: wall-clock milliseconds, as the report folders are named."""
    return str(int(time.time() * 1000))


def fresh_subdir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path under the shared folder for one run of ``purpose``."""
    return f"{shared_dir(spark)}/{purpose}/{new_run_stamp()}-{uuid.uuid4().hex[:8]}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once under the shared folder and read back, so that later steps don't repeat its work."""
    path = fresh_subdir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
