"""Intermediate tables shared by all executors, and the input tables of a data set."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playlytics.plans.workspace import fresh_subdir


def read_corpus_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One stored table (``documents``, ``pages``, ``embeddings``, ``labels``) of the data set in ``base_dir``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once under the session's shared folder and read back.

    Cuts the lineage: work before it is not repeated when an executor is lost
    or when several later steps read the table.
    """
    path = fresh_subdir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
