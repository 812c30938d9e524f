"""Readers of the corpus tables, and copies on shared storage that cut lineage."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ..session import ensure_checkpoint_dir


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The corpus table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def shared_copy(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once below the session's checkpoint folder and return it as read from there.

    All executors reach that folder, so a lost executor costs a re-read and not a
    recomputation, and the planner sees the copy's real size when it picks a join.
    Each copy gets a folder of its own; the cluster's retention of that folder
    removes it.
    """
    spark = df.sparkSession
    path = f"{ensure_checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
