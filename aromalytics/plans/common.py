"""Shared job plumbing: time zone, input reading and output folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..sources.tables import read_input
from ..session import job_output


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the session to UTC: every calendar day and timestamp text in the jobs is UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def inputs(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    prepare(spark)
    return [read_input(spark, data_dir, n) for n in names]


def output(spark: SparkSession, name: str, out_dir: str | None = None) -> str:
    return job_output(spark, name, out_dir)
