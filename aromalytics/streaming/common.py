"""Shared pieces of the streaming jobs: file sources, run-to-completion, table helpers."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter


def file_stream(spark: SparkSession, source: str, schema: T.StructType, max_files_per_trigger: int | None = None
                ) -> DataFrame:
    """Parquet files arriving under ``source`` (a folder, file or glob) as a stream with a declared schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def run_available(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process every file available now, in as many micro-batches as the source allows, then stop.

    Progress is kept in ``checkpoint``: a later run, or a restart after a
    failure, resumes after the last committed batch.
    """
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")


def read_if_exists(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame | None:
    """The Parquet data at ``path``, or None when nothing has been written there yet."""
    try:
        reader = spark.read.schema(schema) if schema is not None else spark.read
        df = reader.parquet(path)
        df.schema  # resolves the path
        return df
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None
