"""Daily page ingestion: extract ratings from newly arrived stored pages only.

A file source remembers which files it has processed (in the checkpoint) and
the Parquet file sink commits each batch atomically in its metadata log, so
rerunning with no new files adds nothing and a restart neither skips nor
repeats a file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..operators.pages import OBSERVATION_COLUMNS, extract_ratings
from ..sources.schemas import PRODUCT_PAGES
from .common import file_stream, run_available

OBSERVATIONS = T.StructType([
    T.StructField("page_id", T.LongType()), T.StructField("name", T.StringType()),
    T.StructField("current_rating", T.StringType()), T.StructField("total_votes", T.StringType()),
    T.StructField("source_url", T.StringType()), T.StructField("scraped_at", T.StringType()),
])


def ingest_pages(spark: SparkSession, source: str, sink: str, checkpoint: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Append observations of pages in files not yet processed to the Parquet folder ``sink``.

    Returns everything the sink holds after the run.
    """
    pages = file_stream(spark, source, PRODUCT_PAGES, max_files_per_trigger)
    observations = extract_ratings(pages).select(*OBSERVATION_COLUMNS)
    run_available(observations.writeStream.format("parquet").option("path", sink).outputMode("append"), checkpoint)
    return spark.read.schema(OBSERVATIONS).parquet(sink)
