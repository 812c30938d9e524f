"""Streaming jobs over the input tables, each run to completion on what has arrived.

Outputs and checkpoints live under ``<output root>/streams/<job>/<source id>``,
one place per input location, so a rerun over the same source resumes its own
progress and different sources never share state.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from ..sources.tables import read_input, table_path
from ..streaming import pages, ratings, sentiment
from .common import output, prepare


def _source(data_dir: str, name: str) -> str:
    """Glob matching the table's file(s): a file source needs a folder or a glob, not a bare file."""
    path = table_path(data_dir, name)
    folder, _, file_name = path.rpartition("/")
    return f"{folder}/[{file_name[0]}]{file_name[1:]}"


def _places(spark: SparkSession, job: str, source: str, out_dir: str | None) -> tuple[str, str]:
    source_id = hashlib.sha1(source.encode()).hexdigest()[:12]
    root = f"{output(spark, 'streams/' + job, out_dir)}/{source_id}"
    return f"{root}/data", f"{root}/checkpoint"


def page_ingest_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Daily run: extract ratings from stored-page files not processed before; return all observations."""
    prepare(spark)
    source = _source(data_dir, "product_pages")
    sink, checkpoint = _places(spark, "page_ingest", source, out_dir)
    return pages.ingest_pages(spark, source, sink, checkpoint)


def sentiment_stream_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ingest the social log as a stream into the deduplicated log table; return the table."""
    prepare(spark)
    source = _source(data_dir, "sentiment_logs")
    sink, checkpoint = _places(spark, "sentiment_ingest", source, out_dir)
    return sentiment.ingest_sentiment(spark, source, sink, checkpoint)


def sentiment_stream_daily(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Streaming daily high-sentiment posts and mentions per brand; return the daily table."""
    prepare(spark)
    source = _source(data_dir, "sentiment_logs")
    sink, checkpoint = _places(spark, "sentiment_daily", source, out_dir)
    return sentiment.daily_high_sentiment(spark, source, sink, checkpoint)


def rating_refresh_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply scraped observations to the catalogue as they arrive; return the refreshed catalogue."""
    prepare(spark)
    source = _source(data_dir, "rating_observations")
    state, checkpoint = _places(spark, "rating_refresh", source, out_dir)
    return ratings.refresh_ratings_stream(spark, read_input(spark, data_dir, "perfumes"), source, state, checkpoint)
