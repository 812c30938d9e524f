"""Stored product pages: rating extraction, layout-breakage and fetch-health reports.

Extraction is the one step Spark's built-ins cannot express (an HTML tree
walk), so it runs as a vectorised pandas UDF over Arrow batches of pages;
everything around it (status filter, stamping, grouping) stays in Spark SQL.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import url_key, utc_date
from ..functions import html as _html
from ..functions.html import extract_fields

# Ship the extractor with the UDF so executors need not have this package installed.
cloudpickle.register_pickle_by_value(_html)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EXTRACTED = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("current_rating", T.StringType()),
    T.StructField("total_votes", T.StringType()),
    T.StructField("has_rating", T.BooleanType()),
    T.StructField("has_name", T.BooleanType()),
])
OBSERVATION_COLUMNS = ["page_id", "name", "current_rating", "total_votes", "source_url", "scraped_at"]


@F.pandas_udf(EXTRACTED)
def extract_page_fields(html: pd.Series) -> pd.DataFrame:
    """Name, rating, votes and presence flags of each page (see ``functions.html``)."""
    rows = [extract_fields(h) for h in html]
    return pd.DataFrame(rows, columns=["name", "current_rating", "total_votes", "has_rating", "has_name"])


def successful_pages(pages: DataFrame) -> DataFrame:
    """Responses with status 200; other responses yield no record."""
    return pages.where(F.col("status_code") == 200)


def spread(df: DataFrame, partitions: int | None) -> DataFrame:
    """``df`` dealt over ``partitions`` for costly work on rows; as it is by default."""
    return df if partitions is None else df.repartition(partitions)


def stamp_observation(pages: DataFrame) -> DataFrame:
    """Add ``source_url`` (the fetched URL) and ``scraped_at`` (fetch time as UTC 'yyyy-MM-dd HH:mm:ss')."""
    fetched = F.col("fetched_at") if "fetched_at" in pages.columns else F.current_timestamp()
    return (pages.withColumn("source_url", F.col("url"))
            .withColumn("scraped_at", F.date_format(fetched, "yyyy-MM-dd HH:mm:ss")))


def extract_ratings(pages: DataFrame, partitions: int | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """One observation per successful page: name, rating, votes, URL and fetch time.

    Values stay text exactly as on the page ('23,259' stays '23,259');
    ``scraped_at`` is the UTC fetch time as 'yyyy-MM-dd HH:mm:ss'. ``keep`` names
    further page columns (of ``url`` and ``fetched_at``) to carry along.
    """
    ok = (spread(successful_pages(pages), partitions)
          .select("page_id", "url", "fetched_at", extract_page_fields("html").alias("f")))
    return stamp_observation(ok).select("page_id", "f.name", "f.current_rating", "f.total_votes", "source_url",
                                        "scraped_at", *keep)


def page_layout_breakage(pages: DataFrame, partitions: int | None = None) -> DataFrame:
    """Per UTC fetch day: successful pages and how many lack a rating or a name."""
    flags = spread(successful_pages(pages), partitions).select(utc_date("fetched_at").alias("fetch_date"),
                                                               extract_page_fields("html").alias("f"))
    return (flags.groupBy("fetch_date")
            .agg(F.count(F.lit(1)).alias("page_count"),
                 F.count(F.when(~F.col("f.has_rating"), 1)).alias("no_rating_count"),
                 F.count(F.when(~F.col("f.has_name"), 1)).alias("no_name_count"))
            .withColumn("breakage_share", F.col("no_rating_count") / F.col("page_count")))


def page_fetch_outcomes(pages: DataFrame) -> DataFrame:
    """Per UTC fetch day and HTTP status: pages and distinct URLs (query strings count)."""
    return (pages.groupBy(utc_date("fetched_at").alias("fetch_date"), "status_code")
            .agg(F.count(F.lit(1)).alias("page_count"), F.count_distinct("url").alias("url_count")))


def latest_successful_pages(pages: DataFrame) -> DataFrame:
    """Per URL without query string: the latest successful fetch (ties: higher page id) and fetch count."""
    return (successful_pages(pages)
            .groupBy(url_key("url").alias("url_key"))
            .agg(F.max(F.struct("fetched_at", "page_id")).alias("best"), F.count(F.lit(1)).alias("fetch_count"))
            .select("url_key", F.col("best.page_id").alias("page_id"), F.col("best.fetched_at").alias("fetched_at"),
                    "fetch_count"))
