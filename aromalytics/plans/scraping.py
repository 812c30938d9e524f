"""Scraping jobs: page extraction, observation validation, rating refresh and scrape monitoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import nan_to_null
from ..operators import market
from ..operators import observations as obs
from ..operators import pages as pg
from ..sources import schemas
from ..sources.sinks import load_table, write_csv, write_parquet
from ..sources.tables import read_csv
from .catalog import CATALOG_TABLE
from .common import inputs, output

OBSERVATION_CSV_SCHEMA = T.StructType(
    [T.StructField("page_id", T.LongType())] + list(schemas.RATING_OBSERVATIONS.fields))


def page_rating_extract(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Extract name, rating and votes from every successful page; save as observation CSV.

    Returns the observations as read back from the CSV.
    """
    (pages,) = inputs(spark, data_dir, "product_pages")
    folder = write_csv(pg.extract_ratings(pages).select(*pg.OBSERVATION_COLUMNS),
                       output(spark, "page_observations", out_dir))
    return read_csv(spark, folder, OBSERVATION_CSV_SCHEMA)


def page_layout_breakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: share of successful pages where the rating (or name) can no longer be found."""
    (pages,) = inputs(spark, data_dir, "product_pages")
    return pg.page_layout_breakage(pages)


def page_fetch_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and HTTP status: pages and distinct URLs fetched."""
    (pages,) = inputs(spark, data_dir, "product_pages")
    return pg.page_fetch_outcomes(pages)


def latest_successful_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product-page URL (query string removed): its latest successful fetch."""
    (pages,) = inputs(spark, data_dir, "product_pages")
    return pg.latest_successful_pages(pages)


def observation_validation(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Type and validate scraper output; write unusable rows, raw, to a quarantine folder."""
    (observations,) = inputs(spark, data_dir, "rating_observations")
    path = output(spark, "observations", out_dir)
    write_parquet(obs.quarantined(observations), f"{path}/quarantine")
    write_parquet(obs.parse_observations(observations).where(F.col("is_valid"))
                  .select("product_id", "observed_at", "rating", "votes", "source_url"), f"{path}/valid")
    return obs.validated_observations(observations)


def rating_refresh(spark: SparkSession, data_dir: str, table: str = CATALOG_TABLE,
                   reload_catalog: bool = True) -> DataFrame:
    """Merge each product's latest valid observation into the catalogue table by product id.

    With ``reload_catalog`` the catalogue file is the base, so the job is repeatable; else
    the table is, where an older observation never replaces a newer one. The merged table
    is written once, so that readers see either the old or the refreshed catalogue.
    """
    perfumes, observations = inputs(spark, data_dir, "perfumes", "rating_observations")
    reload = reload_catalog or not spark.catalog.tableExists(table)
    current = perfumes if reload else spark.table(table)
    if "observed_at" not in current.columns:
        current = current.withColumn("observed_at", F.lit(None).cast("timestamp"))
    latest = obs.latest_valid_observation(observations).select("product_id", F.struct("rating", "votes", "observed_at").alias("new"))
    joined = current.join(latest, "product_id", "left").withColumn(
        "new", F.when(F.col("observed_at").isNull() | (F.col("new.observed_at") >= F.col("observed_at")), F.col("new")))
    updated = {"rating_value": F.coalesce("new.rating", nan_to_null("rating_value")),
               "rating_count": F.coalesce("new.votes", "rating_count"),
               "observed_at": F.coalesce("new.observed_at", "observed_at")}
    merged = load_table(joined.select(*[updated.get(c, F.col(c)).alias(c) for c in current.columns]), table)
    return merged.select("product_id", "brand", "perfume_name", "rating_value", "rating_count", "observed_at")


def daily_market_refresh(spark: SparkSession, data_dir: str, table: str = "market.refreshed_perfumes",
                         out_dir: str | None = None) -> DataFrame:
    """Daily run: ratings from the stored pages, into the catalogue, into a report per trend category.

    Saves the extracted ratings, the refreshed catalogue (a table) and the report, and returns the report.
    The catalogue file is the base of every run, so that a rerun gives the same outputs.
    """
    pages, perfumes = inputs(spark, data_dir, "product_pages", "perfumes")
    path = output(spark, "daily_market_refresh", out_dir)
    saved = spark.read.parquet(write_parquet(pg.extract_ratings(pages, keep=("url", "fetched_at")), f"{path}/observations"))
    refreshed = load_table(obs.refresh_from_pages(perfumes, saved), table)
    return spark.read.parquet(write_parquet(market.category_refresh_report(refreshed), f"{path}/report"))


def product_rating_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product and day: distinct valid observations and the day's last rating and votes."""
    (observations,) = inputs(spark, data_dir, "rating_observations")
    return obs.product_rating_history(observations)


def stale_products(spark: SparkSession, data_dir: str, max_age_days: int = 30) -> DataFrame:
    """Products to scrape next: no valid observation, or the latest is older than ``max_age_days``."""
    perfumes, observations = inputs(spark, data_dir, "perfumes", "rating_observations")
    return obs.stale_products(perfumes, observations, max_age_days)


def product_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: change between its first and latest valid scraped rating (0-5 scale)."""
    (observations,) = inputs(spark, data_dir, "rating_observations")
    return obs.product_rating_trend(observations)
