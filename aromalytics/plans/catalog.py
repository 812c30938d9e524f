"""Catalogue jobs: loading, lookups, cleaning and profiling."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import nan_to_null
from ..operators import alternatives, catalog, clusters, market, matching, page_index, segments, spelling
from ..sources.sinks import load_table, write_json_lines, write_parquet
from ..sources import schemas
from ..sources.tables import read_csv, read_input
from ..session import ensure_checkpoint_dir
from .common import inputs, output, prepare

CATALOG_TABLE = "market.perfumes"


def catalog_ingest(spark: SparkSession, data_dir: str, table: str = CATALOG_TABLE,
                   csv_path: str | None = None) -> DataFrame:
    """Load the catalogue file (declared schema) into the catalogue table, replacing its contents.

    Reads ``perfumes.parquet`` from ``data_dir``, or the CSV file or folder
    ``csv_path`` when given (header row, quoted fields, same columns). NaN
    ratings are stored as NULL; text is kept exactly as delivered.
    """
    prepare(spark)
    if csv_path:
        perfumes = read_csv(spark, csv_path, schemas.PERFUMES)
    else:
        perfumes = read_input(spark, data_dir, "perfumes")
    return load_table(perfumes.withColumn("rating_value", nan_to_null("rating_value")), table)


def analytics_database_setup(spark: SparkSession, data_dir: str, database: str = "market") -> DataFrame:
    """Load catalogue and keyword table, create the stored trend view; return each object's row count.

    Running it again replaces the contents of both tables.
    """
    (trends,) = inputs(spark, data_dir, "trend_features")
    catalog_ingest(spark, data_dir, f"{database}.perfumes")
    load_table(trends, f"{database}.trend_features")
    market.create_trend_view(spark, f"{database}.v_perfume_market_trends", f"{database}.perfumes")
    objects = {"perfumes": "table", "trend_features": "table", "v_perfume_market_trends": "view"}
    return reduce(DataFrame.unionAll, [
        spark.table(f"{database}.{name}").agg(F.count("*").alias("row_count"))
        .select(F.lit(name).alias("object_name"), F.lit(kind).alias("object_type"), "row_count")
        for name, kind in objects.items()])


def list_products_page(spark: SparkSession, data_dir: str, page: int = 2, limit: int = 10,
                       brand: str | None = None) -> DataFrame:
    """One page of the product list (optionally one brand) as a single envelope row."""
    (perfumes,) = inputs(spark, data_dir, "perfumes")
    return catalog.list_products_page(perfumes, page, limit, brand)


def product_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """The name lookup table: per lower-cased name, its lowest-id product's columns."""
    (perfumes,) = inputs(spark, data_dir, "perfumes")
    return catalog.product_detail(perfumes)


def trend_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """The category lookup table: per trend category, its lowest-id product."""
    (perfumes,) = inputs(spark, data_dir, "perfumes")
    return catalog.trend_detail(perfumes)


def list_trends_json(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every trend-view row as a JSON line (explicit nulls); return (product_id, record)."""
    (perfumes,) = inputs(spark, data_dir, "perfumes")
    records = catalog.trend_records(perfumes)
    path = output(spark, "trend_records", out_dir)
    written = spark.read.parquet(write_parquet(records, f"{path}/by_product"))
    write_json_lines(written, f"{path}/json", column="record")
    return written


def catalog_cleanup(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the cleaned catalogue (one 0-5 rating scale, repeated listings merged) and return it."""
    (perfumes,) = inputs(spark, data_dir, "perfumes")
    folder = write_parquet(catalog.deduplicate_products(perfumes), output(spark, "catalog_clean", out_dir))
    return spark.read.parquet(folder)


def catalog_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per catalogue column: rows, missing values and distinct values."""
    (perfumes,) = inputs(spark, data_dir, "perfumes")
    return catalog.catalog_quality_report(perfumes)


def brand_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per brand key: canonical spelling, number of spellings and products."""
    (perfumes,) = inputs(spark, data_dir, "perfumes")
    return catalog.brand_name_variants(perfumes)


def product_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listing: the cluster of listings describing the same product (links followed transitively)."""
    perfumes, observations = inputs(spark, data_dir, "perfumes", "rating_observations")
    ensure_checkpoint_dir(spark)
    return clusters.product_duplicate_clusters(perfumes, observations)


def heading_catalog_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per distinct scraped page heading: the catalogue listing it names, by name and brand."""
    observations, perfumes = inputs(spark, data_dir, "rating_observations", "perfumes")
    return matching.heading_catalog_match(observations, perfumes)


def product_alternatives(spark: SparkSession, data_dir: str, table: str = "market.product_alternatives") -> DataFrame:
    """Per product, the five products of other brands with the most similar accords; stored as a table."""
    (perfumes,) = inputs(spark, data_dir, "perfumes")
    return load_table(alternatives.product_alternatives(perfumes), table)


def oud_product_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Oud products in four market segments by rating and votes."""
    (perfumes,) = inputs(spark, data_dir, "perfumes")
    return segments.oud_product_clusters(perfumes)


def catalog_page_index(spark: SparkSession, data_dir: str, limit: int = 10, table: str = "market.catalog_pages") -> DataFrame:
    """First and last product id of every page of the product list, of all products and of each brand; stored as a table."""
    (perfumes,) = inputs(spark, data_dir, "perfumes")
    # sorted, so that a look-up of one page skips all other row groups
    pages = page_index.catalog_page_index(perfumes, limit).repartitionByRange("brand_filter", "page")
    return load_table(pages.sortWithinPartitions("brand_filter", "page"), table)


def misspelled_listing_match(spark: SparkSession, data_dir: str, feed: DataFrame, edits: int = 1) -> DataFrame:
    """The listing that each record of another source's ``feed`` (feed_id, feed_text) names, up to ``edits`` typing errors."""
    (perfumes,) = inputs(spark, data_dir, "perfumes")
    return spelling.match_misspelled(feed, perfumes.select("product_id", spelling.listing_text().alias("text")), edits)
