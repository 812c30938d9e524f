"""Market analysis jobs over the catalogue and the search keywords."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import keywords, market
from ..sources.sinks import write_parquet
from .common import inputs, output


def category_market_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship: per trend category and its search metrics, product count, mean rating, demand, growth."""
    perfumes, trends = inputs(spark, data_dir, "perfumes", "trend_features")
    return market.category_market_summary(perfumes, trends)


def trend_category_view(spark: SparkSession, data_dir: str, view_name: str = "v_perfume_market_trends") -> DataFrame:
    """Publish the trend view (product, brand, name, rating, accords, category) as a named view."""
    (perfumes,) = inputs(spark, data_dir, "perfumes")
    return market.register_trend_view(perfumes, view_name)


def category_satisfaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category: product volume and rounded mean rating, best first."""
    (perfumes,) = inputs(spark, data_dir, "perfumes")
    return market.category_satisfaction(perfumes)


def category_rating_vs_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category: mean product rating against mean search volume."""
    perfumes, trends = inputs(spark, data_dir, "perfumes", "trend_features")
    return market.category_rating_vs_demand(perfumes, trends)


def oud_brand_leaders(spark: SparkSession, data_dir: str, keyword: str = "oud", k: int = 5) -> DataFrame:
    """The brands listing the most keyword (oud) products."""
    (perfumes,) = inputs(spark, data_dir, "perfumes")
    return market.brand_leaders(perfumes, keyword, k)


def top_rated_oud(spark: SparkSession, data_dir: str, keyword: str = "oud", votes_above: int = 50,
                  k: int = 5) -> DataFrame:
    """The best-rated keyword (oud) products with more than ``votes_above`` votes."""
    (perfumes,) = inputs(spark, data_dir, "perfumes")
    return market.top_rated(perfumes, keyword, votes_above, k)


def top_growth_keywords(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The fastest-growing search keywords."""
    (trends,) = inputs(spark, data_dir, "trend_features")
    return market.top_growth_keywords(trends, k)


def product_demand(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The product-keyword name matches with the highest search demand."""
    perfumes, trends = inputs(spark, data_dir, "perfumes", "trend_features")
    return market.product_demand(perfumes, trends, k)


def product_category_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product with the demand and growth of its category's keyword rows."""
    perfumes, trends = inputs(spark, data_dir, "perfumes", "trend_features")
    return market.product_category_trends(perfumes, trends)


def keyword_product_matches(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the full table of products whose name is a search keyword; return it as written."""
    perfumes, trends = inputs(spark, data_dir, "perfumes", "trend_features")
    folder = write_parquet(market.keyword_product_matches(perfumes, trends),
                           output(spark, "keyword_product_matches", out_dir))
    return spark.read.parquet(folder)


def success_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category: rated products and market hits on the 0-5 scale."""
    (perfumes,) = inputs(spark, data_dir, "perfumes")
    return market.success_rate_by_category(perfumes)


def rating_votes_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category: Pearson correlation of votes and rating."""
    (perfumes,) = inputs(spark, data_dir, "perfumes")
    return market.rating_votes_correlation(perfumes)


def brand_category_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per brand: its products per trend category and each category's share."""
    (perfumes,) = inputs(spark, data_dir, "perfumes")
    return market.brand_category_mix(perfumes)


def trend_keyword_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per keyword key: repeated spellings and whether their metrics conflict."""
    (trends,) = inputs(spark, data_dir, "trend_features")
    return keywords.trend_keyword_validation(trends)


def regional_keyword_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search demand and growth per region, from regional keywords ('<term> perfume <region>')."""
    (trends,) = inputs(spark, data_dir, "trend_features")
    return market.regional_keyword_demand(trends)


def keyword_category_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per search keyword: demand and how many catalogue products mention it (demand without supply)."""
    perfumes, trends = inputs(spark, data_dir, "perfumes", "trend_features")
    return keywords.keyword_category_coverage(perfumes, trends)
