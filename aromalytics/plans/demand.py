"""Jobs over time series of search interest, prices and releases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import demand, market, observations, prices
from ..sources.sinks import load_table
from .common import inputs


def regional_demand_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per keyword, region and month: search demand and its growth on last month and last year."""
    return demand.regional_demand_growth(*inputs(spark, data_dir, "search_interest"))


def trend_features_build(spark: SparkSession, data_dir: str, table: str = "market.search_demand") -> DataFrame:
    """Build the keyword table (mean demand and growth) from weekly interest, replacing the table."""
    return load_table(demand.trend_features_build(*inputs(spark, data_dir, "search_interest")), table)


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: how strongly units sold react to its price."""
    return prices.price_elasticity(*inputs(spark, data_dir, "product_sales"))


def competitor_price_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: its current price against competing brands of its trend category."""
    return prices.competitor_price_position(*inputs(spark, data_dir, "perfumes", "product_sales"))


def category_shift_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per release year: how products split across trend categories, and the shift on the year before."""
    return market.category_shift_by_year(*inputs(spark, data_dir, "perfumes"))


def observation_scale_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product and month: scraped ratings by scale, and changes of scale."""
    return observations.observation_scale_drift(*inputs(spark, data_dir, "rating_observations"))


def keyword_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per keyword and region: how strongly search interest swings over the year, its peak week and the trend beneath."""
    return demand.keyword_seasonality(*inputs(spark, data_dir, "search_interest"))


def demand_forecast(spark: SparkSession, data_dir: str, table: str = "market.demand_forecast") -> DataFrame:
    """Per keyword and region: search demand of the next 13 weeks, and forecasts of the latest 13 to judge them by."""
    return load_table(demand.demand_forecast(*inputs(spark, data_dir, "search_interest")), table)
