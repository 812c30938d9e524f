"""One report per brand over catalogue, sales and social log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import nan_to_null, norm_key, normalize_rating
from ..sources.sinks import stable_copy
from .prices import positive_price, weekly_sales
from .sentiment import dedupe_logs

# Length of the period whose revenue is compared with that of the period before.
PERIOD_DAYS = 91


def product_revenue(product_sales: DataFrame) -> DataFrame:
    """Per product: units, revenue, and revenue of the latest period and of the one before."""
    last = product_sales.select(F.max("week_start")).scalar()
    after = lambda days: F.col("week_start") > last - F.make_dt_interval(F.lit(days))
    amount = F.col("price") * F.col("units_sold")
    return (weekly_sales(product_sales).where(positive_price() & (F.col("units_sold") > 0)).groupBy("product_id")
            .agg(F.sum("units_sold").alias("units_sold"), F.sum(amount).alias("revenue"),
                 F.sum(F.when(after(PERIOD_DAYS), amount)).alias("recent"),
                 F.sum(F.when(after(2 * PERIOD_DAYS) & ~after(PERIOD_DAYS), amount)).alias("earlier")))


def brand_scorecard(perfumes: DataFrame, product_sales: DataFrame, logs: DataFrame) -> DataFrame:
    """Per brand of the catalogue: products, rating, units, revenue with share and growth, posts and sentiment.

    Sales are summed per product before they meet the catalogue, and posts per brand, so
    that a brand with very many of either costs no more than its sums.
    """
    products = perfumes.where(F.col("brand").isNotNull()).select(
        "product_id", norm_key("brand").alias("brand_key"), normalize_rating("rating_value").alias("rating"))
    total = lambda c, zero: F.coalesce(F.sum(c), F.lit(zero)).alias(c)
    brands = stable_copy(products.join(product_revenue(product_sales), "product_id", "left").groupBy("brand_key")
                         .agg(F.count("*").alias("product_count"), F.avg("rating").alias("avg_rating"), total("units_sold", 0),
                              total("revenue", 0.0), total("recent", 0.0), total("earlier", 0.0)))
    posts = (dedupe_logs(logs, ["log_id", "brand", "sentiment_score"]).where(F.col("brand").isNotNull())
             .groupBy(norm_key("brand").alias("brand_key"))
             .agg(F.count("*").alias("post_count"), F.avg(nan_to_null("sentiment_score")).alias("avg_sentiment")))
    whole = brands.select(F.sum("revenue")).scalar()
    return brands.join(posts, "brand_key", "left").select(
        "brand_key", "product_count", "avg_rating", "units_sold", "revenue",
        F.try_divide("revenue", whole).alias("revenue_share"), (F.try_divide("recent", "earlier") - 1).alias("revenue_growth"),
        F.coalesce("post_count", F.lit(0)).alias("post_count"), "avg_sentiment")
