"""Retail prices: how demand reacts to them, and how they compare with competitors."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import nan_to_null, norm_key, normalize_rating
from ..functions.rules import success_label
from ..sources.sinks import stable_copy
from .features import LABEL, clean_ratings, impute_mean
from .market import classify_trend

DRIVERS = ["purchase_intent", "price_elasticity", "brand_reputation"]


def weekly_sales(product_sales: DataFrame) -> DataFrame:
    """One row per product and week: the report that came last corrects the others (ties: higher id)."""
    return (product_sales.groupBy("product_id", "week_start")
            .agg(F.max_by(F.struct("price", "units_sold"), F.struct("reported_at", "sale_id")).alias("r"))
            .select("product_id", "week_start", "r.*"))


def positive_price() -> "F.Column":
    return (F.col("price") > 0) & (F.col("price") < float("inf"))  # NaN is above every number


def price_elasticity(product_sales: DataFrame) -> DataFrame:
    """Per product: slope of ln(units sold) on ln(price) over its weeks with both above 0.

    NULL with fewer than three weeks or one price only, 0 if the units never change.
    """
    weeks = weekly_sales(product_sales).where(positive_price() & (F.col("units_sold") > 0))
    return (weeks.groupBy("product_id")
            .agg(F.count("*").alias("week_count"), F.min("price").alias("min_price"), F.max("price").alias("max_price"),
                 F.regr_slope(F.ln("units_sold"), F.ln("price")).alias("slope"),
                 (F.min("units_sold") == F.max("units_sold")).alias("steady"))
            .select("product_id", "week_count", "min_price", "max_price",
                    F.when((F.col("week_count") >= 3) & (F.col("min_price") < F.col("max_price")),
                           F.when(F.col("steady"), 0.0).otherwise(F.col("slope"))).alias("price_elasticity")))


def competitor_price_position(perfumes: DataFrame, product_sales: DataFrame) -> DataFrame:
    """Per priced product: its latest price against the mean price of other brands in its category.

    Competitors follow from totals per category and brand, so that products never meet one another.
    """
    prices = (weekly_sales(product_sales).where(positive_price())
              .groupBy("product_id").agg(F.max_by("price", "week_start").alias("price")))
    priced = (classify_trend(perfumes).where(F.col("brand").isNotNull())
              .select("product_id", "trend_category", norm_key("brand").alias("brand_key")).join(prices, "product_id"))
    category = Window.partitionBy("trend_category")
    exact = F.sum(F.col("price").cast("decimal(30,10)")).alias("total")  # sums and differences lose nothing
    others = (priced.groupBy("trend_category", "brand_key").agg(F.count("*").alias("n"), exact)
              .select("trend_category", "brand_key", (F.sum("n").over(category) - F.col("n")).alias("competitor_count"),
                      (F.sum("total").over(category) - F.col("total")).cast("double").alias("competitor_total")))
    average = F.try_divide("competitor_total", F.col("competitor_count").cast("double"))
    return (priced.join(others, ["trend_category", "brand_key"]).withColumn("competitor_avg_price", average)
            .select("product_id", "trend_category", "price", "competitor_count", "competitor_avg_price",
                    (F.col("price") / F.col("competitor_avg_price")).alias("price_ratio")))


def brand_reputation(products: DataFrame, perfumes: DataFrame) -> DataFrame:
    """``products`` (product_id, brand, ...) with the mean rating of their brand's other products.

    It follows from totals per brand less the product's own, so that products never meet one another.
    The brand totals are aggregated and written out first: Spark then knows their size, and can split a
    brand that holds much of the catalogue.
    """
    rated = perfumes.select("product_id", norm_key("brand").alias("brand_key"),
                            normalize_rating("rating_value").cast("decimal(20,10)").alias("rating")).dropna()
    own = rated.groupBy("product_id", "brand_key").agg(F.sum("rating").alias("own_total"), F.count("*").alias("own_count"))
    brands = stable_copy(rated.groupBy("brand_key").agg(F.sum("rating").alias("total"), F.count("*").alias("count")))
    total = (F.col("total") - F.coalesce("own_total", F.lit(0))).cast("double")
    others = (F.col("count") - F.coalesce("own_count", F.lit(0))).cast("double")
    return (products.withColumn("brand_key", norm_key("brand"))
            .join(own, ["product_id", "brand_key"], "left").join(brands, "brand_key", "left")
            .select(*[products[c] for c in products.columns], F.try_divide(total, others).alias("brand_reputation")))


def price_driver_features(model_input: DataFrame, product_sales: DataFrame, perfumes: DataFrame) -> DataFrame:
    """Per rated product: the market-hit label, purchase intent, price elasticity and brand reputation.

    A missing value takes the mean over the kept rows, or 0 where no row has one.
    """
    kept = clean_ratings(model_input).select(
        "product_id", "brand", success_label("rating_clean").alias(LABEL),
        F.col("overall_purchase_intent_score").alias("purchase_intent"))
    elasticity = price_elasticity(product_sales).select("product_id", "price_elasticity")
    features = brand_reputation(kept, perfumes).join(elasticity, "product_id", "left")
    known = stable_copy(features.select("product_id", LABEL, *[nan_to_null(c).alias(c) for c in DRIVERS]))
    return impute_mean(known, DRIVERS).fillna(0.0, DRIVERS)
