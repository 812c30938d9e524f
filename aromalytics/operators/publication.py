"""Counts of users for publication, from which no hidden small group can be worked out."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import age_band, country_key

ALL_BANDS = "all"


def demographic_publication(users: DataFrame, min_size: int = 5) -> DataFrame:
    """Users by country and age band, with a total per country under the band 'all'; hidden counts are NULL.

    Counts under ``min_size`` are hidden. A shown total gives the sum of a country's hidden bands. If these all have the
    same number of users, that number would follow, so the country's lowest shown count is hidden as well,
    in every band that has it, or the total if no band is shown. The hidden bands then have
    different numbers, and their sum doesn't tell which has which.
    """
    country = Window.partitionBy("country_key")  # runs over a handful of counts per country
    small = F.col("users") < min_size
    bands = (users.groupBy(country_key("country").alias("country_key"), age_band("age").alias("age_band"))
             .agg(F.count("*").alias("users"))
             .withColumns({"total": F.sum("users").over(country),
                           "least_hidden": F.min(F.when(small, F.col("users"))).over(country),
                           "most_hidden": F.max(F.when(small, F.col("users"))).over(country),
                           "lowest_shown": F.min(F.when(~small, F.col("users"))).over(country)}))
    follows = (F.col("total") >= min_size) & F.coalesce(F.col("least_hidden") == F.col("most_hidden"), F.lit(False))
    shown = ~small & ~(follows & (F.col("users") == F.col("lowest_shown")))
    total_shown = (F.col("total") >= min_size) & ~(follows & F.col("lowest_shown").isNull())
    total = F.when(total_shown, F.col("total"))
    return (bands.select("country_key", "age_band", F.when(shown, F.col("users")).alias("user_count"))
            .unionByName(bands.select("country_key", F.lit(ALL_BANDS).alias("age_band"), total.alias("user_count")).distinct()))
