"""Feature table of the market-hit model, built from the raw model input file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import normalize_rating, to_number
from ..functions.rules import SUCCESS_THRESHOLD, accord_flags, longevity_score, success_label
from ..sources.sinks import stable_copy

FEATURES = ["is_oud", "is_natural", "longevity_score", "universal_influencer_score",
            "overall_purchase_intent_score"]
LABEL = "is_success"
SOCIAL_SCORES = ["universal_influencer_score", "overall_purchase_intent_score"]
FEATURE_TABLE_COLUMNS = ["product_id", "rating_clean", LABEL] + FEATURES


def drop_unrated(df: DataFrame, rating: str = "rating_clean") -> DataFrame:
    """Rows with a usable rating only."""
    return df.where(F.col(rating).isNotNull())


def clean_ratings(model_input: DataFrame) -> DataFrame:
    """Rows whose raw rating reads as a number, with ``rating_clean`` on the 0-5 scale.

    'N/A', 'NaN', '', '4,2', '4.2d' and NULL are dropped; values above 5 are halved once.
    """
    return drop_unrated(model_input.withColumn("rating_clean", normalize_rating(to_number("rating_raw"))))


def impute_mean(df: DataFrame, cols: list[str], means_from: DataFrame | None = None) -> DataFrame:
    """Replace NULLs in ``cols`` by the column mean over ``means_from`` (default: ``df`` itself).

    The means are worked out at once, in one pass, so that the result can be used several times
    without another one; a column that is entirely NULL stays NULL.
    """
    source = means_from if means_from is not None else df
    means = source.agg(*[F.avg(c).alias(c) for c in cols]).first().asDict()
    return df.select(*[F.coalesce(F.col(c), F.lit(means[c]).cast("double")).alias(c) if c in cols else F.col(c)
                       for c in df.columns])


def build_features(model_input: DataFrame, threshold: float = SUCCESS_THRESHOLD,
                   impute_from=None) -> DataFrame:
    """The feature table: product id, clean rating, label and the five features in model order.

    * ``is_success``: clean rating at least ``threshold``
    * ``is_oud`` / ``is_natural``: accords mention oud / green or herbal (NULL gives 0)
    * ``longevity_score``: 1-4 from the longevity wording, 2 when unknown
    * social scores: NULL replaced by the mean over the kept rows, or over the
      kept rows for which ``impute_from`` (a Column, e.g. "not in the test
      split") holds, so that held-out rows do not inform the training means
    """
    kept = (clean_ratings(model_input)
            .transform(accord_flags)
            .select("product_id", "rating_clean", success_label("rating_clean", threshold).alias(LABEL),
                    "is_oud", "is_natural", longevity_score("longevity").alias("longevity_score"), *SOCIAL_SCORES))
    if impute_from is None:
        return impute_mean(kept, SOCIAL_SCORES)
    return impute_mean(kept, SOCIAL_SCORES, means_from=kept.where(impute_from))


MARKET_FEATURES = ["price_ratio", "category_swing"]


def add_market_features(features: DataFrame, price_position: DataFrame, trends: DataFrame, seasonality: DataFrame) -> DataFrame:
    """``features`` with each product's price against its competitors and the seasonal swing of its trend category.

    ``category_swing`` is the mean over regions of the search keyword that is named like the category. A
    missing value takes the mean over the rows, or 0 where no row has one.
    """
    swings = seasonality.groupBy(F.col("keyword_key").alias("trend_category")).agg(F.avg("swing").alias("category_swing"))
    known = (features.join(price_position.select("product_id", "price_ratio"), "product_id", "left")
             .join(trends.select("product_id", "trend_category").join(swings, "trend_category"), "product_id", "left")
             .select(*features.columns, *MARKET_FEATURES))
    return impute_mean(stable_copy(known), MARKET_FEATURES).fillna(0.0, MARKET_FEATURES)
