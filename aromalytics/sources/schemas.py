"""Declared schemas of the input tables; every reader uses these, never inference."""

from pyspark.sql import types as T

S, D, L, I, TS = T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType(), T.TimestampType()


def _struct(*fields):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


PERFUMES = _struct(
    ("product_id", L), ("brand", S), ("perfume_name", S), ("rating_value", D), ("rating_count", L),
    ("main_accords", S), ("longevity", S), ("gender", S), ("release_year", I), ("url", S),
)

TREND_FEATURES = _struct(("keyword_term", S), ("mean_demand", D), ("growth_rate", D))

SOCIAL_USERS = _struct(
    ("user_id", L), ("handle", S), ("email", S), ("country", S), ("age", I), ("gender", S),
    ("segment", S), ("signed_up_at", TS),
)

SENTIMENT_LOGS = _struct(
    ("log_id", L), ("brand", S), ("platform", S), ("sentiment_score", D), ("mentions", L),
    ("user_id", L), ("posted_at", TS), ("ingested_at", TS), ("post_text", S), ("lang", S),
)

PRODUCT_PAGES = _struct(("page_id", L), ("url", S), ("status_code", I), ("html", S), ("fetched_at", TS))

RATING_OBSERVATIONS = _struct(
    ("name", S), ("current_rating", S), ("total_votes", S), ("source_url", S), ("scraped_at", S),
)

PRODUCT_FEATURES = _struct(
    ("product_id", L), ("brand", S), ("perfume_name", S), ("rating_raw", S), ("main_accords", S),
    ("longevity", S), ("universal_influencer_score", D), ("overall_purchase_intent_score", D),
)

# The success model's input as its source delivers it, under uniform names.
MODEL_INPUT = _struct(*[("rating_value" if f.name == "rating_raw" else f.name, f.dataType) for f in PRODUCT_FEATURES])

SEARCH_INTEREST = _struct(
    ("interest_id", L), ("keyword_term", S), ("region", S), ("week_start", TS), ("interest", I), ("pulled_at", TS),
)

PRODUCT_SALES = _struct(
    ("sale_id", L), ("product_id", L), ("week_start", TS), ("price", D), ("units_sold", L), ("reported_at", TS),
)

TABLES = {
    "perfumes": PERFUMES,
    "trend_features": TREND_FEATURES,
    "social_users": SOCIAL_USERS,
    "sentiment_logs": SENTIMENT_LOGS,
    "product_pages": PRODUCT_PAGES,
    "rating_observations": RATING_OBSERVATIONS,
    "product_features": PRODUCT_FEATURES,
    "search_interest": SEARCH_INTEREST,
    "product_sales": PRODUCT_SALES,
}
