"""Social sentiment jobs: warehouse load and extract, deduplication, brand and audience reports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import accords, erasure, influence, publication, scorecard, sentiment, sketches
from ..sources import schemas
from ..sources.sinks import load_table, write_csv, write_parquet
from ..sources.tables import read_input
from .common import inputs, output, prepare

SENTIMENT_TABLE = "market.sentiment_logs"


def high_sentiment_extract(spark: SparkSession, data_dir: str, above: float = 0.8,
                           table: str = SENTIMENT_TABLE, out_dir: str | None = None) -> DataFrame:
    """Load the log into the warehouse table, extract rows scoring above ``above`` as CSV.

    Returns the extract, by mentions descending, from the warehouse table,
    whose Parquet scan receives the score filter.
    """
    prepare(spark)
    loaded = load_table(read_input(spark, data_dir, "sentiment_logs"), table)
    extract = sentiment.high_sentiment(loaded, above)
    write_csv(extract, output(spark, "high_sentiment_extract", out_dir))
    return extract


def sentiment_log_dedupe(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the log with redelivered records removed (one row per log_id) and return it."""
    (logs,) = inputs(spark, data_dir, "sentiment_logs")
    folder = write_parquet(sentiment.dedupe_logs(logs), output(spark, "sentiment_logs_dedup", out_dir))
    return spark.read.schema(schemas.SENTIMENT_LOGS).parquet(folder)


def brand_sentiment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per brand and platform: posts, mentions, mean and mention-weighted sentiment."""
    (logs,) = inputs(spark, data_dir, "sentiment_logs")
    return sentiment.brand_sentiment_summary(logs)


def daily_brand_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per brand and UTC posting day: posts and mentions."""
    (logs,) = inputs(spark, data_dir, "sentiment_logs")
    return sentiment.daily_brand_mentions(logs)


def brand_sentiment_weekly_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly mean sentiment per brand and its change from the previous week."""
    (logs,) = inputs(spark, data_dir, "sentiment_logs")
    return sentiment.brand_sentiment_weekly_change(logs)


def brand_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct posting users and posts per brand."""
    (logs,) = inputs(spark, data_dir, "sentiment_logs")
    return sentiment.brand_reach(logs)


def monthly_top_brands(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Each month's most-mentioned brands, ranked."""
    (logs,) = inputs(spark, data_dir, "sentiment_logs")
    return sentiment.monthly_top_brands(logs, k)


def user_pseudonymisation(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the user table and the log with user ids hashed and identifiers dropped.

    Returns the pseudonymised user table as written.
    """
    users, logs = inputs(spark, data_dir, "social_users", "sentiment_logs")
    path = output(spark, "pseudonymised", out_dir)
    users_folder = write_parquet(sentiment.pseudonymise_users(users), f"{path}/social_users")
    write_parquet(sentiment.pseudonymise_logs(logs), f"{path}/sentiment_logs")
    return spark.read.parquet(users_folder)


def demographic_summary(spark: SparkSession, data_dir: str, min_size: int = 5) -> DataFrame:
    """User counts by country and age band, small groups suppressed."""
    (users,) = inputs(spark, data_dir, "social_users")
    return sentiment.demographic_summary(users, min_size)


def sentiment_by_demographic(spark: SparkSession, data_dir: str, min_users: int = 5) -> DataFrame:
    """Sentiment by poster country and age band, small groups suppressed."""
    logs, users = inputs(spark, data_dir, "sentiment_logs", "social_users")
    return sentiment.sentiment_by_demographic(logs, users, min_users)


def brand_sentiment_vs_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per brand: catalogue rating against social sentiment."""
    perfumes, logs = inputs(spark, data_dir, "perfumes", "sentiment_logs")
    return sentiment.brand_sentiment_vs_rating(perfumes, logs)


def sentiment_rating_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Across brands: correlation of mean catalogue rating and mean social sentiment."""
    perfumes, logs = inputs(spark, data_dir, "perfumes", "sentiment_logs")
    return sentiment.sentiment_rating_correlation(perfumes, logs)


def mention_heavy_hitters_approx(spark: SparkSession, data_dir: str, support: float = 0.01,
                                 error: float = 0.005) -> DataFrame:
    """Brands with at least 1% of posts, counted with bounded-error summaries over the whole log."""
    (logs,) = inputs(spark, data_dir, "sentiment_logs")
    return sketches.mention_heavy_hitters(logs, support, error)


def brand_reach_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct posting users per brand."""
    (logs,) = inputs(spark, data_dir, "sentiment_logs")
    return sketches.brand_reach_approx(logs)


def sentiment_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of sentiment per platform."""
    (logs,) = inputs(spark, data_dir, "sentiment_logs")
    return sketches.sentiment_quantiles_approx(logs)


def brand_platform_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each brand is discussed: posts and mentions per platform and their shares."""
    (logs,) = inputs(spark, data_dir, "sentiment_logs")
    return sentiment.brand_platform_share(logs)


def sentiment_language_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per brand: posts and mean sentiment by post language."""
    (logs,) = inputs(spark, data_dir, "sentiment_logs")
    return sentiment.sentiment_language_mix(logs)


def category_sentiment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per trend category: product-weighted social sentiment of the brands behind its products."""
    perfumes, logs = inputs(spark, data_dir, "perfumes", "sentiment_logs")
    return sentiment.category_sentiment_summary(perfumes, logs)


def accord_social_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fragrance accord: products carrying it, posts mentioning it and their mean sentiment."""
    perfumes, logs = inputs(spark, data_dir, "perfumes", "sentiment_logs")
    return accords.accord_social_sentiment(perfumes, logs)


def influencer_ranking(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Influencer scores of users (hashed ids) and brands, from the posts that link them; written and returned."""
    (logs,) = inputs(spark, data_dir, "sentiment_logs")
    folder = write_parquet(influence.influencer_ranking(logs), output(spark, "influencer_ranking", out_dir))
    return spark.read.parquet(folder)


def demographic_publication(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """User counts by country and age band with totals, safe to publish: no hidden count follows from the others."""
    (users,) = inputs(spark, data_dir, "social_users")
    folder = write_parquet(publication.demographic_publication(users), output(spark, "demographic_publication", out_dir))
    return spark.read.parquet(folder)


def brand_scorecard(spark: SparkSession, data_dir: str, table: str = "market.brand_scorecard") -> DataFrame:
    """Per brand: products, rating, units, revenue with share and growth, posts and sentiment."""
    return load_table(scorecard.brand_scorecard(*inputs(spark, data_dir, "perfumes", "product_sales", "sentiment_logs")), table)


def erase_users(spark: SparkSession, data_dir: str, requests: DataFrame, users_table: str = "market.social_users",
                log_table: str = SENTIMENT_TABLE) -> DataFrame:
    """Store users and log without the people in ``requests`` (user_id); per table, rows stored and rows erased.

    Earlier versions of both tables lie in older run folders until retention removes these: run it within the legal period.
    """
    users, logs = inputs(spark, data_dir, "social_users", "sentiment_logs")
    stored = {"social_users": (load_table(erasure.without_users(users, requests), users_table), users),
              "sentiment_logs": (load_table(erasure.without_authors(logs, requests), log_table), logs)}
    count = lambda name, rows: rows.agg(F.lit(name).alias("table_name"), F.count("*").alias("row_count"))
    asked = requests.select("user_id").distinct()
    return reduce(DataFrame.unionAll, [
        count(name, table).withColumn("erased_count", before.join(asked, "user_id", "left_semi").select(F.count("*")).scalar())
        for name, (table, before) in stored.items()])
