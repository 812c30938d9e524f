"""Social sentiment analyses over the sentiment log.

The log is the largest table and redelivers ~1% of records as exact copies.
Every analysis that counts a record once first collapses copies with an
aggregation on ``log_id`` (near-unique, so the shuffle is evenly spread and
copies already meet in the map-side partial aggregate), then aggregates by
brand, day or platform with partial aggregation, so a brand holding a third
of all posts costs one combined row per partition rather than a hot task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import age_band, country_key, nan_to_null, norm_key, normalize_rating, utc_date
from .common import desc_nulls_last

LOG_COLUMNS = ["log_id", "brand", "platform", "sentiment_score", "mentions", "user_id", "posted_at",
               "ingested_at", "post_text", "lang"]


def dedupe_logs(logs: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per ``log_id``: the copy with the earliest ``ingested_at``.

    Only ``columns`` (default: all) are carried through the shuffle on
    ``log_id``; ``min_by`` combines copies on the map side. Rows of one
    ``log_id`` that share an ingestion time are copies, so any of them may stand.
    """
    kept = [c for c in (columns or LOG_COLUMNS) if c != "log_id"]
    if "ingested_at" not in kept:
        kept.append("ingested_at")
    best = F.min_by(F.struct(*kept), "ingested_at").alias("best")
    out = [c for c in (columns or LOG_COLUMNS) if c != "log_id"]
    return logs.groupBy("log_id").agg(best).select("log_id", *[F.col(f"best.{c}").alias(c) for c in out])


def high_sentiment(logs: DataFrame, above: float = 0.8) -> DataFrame:
    """Rows scoring strictly above ``above`` (NULL and NaN out), by mentions descending.

    Copies are not removed: the extract mirrors the table as loaded.
    """
    score = F.col("sentiment_score")
    return (logs.where((score > above) & ~F.isnan(score))
            .select("brand", "platform", "mentions", "sentiment_score")
            .orderBy(desc_nulls_last("mentions")))


def brand_sentiment_summary(logs: DataFrame) -> DataFrame:
    """Per (brand key, platform key): posts, mentions, mean and mention-weighted sentiment."""
    d = dedupe_logs(logs, ["log_id", "brand", "platform", "sentiment_score", "mentions", "ingested_at"])
    score = nan_to_null("sentiment_score")
    weighted = score.isNotNull() & (F.col("mentions") > 0)
    agg = (d.groupBy(norm_key("brand").alias("brand_key"), norm_key("platform").alias("platform_key"))
           .agg(F.count(F.lit(1)).alias("post_count"), F.sum("mentions").alias("total_mentions"),
                F.avg(score).alias("avg_sentiment"),
                F.sum(F.when(weighted, score * F.col("mentions"))).alias("_wsum"),
                F.sum(F.when(weighted, F.col("mentions"))).alias("_wden")))
    return agg.select("brand_key", "platform_key", "post_count", "total_mentions", "avg_sentiment",
                      (F.col("_wsum") / F.col("_wden")).alias("weighted_sentiment"))


def daily_brand_mentions(logs: DataFrame) -> DataFrame:
    """Per brand key and UTC posting day: posts and total mentions (late arrivals count on their day)."""
    d = dedupe_logs(logs, ["log_id", "brand", "mentions", "posted_at", "ingested_at"])
    return (d.groupBy(norm_key("brand").alias("brand_key"), utc_date("posted_at").alias("post_date"))
            .agg(F.count(F.lit(1)).alias("post_count"), F.sum("mentions").alias("total_mentions")))


def brand_sentiment_weekly_change(logs: DataFrame) -> DataFrame:
    """Weekly (Monday-start, UTC) mean sentiment per brand and its change from the week before.

    The window runs over the weekly aggregate (one row per brand and week), so
    its partitions stay small however many posts a brand has.
    """
    d = dedupe_logs(logs, ["log_id", "brand", "sentiment_score", "posted_at", "ingested_at"])
    scored = d.where(F.col("brand").isNotNull() & nan_to_null("sentiment_score").isNotNull())
    day = utc_date("posted_at")
    weekly = (scored.groupBy(norm_key("brand").alias("brand_key"),
                             F.date_sub(day, (F.dayofweek(day) + 5) % 7)
                             .alias("week_start"))
              .agg(F.avg("sentiment_score").alias("avg_sentiment")))
    w = Window.partitionBy("brand_key").orderBy("week_start")
    prev_week = F.lag("week_start").over(w)
    prev = F.when(F.date_diff("week_start", prev_week) == 7, F.lag("avg_sentiment").over(w))
    return (weekly.withColumn("prev_avg_sentiment", prev)
            .withColumn("change", F.col("avg_sentiment") - F.col("prev_avg_sentiment")))


def brand_reach(logs: DataFrame) -> DataFrame:
    """Exact reach per brand key: distinct posting users and distinct posts."""
    return (logs.where(F.col("brand").isNotNull())
            .groupBy(norm_key("brand").alias("brand_key"))
            .agg(F.count_distinct("user_id").alias("reach"), F.count_distinct("log_id").alias("post_count")))


def monthly_top_brands(logs: DataFrame, k: int = 10) -> DataFrame:
    """Each UTC month's ``k`` most-mentioned brand keys, ranked (ties by brand key)."""
    d = dedupe_logs(logs, ["log_id", "brand", "mentions", "posted_at", "ingested_at"])
    monthly = (d.where(F.col("brand").isNotNull())
               .groupBy(F.trunc(utc_date("posted_at"), "month").alias("month"),
                        norm_key("brand").alias("brand_key"))
               .agg(F.sum(F.coalesce(F.col("mentions"), F.lit(0))).alias("total_mentions")))
    w = Window.partitionBy("month").orderBy(F.col("total_mentions").desc(), F.col("brand_key").asc())
    return (monthly.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("month", F.col("rank").cast("int"), "brand_key", "total_mentions"))


def user_hash(c, salt: str = "") -> "F.Column":
    """Lower-case hex SHA-256 of ``salt`` + the decimal text of a user id (NULL stays NULL).

    This is pseudonymisation: anyone holding the ids (and the salt) can
    recompute the mapping, so hashed tables remain personal data.
    """
    text = (F.col(c) if isinstance(c, str) else c).cast("string")
    return F.sha2(F.concat(F.lit(salt), text) if salt else text, 256)


def hash_user_ids(df: DataFrame, col: str = "user_id", salt: str = "", out: str = "user_hash") -> DataFrame:
    """Replace the id column ``col`` in place by its hash ``out``; the same id hashes alike everywhere."""
    return df.select(*[user_hash(col, salt).alias(out) if c == col else F.col(c) for c in df.columns])


def pseudonymise_users(users: DataFrame, salt: str = "") -> DataFrame:
    """User table with ids hashed and direct identifiers (handle, email) dropped."""
    return hash_user_ids(users, salt=salt).drop("handle", "email")


def pseudonymise_logs(logs: DataFrame, salt: str = "") -> DataFrame:
    """Sentiment log with ``user_id`` replaced in place by ``user_hash``."""
    return hash_user_ids(logs, salt=salt)


def aggregate_demographics(users: DataFrame, by: list, min_size: int = 1) -> DataFrame:
    """Counts of users per group of ``by`` (columns or expressions); groups under ``min_size`` vanish.

    Only counts leave the function, never an individual's values.
    """
    return (users.groupBy(*by).agg(F.count(F.lit(1)).alias("user_count"))
            .where(F.col("user_count") >= min_size))


def demographic_summary(users: DataFrame, min_size: int = 5) -> DataFrame:
    """User counts by country and age band; groups under ``min_size`` users are suppressed."""
    return aggregate_demographics(
        users, [country_key("country").alias("country_key"), age_band("age").alias("age_band")], min_size)


def sentiment_by_demographic(logs: DataFrame, users: DataFrame, min_users: int = 5) -> DataFrame:
    """Sentiment by poster country and age band, suppressing groups of fewer than ``min_users``.

    Posts are first reduced to one row per user (posts, score sum and count), so
    the join with the user table is one-to-one and a prolific poster cannot skew it.
    """
    d = dedupe_logs(logs, ["log_id", "user_id", "sentiment_score", "ingested_at"]).where(
        F.col("user_id").isNotNull())
    score = nan_to_null("sentiment_score")
    per_user = d.groupBy("user_id").agg(F.count(F.lit(1)).alias("posts"), F.sum(score).alias("score_sum"),
                                        F.count(score).alias("score_n"))
    people = users.select("user_id", country_key("country").alias("country_key"), age_band("age").alias("age_band"))
    return (per_user.join(people, "user_id", "inner")
            .groupBy("country_key", "age_band")
            .agg(F.count(F.lit(1)).alias("user_count"), F.sum("posts").alias("post_count"),
                 (F.sum("score_sum") / F.sum("score_n")).alias("avg_sentiment"))
            .where(F.col("user_count") >= min_users))


def brand_sentiment_vs_rating(perfumes: DataFrame, logs: DataFrame) -> DataFrame:
    """Per brand key in both tables: catalogue size and mean 0-5 rating, posts and mean sentiment."""
    catalogue = (perfumes.where(F.col("brand").isNotNull())
                 .groupBy(norm_key("brand").alias("brand_key"))
                 .agg(F.count(F.lit(1)).alias("product_count"),
                      F.avg(normalize_rating("rating_value")).alias("avg_rating")))
    d = dedupe_logs(logs, ["log_id", "brand", "sentiment_score", "ingested_at"]).where(F.col("brand").isNotNull())
    social = (d.groupBy(norm_key("brand").alias("brand_key"))
              .agg(F.count(F.lit(1)).alias("post_count"), F.avg(nan_to_null("sentiment_score")).alias("avg_sentiment")))
    return catalogue.join(social, "brand_key", "inner").select(
        "brand_key", "product_count", "avg_rating", "post_count", "avg_sentiment")


def sentiment_rating_correlation(perfumes: DataFrame, logs: DataFrame) -> DataFrame:
    """One row: brands with both means and the sample Pearson correlation across them."""
    both = brand_sentiment_vs_rating(perfumes, logs).where(
        F.col("avg_rating").isNotNull() & F.col("avg_sentiment").isNotNull())
    agg = both.agg(F.count(F.lit(1)).alias("brand_count"),
                   F.covar_samp("avg_rating", "avg_sentiment").alias("cov"),
                   F.stddev_samp("avg_rating").alias("sx"), F.stddev_samp("avg_sentiment").alias("sy"),
                   # means of equal values may differ in their last digits
                   *[(F.max(F.round(c, 12)) > F.min(F.round(c, 12))).alias(f"{c}_varies") for c in ("avg_rating", "avg_sentiment")])
    return agg.select("brand_count",
                      F.when((F.col("brand_count") >= 2) & F.col("avg_rating_varies") & F.col("avg_sentiment_varies"),
                             F.col("cov") / (F.col("sx") * F.col("sy"))).alias("correlation"))


def brand_platform_share(logs: DataFrame) -> DataFrame:
    """Per brand key and platform key: distinct posts and mentions, and their shares within the brand.

    The shares are windows over the (brand, platform) aggregate, a few rows per
    brand, so the brand total never requires the raw rows of a hot brand.
    """
    d = dedupe_logs(logs, ["log_id", "brand", "platform", "mentions", "ingested_at"])
    counts = (d.groupBy(norm_key("brand").alias("brand_key"), norm_key("platform").alias("platform_key"))
              .agg(F.count(F.lit(1)).alias("post_count"), F.sum("mentions").alias("total_mentions")))
    brand = Window.partitionBy("brand_key")
    return (counts.withColumn("post_share", F.col("post_count") / F.sum("post_count").over(brand))
            .withColumn("mention_share", F.try_divide(F.col("total_mentions").cast("double"),
                                                      F.sum("total_mentions").over(brand).cast("double"))))


def sentiment_language_mix(logs: DataFrame) -> DataFrame:
    """Per brand key and post language: distinct posts and mean sentiment (NULL and NaN scores left out)."""
    d = dedupe_logs(logs, ["log_id", "brand", "lang", "sentiment_score", "ingested_at"])
    return (d.groupBy(norm_key("brand").alias("brand_key"), "lang")
            .agg(F.count(F.lit(1)).alias("post_count"), F.avg(nan_to_null("sentiment_score")).alias("avg_sentiment")))


def category_sentiment_summary(perfumes: DataFrame, logs: DataFrame) -> DataFrame:
    """Per trend category: social sentiment of the brands behind its products.

    Each brand key's mean sentiment (distinct records, NULL and NaN scores
    left out) is weighted by the number of its catalogue products in the
    category. Brands are matched trimmed and lower-cased; brands without a
    scored post do not count. Both sides are reduced to brand level before
    the join, so no post meets a product row.
    """
    from .market import classify_trend

    products = (classify_trend(perfumes).where(F.col("brand").isNotNull())
                .groupBy(norm_key("brand").alias("brand_key"), "trend_category")
                .agg(F.count(F.lit(1)).alias("products")))
    score = nan_to_null("sentiment_score")
    brands = (dedupe_logs(logs, ["log_id", "brand", "sentiment_score", "ingested_at"])
              .where(F.col("brand").isNotNull() & score.isNotNull())
              .groupBy(norm_key("brand").alias("brand_key"))
              .agg(F.avg(score).alias("brand_sentiment")))
    return (products.join(brands, "brand_key")
            .groupBy("trend_category")
            .agg(F.count(F.lit(1)).alias("brand_count"), F.sum("products").alias("product_count"),
                 (F.sum(F.col("products") * F.col("brand_sentiment")) / F.sum("products")).alias("avg_sentiment")))
