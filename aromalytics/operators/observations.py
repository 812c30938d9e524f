"""Scraped rating observations: typing, validation and per-product latest values.

Observations arrive as the scraper wrote them: all text, appended run after
run, with repeated and late rows. They are typed once here and reduced per
product with ``max(struct(...))`` aggregates, which combine partially on each
partition and give the same answer whatever the arrival order or repetition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import grouped_count, normalize_rating, parse_utc_seconds, plain_decimal, product_id_from_url, utc_date

RAW_COLUMNS = ["name", "current_rating", "total_votes", "source_url", "scraped_at"]
SECONDS_PER_DAY = 86_400


def parse_observations(observations: DataFrame) -> DataFrame:
    """Typed observations, one per input row, raw fields kept alongside.

    ``product_id`` is the number before '.html' in the URL, ``observed_at`` the
    UTC scrape time, ``rating`` a plain decimal as written (no rescaling) and
    ``votes`` the digits of the vote count; ``is_valid`` needs all of product,
    time and rating.
    """
    typed = observations.select(
        *RAW_COLUMNS,
        product_id_from_url("source_url").alias("product_id"),
        parse_utc_seconds("scraped_at").alias("observed_at"),
        plain_decimal("current_rating").alias("rating"),
        grouped_count("total_votes").alias("votes"))
    return typed.withColumn("is_valid", F.col("product_id").isNotNull() & F.col("observed_at").isNotNull()
                            & F.col("rating").isNotNull())


def validated_observations(observations: DataFrame) -> DataFrame:
    """The validation report: URL, product, time, rating, votes and the validity flag."""
    return parse_observations(observations).select("source_url", "product_id", "observed_at", "rating", "votes",
                                                   "is_valid")


def quarantined(observations: DataFrame) -> DataFrame:
    """Rows that cannot be used, with their raw fields intact."""
    return parse_observations(observations).where(~F.col("is_valid")).select(*RAW_COLUMNS)


WINNER_COLUMNS = ["product_id", "observed_at", "rating", "vote_order", "votes"]


def winner_order() -> "F.Column":
    """Ordering of competing observations of one product: time, then rating, then votes."""
    return F.struct("observed_at", "rating", "vote_order", "votes")


def observation_winners(observations: DataFrame) -> DataFrame:
    """Per product, the winning valid observation with its ordering fields (``WINNER_COLUMNS``)."""
    valid = (parse_observations(observations).where(F.col("is_valid"))
             .withColumn("vote_order", F.coalesce("votes", F.lit(-1))))
    return combine_winners(valid.select(*WINNER_COLUMNS))


def combine_winners(candidates: DataFrame) -> DataFrame:
    """Reduce candidate winners (``WINNER_COLUMNS``) to one per product; order-independent."""
    return (candidates.groupBy("product_id").agg(F.max(winner_order()).alias("w"))
            .select("product_id", "w.observed_at", "w.rating", "w.vote_order", "w.votes"))


def latest_valid_observation(observations: DataFrame) -> DataFrame:
    """Per product: the valid observation with the latest scrape time (ties: higher rating, then votes).

    Gives ``product_id``, ``rating``, ``votes`` (NULL unless above 0) and
    ``observed_at``. Repeated or late-arriving rows cannot change the winner.
    """
    return winners_as_updates(observation_winners(observations))


def winners_as_updates(winners: DataFrame) -> DataFrame:
    return winners.select("product_id", "rating", F.when(F.col("votes") > 0, F.col("votes")).alias("votes"),
                          "observed_at")


def refresh_ratings(catalog: DataFrame, observations: DataFrame | None = None,
                    latest: DataFrame | None = None) -> DataFrame:
    """Catalogue rows with rating and votes from their latest valid observation.

    Without an observation (or without positive votes) the catalogue value
    stays; ``observed_at`` is NULL for products never observed. Give either
    raw ``observations`` or already reduced ``latest`` updates.
    """
    if latest is None:
        latest = latest_valid_observation(observations)
    return (catalog.join(latest, "product_id", "left")
            .select("product_id", "brand", "perfume_name",
                    F.coalesce("rating", F.nanvl("rating_value", F.lit(None).cast("double"))).alias("rating_value"),
                    F.coalesce("votes", "rating_count").alias("rating_count"),
                    "observed_at"))


def refresh_from_pages(catalog: DataFrame, page_ratings: DataFrame) -> DataFrame:
    """Catalogue rows with the rating of their product's latest usable page, on the 0-5 scale.

    ``page_ratings`` holds ``page_id``, ``url``, ``fetched_at`` and ``current_rating``; a page is usable when
    its rating is a plain decimal. ``previous_rating`` is the catalogue's own rating on the same scale and
    ``refreshed_at`` the fetch time of the page used, NULL where the catalogue's rating stays.
    """
    usable = page_ratings.select(product_id_from_url("url").alias("product_id"), "fetched_at", "page_id",
                                 plain_decimal("current_rating").alias("rating")).dropna(subset=["product_id", "rating"])
    latest = (usable.groupBy("product_id")
              .agg(F.max_by(F.struct("rating", "fetched_at"), F.struct("fetched_at", "page_id")).alias("page")))
    previous = normalize_rating("rating_value")
    rating = F.coalesce(normalize_rating("page.rating"), previous).alias("rating_value")
    return catalog.join(latest, "product_id", "left").select(
        *[rating if c == "rating_value" else F.col(c) for c in catalog.columns],
        previous.alias("previous_rating"), F.col("page.fetched_at").alias("refreshed_at"))


def product_rating_history(observations: DataFrame) -> DataFrame:
    """Per product and UTC day: distinct valid observations and the day's last rating and votes."""
    valid = (observations.select(*RAW_COLUMNS).dropDuplicates()
             .transform(parse_observations).where(F.col("is_valid")))
    best = F.max(F.struct("observed_at", "rating", F.coalesce("votes", F.lit(-1)).alias("vote_order"),
                          "votes")).alias("best")
    return (valid.groupBy("product_id", utc_date("observed_at").alias("obs_date"))
            .agg(F.count(F.lit(1)).alias("observation_count"), best)
            .select("product_id", "obs_date", "observation_count", F.col("best.rating").alias("last_rating"),
                    F.col("best.votes").alias("last_votes")))


def stale_products(catalog: DataFrame, observations: DataFrame, max_age_days: int = 30) -> DataFrame:
    """Products whose latest valid observation is older than ``max_age_days`` or missing.

    Age is measured from the latest scrape time over all observations, a
    scalar subquery, so no row is collected to the driver.
    """
    reference = observations.select(F.max(parse_utc_seconds("scraped_at"))).scalar()
    latest = latest_valid_observation(observations).select("product_id", F.col("observed_at").alias("last"))
    age_seconds = F.unix_seconds(reference) - F.unix_seconds(F.col("last"))
    return (catalog.select("product_id").join(latest, "product_id", "left")
            .where(F.col("last").isNull() | (age_seconds > max_age_days * SECONDS_PER_DAY))
            .select("product_id", F.col("last").alias("last_observed_at"),
                    F.floor(age_seconds / SECONDS_PER_DAY).cast("bigint").alias("days_since")))


def product_rating_trend(observations: DataFrame) -> DataFrame:
    """Per product: first and latest valid rating on the 0-5 scale, their change and the time between.

    Identical rows count once; ratings above 5 are halved so observations on
    different scales compare. Ties in time go to the higher rating for the
    latest and the lower rating for the first observation.
    """
    valid = (observations.select(*RAW_COLUMNS).dropDuplicates().transform(parse_observations)
             .where(F.col("is_valid"))
             .withColumn("rating05", F.when(F.col("rating") > 5, F.col("rating") / 2).otherwise(F.col("rating"))))
    per_product = valid.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("observation_count"),
        F.min(F.struct("observed_at", "rating05")).alias("first"),
        F.max(F.struct("observed_at", "rating05")).alias("last"))
    return per_product.select(
        "product_id", "observation_count",
        F.col("first.observed_at").alias("first_observed_at"), F.col("first.rating05").alias("first_rating"),
        F.col("last.observed_at").alias("last_observed_at"), F.col("last.rating05").alias("last_rating"),
        (F.col("last.rating05") - F.col("first.rating05")).alias("rating_change"),
        F.date_diff(F.col("last.observed_at"), F.col("first.observed_at")).alias("days_between"))


def observation_scale_drift(observations: DataFrame) -> DataFrame:
    """Per product and month: valid ratings on the 0-5 and the 0-10 scale, and changes between them.

    An observation changes the scale if the product's one before it, in whatever month, is on
    the other. Repeated rows count once.
    """
    valid = (parse_observations(observations.select(*RAW_COLUMNS).distinct()).where(F.col("is_valid"))
             .select("product_id", "observed_at", "rating", (F.col("rating") > 5).alias("ten")))
    series = Window.partitionBy("product_id").orderBy("observed_at", "rating")
    changed = F.coalesce(F.lag("ten").over(series) != F.col("ten"), F.lit(False))
    return (valid.withColumn("changed", changed)
            .groupBy("product_id", F.trunc(utc_date("observed_at"), "month").alias("month"))
            .agg(F.count_if(~F.col("ten")).alias("five_scale_count"), F.count_if("ten").alias("ten_scale_count"),
                 F.count_if("changed").alias("scale_changes")))
