"""Influencer scores: users and brands ranked through the posts that link them.

A user and a brand are linked as strongly as the user's posts mention the brand. A score
flows along the links in proportion to their strength, and a small equal share goes to everyone. Users
and brands only link to each other, so a round computes the users' scores from the brands'
and then the brands' from the users'.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import norm_key
from ..sources.sinks import stable_copy
from .sentiment import dedupe_logs, user_hash


def user_brand_links(logs: DataFrame) -> DataFrame:
    """(user_id, brand_key, weight): mentions of a brand in a user's posts, each log record counted once."""
    posts = dedupe_logs(logs, ["log_id", "brand", "user_id", "mentions"])
    return (posts.where(F.col("brand").isNotNull() & F.col("user_id").isNotNull() & (F.col("mentions") > 0))
            .groupBy("user_id", norm_key("brand").alias("brand_key")).agg(F.sum("mentions").cast("double").alias("weight")))


def link_scores(links: DataFrame, damping: float = 0.85, tolerance: float = 1e-8) -> tuple[DataFrame, DataFrame]:
    """Scores of users (user_id, score) and of brands (brand_key, score); all scores add up to 1.

    Rounds end when one more would change no brand's score by more than the share ``tolerance``. Each
    goes beyond the plain update by the weights of Chebyshev's method, which cuts an error to a third
    where the plain update leaves three quarters; about 20 rounds are the most. Brand scores are
    written out every round: plans stay short, a lost executor costs one round at most, and Spark
    knows their size before it joins them, so that it can split a brand with very many links.
    """
    links = stable_copy(links)
    from_user = stable_copy(links.groupBy("user_id").agg(F.sum("weight").alias("user_total")))
    from_brand = stable_copy(links.groupBy("brand_key").agg(F.sum("weight").alias("brand_total")))
    users, (brands, total) = from_user.count(), from_brand.agg(F.count("*"), F.sum("brand_total")).first()
    if not brands:
        return (links.select("user_id", F.col("weight").alias("score")), links.select("brand_key", F.col("weight").alias("score")))
    flows = stable_copy(links.join(from_user, "user_id").join(from_brand, "brand_key").select(
        "user_id", "brand_key", (F.col("weight") / F.col("user_total")).alias("to_brand"),
        (F.col("weight") / F.col("brand_total")).alias("to_user")))
    base = (1 - damping) / (users + brands)
    received = lambda share: (F.lit(base) + damping * F.sum(F.col("score") * F.col(share))).alias("score")

    def user_scores(brand_scores: DataFrame) -> DataFrame:
        return flows.join(brand_scores, "brand_key").groupBy("user_id").agg(received("to_user"))

    all_brands = base * (brands + damping * users) / (1 - damping ** 2)
    scores = from_brand.select("brand_key", (F.col("brand_total") * (all_brands / total)).alias("score"), F.lit(0.0).alias("before"))
    stretch, spread = 2 / (2 - damping ** 2), damping ** 2 / (2 - damping ** 2)
    weight = 1.0
    while True:
        update = (flows.join(user_scores(scores), "user_id").groupBy("brand_key").agg(received("to_brand"))
                  .withColumnRenamed("score", "update"))
        step = stretch * F.col("update") + (1 - stretch) * F.col("score") - F.col("before")
        moved = stable_copy(update.join(scores, "brand_key").select(
            "brand_key", "update", F.col("score").alias("before"), (weight * step + F.col("before")).alias("score")))
        if moved.agg(F.max(F.abs(F.col("update") / F.col("before") - 1))).first()[0] <= tolerance:
            scores = moved.select("brand_key", F.col("update").alias("score"))
            return user_scores(scores), scores
        scores = moved.select("brand_key", "score", "before")
        weight = 1 / (1 - spread ** 2 * weight / (2 if weight == 1 else 4))


def influencer_ranking(logs: DataFrame) -> DataFrame:
    """(kind, name, influencer_score) of every linked user (by hashed id) and brand; the best of each kind has 1."""
    users, brands = link_scores(user_brand_links(logs))
    both = stable_copy(users.select(F.lit("user").alias("kind"), user_hash("user_id").alias("name"), "score")
                       .unionByName(brands.select(F.lit("brand").alias("kind"), F.col("brand_key").alias("name"), "score")))
    highest = both.groupBy("kind").agg(F.max("score").alias("highest"))
    return both.join(F.broadcast(highest), "kind").select("kind", "name", (F.col("score") / F.col("highest")).alias("influencer_score"))
