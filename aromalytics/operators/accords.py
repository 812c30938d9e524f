"""Fragrance accords: how many products carry them, and what social posts say about them."""

from __future__ import annotations

import sys
import unicodedata

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import nan_to_null, norm_key
from .keywords import scan_in_shards

cloudpickle.register_pickle_by_value(sys.modules[__name__])

MENTION = "log_id bigint, accord string, sentiment_score double"


def joins_words(character: str) -> bool:
    """True for letters, combining marks and digits: beside a phrase they make it part of a longer word."""
    category = unicodedata.category(character)
    return category[0] in "LM" or category == "Nd"


def whole_phrases(automaton, text: str) -> set[str]:
    """Phrases of the automaton that stand in ``text`` as whole words."""
    return {phrase for end, phrase in automaton.iter(text)
            if not (end >= len(phrase) and joins_words(text[end - len(phrase)]))
            and not (end + 1 < len(text) and joins_words(text[end + 1]))}


def _find_accords(accords):
    """mapInPandas function: every post once for each accord that its text mentions."""

    def find(batches):
        import ahocorasick
        import pandas as pd

        automaton = ahocorasick.Automaton()
        for accord in accords.value:
            automaton.add_word(accord, accord)
        if not len(automaton):
            return
        automaton.make_automaton()
        for posts in batches:
            posts["accord"] = [sorted(whole_phrases(automaton, text)) for text in posts["text"]]
            found = posts.explode("accord").dropna(subset=["accord"])
            yield pd.DataFrame({c: found[c] for c in ("log_id", "accord", "sentiment_score")})

    return find


def listed_accords(perfumes: DataFrame) -> DataFrame:
    """Per accord (trimmed, lower-cased part of ``main_accords``): the products that list it, each once."""
    parts = F.array_distinct(F.transform(F.split("main_accords", ","), norm_key))
    return (perfumes.select(F.explode(parts).alias("accord")).where("accord != ''")
            .groupBy("accord").agg(F.count("*").alias("product_count")))


def accord_social_sentiment(perfumes: DataFrame, logs: DataFrame) -> DataFrame:
    """Per accord: products that carry it, posts that mention it as a whole phrase, and their mean sentiment.

    Redelivered posts are told apart after the search, so that no post text is ever shuffled.
    """
    accords = listed_accords(perfumes)
    posts = (logs.where(F.col("post_text").isNotNull())
             .select("log_id", F.lower("post_text").alias("text"), nan_to_null("sentiment_score").alias("sentiment_score")))
    mentions = (scan_in_shards(posts, accords.select("accord"), _find_accords, MENTION)
                .dropDuplicates(["log_id", "accord"]).groupBy("accord")
                .agg(F.count("*").alias("post_count"), F.avg(nan_to_null("sentiment_score")).alias("avg_sentiment")))
    return (accords.join(mentions, "accord", "left")
            .select("accord", "product_count", F.coalesce("post_count", F.lit(0)).alias("post_count"), "avg_sentiment"))
