"""Search-keyword table validation and keyword coverage by the catalogue."""

from __future__ import annotations

import sys
from functools import reduce

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import nan_to_null, norm_key

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def trend_keyword_validation(trends: DataFrame) -> DataFrame:
    """Per keyword key (trimmed, lower-cased): rows, spellings, distinct metric pairs, conflict flag.

    Metric pairs compare NULL equal to NULL and NaN equal to NaN, as grouping does.
    """
    return (trends.groupBy(norm_key("keyword_term").alias("keyword_key"))
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.count_distinct("keyword_term").alias("spelling_count"),
                 F.count_distinct(F.struct("mean_demand", "growth_rate")).alias("metric_count"))
            .withColumn("conflicting", F.col("metric_count") > 1))


def scan_in_shards(texts: DataFrame, keys: DataFrame, scan, schema: str, shard_keys: int = 200_000) -> DataFrame:
    """What ``scan(broadcast list of keys)`` finds in ``texts``, for every value of the one column of ``keys``.

    The keys (distinct) are dealt by hash into shards of about ``shard_keys``, whatever their number, so
    that each broadcast stays small; every shard reads the texts once.
    """
    spark = texts.sparkSession
    (name,) = keys.columns
    shards = -(-max(keys.count(), 1) // shard_keys)
    found = []
    for shard in range(shards):
        dealt = keys.where(F.pmod(F.xxhash64(name), F.lit(shards)) == shard).collect()
        found.append(texts.mapInPandas(scan(spark.sparkContext.broadcast([r[0] for r in dealt])), schema))
    return reduce(DataFrame.unionAll, found)


COVERAGE = "keyword_key string, in_name boolean, in_accords boolean"


def _match_keywords(keys_broadcast):
    """mapInPandas function: for each product, the keywords its name or accords contain."""

    def match(batches):
        import ahocorasick
        import pandas as pd

        automaton = ahocorasick.Automaton()
        for key in keys_broadcast.value:
            automaton.add_word(key, key)
        if not len(automaton):
            return
        automaton.make_automaton()
        for pdf in batches:
            out_keys, in_name, in_accords = [], [], []
            for name, accords in zip(pdf["name_text"], pdf["accord_text"]):
                found_name = {k for _, k in automaton.iter(name)} if isinstance(name, str) else set()
                found_accords = {k for _, k in automaton.iter(accords)} if isinstance(accords, str) else set()
                for key in found_name | found_accords:
                    out_keys.append(key)
                    in_name.append(key in found_name)
                    in_accords.append(key in found_accords)
            if out_keys:
                yield pd.DataFrame({"keyword_key": pd.Series(out_keys, dtype=object),
                                    "in_name": pd.Series(in_name, dtype=bool),
                                    "in_accords": pd.Series(in_accords, dtype=bool)})

    return match


def keyword_category_coverage(perfumes: DataFrame, trends: DataFrame, shard_keywords: int = 200_000) -> DataFrame:
    """Per search keyword: its demand and how many catalogue products mention it.

    A product mentions a keyword when its lower-cased name or accords contain
    the keyword (trimmed, lower-cased) as a substring. The keywords are dealt by hash
    into shards of about ``shard_keywords``, whatever their number; for each shard every
    partition scans its products once with an Aho-Corasick automaton, so the work grows with the text, not with
    keywords x products, and only actual matches leave the task. Keywords
    that no product mentions (demand without supply) report 0.
    """
    keys = (trends.select(norm_key("keyword_term").alias("keyword_key"),
                          nan_to_null("mean_demand").alias("mean_demand"))
            .where(F.col("keyword_key").isNotNull() & (F.col("keyword_key") != "")))
    per_key = keys.groupBy("keyword_key").agg(F.count(F.lit(1)).alias("keyword_rows"),
                                              F.avg("mean_demand").alias("avg_demand"))
    texts = perfumes.select(F.lower("perfume_name").alias("name_text"), F.lower("main_accords").alias("accord_text"))
    matches = scan_in_shards(texts, per_key.select("keyword_key"), _match_keywords, COVERAGE, shard_keywords)
    counts = matches.groupBy("keyword_key").agg(
        F.count(F.lit(1)).alias("product_count"),
        F.count(F.when(F.col("in_name"), 1)).alias("name_match_count"),
        F.count(F.when(F.col("in_accords"), 1)).alias("accord_match_count"))
    return (per_key.join(counts, "keyword_key", "left")
            .select("keyword_key", "keyword_rows", "avg_demand",
                    *[F.coalesce(c, F.lit(0)).alias(c) for c in ("product_count", "name_match_count",
                                                                  "accord_match_count")]))
