"""Matching scraped page headings to catalogue listings without a product id.

A page heading reads "<name> <brand> <audience>", e.g. "Khamrah Lattafa
Perfumes for women and men". Headings and listings are reduced to the same
normalised key (lower-cased, white space collapsed, audience removed) and
joined on equality; the catalogue side is aggregated per key first, so the
join is one-to-one and a key shared by many repeated listings is one row.

Match rules, in order of trust:

1. ``name_brand``: the heading key equals the listing's "name brand" key.
2. ``name_only``: the listing has no brand and the heading starts with its
   name followed by a word boundary (word prefixes of the heading).
3. ``brand_only``: the listing has no name and the heading ends with its
   brand (word suffixes of the heading).

Among candidates of one rule, a listing whose audience equals the heading's
wins, then the lowest product id; ``candidate_count`` tells how ambiguous the
match was. Headings without any candidate keep a NULL ``product_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.sinks import stable_copy

AUDIENCE = r"(?i)\s+(for\s+women\s+and\s+men|for\s+women|for\s+men)\s*$"
RULES = ["name_brand", "name_only", "brand_only"]


def _squash(c: Column) -> Column:
    """Lower-cased, outer white space removed, inner runs collapsed to one space."""
    return F.lower(F.regexp_replace(F.regexp_replace(c, r"\s+", " "), r"^ | $", ""))


def heading_parts(name: Column) -> tuple[Column, Column]:
    """(key without audience, audience) of a page heading."""
    audience = F.lower(F.regexp_replace(F.regexp_extract(name, AUDIENCE, 1), r"\s+", " "))
    key = _squash(F.regexp_replace(name, AUDIENCE, ""))
    return key, F.when(audience != "", audience)


def _candidates(perfumes: DataFrame) -> DataFrame:
    """Catalogue keys per rule, aggregated: listings, the best of all and the best of each audience."""
    name, brand = _squash(F.col("perfume_name")), _squash(F.col("brand"))
    keyed = perfumes.select(
        "product_id", F.lower(F.col("gender")).alias("audience"),
        F.when(F.col("perfume_name").isNotNull() & F.col("brand").isNotNull(),
               F.array(F.struct(F.lit("name_brand").alias("rule"), F.concat_ws(" ", name, brand).alias("key"))))
        .when(F.col("perfume_name").isNotNull(),
              F.array(F.struct(F.lit("name_only").alias("rule"), name.alias("key"))))
        .when(F.col("brand").isNotNull(),
              F.array(F.struct(F.lit("brand_only").alias("rule"), brand.alias("key"))))
        .alias("keys"))
    flat = keyed.select("product_id", "audience", F.explode("keys").alias("k")).select(
        "product_id", "audience", "k.rule", "k.key")
    per_audience = flat.groupBy("rule", "key", "audience").agg(F.min("product_id").alias("best"),
                                                                   F.count(F.lit(1)).alias("listings"))
    entry = F.when(F.col("audience").isNotNull(), F.struct("audience", "best"))
    return per_audience.groupBy("rule", "key").agg(
        F.min("best").alias("best"), F.sum("listings").alias("candidate_count"),
        F.map_from_entries(F.collect_list(entry)).alias("audience_best"))


def _heading_probes(headings: DataFrame) -> DataFrame:
    """Per heading, the keys it can match under each rule (whole key, word prefixes, word suffixes)."""
    words = F.split(F.col("heading_key"), " ")
    n = F.size(words)
    prefixes = F.transform(F.sequence(F.lit(1), n),
                           lambda i: F.array_join(F.slice(words, 1, i), " "))
    suffixes = F.transform(F.sequence(F.lit(2), F.greatest(n, F.lit(2))),
                           lambda i: F.array_join(F.slice(words, i, n - i + 1), " "))
    probes = F.concat(
        F.array(F.struct(F.lit("name_brand").alias("rule"), F.col("heading_key").alias("key"))),
        F.transform(prefixes, lambda p: F.struct(F.lit("name_only").alias("rule"), p.alias("key"))),
        F.transform(F.filter(suffixes, lambda s: s != F.col("heading_key")),
                    lambda s: F.struct(F.lit("brand_only").alias("rule"), s.alias("key"))))
    return headings.select("heading_key", "audience", F.explode(probes).alias("p")).select(
        "heading_key", "audience", "p.rule", "p.key")


def heading_catalog_match(observations: DataFrame, perfumes: DataFrame) -> DataFrame:
    """Per distinct scraped heading: the matched listing, the rule used and the candidate count.

    Columns: heading_key, audience, observation_count, product_id,
    match_rule, candidate_count. 'Unknown' headings are left out. The catalogue's keys are
    written out before the join, so that Spark can split a brand that ends many headings.
    """
    key, audience = heading_parts(F.col("name"))
    headings = (observations.where(F.col("name").isNotNull() & (F.lower(F.trim("name")) != "unknown"))
                .select(key.alias("heading_key"), audience.alias("audience"))
                .where(F.col("heading_key") != "")
                .groupBy("heading_key", "audience").agg(F.count(F.lit(1)).alias("observation_count")))
    probes = _heading_probes(headings.select("heading_key", "audience"))
    hits = (probes.join(stable_copy(_candidates(perfumes)), ["rule", "key"])
            .withColumn("rank", F.array_position(F.array(*[F.lit(r) for r in RULES]), F.col("rule"))))
    best = (hits.groupBy("heading_key", "audience")
            .agg(F.min(F.struct("rank", (-F.length("key")).alias("neg_len"),
                                F.coalesce(F.try_element_at("audience_best", F.col("audience")), F.col("best")).alias("product_id"),
                                "rule", "candidate_count")).alias("m")))
    h, b = headings.alias("hd"), best.alias("b")
    cond = (F.col("hd.heading_key") == F.col("b.heading_key")) & F.col("hd.audience").eqNullSafe(F.col("b.audience"))
    return (h.join(b, cond, "left")
            .select("hd.heading_key", "hd.audience", "observation_count", F.col("m.product_id").alias("product_id"),
                    F.col("m.rule").alias("match_rule"), F.col("m.candidate_count").alias("candidate_count")))
