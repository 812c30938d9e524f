"""Repeated-listing clusters: connected components of catalogue listings.

Listings are linked when they share a brand-and-name key or when scraped
observations of both carry the same page heading. Links are modelled as a
bipartite graph of listings and *link keys* (one edge per listing and key),
never as listing pairs, so a key shared by a third of the catalogue costs as
many edges as it has listings. Components come from alternating minimum-label
propagation (key label = min over its listings, listing label = min over its
keys) with pointer jumping, until no label changes; each round is a few
partially aggregated group-bys and joins, and labels are checkpointed to
shared storage every round so lineage stays short and a lost executor
recomputes one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import norm_key, product_id_from_url
from ..sources.sinks import stable_copy

# The scraper's placeholder when a page has no heading; it links nothing.
UNKNOWN_NAME = "Unknown"


def listing_links(perfumes: DataFrame, observations: DataFrame) -> DataFrame:
    """Edges (product_id, link_key) of the listing graph.

    * brand/name key: both non-NULL, trimmed and lower-cased
    * heading key: observation name trimmed and lower-cased (the placeholder
      'Unknown' excluded), for the listing whose id ends the observation URL
    """
    listings = perfumes.select("product_id", "brand", "perfume_name")
    by_name = (listings.where(F.col("brand").isNotNull() & F.col("perfume_name").isNotNull())
               .select("product_id", F.concat(F.lit("n:"), F.to_json(F.array(norm_key("brand"),
                                                                            norm_key("perfume_name"))))
                       .alias("link_key")))
    headings = (observations.where(F.col("name") != UNKNOWN_NAME)
                .select(product_id_from_url("source_url").alias("product_id"), norm_key("name").alias("heading"))
                .where(F.col("product_id").isNotNull()))
    by_heading = (headings.join(listings.select("product_id"), "product_id", "left_semi")
                  .select("product_id", F.concat(F.lit("h:"), F.col("heading")).alias("link_key")))
    return by_name.unionByName(by_heading).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(product_id, cluster_id): the smallest product id in each listing's component.

    ``nodes`` holds ``product_id``; ``edges`` holds (product_id, link_key).
    Each round propagates the smallest label across link keys and then lets
    every listing adopt its label's own label (pointer jumping), which halves
    chain lengths, so long chains need logarithmically many rounds. Labels
    are always ids of the same component, so the fixed point is the minimum.
    """
    edges = stable_copy(edges)
    labels = stable_copy(nodes.select("product_id", F.col("product_id").alias("label")))
    while True:
        # what is joined by a key that very many listings can share is written out before: Spark can then split the key
        key_labels = stable_copy(edges.join(labels, "product_id")
                                 .groupBy("link_key").agg(F.min("label").alias("key_label")))
        offered = (edges.join(key_labels, "link_key")
                   .groupBy("product_id").agg(F.min("key_label").alias("offered")))
        spread = stable_copy(labels.join(offered, "product_id", "left")
                             .select("product_id", "label", F.least("label", F.coalesce("offered", "label")).alias("step")))
        parents = spread.select(F.col("product_id").alias("step"), F.col("step").alias("parent_step"))
        jumps = stable_copy(parents.join(spread.select("step").distinct(), "step"))
        updated = spread.join(jumps, "step", "left").select(
            "product_id", F.least("step", F.coalesce("parent_step", "step")).alias("new_label"), "label")
        labels = updated.select("product_id", F.col("new_label").alias("label"))
        if updated.where(F.col("new_label") < F.col("label")).limit(1).count() == 0:
            return labels.select("product_id", F.col("label").alias("cluster_id"))


def product_duplicate_clusters(perfumes: DataFrame, observations: DataFrame) -> DataFrame:
    """Per listing: its cluster id (smallest product id in the component) and cluster size."""
    clusters = connected_components(perfumes.select("product_id"), listing_links(perfumes, observations))
    sizes = clusters.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return clusters.join(sizes, "cluster_id").select("product_id", "cluster_id", "cluster_size")
