"""Market segments: products grouped by rating and votes."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import normalize_rating
from .market import keyword_products

# Starts of the search for centres; the grouping with the least spread is taken.
STARTS = 5


def oud_product_clusters(perfumes: DataFrame, keyword: str = "oud", clusters: int = 4) -> DataFrame:
    """Keyword products with their segment, 1 to ``clusters``, by rating and order of magnitude of votes.

    Both measures are brought to one scale first. Centres are searched on the distinct pairs of
    rating and votes, weighted by their products: these are far fewer than products, and lie in
    the same order on every run, so that a rerun gives the same segments. Products without
    rating or votes are left out; if all are alike, they are one segment.
    """
    rated = (keyword_products(perfumes, keyword)
             .select("product_id", normalize_rating("rating_value").alias("rating"), "rating_count")
             .where(F.col("rating").isNotNull() & (F.col("rating_count") >= 0)))
    votes = F.log1p("rating_count")
    scale = rated.agg(F.avg("rating").alias("rating"), F.stddev_pop("rating").alias("rating_spread"),
                      F.avg(votes).alias("votes"), F.stddev_pop(votes).alias("votes_spread")).first()
    if not (scale["rating_spread"] or scale["votes_spread"]):  # no products, or all alike
        return rated.withColumn("cluster", F.lit(1))

    def scaled(value: Column, name: str) -> Column:
        # rounded, as sums can differ in their last digits from run to run
        mean, spread = round(scale[name], 9), round(scale[f"{name}_spread"], 9)
        return ((value - mean) / spread if spread else F.lit(0.0)).alias(f"scaled_{name}")

    def points(rows: DataFrame) -> DataFrame:
        measured = rows.select("*", scaled(F.col("rating"), "rating"), scaled(votes, "votes"))
        return VectorAssembler(inputCols=["scaled_rating", "scaled_votes"], outputCol="features").transform(measured)

    parts = int(perfumes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    distinct = points(rated.groupBy("rating", "rating_count").agg(F.count("*").cast("double").alias("products"))
                      .repartition(parts, "rating", "rating_count").sortWithinPartitions("rating", "rating_count")).persist()
    fits = [KMeans(k=clusters, seed=seed, maxIter=200, tol=1e-6, weightCol="products").fit(distinct)
            for seed in range(STARTS)]
    distinct.unpersist()
    best = min(fits, key=lambda fit: fit.summary.trainingCost)
    return best.transform(points(rated)).select("product_id", "rating", "rating_count",
                                                (F.col("prediction") + 1).alias("cluster"))
