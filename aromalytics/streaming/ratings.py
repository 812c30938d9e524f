"""Streaming rating refresh: apply scraped observations to the catalogue as they arrive.

The refreshed catalogue is a table of its own, kept in buckets by product id. Each
micro-batch is reduced to one winning observation per product and upserted: only the buckets
of its products are read and rewritten, so a batch costs what it touches and not the size of the
catalogue. A product changes only if its new observation is later than the stored one
(ties: higher rating, then votes), so that late, repeated or replayed batches change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import nan_to_null
from ..operators.observations import observation_winners
from ..sources.buckets import BucketedTable
from ..sources.schemas import RATING_OBSERVATIONS
from ..sources.sinks import stable_copy
from .common import file_stream, run_available

OUTPUT = ["product_id", "brand", "perfume_name", "rating_value", "rating_count", "observed_at"]
# ``listed_count`` keeps the catalogue's votes, which hold again when the latest observation has none;
# ``vote_order`` orders observations of equal time and rating.
STORED = (T.StructType().add("product_id", "long").add("brand", "string").add("perfume_name", "string")
          .add("rating_value", "double").add("rating_count", "long").add("observed_at", "timestamp")
          .add("listed_count", "long").add("vote_order", "long"))


def refreshed_catalogue(spark: SparkSession, path: str, buckets: int = 64) -> BucketedTable:
    return BucketedTable(spark, path, STORED, "product_id", buckets)


def add_new_products(table: BucketedTable, catalog: DataFrame) -> None:
    """Take products of ``catalog`` that ``table`` lacks into it, not observed so far."""
    listed = catalog.select("product_id", "brand", "perfume_name", nan_to_null("rating_value").alias("rating_value"), "rating_count",
                            F.lit(None).cast("timestamp").alias("observed_at"), F.col("rating_count").alias("listed_count"),
                            F.lit(None).cast("bigint").alias("vote_order"))
    new = stable_copy(listed.join(table.read().select("product_id"), "product_id", "left_anti"))
    touched = table.touched(new)
    table.replace(table.read(touched).unionByName(new), touched)


def upsert_winners(table: DataFrame, winners: DataFrame) -> DataFrame:
    """``table`` with the products whose winner is later than their stored observation updated."""
    w = winners.select("product_id", F.struct("observed_at", "rating", "vote_order").alias("w"))
    stored = F.struct("observed_at", F.col("rating_value").alias("rating"), "vote_order")
    newer = F.col("w").isNotNull() & (F.col("observed_at").isNull() | (F.col("w") > stored))
    take = lambda new, old: F.when(newer, new).otherwise(F.col(old)).alias(old)
    count = F.when(F.col("w.vote_order") > 0, F.col("w.vote_order")).otherwise(F.col("listed_count"))
    return table.join(w, "product_id", "left").select(
        "product_id", "brand", "perfume_name", take(F.col("w.rating"), "rating_value"), take(count, "rating_count"),
        take(F.col("w.observed_at"), "observed_at"), "listed_count", take(F.col("w.vote_order"), "vote_order"))


def refresh_ratings_stream(spark: SparkSession, catalog: DataFrame, source: str, state_path: str,
                           checkpoint: str, max_files_per_trigger: int | None = None, buckets: int = 64) -> DataFrame:
    """Upsert each batch's winning observations into the table at ``state_path``; return the table.

    Products that joined ``catalog`` since the last run are added first. Observations of unlisted products
    change nothing.
    """
    table = refreshed_catalogue(spark, state_path, buckets)
    add_new_products(table, catalog)
    observations = file_stream(spark, source, RATING_OBSERVATIONS, max_files_per_trigger)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        winners = stable_copy(observation_winners(batch))
        touched = [b for b in table.touched(winners) if b in table.folders]
        table.replace(upsert_winners(table.read(touched), winners), touched)

    run_available(observations.writeStream.foreachBatch(upsert), checkpoint)
    return table.read().select(*OUTPUT)
