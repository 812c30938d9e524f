"""Bounded-error summaries of the social log for fast dashboards.

* heavy hitters: frequent-items sketches (``approx_top_k``), merged by Spark; memory
  per task does not depend on the number of distinct brands.
* reach: HyperLogLog++ (``approx_count_distinct``) per brand.
* quantiles: Greenwald-Khanna (``percentile_approx``) per platform.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import nan_to_null, norm_key
from .sentiment import dedupe_logs

def heavy_hitters(values: DataFrame, column: str, support: float = 0.01, error: float = 0.005) -> DataFrame:
    """Keys of ``column`` holding at least ``support`` of all rows, with estimated counts.

    Guarantees, with N the number of rows: every key with at least support*N
    rows is reported, no key with under (support - error)*N is, and each
    estimate is within error*N of the exact count. Rows and keys are counted in one
    aggregate; NULL is a key like any other.
    """
    # the summary's error is at most 3.5 * N / tracked; half of what is allowed decides what is reported
    tracked = 1 << math.ceil(math.log2(7 / error))
    most = math.ceil(1 / (support - error))
    found = values.agg(F.count(F.lit(1)).alias("n"), F.call_function("approx_top_k", F.col(column), F.lit(most), F.lit(tracked)).alias("top"))
    return (found.select("n", F.explode("top").alias("t")).where(F.col("t.count") >= (support - error / 2) * F.col("n"))
            .select(F.col("t.item").alias(column), F.col("t.count").alias("post_estimate")))


def mention_heavy_hitters(logs: DataFrame, support: float = 0.01, error: float = 0.005) -> DataFrame:
    """Brand keys (trimmed, lower-cased; NULL its own key) with at least ``support`` of distinct posts."""
    posts = dedupe_logs(logs, ["log_id", "brand", "ingested_at"]).select(norm_key("brand").alias("brand_key"))
    return heavy_hitters(posts, "brand_key", support, error)


def brand_reach_approx(logs: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Estimated distinct posting users per brand key (HyperLogLog++, ``relative_sd`` standard error)."""
    return (logs.where(F.col("brand").isNotNull())
            .groupBy(norm_key("brand").alias("brand_key"))
            .agg(F.approx_count_distinct("user_id", relative_sd).alias("reach_estimate")))


def sentiment_quantiles_approx(logs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per platform key: scored records and approximate median and 90th percentile.

    Rank error is at most n / ``accuracy``; both values are scores present in the group.
    """
    d = dedupe_logs(logs, ["log_id", "platform", "sentiment_score", "ingested_at"])
    scored = d.select(norm_key("platform").alias("platform_key"), nan_to_null("sentiment_score").alias("s")).where(
        F.col("s").isNotNull())
    q = F.percentile_approx("s", [0.5, 0.9], accuracy)
    return (scored.groupBy("platform_key").agg(F.count(F.lit(1)).alias("scored_count"), q.alias("q"))
            .select("platform_key", "scored_count", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")))
