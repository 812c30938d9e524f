"""Results do not depend on partitioning; category counts add up."""

from __future__ import annotations

from aromalytics.operators import catalog, market, sentiment
from aromalytics.sources.tables import read_input
from conftest import data_dir


def rows(df):
    return sorted(map(str, df.collect()))


def test_reports_stable_under_repartitioning(spark):
    path = data_dir("odd")
    p, t = read_input(spark, path, "perfumes"), read_input(spark, path, "trend_features")
    logs = read_input(spark, path, "sentiment_logs")
    for build in (lambda a, b: market.category_market_summary(a, t), lambda a, b: catalog.deduplicate_products(a),
                  lambda a, b: catalog.product_detail(a), lambda a, b: sentiment.brand_sentiment_summary(b),
                  lambda a, b: sentiment.monthly_top_brands(b), lambda a, b: sentiment.dedupe_logs(b)):
        assert rows(build(p.coalesce(1), logs.coalesce(1))) == rows(build(p.repartition(7), logs.repartition(11)))


def test_category_counts_sum_to_rows(spark):
    p = read_input(spark, data_dir("odd"), "perfumes")
    total = sum(r.product_volume for r in market.category_satisfaction(p).collect())
    assert total == p.count()


def test_cleanup_rerun_gives_same_table(spark, out_dir):
    from aromalytics.jobs import JOBS

    path = data_dir("odd")
    first = rows(JOBS["catalog_cleanup"](spark, path, out_dir=out_dir))
    assert rows(JOBS["catalog_cleanup"](spark, path, out_dir=out_dir)) == first


def test_hot_copy_group_and_hot_brand(spark):
    import datetime as dt

    from aromalytics.sources import schemas

    base = dt.datetime(2025, 5, 1, tzinfo=dt.timezone.utc)
    # made-up log: one record redelivered 3000 times, one brand on most records
    hot = (1, "Hot", "X", 0.9, 5, 7, base, base, "p", "en")
    rows = [hot] * 3000 + [(i, "Hot" if i % 3 else f"b{i % 50}", "Y", 0.5, 1, i, base, base, "p", "en")
                           for i in range(2, 6002)]
    logs = spark.createDataFrame(rows, schemas.SENTIMENT_LOGS).repartition(8)
    deduped = sentiment.dedupe_logs(logs)
    assert deduped.count() == 6001
    summary = {(r.brand_key, r.platform_key): (r.post_count, r.total_mentions)
               for r in sentiment.brand_sentiment_summary(logs).collect()}
    hot_posts = sum(1 for i in range(2, 6002) if i % 3)
    assert summary[("hot", "y")] == (hot_posts, hot_posts) and summary[("hot", "x")] == (1, 5)
