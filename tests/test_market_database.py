"""Stored market objects, the daily refresh, the model's CSV input, its price drivers and accord mentions."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from aromalytics.operators.accords import accord_social_sentiment
from aromalytics.operators.market import category_refresh_report
from aromalytics.operators.observations import refresh_from_pages
from aromalytics.operators.prices import price_driver_features
from aromalytics.plans import catalog, model, scraping
from aromalytics.sources.schemas import PERFUMES, PRODUCT_FEATURES, PRODUCT_SALES, SENTIMENT_LOGS
from conftest import data_dir

UTC = dt.timezone.utc


def product(i, brand=None, rating=None, accords=None):
    return (i, brand, "x", rating, None, accords, None, None, None, None)


def test_stored_view_is_found_by_other_sessions_and_follows_the_table(spark):
    first = catalog.analytics_database_setup(spark, data_dir("sf0.001"), "setup_test").collect()
    again = catalog.analytics_database_setup(spark, data_dir("sf0.001"), "setup_test").collect()
    assert first == again and [r.object_type for r in first] == ["table", "table", "view"]
    other = spark.newSession()
    view = "setup_test.v_perfume_market_trends"
    assert other.table(view).columns == ["brand", "perfume_name", "rating_value", "main_accords", "trend_category"]
    assert other.table(view).count() == first[0].row_count
    from aromalytics.sources.sinks import load_table
    load_table(spark.createDataFrame([product(1, "A", 4.0, "Oud, rose")], PERFUMES), "setup_test.perfumes")
    assert [tuple(r) for r in spark.newSession().table(view).collect()] == [("A", "x", 4.0, "Oud, rose", "oud perfume")]


def test_latest_usable_page_refreshes_a_rating(spark):
    perfumes = [product(1, rating=8.0), product(2, rating=3.0), product(3, rating=float("nan"), accords="oud"), product(4)]
    day = lambda d: dt.datetime(2026, 1, d, tzinfo=UTC)
    pages = [(1, "http://x/a-1.html", day(1), "2.0"), (2, "http://x/a-1.html?ref=b", day(3), "9.0"),
             (3, "http://x/a-1.html", day(3), "N/A"), (4, "http://x/a-1.html", day(2), "1.0"),
             (5, "http://x/a-2.html", day(1), "4,1"), (6, "http://x/a-99.html", day(1), "1.0")]
    refreshed = refresh_from_pages(spark.createDataFrame(perfumes, PERFUMES), spark.createDataFrame(
        pages, "page_id bigint, url string, fetched_at timestamp, current_rating string"))
    assert {r.product_id: r.rating_value for r in refreshed.collect()} == {1: 4.5, 2: 3.0, 3: None, 4: None}
    assert sorted(map(tuple, category_refresh_report(refreshed).collect())) == [
        ("oud perfume", 1, 0, None, None), ("perfume", 3, 1, 3.5, 3.75)]


def test_daily_refresh_repeats_itself(spark, out_dir):
    runs = [sorted(map(tuple, scraping.daily_market_refresh(spark, data_dir("sf0.001"), "setup_test.refreshed", out_dir)
                       .select("trend_category", "product_count", "refreshed_count").collect())) for _ in range(2)]
    assert runs[0] == runs[1] and sum(r[2] for r in runs[0]) > 0


def test_model_input_is_read_by_header(spark, out_dir):
    path = os.path.join(out_dir, "delivery.csv")
    with open(path, "w", newline="") as file:
        file.write("Main Accords,product_id,Rating Value,extra,brand,perfume_name,longevity,"
                   "Universal_Influencer_Score,Overall_Purchase_Intent_Score\n"
                   '"oud, ""dry""\r\nline",1, 4.1 ,z, Été ,"",,NaN,0.5\n'
                   ",2,N/A,,b,n,weak,0.25,\n")
    expected = [(1, " Été ", None, " 4.1 ", 'oud, "dry"\r\nline', None, None, 0.5), (2, "b", "n", "N/A", None, "weak", 0.25, None)]
    for _ in range(2):
        assert sorted(map(tuple, model.model_input_ingest(spark, path, "setup_test.model_input").collect())) == expected
    features = model.success_features(spark, "", out_dir, "setup_test.model_input").collect()
    assert [(r.product_id, r.rating_clean, r.is_oud) for r in features] == [(1, 4.1, 1)]
    with open(path, "w") as file:
        file.write("product_id,brand\n1,a\n")
    with pytest.raises(ValueError, match="rating_value"):
        model.model_input_ingest(spark, path, "setup_test.model_input")


def test_reputation_leaves_out_the_product_itself(spark):
    rated = lambda i, brand, intent: (i, brand, "x", "4.5", None, None, None, intent)
    rows = price_driver_features(
        spark.createDataFrame([rated(1, " A", 0.5), rated(2, "b", None), rated(3, None, 0.25)], PRODUCT_FEATURES),
        spark.createDataFrame([], PRODUCT_SALES),
        spark.createDataFrame([product(1, "a", 1.0), product(7, "A ", 8.0), product(8, "a", 2.0), product(2, "b", 5.0)], PERFUMES))
    assert sorted(map(tuple, rows.collect())) == [(1, 1, 0.5, 0.0, 3.0), (2, 1, 0.375, 0.0, 3.0), (3, 1, 0.25, 0.0, 3.0)]


def test_accords_are_found_as_whole_phrases(spark):
    perfumes = [product(1, accords="Warm Spicy, rose,,ROSE "), product(2, accords="spicy,rose"), product(3, accords="musk"), product(4)]
    log = lambda i, score, text: (i, None, None, score, None, None, None, None, text, None)
    posts = [log(1, 0.5, "So WARM SPICY!"), log(1, 0.5, "So WARM SPICY!"), log(2, float("nan"), "rose."), log(3, 1.0, "rosewood, rose2, érose"),
             log(4, 0.25, "rosewood and (rose)"), log(5, 1.0, "warm  spicy"), log(6, 1.0, None), log(7, 1.0, "rose\u0301")]
    got = accord_social_sentiment(spark.createDataFrame(perfumes, PERFUMES), spark.createDataFrame(posts, SENTIMENT_LOGS))
    assert sorted(map(tuple, got.collect())) == [
        ("musk", 1, 0, None), ("rose", 2, 2, 0.25), ("spicy", 1, 2, 0.75), ("warm spicy", 1, 1, 0.5)]
