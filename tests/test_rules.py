"""Classification, feature and cleaning rules on small hand-built rows, including odd ones."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from aromalytics.functions.columns import grouped_count, normalize_rating, plain_decimal, product_id_from_url, to_number
from aromalytics.functions.rules import flag, longevity_score, trend_category
from aromalytics.operators import features

CATEGORY_CASES = [
    # name, accords, longevity, category, is_oud, is_natural, longevity_score
    ("Night", "OUD, green", "eternal", "oud perfume", 1, 1, 4),
    ("Cloud", "sweet", "weak", "oud perfume", 0, 0, 1),
    ("Fern", "green", "Long Lasting", "long lasting perfume", 0, 1, 3),
    ("Sage", "Herbal", "strong", "natural perfume", 0, 1, 3),
    ("Brief", "floral", "not long", "long lasting perfume", 0, 0, 2),
    ("Pine", "evergreen", "very weak", "natural perfume", 0, 1, 2),
    ("Stay", None, "very long lasting", "long lasting perfume", 0, 0, 4),
    ("Oud One", None, "intimate", "oud perfume", 0, 0, 1),
    (None, None, None, "perfume", 0, 0, 2),
    ("Pad", "woody", " moderate", "perfume", 0, 0, 2),
    ("Shout", "ETERNAL", "Strong ", "perfume", 0, 0, 2),
]


def test_category_and_flags(spark):
    df = spark.createDataFrame([c[:3] for c in CATEGORY_CASES], "perfume_name string, main_accords string, "
                                                                  "longevity string")
    got = df.select(trend_category(), flag("main_accords", "oud"), flag("main_accords", "green", "herbal"),
                    longevity_score("longevity")).collect()
    assert [tuple(r) for r in got] == [c[3:] for c in CATEGORY_CASES]


RATING_CASES = [
    ("4.2", 4.2, 1), ("4.19", 4.19, 0), ("5", 5.0, 1), ("5.2", 2.6, 0), ("8.4", 4.2, 1), ("12", 6.0, 1),
    ("-1", -1.0, 0), (" 4.1 ", 4.1, 0), ("1e1", 5.0, 1), (".5", 0.5, 0),
    ("N/A", None, None), ("NaN", None, None), ("4,2", None, None), ("4.2d", None, None), ("", None, None),
    ("inf", None, None), ("4.", None, None), ("+4.5e-1", 0.45, 0), (None, None, None),
]


def test_rating_cleaning_and_label(spark):
    rows = [(i, raw, "oud", "weak", None, 0.5) for i, (raw, _, _) in enumerate(RATING_CASES)]
    df = spark.createDataFrame(rows, "product_id bigint, rating_raw string, main_accords string, longevity string, "
                                     "universal_influencer_score double, overall_purchase_intent_score double")
    got = {r.product_id: (r.rating_clean, r.is_success) for r in features.build_features(df).collect()}
    for i, (raw, clean, label) in enumerate(RATING_CASES):
        if clean is None:
            assert i not in got, raw
        else:
            assert got[i][0] == pytest.approx(clean) and got[i][1] == label, raw


def test_imputation_uses_kept_rows_only(spark):
    df = spark.createDataFrame(
        [(1, "4.5", 0.25, None), (2, "3.0", None, 0.5), (3, "N/A", 1.0, 1.0), (4, "4.0", 0.75, None)],
        "product_id bigint, rating_raw string, universal_influencer_score double, "
        "overall_purchase_intent_score double").withColumn("main_accords", F.lit(None).cast("string")).withColumn(
        "longevity", F.lit(None).cast("string"))
    got = {r.product_id: r for r in features.build_features(df).collect()}
    assert set(got) == {1, 2, 4}
    assert got[2].universal_influencer_score == pytest.approx(0.5)
    assert got[1].overall_purchase_intent_score == pytest.approx(0.5)
    assert got[1].is_oud == 0 and got[1].longevity_score == 2


def test_all_null_score_stays_null(spark):
    df = spark.createDataFrame([(1, "4.5", None, None)], "product_id bigint, rating_raw string, "
                               "universal_influencer_score double, overall_purchase_intent_score double")
    df = df.withColumn("main_accords", F.lit("x")).withColumn("longevity", F.lit("weak"))
    row = features.build_features(df).collect()[0]
    assert row.universal_influencer_score is None


def test_text_parsers(spark):
    df = spark.createDataFrame(
        [(" 4.3 ", "23,259", "https://x/p/abc-123.html"), ("4,3", "1.204", "https://x/p/abc.html"),
         ("N/A", "0", "https://x/p/a-99.html?ref=1"), ("", "1,2345", None), ("7", "812", "https://x/9.html")],
        "r string, v string, u string")
    got = [tuple(x) for x in df.select(plain_decimal("r"), grouped_count("v"), product_id_from_url("u"),
                                       to_number("r")).collect()]
    assert got == [(4.3, 23259, 123, 4.3), (None, None, None, None), (None, 0, 99, None), (None, None, None, None),
                   (7.0, 812, 9, 7.0)]


def test_normalize_rating(spark):
    df = spark.createDataFrame([(5.0,), (5.2,), (12.0,), (float("nan"),), (None,), (0.0,)], "r double")
    assert [r[0] for r in df.select(normalize_rating("r")).collect()] == [5.0, 2.6, 6.0, None, None, 0.0]


def test_imputation_means_can_come_from_training_rows(spark):
    df = spark.createDataFrame(
        [(1, "4.5", 0.25), (2, "3.0", 0.75), (3, "4.0", None)],
        "product_id bigint, rating_raw string, universal_influencer_score double").withColumn(
        "overall_purchase_intent_score", F.lit(0.5)).withColumn("main_accords", F.lit("x")).withColumn(
        "longevity", F.lit("weak"))
    leaky = {r.product_id: r.universal_influencer_score for r in features.build_features(df).collect()}
    train_only = {r.product_id: r.universal_influencer_score
                  for r in features.build_features(df, impute_from=F.col("product_id") != 2).collect()}
    assert leaky[3] == pytest.approx(0.5) and train_only[3] == pytest.approx(0.25)
