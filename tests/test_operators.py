"""Smaller operators: hashing, JSON records, observation stamping, the trend view and reads of tables and databases."""

from __future__ import annotations

import datetime as dt
import hashlib
import json

import pytest
from pyspark.sql import functions as F

from aromalytics.functions.html import clean_extracted_fields
from aromalytics.operators import catalog, features, market, pages, sentiment
from aromalytics.sources.sinks import load_table
from aromalytics.sources.tables import jdbc_options, read_table


def test_hash_user_ids_with_and_without_salt(spark):
    df = spark.createDataFrame([(1000003, "x"), (None, "y")], "user_id bigint, other string")
    plain = [r.user_hash for r in sentiment.hash_user_ids(df).collect()]
    assert plain == [hashlib.sha256(b"1000003").hexdigest(), None]
    salted = sentiment.hash_user_ids(df, salt="pepper").collect()[0]
    assert salted.user_hash == hashlib.sha256(b"pepper1000003").hexdigest()
    assert sentiment.hash_user_ids(df).columns == ["user_hash", "other"]


def test_pseudonymised_users_carry_no_identifiers(spark):
    # made-up people for the test
    users = spark.createDataFrame([(7, "@someone", "someone@mail.example", "SA", 30, "f", "casual",
                                    dt.datetime(2024, 1, 1))],
                                  "user_id bigint, handle string, email string, country string, age int, "
                                  "gender string, segment string, signed_up_at timestamp")
    out = sentiment.pseudonymise_users(users)
    assert out.columns == ["user_hash", "country", "age", "gender", "segment", "signed_up_at"]
    assert "someone" not in str(out.collect())


def test_to_json_records_keeps_nulls(spark):
    df = spark.createDataFrame([(1, None, 2.5, "a,\"b\"")], "id bigint, x string, y double, z string")
    row = catalog.to_json_records(df, keep=["id"]).collect()[0]
    assert row.id == 1 and json.loads(row.record) == {"x": None, "y": 2.5, "z": 'a,"b"'}


def test_stamp_observation_formats_fetch_time(spark):
    df = spark.createDataFrame([("https://shop.example/p/1.html", dt.datetime(2025, 12, 16, 19, 48, 41, 999000))],
                               "url string, fetched_at timestamp")
    row = pages.stamp_observation(df).collect()[0]
    assert row.source_url == "https://shop.example/p/1.html" and row.scraped_at == "2025-12-16 19:48:41"


def test_clean_extracted_fields_defaults():
    assert clean_extracted_fields(None, None, None) == ("Unknown", "N/A", "0")
    assert clean_extracted_fields(" A\n", "", " 23,259 ") == ("A", "", "23,259")


def test_trend_view_filter_reaches_the_scan(spark):
    p = spark.createDataFrame([(1, "A", "Oud x", 4.0, None, "amber", None)],
                              "product_id bigint, brand string, perfume_name string, rating_value double, "
                              "rating_count bigint, main_accords string, longevity string")
    view = market.register_trend_view(p, "v_test_trends")
    assert [r.trend_category for r in spark.table("v_test_trends").collect()] == ["oud perfume"]
    assert view.where(F.col("trend_category") == "perfume").count() == 0


def test_accord_flags_and_label(spark):
    df = spark.createDataFrame([("Oud, Green", 4.2), (None, 4.19)], "main_accords string, rating_clean double")
    from aromalytics.functions.rules import accord_flags, success_label

    got = [tuple(r) for r in accord_flags(df).select("is_oud", "is_natural", success_label("rating_clean")).collect()]
    assert got == [(1, 1, 1), (0, 0, 0)]


def test_drop_unrated(spark):
    df = spark.createDataFrame([(1.0,), (None,)], "rating_clean double")
    assert features.drop_unrated(df).count() == 1


RANGES = {"partitionColumn": "id", "lowerBound": "1", "upperBound": "40", "numPartitions": "4"}


def test_database_queries_are_read_in_ranges():
    url = {"url": "jdbc:made-up:market"}
    assert jdbc_options("scores", url | RANGES) == url | RANGES | {"dbtable": "scores"}
    assert jdbc_options("SELECT id FROM scores;", url) == url | {"query": "SELECT id FROM scores"}
    assert jdbc_options("SELECT id FROM scores;\n", url | RANGES) == url | RANGES | {"dbtable": "(SELECT id FROM scores) ranged_query"}
    with pytest.raises(ValueError, match="upperBound"):
        jdbc_options("scores", url | {"partitionColumn": "id", "lowerBound": "1"})


def test_database_parameters_are_never_ignored(spark):
    with pytest.raises(ValueError, match="cat"):
        read_table(spark, "SELECT * FROM trends WHERE category = :cat", jdbc={"url": "jdbc:made-up:market"}, args={"cat": "x"})


def test_parameters_of_tables_are_pushed_conditions(spark):
    load_table(spark.createDataFrame([(1, "o'ud\\"), (2, None), (3, "b"), (4, "c")], "id bigint, v string"), "test_ns.parameters")
    ids = lambda args: sorted(r.id for r in read_table(spark, "test_ns.parameters", args=args).collect())
    assert ids({"v": "o'ud\\"}) == [1] and ids({"v": None}) == [2] and ids({"v": ["b", "c"], "id": 4}) == [4] and ids({}) == [1, 2, 3, 4]
    plan = read_table(spark, "test_ns.parameters", args={"v": "b"})._jdf.queryExecution().toString()
    assert "EqualTo(v,b)" in plan


def test_read_table_from_catalog_and_sql(spark):
    spark.createDataFrame([(1, "a"), (2, "b")], "id bigint, v string").createOrReplaceTempView("t_read")
    assert read_table(spark, "t_read").count() == 2
    assert read_table(spark, "SELECT v FROM t_read WHERE id = :id", args={"id": 2}).collect()[0].v == "b"


def test_keyword_coverage_counts_substring_mentions(spark):
    from aromalytics.operators.keywords import keyword_category_coverage

    p = spark.createDataFrame([(1, "Cloud Rose", "oud, rose"), (2, None, "Rose"), (3, "Amber", None), (4, "x", "y")],
                              "product_id bigint, perfume_name string, main_accords string")
    t = spark.createDataFrame([("oud", 0.5), (" OUD ", float("nan")), ("rose", 0.2), ("cloud rose", 0.9),
                               ("saffron", 0.7), ("   ", 0.1)], "keyword_term string, mean_demand double")
    got = {r.keyword_key: tuple(r)[1:] for r in keyword_category_coverage(p, t).collect()}
    assert got == {"oud": (2, 0.5, 1, 1, 1), "rose": (1, 0.2, 2, 1, 2), "cloud rose": (1, 0.9, 1, 1, 0),
                   "saffron": (1, 0.7, 0, 0, 0)}
    assert {r.keyword_key: tuple(r)[1:] for r in keyword_category_coverage(p, t, shard_keywords=1).collect()} == got


def test_correlations_of_constant_columns_are_null(spark):
    from aromalytics.operators.market import rating_votes_correlation
    from aromalytics.operators.sentiment import sentiment_rating_correlation

    p = spark.range(499).selectExpr("id AS product_id", "concat('brand', id % 7) AS brand", "'x' AS perfume_name", "3.7D AS rating_value",
                                    "id AS rating_count", "'rose' AS main_accords", "'weak' AS longevity").repartition(3)
    assert [tuple(r) for r in rating_votes_correlation(p).collect()] == [("perfume", 499, None)]
    logs = spark.range(70).selectExpr("id AS log_id", "concat('brand', id % 7) AS brand", "id / 100D AS sentiment_score",
                                      "timestamp'2025-01-01' AS ingested_at")
    assert [tuple(r) for r in sentiment_rating_correlation(p, logs).collect()] == [(7, None)]


def test_headings_match_unbranded_listings_by_their_exact_name(spark):
    from aromalytics.operators.matching import heading_catalog_match

    p = spark.createDataFrame([(5, None, "Khamrah", None), (6, "Lattafa", "Asad", None)],
                              "product_id bigint, brand string, perfume_name string, gender string")
    o = spark.createDataFrame([("Khamrah for women",), ("Khamrah",), ("Asad Lattafa",)], "name string")
    assert sorted((r.heading_key, r.product_id) for r in heading_catalog_match(o, p).collect()) == [
        ("asad lattafa", 6), ("khamrah", 5), ("khamrah", 5)]


def test_quality_report_has_a_row_for_every_column_of_an_empty_table(spark):
    from aromalytics.operators.catalog import catalog_quality_report

    rows = catalog_quality_report(spark.createDataFrame([], "a string, b double")).collect()
    assert sorted(tuple(r) for r in rows) == [("a", 0, 0, 0), ("b", 0, 0, 0)]
