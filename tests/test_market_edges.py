"""Boundary cases of the market reports and lookups on small hand-built catalogues."""

from __future__ import annotations

import pytest

from aromalytics.operators import catalog, market, sentiment

PERFUMES = ("product_id bigint, brand string, perfume_name string, rating_value double, rating_count bigint, "
            "main_accords string, longevity string, gender string, release_year int, url string")
TRENDS = "keyword_term string, mean_demand double, growth_rate double"


def perfumes(spark, rows):
    full = [tuple(r) + (None,) * (10 - len(r)) for r in rows]
    return spark.createDataFrame(full, PERFUMES)


def test_top_rated_vote_boundary_and_mixed_scale(spark):
    p = perfumes(spark, [(1, "A", "Oud 1", 4.9, 51), (2, "A", "Oud 2", 9.2, 51), (3, "A", "Oud 3", 9.9, 50),
                         (4, "A", "Oud 4", float("nan"), 80), (5, "A", "Rose", 9.5, 99, "oud, rose"),
                         (6, "A", "Oud 6", None, None)])
    got = [(r.product_id, r.rating) for r in market.top_rated(p).collect()]
    assert got == [(5, 9.5), (2, 9.2), (1, 4.9), (4, None)]


def test_brand_leaders_group_case_not_spaces_and_null_last(spark):
    p = perfumes(spark, [(1, "Acme", "oud a"), (2, "ACME", "oud b"), (3, " Acme", "oud c"), (4, None, "oud d"),
                         (5, None, "oud e"), (6, "Zed", "oud f"), (7, "Zed", "oud g"), (8, "Bee", "rose")])
    got = [tuple(r) for r in market.brand_leaders(p).collect()]
    assert got == [("ACME", 2), ("Zed", 2), (None, 2), (" Acme", 1)]


def test_market_summary_keyword_multiplicity(spark):
    p = perfumes(spark, [(1, "A", "Oud x", 4.0), (2, "A", None, 5.0, None, "oud"), (3, "A", "Fern", 3.0, None, "green")])
    t = spark.createDataFrame([("oud perfume", 0.5, 0.1), ("Oud Perfume", 0.5, 0.1), ("OUD PERFUME", 0.4, 0.2),
                               (" oud perfume", 0.9, 0.9)], TRENDS)
    got = sorted(tuple(r) for r in market.category_market_summary(p, t).collect())
    assert got == [("oud perfume", 1, 4.5, 0.4, 0.2), ("oud perfume", 2, 4.5, 0.5, 0.1)]


def test_satisfaction_null_mean_sorts_last_and_rounds_half_even(spark):
    p = perfumes(spark, [(1, "A", "Oud", 4.125), (2, "A", "Oud", 4.125), (3, "A", "Fern", None, None, "green"),
                         (4, "A", "Plain", 4.135)])
    got = [tuple(r) for r in market.category_satisfaction(p).collect()]
    assert got == [("perfume", 1, 4.14), ("oud perfume", 2, 4.12), ("natural perfume", 1, None)]


def test_high_sentiment_threshold_is_strict(spark):
    logs = spark.createDataFrame([("A", "X", 10, 0.8), ("B", "X", 5, 0.81), ("C", "X", None, 0.9),
                                  ("D", "X", 7, float("nan")), ("E", "X", 20, None)],
                                 "brand string, platform string, mentions bigint, sentiment_score double")
    assert [r.brand for r in sentiment.high_sentiment(logs).collect()] == ["B", "C"]


@pytest.mark.parametrize("page,limit", [(0, 10), (1, 0), (1, 101), (-1, 5)])
def test_paging_rejects_bad_arguments(spark, page, limit):
    with pytest.raises(ValueError):
        catalog.list_products_page(perfumes(spark, [(1, "A", "x")]), page, limit)


def test_paging_pages_are_disjoint_and_complete(spark):
    p = perfumes(spark, [(i, "Acme" if i % 2 else "acme", f"n{i}", float(i)) for i in range(1, 24)]).repartition(5)
    seen = []
    for page in range(1, 5):
        row = catalog.list_products_page(p, page, 7).collect()[0]
        assert row["count"] == len(row.data) and row.page == page and row.limit == 7
        seen += [d.product_id for d in row.data]
    assert seen == list(range(1, 24))
    past = catalog.list_products_page(p, 9, 7).collect()[0]
    assert past["count"] == 0 and past.data == []
    only = catalog.list_products_page(p, 1, 100, brand="ACME").collect()[0]
    assert [d.product_id for d in only.data] == list(range(1, 24))
    assert catalog.list_products_page(p, 1, 100, brand="").collect()[0]["count"] == 23


def test_lookups_first_by_id_and_missing_is_empty(spark):
    p = perfumes(spark, [(5, "A", "Rose", 4.0), (2, "B", "ROSE", float("nan")), (9, "C", "Oud", 3.0)])
    details = catalog.product_detail(p)
    hit = catalog.lookup_product(details, "rOsE").collect()
    assert len(hit) == 1 and hit[0].product_id == 2 and hit[0].rating_value is None
    assert catalog.lookup_product(details, "nothing").count() == 0
    trends = catalog.trend_detail(p)
    assert catalog.lookup_trend(trends, "OUD PERFUME").collect()[0].product_id == 9
    assert catalog.lookup_trend(trends, "long lasting perfume").count() == 0


def test_cleanup_keeps_most_voted_then_lowest_id(spark):
    p = perfumes(spark, [(1, "Acme ", "Rose", 8.4, 10), (2, "acme", " rose", 4.0, 30), (3, "ACME", "ROSE", 4.1, 30),
                         (4, "Acme", "Rose", 4.2, None), (5, None, "Rose", 6.0, 1), (6, None, "Rose", 3.0, 2)])
    got = sorted((r.product_id, r.rating_value, r.duplicate_count) for r in catalog.deduplicate_products(p).collect())
    assert got == [(2, 4.0, 4), (5, 3.0, 1), (6, 3.0, 1)]
    again = sorted(tuple(r) for r in catalog.deduplicate_products(p.repartition(3)).collect())
    assert again == sorted(tuple(r) for r in catalog.deduplicate_products(p.coalesce(1)).collect())


def test_trend_records_are_json_with_explicit_nulls(spark):
    import json

    p = perfumes(spark, [(1, 'Ma "Q", é', None, float("nan"), None, "oud, amber")])
    record = json.loads(catalog.trend_records(p).collect()[0].record)
    assert record == {"brand": 'Ma "Q", é', "perfume_name": None, "rating_value": None,
                      "Main Accords": "oud, amber", "Trend_Category": "oud perfume"}


def test_quality_report_missing_and_distinct(spark):
    p = perfumes(spark, [(1, " ", "A", 0.0), (2, "x", "a", -0.0), (3, None, "A", float("nan")), (4, "X", "\t", None)])
    got = {r.column_name: (r.row_count, r.missing_count, r.distinct_count)
           for r in catalog.catalog_quality_report(p).collect()}
    assert got["rating_value"] == (4, 2, 1)
    assert got["brand"] == (4, 2, 2)
    assert got["perfume_name"] == (4, 1, 2)
    assert got["product_id"] == (4, 0, 4)
    assert got["url"] == (4, 4, 0)


def test_brand_filter_can_fold_accents(spark):
    p = perfumes(spark, [(1, "Hermès", "a"), (2, "HERMES", "b"), (3, "Hermes ", "c"), (4, "hermès", "d")])
    plain = [r.product_id for r in catalog.list_products(p, "hermès").collect()]
    folded = [r.product_id for r in catalog.list_products(p, "hermes", fold_accents=True).collect()]
    assert sorted(plain) == [1, 4] and sorted(folded) == [1, 2, 4]


def test_keyset_paging_walks_everything_once(spark):
    p = perfumes(spark, [(i * 3, "A", f"n{i}") for i in range(1, 41)]).repartition(6)
    seen, after = [], None
    while True:
        page = [r.product_id for r in catalog.paginate_after(p, after, 7).collect()]
        if not page:
            break
        seen += page
        after = page[-1]
    assert seen == [i * 3 for i in range(1, 41)]
