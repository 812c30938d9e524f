"""Competing products and market segments, against hand-written rows and plain searches."""

from __future__ import annotations

import numpy as np

from aromalytics.operators.alternatives import listed_pairs, product_alternatives, rival_lists
from aromalytics.operators.segments import oud_product_clusters
from aromalytics.sources.tables import read_input
from conftest import data_dir

LISTED = "product_id bigint, brand string, main_accords string, rating_count bigint"
RATED = "product_id bigint, perfume_name string, main_accords string, rating_value double, rating_count bigint"


def test_alternatives_by_hand(spark):
    rows = [(1, "Acme", "oud, amber", 5), (2, " ACME ", "amber,oud", 9), (3, "Beta", "Amber ,OUD,oud", None),
            (4, "Gamma", "oud,amber,,", 1), (5, "Gamma", "oud", 7), (6, None, "oud,amber", 99), (7, "Delta", " , ", 99),
            (8, "Delta", None, 99), (9, "Beta", "citrus", 3)]
    perfumes = spark.createDataFrame(rows, LISTED)
    expected = [(1, 1, 4, 1.0), (1, 2, 3, 1.0), (1, 3, 5, 0.5), (2, 1, 4, 1.0), (2, 2, 3, 1.0), (2, 3, 5, 0.5),
                (3, 1, 2, 1.0), (3, 2, 1, 1.0), (3, 3, 4, 1.0), (3, 4, 5, 0.5), (4, 1, 2, 1.0), (4, 2, 1, 1.0), (4, 3, 3, 1.0),
                (5, 1, 2, 0.5), (5, 2, 1, 0.5), (5, 3, 3, 0.5)]
    # the second run compares the larger sets of accords directly
    for most_combined in (10, 1):
        assert sorted(map(tuple, product_alternatives(perfumes, most_combined=most_combined).collect())) == expected
    assert product_alternatives(perfumes.where("product_id = 0")).isEmpty()


def test_alternatives_equal_an_all_pairs_comparison(spark):
    """Few accords and brands, so that most combinations have more products than are looked at."""
    rng = np.random.default_rng(3)
    rows = [(i, f"b{min(rng.integers(9), 3)}", ",".join(rng.choice(list("vwxyz"), rng.integers(1, 6), replace=False)), int(rng.integers(4)))
            for i in range(250)]
    expected = []
    for i, brand, accords, _ in rows:
        own = set(accords.split(","))
        near = [(-len(own & theirs) / len(own | theirs), -votes, j) for j, other, text, votes in rows
                if other != brand and own & (theirs := set(text.split(",")))]
        expected += [(i, rank, j, -s) for rank, (s, _, j) in enumerate(sorted(near)[:2], 1)]
    perfumes = spark.createDataFrame(rows, LISTED)
    for most_combined in (10, 3):
        assert sorted(map(tuple, product_alternatives(perfumes, 2, most_combined).collect())) == expected


def test_combinations_of_accords_are_not_sent_to_every_executor(spark):
    """Spark takes them for as small as the products themselves, though a product has up to 1,023."""
    perfumes = spark.range(40).selectExpr("id AS product_id", "concat('brand ', id % 8) AS brand", "id AS rating_count",
                                          "concat('oud,rose,', id % 5) AS main_accords")
    found = product_alternatives(perfumes)
    assert "BroadcastHashJoin" not in found._jdf.queryExecution().executedPlan().toString()
    assert found.where("product_id = 0").orderBy("rank").toPandas().alternative_id.tolist() == [35, 30, 25, 20, 15]


def test_every_rival_is_found_once_and_only_if_it_can_be_chosen(spark):
    """Ten brands offer the same three accords; products 0 to 9 have the most votes."""
    rivals = spark.range(100).selectExpr("id AS product_id", "concat('b', id % 10) AS brand_key", "100 - id AS rating_count",
                                         "'amber,oud,rose' AS accord_set", "3 AS n_accords")
    sets = rivals.select("accord_set", "n_accords").distinct()
    found = listed_pairs(sets, rival_lists(rivals, 2)).select("rival.product_id").toPandas().product_id.tolist()
    assert sorted(found) == [0, 1, 2]  # two for any brand that asks


def test_products_are_spread_before_they_are_multiplied(spark):
    """A few MB of products fit into one task, but not the combinations of their accords."""
    perfumes = spark.range(40).selectExpr("id AS product_id", "'b' AS brand_key", "id AS rating_count", "concat('oud,rose ', id) AS accord_set", "2 AS n_accords")
    plan = rival_lists(perfumes.coalesce(1), 5)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(accord_set" in plan.split("Generate explode")[1]


def test_a_full_list_of_few_brands_leaves_out_worse_rivals(spark):
    """Two brands list the same accords many times, and others share only some of them."""
    rivals = spark.range(40).selectExpr("id AS product_id", "concat('b', id % 2) AS brand_key", "id AS rating_count",
                                        "if(id < 30, 'amber,oud', 'oud') AS accord_set", "if(id < 30, 2, 1) AS n_accords")
    sets = rivals.where("n_accords = 2").select("accord_set", "n_accords").distinct()
    found = listed_pairs(sets, rival_lists(rivals, 2)).select("rival.product_id").toPandas().product_id.tolist()
    assert sorted(found) == [26, 27, 28, 29]


def test_alternatives_of_repeated_rows_and_unknown_brands(spark):
    rows = [(1, "Acme", "oud, amber", 5), (2, "Beta", "oud,amber", 9), (3, "Gamma", "citrus", None), (4, None, "oud", 7), (5, "Delta", "", 1)]
    perfumes = spark.createDataFrame(rows * 2, LISTED)
    assert sorted(map(tuple, product_alternatives(perfumes).collect())) == [(1, 1, 2, 1.0)] * 2 + [(2, 1, 1, 1.0)] * 2


def spread(points: np.ndarray, label: np.ndarray) -> float:
    return sum(((points[label == c] - points[label == c].mean(0)) ** 2).sum() for c in set(label.tolist()))


def plain_search(points: np.ndarray, rng: np.random.Generator) -> float:
    """The spread of four groups found from random starting points."""
    centres = points[rng.choice(len(points), 4, replace=False)]
    for _ in range(100):
        label = ((points[:, None] - centres) ** 2).sum(2).argmin(1)
        centres = np.array([points[label == c].mean(0) if (label == c).any() else centres[c] for c in range(4)])
    return spread(points, label)


def test_segments_are_as_tight_as_those_of_a_plain_search(spark):
    perfumes = read_input(spark, data_dir("sf0.01"), "perfumes")
    rows = sorted(map(tuple, oud_product_clusters(perfumes).collect()))
    assert rows == sorted(map(tuple, oud_product_clusters(perfumes.repartition(5)).collect()))
    label = np.array([r[3] for r in rows])
    points = np.array([(r[1], np.log1p(r[2])) for r in rows])
    points = (points - points.mean(0)) / points.std(0)
    assert set(label.tolist()) == {1, 2, 3, 4}
    centres = np.array([points[label == c].mean(0) for c in range(1, 5)])
    distance = np.sqrt(((points[:, None] - centres) ** 2).sum(2))
    assert (distance[np.arange(len(label)), label - 1] <= 1.01 * distance.min(1)).all()
    rng = np.random.default_rng(1)
    assert spread(points, label) <= 1.05 * min(plain_search(points, rng) for _ in range(30))


def test_segments_of_few_and_equal_products(spark):
    rows = [(1, "Oud", None, 8.0, 10), (2, "oud", None, 4.0, 10), (3, None, "OUD", float("nan"), 10), (4, "oud", None, 4.0, None),
            (5, "oud", None, 4.0, -1), (6, "rose", "rose", 4.0, 10)]
    perfumes = spark.createDataFrame(rows, RATED)
    got = sorted(map(tuple, oud_product_clusters(perfumes).collect()))
    assert [r[:3] for r in got] == [(1, 4.0, 10), (2, 4.0, 10)] and got[0][3] == got[1][3]
    assert oud_product_clusters(perfumes.where("product_id = 6")).isEmpty()
    two = perfumes.unionAll(spark.createDataFrame([(7, "oud", None, 3.0, 500)], RATED))
    segment = {r["product_id"]: r["cluster"] for r in oud_product_clusters(two).collect()}
    assert segment[1] == segment[2] != segment[7]
