"""Influencer scores, seasonal fits, forecasts, misspelled names, published counts and the page index.

Each is compared with a plain version on small rows; all rows are made up.
"""

from __future__ import annotations

import datetime as dt
import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from aromalytics.operators import demand, erasure, influence, model, page_index, publication, spelling
from aromalytics.operators.catalog import list_products_page
from aromalytics.operators.features import LABEL, MARKET_FEATURES, add_market_features
from aromalytics.plans import catalog as catalog_jobs
from aromalytics.sources.schemas import SEARCH_INTEREST, SENTIMENT_LOGS
from conftest import data_dir

NOW = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)


def log(i, brand, user, mentions):
    return (i, brand, "TikTok", 0.5, mentions, user, NOW, NOW, "text", "en")


def plain_scores(links: dict[tuple, float]) -> dict:
    """Power iteration over a dense matrix of users and brands."""
    nodes = sorted({("u", u) for u, _ in links} | {("b", b) for _, b in links})
    at = {n: i for i, n in enumerate(nodes)}
    weight = np.zeros((len(nodes), len(nodes)))
    for (u, b), w in links.items():
        weight[at["u", u], at["b", b]] = weight[at["b", b], at["u", u]] = w
    flow, scores = weight / weight.sum(0), np.full(len(nodes), 1 / len(nodes))
    for _ in range(400):
        scores = 0.15 / len(nodes) + 0.85 * flow @ scores
    return dict(zip(nodes, scores))


def test_influencer_scores_equal_plain_power_iteration(spark):
    rng = random.Random(4)
    rows = [log(i, rng.choice(["Hot", " hot", "b", "c", "d", "É"]), rng.randrange(12), rng.randrange(1, 40)) for i in range(60)]
    rows += [log(100, "alone", 99, 5), log(101, None, 1, 9), log(102, "b", None, 9), log(103, "nobody", 3, 0), log(104, "c", 2, None), rows[0]]
    links: Counter = Counter()
    for i, brand, _, _, mentions, user, *_ in {r[0]: r for r in rows}.values():
        if brand and user is not None and mentions:
            links[user, brand.strip().lower()] += mentions
    expected = plain_scores(links)
    users, brands = influence.link_scores(influence.user_brand_links(spark.createDataFrame(rows, SENTIMENT_LOGS)))
    got = {("u", r[0]): r[1] for r in users.collect()} | {("b", r[0]): r[1] for r in brands.collect()}
    assert got.keys() == expected.keys() and ("b", "alone") in got
    assert all(abs(got[n] / expected[n] - 1) < 1e-7 for n in expected)
    ranked = influence.influencer_ranking(spark.createDataFrame(rows, SENTIMENT_LOGS)).collect()
    assert {max(r.influencer_score for r in ranked if r.kind == kind) for kind in ("user", "brand")} == {1.0}
    assert all(len(r.name) == 64 for r in ranked if r.kind == "user")


def test_influencer_ranking_without_links(spark):
    assert influence.influencer_ranking(spark.createDataFrame([log(1, None, 1, 1)], SENTIMENT_LOGS)).isEmpty()


def interest_rows(keyword, region, values: dict[int, int | None]):
    start = dt.datetime(2025, 1, 6, tzinfo=dt.timezone.utc)
    return [(0, keyword, region, start + dt.timedelta(weeks=t), v, start) for t, v in values.items()]


def numbered(spark, rows):
    return spark.createDataFrame([(i, *r[1:]) for i, r in enumerate(rows)], SEARCH_INTEREST)


def test_planted_waves_come_back(spark):
    rng = random.Random(1)
    noisy = {t: round(50 + 0.2 * t + 15 * np.cos(2 * np.pi * (t - 20) / 52) + rng.uniform(-3, 3)) for t in range(78) if t % 9}
    rows = interest_rows(" Oud", None, noisy) + interest_rows("flat", "ae", {t: 7 for t in range(60)})
    rows += interest_rows("short", "ae", {t: 7 for t in range(51)} | {60: None}) + interest_rows("late", "AE ", {t: t for t in range(20, 72)})
    found = {(r.keyword_key, r.region_key): r for r in demand.keyword_seasonality(numbered(spark, rows)).collect()}
    assert found.keys() == {("oud", None), ("flat", "ae"), ("late", "ae")}
    t = np.array(list(noisy))
    fit = np.linalg.lstsq(np.stack([t ** 0, t, np.sin(2 * np.pi * t / 52), np.cos(2 * np.pi * t / 52)], 1), np.array(list(noisy.values())), rcond=None)[0]
    oud = found["oud", None]
    assert oud.week_count == len(noisy) and abs(oud.peak_week - 20) <= 1 and abs(oud.swing - 15) < 1.5
    assert np.allclose([oud.trend_per_year, oud.swing], [52 * fit[1], np.hypot(*fit[2:])], rtol=1e-9)
    assert abs(found["flat", "ae"].swing) < 1e-9 and found["flat", "ae"].peak_week is None
    assert abs(found["late", "ae"].trend_per_year - 52) < 1e-6 and found["late", "ae"].peak_week is None


def test_forecasts_of_past_weeks_know_only_what_came_before(spark):
    wave = {t: round(50 + 20 * np.sin(2 * np.pi * t / 52)) for t in range(90)}
    changed = {t: v if t < 77 else 1 for t, v in wave.items()}
    runs = []
    for values in (wave, changed):
        rows = interest_rows("oud", None, values) + interest_rows("new", "ae", {t: 5 for t in range(40, 90)})
        runs.append(sorted(map(tuple, demand.demand_forecast(numbered(spark, rows)).collect()), key=lambda r: r[2]))
    assert [len(r) for r in runs] == [26, 26] and {r[0] for r in runs[0]} == {"oud"}
    assert [r[4] for r in runs[0][:13]] == pytest.approx([r[4] for r in runs[1][:13]])
    assert all(abs(r[3] - r[4]) < 2 for r in runs[0][:13]) and all(r[3] is None for r in runs[0][13:])
    assert all(0 <= r[4] <= 100 for run in runs for r in run)


def edits_between(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


@pytest.mark.parametrize("edits", [1, 2])
def test_misspelled_names_equal_an_all_pairs_comparison(spark, edits):
    rng = random.Random(6)
    word = lambda n: "".join(rng.choice("abé😀") for _ in range(n))
    listings = [(i, word(rng.randrange(0, 7))) for i in range(80)] + [(200, None), (3000, "lattafa oud")]
    records = [(i, word(rng.randrange(0, 8))) for i in range(80)] + [(500, None), (501, "latafa oud"), (502, "far from everything")]
    expected = {}
    for i, text in records:
        near = [(edits_between(text, other), j) for j, other in listings if text is not None and other is not None]
        best = min([n for n in near if n[0] <= edits], default=(None, None))
        expected[i] = (text, best[1], best[0])
    found = spelling.match_misspelled(spark.createDataFrame(records, "feed_id bigint, feed_text string"),
                                      spark.createDataFrame(listings, "product_id bigint, text string"), edits)
    assert {r[0]: tuple(r[1:]) for r in found.collect()} == expected
    assert expected[501] == ("latafa oud", 3000, 1) and expected[502][1] is None


def test_the_index_of_names_is_not_sent_to_every_executor(spark):
    """Spark takes it for as small as the texts themselves, though it holds a row for each of their characters."""
    texts = spark.range(50).select("id", F.concat(F.lit("name "), "id").alias("text"))
    found = spelling.match_misspelled(texts.toDF("feed_id", "feed_text"), texts.toDF("product_id", "text"))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [key#" in plan and "BroadcastHashJoin [key#" not in plan
    assert found.where("matched_id = feed_id AND edit_distance = 0").count() == 50


def test_no_hidden_count_follows_from_published_ones(spark):
    """All countries with up to three age bands of 1 to 8 users: readers know the rules and every published row."""
    ages = {"20-29": 25, "30-39": 35, "40-49": 45}
    worlds = [dict(zip(bands, counts)) for n in (1, 2, 3) for bands in itertools.combinations(ages, n)
              for counts in itertools.product(range(1, 9), repeat=n)]
    groups = spark.createDataFrame([(f"C{i}", ages[b], n) for i, world in enumerate(worlds) for b, n in world.items()],
                                   "country string, age int, n int")
    users = groups.select("country", "age", F.explode(F.sequence(F.lit(1), "n")))
    published = defaultdict(dict)
    for r in publication.demographic_publication(users).collect():
        published[r.country_key][r.age_band] = r.user_count
    possible = defaultdict(lambda: defaultdict(set))
    seen = {}
    for i, world in enumerate(worlds):
        seen[i] = tuple(sorted((band, -1 if n is None else n) for band, n in published[f"C{i}"].items()))
        for band, n in (world | {"all": sum(world.values())}).items():
            possible[seen[i]][band].add(n)
    assert len(seen) == len(worlds)
    for view, counts in possible.items():
        assert all(len(counts[band]) > 1 for band, n in view if n == -1), view


def test_pages_by_number_equal_pages_by_offset(spark):
    rng = random.Random(2)
    perfumes = spark.createDataFrame([(i * 7, rng.choice(["Hot"] * 6 + ["hot", " hot", "B", "", None]), f"n{i}", 4.0) for i in range(230)],
                                     "product_id bigint, brand string, perfume_name string, rating_value double").repartition(9)
    index = page_index.catalog_page_index(perfumes, 10).persist()
    for brand, page in [(None, 1), (None, 12), (None, 23), (None, 24), ("HOT", 1), ("hot", 9), (" hot", 1), ("", 2), ("none", 1)]:
        expected = list_products_page(perfumes, page, 10, brand).collect()
        assert page_index.indexed_page(perfumes, index, page, 10, brand).collect() == expected
    with pytest.raises(ValueError):
        page_index.indexed_page(perfumes, index, 0)


def test_a_page_look_up_reads_only_its_range_of_ids(spark):
    index = catalog_jobs.catalog_page_index(spark, data_dir("sf0.001"), table="test_ns.pages")
    perfumes = spark.read.parquet(data_dir("sf0.001") + "/perfumes.parquet")
    plan = page_index.indexed_page(perfumes, index, 3)._jdf.queryExecution().toString()
    assert "GreaterThanOrEqual(product_id," in plan and "LessThanOrEqual(product_id," in plan


def test_bootstrap_interval_is_stable_and_agrees_with_resampling(spark):
    rng = random.Random(3)
    rows = [(i, 1, int(rng.random() < 0.7), int(rng.random() < 0.78)) for i in range(800)]
    scored = spark.createDataFrame(rows, f"product_id bigint, {LABEL} int, base int, extended int")
    first, again = (model.accuracy_gain(scored.repartition(n), 1500).first() for n in (2, 7))
    assert first == again
    change = np.array([e - b for _, _, b, e in rows])
    assert first.gain == pytest.approx(first.extended_accuracy - first.base_accuracy) == pytest.approx(change.mean())
    assert (first.base_only, first.extended_only) == ((change < 0).sum(), (change > 0).sum())
    plain = np.random.default_rng(0)
    gains = [plain.choice(change, len(change)).mean() for _ in range(3000)]
    assert np.allclose([first.gain_low, first.gain_high], np.quantile(gains, [0.025, 0.975]), atol=0.005)


def test_market_features_fill_gaps(spark):
    frame = spark.createDataFrame
    extended = add_market_features(frame([(1, 1), (2, 0), (3, 0)], "product_id bigint, is_success int"),
                                   frame([(1, 0.5), (2, 1.5), (9, 7.0)], "product_id bigint, price_ratio double"),
                                   frame([(1, "oud perfume"), (2, "perfume")], "product_id bigint, trend_category string"),
                                   frame([("oud perfume", 2.0), ("oud perfume", 4.0)], "keyword_key string, swing double"))
    assert sorted(map(tuple, extended.select("product_id", *MARKET_FEATURES).collect())) == [(1, 0.5, 3.0), (2, 1.5, 3.0), (3, 1.0, 3.0)]


def test_erased_users_leave_no_trace_but_posts_still_count(spark):
    logs = [log(1, "a", 50, 3), log(1, "a", 50, 3), log(2, "a", 51, 4), log(3, "a", None, 5), log(4, "b", 777, 6)]
    requests = spark.createDataFrame([(50,), (50,), (12345,)], "user_id bigint")
    kept = erasure.without_authors(spark.createDataFrame(logs, SENTIMENT_LOGS), requests)
    assert kept.columns == SENTIMENT_LOGS.names
    assert sorted((r.log_id, r.user_id or 0, r.post_text or "", r.mentions) for r in kept.collect()) == [
        (1, 0, "", 3), (1, 0, "", 3), (2, 51, "text", 4), (3, 0, "text", 5), (4, 777, "text", 6)]
    again = erasure.without_authors(kept, requests)
    assert sorted(map(str, again.collect())) == sorted(map(str, kept.collect()))
    users = spark.createDataFrame([(50, "x"), (51, "y")], "user_id bigint, handle string")
    assert [tuple(r) for r in erasure.without_users(users, requests).collect()] == [(51, "y")]
