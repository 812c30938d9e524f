"""Demand, price, release and scale reports against expected rows written by hand."""

from __future__ import annotations

import datetime as dt
import math

from aromalytics.operators.demand import regional_demand_growth, trend_features_build
from aromalytics.operators.market import category_shift_by_year
from aromalytics.operators.observations import observation_scale_drift
from aromalytics.operators.prices import competitor_price_position, price_elasticity
from aromalytics.sources.schemas import PERFUMES, PRODUCT_SALES, RATING_OBSERVATIONS, SEARCH_INTEREST

DAY = dt.timedelta(days=1)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def at(*day):
    return dt.datetime(*day, tzinfo=dt.timezone.utc)


def test_monthly_demand_uses_the_last_pull_and_never_bridges_months(spark):
    weeks = [(1, " Oud ", "AE", at(2025, 1, 6), 10, at(2025, 2, 1)), (2, "oud", "ae ", at(2025, 1, 6), 30, at(2025, 2, 2)),
             (3, "oud", "ae", at(2025, 2, 3), 60, at(2025, 3, 1)), (4, "oud", "ae", at(2025, 4, 7), 5, at(2025, 5, 1)),
             (5, "oud", "ae", at(2026, 1, 5), 15, at(2026, 2, 1)), (6, "oud", None, at(2025, 1, 6), None, at(2025, 2, 1))]
    got = rows(regional_demand_growth(spark.createDataFrame(weeks, SEARCH_INTEREST)))
    assert got == [("oud", "ae", dt.date(2025, 1, 1), 0.3, None, None), ("oud", "ae", dt.date(2025, 2, 1), 0.6, 1.0, None),
                   ("oud", "ae", dt.date(2025, 4, 1), 0.05, None, None), ("oud", "ae", dt.date(2026, 1, 1), 0.15, None, -0.5)]


def test_keyword_growth_compares_the_same_weeks_of_two_years(spark):
    last = at(2026, 6, 1)
    weeks = [(1, "Oud", "AE", last, 30, last), (2, "oud", "sa", last - 91 * DAY, 99, last), (3, "oud", "AE", last - 364 * DAY, 20, last),
             (4, "oud", "AE", last - 455 * DAY, 51, last), (5, "rose", None, last, None, last)]
    assert rows(trend_features_build(spark.createDataFrame(weeks, SEARCH_INTEREST))) == [("oud", 0.5, 0.5), ("rose", None, None)]


def test_elasticity_of_an_exact_power_law(spark):
    sales = [(i, 1, at(2026, 1, 5) + 7 * i * DAY, float(p), 64 // p**2, at(2026, 3, 1)) for i, p in enumerate((1, 2, 4, 8))]
    sales += [(9, 1, at(2026, 1, 5), 1.0, 5, at(2026, 2, 1)), (10, 1, at(2026, 5, 4), float("nan"), 5, at(2026, 6, 1)),
              (11, 2, at(2026, 1, 5), 3.0, 5, at(2026, 2, 1))]
    sales += [(20 + i, 3, at(2026, 1, 5) + 7 * i * DAY, 1.0 + i, 7, at(2026, 3, 1)) for i in range(3)]
    got = {r[0]: tuple(r)[1:] for r in price_elasticity(spark.createDataFrame(sales, PRODUCT_SALES)).collect()}
    assert got[1][:3] == (4, 1.0, 8.0) and math.isclose(got[1][3], -2)
    assert got[2] == (1, 3.0, 3.0, None) and got[3] == (3, 1.0, 3.0, 0.0)


def product(i, brand, year=None, accords=None):
    return (i, brand, "x", None, None, accords, None, None, year, None)


def test_competitors_are_other_brands_of_the_category(spark):
    perfumes = [product(1, "A"), product(2, " a "), product(3, "B"), product(4, None), product(5, "C", accords="oud")]
    sales = [(i, i, at(2026, 1, 5), 10.0 * i, 1, at(2026, 2, 1)) for i in range(1, 6)] + [(9, 1, at(2026, 1, 12), 0.0, 1, at(2026, 2, 1))]
    got = rows(competitor_price_position(spark.createDataFrame(perfumes, PERFUMES), spark.createDataFrame(sales, PRODUCT_SALES)))
    assert got == [(1, "perfume", 10.0, 1, 30.0, 10 / 30), (2, "perfume", 20.0, 1, 30.0, 20 / 30), (3, "perfume", 30.0, 2, 15.0, 2.0),
                   (5, "oud perfume", 50.0, 0, None, None)]


def test_shares_shift_between_neighbouring_years_only(spark):
    perfumes = [product(1, "a", 2020), product(2, "a", 2020, "oud"), product(3, "a", 2021), product(4, "a", 2023, "oud"), product(5, "a")]
    assert rows(category_shift_by_year(spark.createDataFrame(perfumes, PERFUMES))) == [
        (2020, "oud perfume", 1, 0.5, None), (2020, "perfume", 1, 0.5, None), (2021, "perfume", 1, 1.0, 0.5),
        (2023, "oud perfume", 1, 1.0, None)]


def test_scale_changes_are_seen_across_months(spark):
    seen = [("n", "4.1", "1", "http://x/a-7.html", "2026-01-30 10:00:00"), ("n", "8.2", "1", "http://x/a-7.html", "2026-02-02 10:00:00"),
            ("n", "8.2", "1", "http://x/a-7.html", "2026-02-02 10:00:00"), ("n", "4.0", "1", "http://x/a-7.html", "2026-02-03 10:00:00"),
            ("n", "N/A", "1", "http://x/a-7.html", "2026-02-04 10:00:00")]
    assert rows(observation_scale_drift(spark.createDataFrame(seen, RATING_OBSERVATIONS))) == [
        (7, dt.date(2026, 1, 1), 1, 0, 0), (7, dt.date(2026, 2, 1), 1, 1, 2)]
