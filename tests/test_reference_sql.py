"""Every job that has reference SQL returns the same rows as that SQL, on two data sets."""

from __future__ import annotations

import pytest

from aromalytics.jobs import JOBS
from aromalytics.plans.reference_sql import reference_sql, reference_sql_names
from compare import assert_same_rows, duck
from conftest import data_dir

DATASETS = ["sf0.01", "odd"]
ORDERED = {"category_market_summary", "category_satisfaction", "category_rating_vs_demand", "oud_brand_leaders",
           "top_rated_oud", "top_growth_keywords", "product_demand"}


def test_every_reference_sql_has_a_job():
    assert set(reference_sql_names()) <= set(JOBS)


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", reference_sql_names())
def test_job_matches_reference_sql(spark, name, dataset):
    path = data_dir(dataset)
    assert_same_rows(JOBS[name](spark, path), duck(path), reference_sql(name), ordered=name in ORDERED)
