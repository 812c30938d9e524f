"""The market-hit model: split, accuracy above the majority class and feature importances."""

from __future__ import annotations

import hashlib

import pytest

from aromalytics.jobs import JOBS
from compare import duck
from conftest import data_dir


@pytest.fixture(scope="module")
def sf01():
    return data_dir("sf0.1")


def test_split_matches_md5_rule(spark):
    from aromalytics.operators.model import in_test_split

    df = spark.range(1, 400).withColumnRenamed("id", "product_id")
    got = {r.product_id for r in df.where(in_test_split()).collect()}
    want = {i for i in range(1, 400) if hashlib.md5(f"42:{i}".encode()).hexdigest() < "33333333"}
    assert got == want


def test_missing_scores_take_the_mean_without_another_scan(spark):
    from aromalytics.operators.features import impute_mean

    rows = [(1, 1.0, None), (1, 1.0, None), (None, None, None), (3, 4.0, None)]  # one row stands twice
    df = spark.createDataFrame(rows, "id bigint, score double, unknown double")
    filled = impute_mean(df, ["score", "unknown"])
    assert "ubquery" not in filled._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(str, filled.collect())) == sorted(map(str, df.fillna(2.0, ["score"]).collect()))
    held_in = impute_mean(df, ["score"], means_from=df.where("id = 1"))
    assert sorted(r.score for r in held_in.collect()) == [1.0, 1.0, 1.0, 4.0]
    assert impute_mean(df.where("id = 0"), ["score"]).isEmpty()


def test_evaluation_beats_majority(spark, sf01):
    row = JOBS["success_model_evaluation"](spark, sf01).collect()[0]
    kept = duck(sf01).execute(
        "SELECT count(*) FROM product_features WHERE regexp_matches(rating_raw, "
        "'^\\s*[+-]?([0-9]+(\\.[0-9]+)?|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*$')").fetchall()[0][0]
    assert row.train_count + row.test_count == kept
    assert row.test_count >= 500
    assert row.accuracy >= row.majority_share + 0.03


def test_importances(spark, sf01):
    rows = JOBS["success_feature_importance"](spark, sf01).collect()
    assert [r.feature for r in rows][0] == "overall_purchase_intent_score"
    assert sorted(r.feature for r in rows) == sorted(["is_oud", "is_natural", "longevity_score",
                                                      "universal_influencer_score", "overall_purchase_intent_score"])
    assert abs(sum(r.importance for r in rows) - 1) < 1e-6 and all(r.importance >= 0 for r in rows)
    assert [r.importance for r in rows] == sorted((r.importance for r in rows), reverse=True)


def test_batch_scoring(spark, sf01):
    rows = JOBS["success_batch_scoring"](spark, sf01).collect()
    assert len({r.product_id for r in rows}) == len(rows)
    assert all(0 <= r.probability <= 1 and r.prediction == int(r.probability > 0.5) for r in rows)
    test = [r for r in rows if r.in_test]
    positives = sum(r.is_success for r in test)
    majority = max(positives, len(test) - positives) / len(test)
    assert sum(r.prediction == r.is_success for r in test) / len(test) >= majority + 0.03
