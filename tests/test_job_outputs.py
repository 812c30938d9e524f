"""What the jobs publish: tables replaced not appended, files written and read back, reruns stable."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from aromalytics.jobs import JOBS
from aromalytics.sources import schemas
from aromalytics.sources.sinks import REPORT_MARKER, latest_run
from compare import duck
from conftest import data_dir


def rows(df):
    return sorted(map(str, df.collect()))


def test_catalog_ingest_replaces_table(spark):
    path = data_dir("odd")
    first = JOBS["catalog_ingest"](spark, path)
    n = first.count()
    again = JOBS["catalog_ingest"](spark, path)
    assert again.count() == n == duck(path).execute("SELECT count(*) FROM perfumes").fetchall()[0][0]
    assert [f.name for f in again.schema.fields] == [f.name for f in schemas.PERFUMES.fields]
    assert again.where(F.isnan("rating_value")).count() == 0


def test_trend_json_lines_written(spark, out_dir):
    path = data_dir("odd")
    result = JOBS["list_trends_json"](spark, path, out_dir=out_dir)
    lines = spark.read.text(latest_run(spark, os.path.join(out_dir, "json"))).collect()
    assert len(lines) == result.count()
    for line in lines[:50]:
        assert set(json.loads(line.value)) == {"brand", "perfume_name", "rating_value", "Main Accords", "Trend_Category"}


def test_high_sentiment_csv_matches_result(spark, out_dir):
    from aromalytics.sources.tables import read_csv
    from pyspark.sql import types as T

    path = data_dir("odd")
    result = JOBS["high_sentiment_extract"](spark, path, out_dir=out_dir)
    schema = T.StructType([T.StructField("brand", T.StringType()), T.StructField("platform", T.StringType()),
                           T.StructField("mentions", T.LongType()), T.StructField("sentiment_score", T.DoubleType())])
    first = latest_run(spark, out_dir)
    assert rows(read_csv(spark, first, schema)) == rows(result)
    again = JOBS["high_sentiment_extract"](spark, path, out_dir=out_dir)
    second = latest_run(spark, out_dir)
    assert second != first and rows(read_csv(spark, second, schema)) == rows(again) == rows(result)
    assert spark.table("market.sentiment_logs").count() == duck(path).execute(
        "SELECT count(*) FROM sentiment_logs").fetchall()[0][0]


def test_quarantine_holds_invalid_rows_raw(spark, out_dir):
    path = data_dir("odd")
    validated = JOBS["observation_validation"](spark, path, out_dir=out_dir)
    quarantine = spark.read.parquet(latest_run(spark, os.path.join(out_dir, "quarantine")))
    assert quarantine.count() == validated.where(~F.col("is_valid")).count() > 0
    assert quarantine.columns == ["name", "current_rating", "total_votes", "source_url", "scraped_at"]
    assert spark.read.parquet(latest_run(spark, os.path.join(out_dir, "valid"))).count() == validated.where(
        "is_valid").count()


def test_pseudonymised_log_has_hashes_only(spark, out_dir):
    path = data_dir("odd")
    JOBS["user_pseudonymisation"](spark, path, out_dir=out_dir)
    log = spark.read.parquet(latest_run(spark, os.path.join(out_dir, "sentiment_logs")))
    users = spark.read.parquet(latest_run(spark, os.path.join(out_dir, "social_users")))
    assert "user_id" not in log.columns and "handle" not in users.columns and "email" not in users.columns
    joined = log.join(users, "user_hash")
    assert joined.count() == log.where(F.col("user_hash").isNotNull()).join(users.select("user_hash"), "user_hash").count()
    assert joined.count() > 0


def test_success_report_has_two_tables(spark, out_dir):
    path = data_dir("sf0.01")
    features = JOBS["success_analysis_export"](spark, path, out_dir=out_dir)
    report = latest_run(spark, out_dir, REPORT_MARKER + "/*")
    importance = spark.read.parquet(os.path.join(report, "feature_importance"))
    assert importance.count() == 5 and features.count() == spark.read.parquet(os.path.join(report, "features")).count()


def test_rating_refresh_rerun_leaves_table_unchanged(spark):
    path = data_dir("odd")
    first = rows(JOBS["rating_refresh"](spark, path))
    assert rows(JOBS["rating_refresh"](spark, path, reload_catalog=False)) == first
    assert rows(JOBS["rating_refresh"](spark, path)) == first


def test_catalog_ingest_from_csv_equals_parquet(spark, out_dir):
    from aromalytics.sources.sinks import write_csv
    from aromalytics.sources.tables import read_input

    path = data_dir("odd")
    csv_folder = write_csv(read_input(spark, path, "perfumes"), os.path.join(out_dir, "catalogue_csv"))
    from_csv = rows(JOBS["catalog_ingest"](spark, path, table="market.perfumes_csv", csv_path=csv_folder))
    assert from_csv == rows(JOBS["catalog_ingest"](spark, path, table="market.perfumes_parquet"))
