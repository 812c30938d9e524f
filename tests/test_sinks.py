"""Writers and readers: CSV round trip, table replacement and key merges."""

from __future__ import annotations

import os
import threading

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aromalytics.sources.buckets import BucketedTable
from aromalytics.sources.sinks import REPORT_MARKER, export_report, latest_run, load_table, merge_by_key, write_csv
from aromalytics.sources.tables import read_csv

SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("text", T.StringType()),
                       T.StructField("score", T.DoubleType())])
# Made-up values chosen to stress CSV quoting.
AWKWARD = [(1, 'Maison "Q", Paris', 0.85), (2, "line\nbreak", 1.5), (3, "", None), (4, None, 2.0),
           (5, "  padded  ", -0.0), (6, "Hermès – عود – 🌹", 1e-9), (7, "back\\slash", 3.25), (8, ",", 0.1)]


def test_csv_round_trip_keeps_every_value(spark, out_dir):
    df = spark.createDataFrame(AWKWARD, SCHEMA)
    path = os.path.join(out_dir, "csv")
    first = write_csv(df, path)
    second = write_csv(df, path)  # a new run folder; the first stays untouched
    assert first != second and latest_run(spark, path) == second
    for folder in (first, second):
        assert sorted(tuple(r) for r in read_csv(spark, folder, SCHEMA).collect()) == sorted(AWKWARD)


def test_load_table_replaces_contents(spark):
    df = spark.createDataFrame(AWKWARD, SCHEMA)
    load_table(df, "test_ns.awkward")
    table = load_table(df, "test_ns.awkward")
    assert sorted(tuple(r) for r in table.collect()) == sorted(AWKWARD)
    assert spark.catalog.databaseExists("test_ns")


def test_merge_by_key_updates_matched_and_keeps_rest(spark):
    load_table(spark.createDataFrame([(1, "a", 1.0), (2, "b", 2.0), (3, "c", 3.0)], SCHEMA), "test_ns.base")
    updates = spark.createDataFrame([(2, None, 20.0), (4, "new", 40.0)], SCHEMA)
    merged = merge_by_key("test_ns.base", updates, "id")
    assert sorted(tuple(r) for r in merged.collect()) == [(1, "a", 1.0), (2, "b", 20.0), (3, "c", 3.0)]
    again = merge_by_key("test_ns.base", updates, "id")
    assert sorted(tuple(r) for r in again.collect()) == [(1, "a", 1.0), (2, "b", 20.0), (3, "c", 3.0)]


def test_export_report_writes_named_tables(spark, out_dir):
    a = spark.createDataFrame([(1, "x", 1.0)], SCHEMA)
    written = export_report({"first": a, "second": a.limit(0)}, os.path.join(out_dir, "report"))
    assert sorted(written) == ["first", "second"]
    assert latest_run(spark, os.path.join(out_dir, "report"), REPORT_MARKER + "/*") == os.path.dirname(
        written["first"])
    assert spark.read.parquet(written["first"]).count() == 1
    assert spark.read.parquet(written["second"]).count() == 0


def test_load_table_switches_to_new_rows(spark):
    first = load_table(spark.createDataFrame(AWKWARD[:3], SCHEMA), "test_ns.switch")
    assert first.count() == 3
    second = load_table(spark.createDataFrame(AWKWARD[3:], SCHEMA), "test_ns.switch")
    assert sorted(tuple(r) for r in second.collect()) == sorted(AWKWARD[3:])
    assert sorted(tuple(r) for r in spark.table("test_ns.switch").collect()) == sorted(AWKWARD[3:])


def test_load_table_keeps_and_adds_columns(spark):
    load_table(spark.createDataFrame([(1, "a")], "id bigint, text string"), "test_ns.columns")
    wider = load_table(spark.createDataFrame([(2.5, 2)], "score double, ID bigint"), "test_ns.columns")
    assert wider.columns == ["score", "ID"] and [tuple(r) for r in wider.collect()] == [(2.5, 2)]
    assert [tuple(r) for r in spark.table("test_ns.columns").select("id", "text", "score").collect()] == [(2, None, 2.5)]
    with pytest.raises(ValueError, match="text"):
        load_table(spark.createDataFrame([(3, 4)], "id bigint, text bigint"), "test_ns.columns")
    assert spark.table("test_ns.columns").count() == 1


def test_readers_never_miss_a_table_whose_columns_change(spark):
    narrow = spark.createDataFrame([(i, "a") for i in range(5)], "id bigint, text string")
    load_table(narrow, "test_ns.polled")
    stop, seen, failures = threading.Event(), [], []

    def poll():
        while not stop.is_set():
            try:
                seen.append(spark.table("test_ns.polled").select("id", "text").count())
            except Exception as error:  # noted here, raised by the assertion below
                failures.append(error)

    reader = threading.Thread(target=poll)
    reader.start()
    for i in range(6):
        load_table(narrow.withColumn(f"extra_{i}", F.lit(i)) if i % 2 else narrow, "test_ns.polled")
    stop.set()
    reader.join()
    assert not failures and set(seen) == {5}
    assert {f"extra_{i}" for i in (1, 3, 5)} <= set(spark.table("test_ns.polled").columns)


def test_an_update_rewrites_only_its_buckets(spark, out_dir):
    path, rows = os.path.join(out_dir, "bucketed"), [(i, f"t{i}", None) for i in range(200)]
    table = BucketedTable(spark, path, SCHEMA, "id", buckets=16)
    assert table.read().count() == 0
    df = spark.createDataFrame(rows, SCHEMA)
    table.replace(df, table.touched(df))
    before = dict(table.folders)
    assert len(before) == 16 and sorted(map(tuple, table.read().collect())) == rows
    touched = table.touched(spark.createDataFrame([(7,), (8,)], "id int"))
    changed = table.read(touched).withColumn("score", F.when(F.col("id") == 7, 1.5))
    table.replace(changed, touched)
    assert len(touched) <= 2 and {b for b in before if before[b] != table.folders[b]} == set(touched)
    others = BucketedTable(spark, path, SCHEMA, "id", buckets=99)
    assert others.buckets == 16
    assert sorted(map(tuple, others.read().collect())) == [(i, t, 1.5 if i == 7 else None) for i, t, _ in rows]
