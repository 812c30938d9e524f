"""Streaming jobs over files that arrive one by one: final results equal the batch answer,
and reruns or restarts neither lose nor repeat rows."""

from __future__ import annotations

import datetime as dt
import os

from aromalytics.operators import observations as obs
from aromalytics.operators import pages as pg
from aromalytics.operators import sentiment as sent
from aromalytics.sources import schemas
from aromalytics.streaming.pages import ingest_pages
from aromalytics.streaming.ratings import refresh_ratings_stream, refreshed_catalogue
from aromalytics.streaming.sentiment import daily_high_sentiment, id_range, ingest_sentiment, spread_by_id

UTC = dt.timezone.utc


def ts(day, hour=0):
    return dt.datetime(2025, 3, 1, tzinfo=UTC) + dt.timedelta(days=day, hours=hour)


def log_rows():
    """Made-up social log rows: copies in later files, late arrivals, NULL/NaN scores."""
    rows = []
    for i in range(60):
        posted = ts(i % 6, i % 24)
        ingested = posted + dt.timedelta(hours=1 if i % 7 else 60)  # every 7th arrives 60 hours later
        rows.append((i, [" Acme", "acme", "Bee", None][i % 4], "TikTok", [0.9, 0.8, 0.95, None, float("nan")][i % 5],
                     None if i % 11 == 0 else i, 1000 + i % 9, posted, ingested, f"post {i}", "en"))
    return rows


def write_files(spark, rows, schema, folder, chunks):
    os.makedirs(folder, exist_ok=True)
    size = (len(rows) + chunks - 1) // chunks
    paths = []
    for k in range(chunks):
        path = os.path.join(folder, f"part-{k:03d}.parquet")
        spark.createDataFrame(rows[k * size:(k + 1) * size], schema).coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def test_sentiment_ingest_dedupes_across_batches_and_restarts(spark, out_dir):
    rows = log_rows()
    rows_with_copies = rows[:40] + rows[10:20] + rows[40:] + rows[:5]
    src, sink, ckpt = (os.path.join(out_dir, x) for x in ("src", "sink", "ckpt"))
    write_files(spark, rows_with_copies[:45], schemas.SENTIMENT_LOGS, os.path.join(src, "a"), 3)
    first = ingest_sentiment(spark, src + "/*/*", sink, ckpt, max_files_per_trigger=1)
    assert first.count() == len({r[0] for r in rows_with_copies[:45]})
    write_files(spark, rows_with_copies[45:], schemas.SENTIMENT_LOGS, os.path.join(src, "b"), 2)
    final = ingest_sentiment(spark, src + "/*/*", sink, ckpt, max_files_per_trigger=1)
    rerun = ingest_sentiment(spark, src + "/*/*", sink, ckpt)
    expected = sent.dedupe_logs(spark.createDataFrame(rows_with_copies, schemas.SENTIMENT_LOGS))
    assert sorted(map(str, final.collect())) == sorted(map(str, expected.collect()))
    assert rerun.count() == len(rows)
    late = rows[3][:7] + (ts(40),) + rows[3][8:]
    write_files(spark, [late], schemas.SENTIMENT_LOGS, os.path.join(src, "c"), 1)
    assert ingest_sentiment(spark, src + "/*/*", sink, ckpt).count() == len(rows)


def test_rows_are_spread_for_a_write_without_a_pass_for_samples(spark):
    df = spark.range(5_000_000).withColumnRenamed("id", "log_id").select("log_id", id_range())
    spread = spread_by_id(df)
    assert "rangepartitioning" not in spread._jdf.queryExecution().executedPlan().toString()
    assert spread.count() == 5_000_000


def test_sentiment_ingest_keeps_odd_rows(spark, out_dir):
    """Made-up rows: no id, no values, empty text, ids far apart or below zero, and copies of all of them."""
    rows = [(i, None, "", None, None, None, ts(0), ts(1), text, None) for i, text in ((None, "a"), (-5, ""), (7, None), (3_000_000, "b"))]
    src, sink, ckpt = (os.path.join(out_dir, x) for x in ("src", "sink", "ckpt"))
    write_files(spark, rows * 2, schemas.SENTIMENT_LOGS, os.path.join(src, "a"), 2)
    stored = lambda: sorted((str(r.log_id), r.post_text) for r in ingest_sentiment(spark, src + "/*/*", sink, ckpt).collect())
    expected = sorted((str(r[0]), r[8]) for r in rows)
    assert stored() == expected
    write_files(spark, rows[1:], schemas.SENTIMENT_LOGS, os.path.join(src, "b"), 1)
    assert stored() == expected


def test_daily_stream_equals_batch_rule(spark, out_dir):
    rows = log_rows()
    stream_rows = sorted(rows + rows[:12], key=lambda r: r[7])  # files arrive in arrival order
    src, sink, ckpt = (os.path.join(out_dir, x) for x in ("src", "sink", "ckpt"))
    write_files(spark, stream_rows, schemas.SENTIMENT_LOGS, src, 4)
    got = daily_high_sentiment(spark, src + "/*", sink, ckpt, max_files_per_trigger=1)
    expected = {}
    for r in rows:
        score, brand, posted, ingested = r[3], r[1], r[6], r[7]
        day = dt.datetime(posted.year, posted.month, posted.day, tzinfo=UTC)
        if brand is None or score is None or score != score or score <= 0.8:
            continue
        if ingested >= day + dt.timedelta(hours=72):
            continue
        key = (brand.strip().lower(), day.replace(tzinfo=None))
        n, m = expected.get(key, (0, 0))
        expected[key] = (n + 1, m + (r[4] or 0))
    actual = {(r.brand_key, r.window_start): (r.post_count, r.total_mentions) for r in got.collect()}
    assert actual == expected
    again = daily_high_sentiment(spark, src + "/*", sink, ckpt)
    assert {(r.brand_key, r.window_start): (r.post_count, r.total_mentions) for r in again.collect()} == expected
    closed = [(r.brand_key, r.window_start, r.post_count, r.total_mentions)
              for r in spark.read.parquet(os.path.join(sink, "closed")).collect()]
    assert len(closed) == len({c[:2] for c in closed})
    last_arrival = max(r[7] for r in stream_rows).replace(tzinfo=None)
    closable = {k for k in expected if k[1] + dt.timedelta(hours=72) <= last_arrival}
    assert closable and {c[:2] for c in closed} == closable
    assert all(expected[c[:2]] == c[2:] for c in closed)


def test_rating_refresh_stream_ignores_order_and_repeats(spark, out_dir):
    catalog = spark.createDataFrame([(1, "A", "One", 4.0, 10), (2, "B", "Two", float("nan"), 5), (3, "C", "Three", 3.0, 1)],
                                    "product_id bigint, brand string, perfume_name string, rating_value double, "
                                    "rating_count bigint")
    url = "https://shop.example/p/x-{}.html"
    observed = [("n", "4.5", "1,200", url.format(1), "2025-03-02 10:00:00"),
                ("n", "4.1", "900", url.format(1), "2025-03-01 10:00:00"),
                ("n", "N/A", "0", url.format(2), "2025-03-05 10:00:00"),
                ("n", "3.9", "0", url.format(2), "2025-03-04 10:00:00"),
                ("n", "4.6", "12", url.format(1), "2025-03-02 10:00:00"),
                ("n", "4,4", "12", url.format(3), "2025-03-09 10:00:00"),
                ("n", "4.1", "900", url.format(1), "2025-03-01 10:00:00")]
    batch = sorted(tuple(r) for r in obs.refresh_ratings(catalog, spark.createDataFrame(
        observed, schemas.RATING_OBSERVATIONS)).collect())
    # newest first, so older observations arrive later
    src, state, ckpt = (os.path.join(out_dir, x) for x in ("src", "state", "ckpt"))
    write_files(spark, list(reversed(observed)), schemas.RATING_OBSERVATIONS, src, 4)
    streamed = refresh_ratings_stream(spark, catalog, src + "/*", state, ckpt, max_files_per_trigger=1)
    assert sorted(tuple(r) for r in streamed.collect()) == batch
    assert batch[0][3] == 4.6 and batch[0][4] == 12 and batch[1][3] == 3.9 and batch[1][4] == 5
    assert batch[2][3] == 3.0 and batch[2][5] is None
    # the table itself holds every upsert, and a later run goes on from it
    late = [("n", "1.0", "9", url.format(1), "2025-01-01 10:00:00"), ("n", "2.5", "7", url.format(3), "2025-04-01 10:00:00")]
    write_files(spark, late, schemas.RATING_OBSERVATIONS, os.path.join(out_dir, "late"), 1)
    again = refresh_ratings_stream(spark, catalog, os.path.join(out_dir, "late") + "/*", state, os.path.join(out_dir, "ckpt2"))
    after = {r.product_id: (r.rating_value, r.rating_count) for r in again.collect()}
    assert after == {1: (4.6, 12), 2: (3.9, 5), 3: (2.5, 7)}


def test_rating_refresh_stream_rewrites_few_buckets_and_takes_new_products(spark, out_dir):
    catalog = spark.range(500).selectExpr("id AS product_id", "'A' AS brand", "concat('n', id) AS perfume_name",
                                          "3D AS rating_value", "id AS rating_count")
    src, state, ckpt = (os.path.join(out_dir, x) for x in ("src", "state", "ckpt"))
    observed = lambda ids: [("n", "4.5", "7", f"https://shop.example/p/x-{i}.html", "2025-03-02 10:00:00") for i in ids]
    write_files(spark, observed([900]), schemas.RATING_OBSERVATIONS, os.path.join(src, "a"), 1)
    first = refresh_ratings_stream(spark, catalog.where("product_id < 490"), src + "/*/*", state, ckpt)
    assert first.count() == 490 and first.where("observed_at IS NOT NULL").isEmpty()
    before = refreshed_catalogue(spark, state).folders
    write_files(spark, observed(range(10)), schemas.RATING_OBSERVATIONS, os.path.join(src, "b"), 1)
    refresh_ratings_stream(spark, catalog.where("product_id < 490"), src + "/*/*", state, ckpt)
    after = refreshed_catalogue(spark, state).folders
    assert 0 < sum(before[b] != after[b] for b in before) <= 10 < len(before)
    last = {r.product_id: (r.rating_value, r.rating_count) for r in refresh_ratings_stream(spark, catalog, src + "/*/*", state, ckpt).collect()}
    assert last == {i: (4.5, 7) if i < 10 else (3.0, i) for i in range(500)}


def test_page_ingest_processes_only_new_files(spark, out_dir):
    def page(i, status):
        return (i, f"https://shop.example/p/x-{i}.html", status,
                f'<h1 itemprop="name">Item {i}</h1><span itemprop="ratingValue">4.{i}</span>', ts(i))
    rows = [page(i, 200 if i % 3 else 404) for i in range(1, 10)]
    src, sink, ckpt = (os.path.join(out_dir, x) for x in ("src", "sink", "ckpt"))
    write_files(spark, rows[:5], schemas.PRODUCT_PAGES, os.path.join(src, "a"), 2)
    assert ingest_pages(spark, src + "/*/*", sink, ckpt).count() == 4
    write_files(spark, rows[5:], schemas.PRODUCT_PAGES, os.path.join(src, "b"), 2)
    final = ingest_pages(spark, src + "/*/*", sink, ckpt)
    assert ingest_pages(spark, src + "/*/*", sink, ckpt).count() == final.count()
    batch = pg.extract_ratings(spark.createDataFrame(rows, schemas.PRODUCT_PAGES)).select(*pg.OBSERVATION_COLUMNS)
    assert sorted(map(tuple, final.collect())) == sorted(map(tuple, batch.collect()))
    assert sorted(r.page_id for r in final.collect()) == [1, 2, 4, 5, 7, 8]
