"""Streaming ingestion of the social log and streaming daily high-sentiment counts.

Log ids rise in arrival order and a redelivery keeps its ``log_id``. Tables are
therefore partitioned by ranges of ids, and a micro-batch anti-joins against the
ranges of its own ids alone: copies are found whenever they arrive, while the work
per batch follows the batch, not the size of the table. Writes only append rows not yet present, so
a micro-batch replayed after a failure adds nothing twice, and nothing is
ever rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import norm_key, utc_date
from ..operators.sentiment import LOG_COLUMNS, dedupe_logs
from ..sources.schemas import SENTIMENT_LOGS
from .common import file_stream, read_if_exists, run_available

HOUR_SECONDS = 3600
# Log ids to a partition of a table: some hundred MB of rows.
IDS_PER_RANGE = 1_000_000


def id_range() -> "F.Column":
    return F.floor(F.col("log_id") / IDS_PER_RANGE).alias("id_range")


def without_seen(rows: DataFrame, table: DataFrame | None) -> DataFrame:
    """``rows`` whose ``log_id`` is not yet in ``table``, of which only the ranges that ``rows`` touches are read."""
    if table is None:
        return rows
    touched = [r[0] for r in rows.select("id_range").distinct().collect()]
    return rows.join(table.where(F.col("id_range").isin(touched)).select("log_id"), "log_id", "left_anti")


def spread_by_id(df: DataFrame, *period: str) -> DataFrame:
    """Bring rows of a (period, range of ids) together before a write partitioned by them.

    A quiet period lands in one task and one file; adaptive execution splits a busy one over as
    many tasks as its size needs, so none funnels into a single writer.
    """
    return df.hint("rebalance", *[F.col(c) for c in (*period, "id_range")])


def ingest_sentiment(spark: SparkSession, source: str, table_path: str, checkpoint: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Append newly arrived log rows to the log table at ``table_path``, each ``log_id`` once.

    A batch is deduplicated within itself and against the table's partitions of its own ids.
    Late rows (posted long before they arrive) are kept.
    """
    logs = file_stream(spark, source, SENTIMENT_LOGS, max_files_per_trigger)

    def append_new(batch: DataFrame, batch_id: int) -> None:
        table = read_if_exists(spark, table_path)
        rows = dedupe_logs(batch).select("*", id_range())
        if table is not None:  # then they are read twice, first for their ranges
            rows.persist()
        try:
            new = without_seen(rows, table)
            spread_by_id(new).write.mode("append").partitionBy("id_range").parquet(table_path)
        finally:
            rows.unpersist()

    run_available(logs.writeStream.foreachBatch(append_new), checkpoint)
    stored = T.StructType(list(SENTIMENT_LOGS.fields) + [T.StructField("id_range", T.LongType())])
    return spark.read.schema(stored).parquet(table_path).select(*LOG_COLUMNS)


def daily_high_sentiment(spark: SparkSession, source: str, out_path: str, checkpoint: str, above: float = 0.8,
                         lateness_hours: int = 48, max_files_per_trigger: int | None = None) -> DataFrame:
    """Per brand key and UTC posting day: high-sentiment posts and mentions, kept current as rows arrive.

    A row counts when its score is above ``above``, its brand is known and it
    arrived before its posting day ended plus ``lateness_hours``; later rows
    are dropped, so a day's figures are final once that moment has passed.

    * ``counted``: rows that count, by posting month and range of ids, appended after an
      anti-join against the ranges the batch touches, so a ``log_id`` counts once
      across batches, replays and restarts.
    * ``progress``: the latest arrival time of each batch.
    * ``closed``: each day's rows, appended once, in the batch whose arrivals
      pass the day's close time.

    Returns the daily table over everything counted so far, closed or not.
    """
    counted_path, progress_path, closed_path = (f"{out_path}/{name}" for name in ("counted", "progress", "closed"))
    logs = file_stream(spark, source, SENTIMENT_LOGS, max_files_per_trigger)
    close_after = 24 * HOUR_SECONDS + lateness_hours * HOUR_SECONDS

    def update(batch: DataFrame, batch_id: int) -> None:
        window_start = F.to_timestamp(utc_date("posted_at"))
        rows = (dedupe_logs(batch, ["log_id", "brand", "sentiment_score", "mentions", "posted_at", "ingested_at"])
                .where((F.col("sentiment_score") > above) & ~F.isnan("sentiment_score") & F.col("brand").isNotNull()
                       & (F.unix_micros("ingested_at") < (F.unix_seconds(window_start) + close_after) * 1_000_000))
                .select("log_id", norm_key("brand").alias("brand_key"), "mentions",
                        utc_date("posted_at").alias("post_date"))
                .select("*", F.trunc("post_date", "month").alias("post_month"), id_range())
                .persist())
        try:
            if not rows.isEmpty():
                new = without_seen(rows, read_if_exists(spark, counted_path))
                (spread_by_id(new, "post_month").write.mode("append").partitionBy("post_month", "id_range")
                 .parquet(counted_path))
        finally:
            rows.unpersist()
        emit_closed_days(spark, batch, batch_id, counted_path, progress_path, closed_path, close_after)

    run_available(logs.writeStream.foreachBatch(update), checkpoint)
    counted = read_if_exists(spark, counted_path)
    if counted is None:
        return spark.createDataFrame([], "brand_key string, window_start timestamp, window_end timestamp, "
                                         "post_count bigint, total_mentions bigint")
    return daily_counts(counted)


def emit_closed_days(spark: SparkSession, batch: DataFrame, batch_id: int, counted_path: str, progress_path: str,
                     closed_path: str, close_after: int) -> None:
    """Append the daily rows of days that closed with this batch (close time passed by its arrivals).

    Days close in arrival order: a day closes when some arrival is at or past
    its end plus the allowed lateness, so files are expected in arrival order
    (the daily table returned by the stream is right in any order). Each day
    is appended once: the batch skips days already in ``closed``, so a
    replayed batch emits nothing twice.
    """
    progress = read_if_exists(spark, progress_path)
    before = None
    if progress is not None:
        before = progress.where(F.col("batch_id") < batch_id).agg(F.max("arrived_until")).first()[0]
    arrived = batch.agg(F.max("ingested_at").alias("arrived_until")).withColumn("batch_id", F.lit(batch_id))
    until = arrived.first()["arrived_until"]
    if until is None:
        return
    arrived.write.mode("append").parquet(progress_path)
    counted = read_if_exists(spark, counted_path)
    if counted is None:
        return
    close_time = F.unix_seconds(F.to_timestamp("post_date")) + close_after
    window = close_time <= F.unix_seconds(F.lit(until))
    if before is not None:
        window = window & (close_time > F.unix_seconds(F.lit(before)))
    first_month = F.trunc(F.to_date(F.lit(before) if before is not None else F.lit("1970-01-01")), "month")
    newly = counted.where((F.col("post_month") >= F.add_months(first_month, -1)) & window)
    closed_rows = daily_counts(newly)
    emitted = read_if_exists(spark, closed_path)
    if emitted is not None:
        closed_rows = closed_rows.join(emitted.select("brand_key", "window_start"), ["brand_key", "window_start"],
                                       "left_anti")
    closed_rows.write.mode("append").parquet(closed_path)


def daily_counts(counted: DataFrame) -> DataFrame:
    """Per brand key and posting day of counted rows: window bounds, posts and mentions (NULL as 0)."""
    start = F.to_timestamp("post_date")
    return (counted.groupBy("brand_key", "post_date")
            .agg(F.count(F.lit(1)).alias("post_count"), F.sum(F.coalesce("mentions", F.lit(0))).alias("total_mentions"))
            .select("brand_key", start.alias("window_start"), (start + F.expr("INTERVAL 1 DAY")).alias("window_end"),
                    "post_count", "total_mentions"))
