"""Requests to be forgotten, carried out in the user table and the social log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PERSONAL_LOG_COLUMNS = ["user_id", "post_text"]


def without_users(users: DataFrame, requests: DataFrame) -> DataFrame:
    """``users`` without those who asked for it; ``requests`` holds their user_id."""
    return users.join(requests.select("user_id").distinct(), "user_id", "left_anti").select(*users.columns)


def without_authors(logs: DataFrame, requests: DataFrame) -> DataFrame:
    """``logs`` with user and text removed from the posts of ``requests``; everything else stays, so that reports don't change."""
    asked = requests.select(F.col("user_id").alias("asked_id")).distinct()
    kept = lambda c: F.when(F.col("asked_id").isNull(), F.col(c)).alias(c) if c in PERSONAL_LOG_COLUMNS else F.col(c)
    return logs.join(asked, logs["user_id"] == asked["asked_id"], "left").select(*map(kept, logs.columns))
