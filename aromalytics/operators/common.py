"""Small DataFrame utilities shared by operators."""

from __future__ import annotations

from pyspark.sql import functions as F


def desc_nulls_last(c):
    return F.col(c).desc_nulls_last() if isinstance(c, str) else c.desc_nulls_last()


def asc_nulls_last(c):
    return F.col(c).asc_nulls_last() if isinstance(c, str) else c.asc_nulls_last()
