"""Column expressions shared by the jobs.

All are built-in Spark SQL expressions, so they run inside whole-stage codegen
and never call back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Outer white space: Spark's trim() only removes the space character.
_OUTER_SPACE = r"^\s+|\s+$"
# A plain decimal: digits, optionally a point and more digits (no sign, no exponent).
PLAIN_DECIMAL = r"^[0-9]+(\.[0-9]+)?$"
# A vote count: plain digits, or digits grouped by commas in threes.
GROUPED_DIGITS = r"^([0-9]+|[0-9]{1,3}(,[0-9]{3})+)$"
# A general number as text: optional sign, digits with an optional fraction ('.' and
# digits) or a bare fraction, optional exponent, optional outer white space.
NUMBER = r"^\s*[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_outer(c: Column | str) -> Column:
    """Remove outer white space of any kind (spaces, tabs, line breaks)."""
    return F.regexp_replace(col_(c), _OUTER_SPACE, "")


def norm_key(c: Column | str) -> Column:
    """Matching key: outer white space removed, lower-cased; NULL stays NULL."""
    return F.lower(strip_outer(c))


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL; other values pass unchanged."""
    return F.nanvl(col_(c), F.lit(None).cast("double"))


def normalize_rating(c: Column | str) -> Column:
    """One 0-5 scale: NaN becomes NULL and a value above 5 is halved once."""
    r = nan_to_null(c)
    return F.when(r > 5, r / 2).otherwise(r)


def plain_decimal(c: Column | str) -> Column:
    """Text without outer white space read as a plain decimal, else NULL ('4,3', 'N/A', '')."""
    s = strip_outer(c)
    return F.when(s.rlike(PLAIN_DECIMAL), s.cast("double"))


def grouped_count(c: Column | str) -> Column:
    """Digits, optionally grouped by ',' in threes ('23,259' -> 23259), else NULL ('1.204')."""
    s = col_(c)
    return F.when(s.rlike(GROUPED_DIGITS), F.regexp_replace(s, ",", "").try_cast("bigint"))


def to_number(c: Column | str) -> Column:
    """Text read as a number when it looks like one, else NULL.

    The pattern gate rejects 'N/A', 'NaN', 'inf', '4,2' and '4.2d' that a bare
    cast would raise on or accept.
    """
    s = col_(c)
    return F.when(s.rlike(NUMBER), F.trim(s).try_cast("double"))


def product_id_from_url(c: Column | str) -> Column:
    """The number just before '.html' in a product URL, NULL if there is none."""
    digits = F.regexp_extract(col_(c), r"([0-9]+)\.html", 1)
    return F.when(digits != "", digits.try_cast("bigint"))


def url_key(c: Column | str) -> Column:
    """URL without its query string: everything from the first '?' removed."""
    return F.regexp_replace(col_(c), r"\?.*$", "")


def parse_utc_seconds(c: Column | str) -> Column:
    """'YYYY-MM-DD HH:MM:SS' text as a timestamp (session time zone is UTC), NULL if invalid."""
    s = col_(c)
    return F.when(s.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"),
                  F.try_to_timestamp(s, F.lit("yyyy-MM-dd HH:mm:ss")))


def utc_date(c: Column | str) -> Column:
    """UTC calendar date of a timestamp."""
    return F.to_date(F.to_utc_timestamp(col_(c), F.current_timezone()))


def rounded_mean(c: Column | str, digits: int = 2) -> Column:
    """Mean of non-NULL values rounded half-to-even, independent of row order.

    The sum is exact in decimal arithmetic, so ties such as 4.145 round the same
    way on every run and partitioning.
    """
    return F.bround(F.avg(col_(c).cast("decimal(20,6)")), digits).cast("double")


def age_band(c: Column | str) -> Column:
    """Decade label for ages 13 to 99 ('10-19', '40-49'), 'unknown' otherwise."""
    a = col_(c)
    low = (F.floor(a / 10) * 10).cast("int")
    return (F.when(a.between(13, 99), F.concat(low.cast("string"), F.lit("-"), (low + 9).cast("string")))
            .otherwise(F.lit("unknown")))


def country_key(c: Column | str) -> Column:
    """Country code without outer white space, upper-cased; NULL gives 'UNKNOWN'."""
    return F.coalesce(F.upper(strip_outer(c)), F.lit("UNKNOWN"))
