"""Text parsers against plain-Python versions of the same rules, on generated strings."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from aromalytics.functions.columns import age_band, country_key, grouped_count, norm_key, plain_decimal, to_number

PIECES = st.sampled_from(["0", "1", "4", "9", "12", ".", ",", " ", "\t", "-", "+", "e", "E", "d", "N/A", "NaN",
                          "inf", "é", "A", "a", "  "])
TEXTS = st.lists(st.one_of(st.none(), st.lists(PIECES, max_size=6).map("".join)), min_size=1, max_size=150)


def py_plain_decimal(s):
    if s is None:
        return None
    t = s.strip()
    return float(t) if re.fullmatch(r"[0-9]+(\.[0-9]+)?", t) else None


def py_grouped(s):
    if s is None or not re.fullmatch(r"[0-9]+|[0-9]{1,3}(,[0-9]{3})+", s):
        return None
    v = int(s.replace(",", ""))
    return v if v < 2 ** 63 else None


def py_number(s):
    if s is None or not re.fullmatch(r"\s*[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*", s):
        return None
    return float(s.strip())


def py_key(s):
    return None if s is None else s.strip().lower()


@settings(max_examples=15, deadline=None)
@given(TEXTS)
def test_parsers_agree_with_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = df.select(plain_decimal("s"), grouped_count("s"), to_number("s"), norm_key("s")).collect()
    for text, row in zip(texts, got):
        assert row[0] == py_plain_decimal(text), text
        assert row[1] == py_grouped(text), text
        assert row[2] == py_number(text), text
        assert row[3] == py_key(text), text


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.none(), st.integers(-5, 250)),
                          st.one_of(st.none(), st.sampled_from(["sa", " SA", "ae ", "Qa", "", "  "]))),
                min_size=1, max_size=100))
def test_age_band_and_country(spark, rows):
    df = spark.createDataFrame(rows, "age int, country string")
    got = df.select(age_band("age"), country_key("country")).collect()
    for (age, country), row in zip(rows, got):
        band = f"{age // 10 * 10}-{age // 10 * 10 + 9}" if age is not None and 13 <= age <= 99 else "unknown"
        assert row[0] == band
        assert row[1] == ("UNKNOWN" if country is None else country.strip().upper())
