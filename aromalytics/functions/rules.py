"""Business rules of the fragrance market: trend categories and model features."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .columns import col_

# Trend categories, checked in this order; the first that holds wins.
OUD = "oud perfume"
LONG_LASTING = "long lasting perfume"
NATURAL = "natural perfume"
GENERAL = "perfume"
TREND_CATEGORIES = (OUD, LONG_LASTING, NATURAL, GENERAL)

# Longevity wording and its 1-4 score; any other text (or NULL) scores 2.
LONGEVITY_SCORES = {
    "weak": 1, "intimate": 1,
    "moderate": 2,
    "strong": 3, "long lasting": 3,
    "eternal": 4, "very long lasting": 4,
}
DEFAULT_LONGEVITY_SCORE = 2

# A product is a market hit when its rating on the 0-5 scale is at least this.
SUCCESS_THRESHOLD = 4.2


def _has(c: Column, *words: str) -> Column:
    low = F.lower(c)
    cond = low.contains(words[0])
    for w in words[1:]:
        cond = cond | low.contains(w)
    return cond


def trend_category_sql(accords: str = "main_accords", name: str = "perfume_name", longevity: str = "longevity") -> str:
    """The trend category as SQL text, for stored views: ordered substring rules on lower-cased text.

    1. accords or name contain 'oud'          -> 'oud perfume'
    2. longevity contains 'eternal' or 'long' -> 'long lasting perfume'
    3. accords contain 'green' or 'herbal'    -> 'natural perfume'
    4. otherwise                              -> 'perfume'

    A NULL text fails its test, so the result is never NULL. Substrings count:
    'Cloud' holds 'oud', 'not long' holds 'long'.
    """
    def has(column: str, word: str) -> str:
        return f"contains(lower({column}), '{word}')"

    return (f"CASE WHEN {has(accords, 'oud')} OR {has(name, 'oud')} THEN '{OUD}'"
            f" WHEN {has(longevity, 'eternal')} OR {has(longevity, 'long')} THEN '{LONG_LASTING}'"
            f" WHEN {has(accords, 'green')} OR {has(accords, 'herbal')} THEN '{NATURAL}' ELSE '{GENERAL}' END")


def trend_category(accords: str = "main_accords", name: str = "perfume_name", longevity: str = "longevity") -> Column:
    """Trend category of a catalogue row (see ``trend_category_sql``)."""
    return F.expr(trend_category_sql(accords, name, longevity))


def contains_keyword(keyword: str, *cols: Column | str) -> Column:
    """True when any column, lower-cased, contains the keyword; NULL columns fail."""
    kw = keyword.lower()
    cond = None
    for c in cols:
        term = F.coalesce(F.lower(col_(c)).contains(kw), F.lit(False))
        cond = term if cond is None else cond | term
    return cond


def flag(c: Column | str, *words: str) -> Column:
    """1 when the lower-cased text contains any of the words, else 0 (NULL gives 0)."""
    return F.coalesce(_has(col_(c), *words), F.lit(False)).cast("int")


def success_label(rating_clean: Column | str, at_least: float = SUCCESS_THRESHOLD) -> Column:
    """1 when the 0-5 rating is at least ``at_least`` (a market hit), else 0."""
    return (col_(rating_clean) >= at_least).cast("int")


def accord_flags(df, accords: str = "main_accords"):
    """Add ``is_oud`` (accords mention oud) and ``is_natural`` (green or herbal); NULL accords give 0.

    The name is not consulted and both flags can be 1, unlike the trend category.
    """
    return df.withColumn("is_oud", flag(accords, "oud")).withColumn("is_natural", flag(accords, "green", "herbal"))


def longevity_score(c: Column | str) -> Column:
    """Score of the lower-cased, untrimmed longevity text; unknown or NULL scores 2."""
    pairs = []
    for word, score in LONGEVITY_SCORES.items():
        pairs += [F.lit(word), F.lit(score)]
    mapping = F.create_map(*pairs)
    return F.coalesce(F.try_element_at(mapping, F.lower(col_(c))), F.lit(DEFAULT_LONGEVITY_SCORE)).cast("int")
