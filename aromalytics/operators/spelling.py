"""Names that are misspelled by a few characters, found by an index of shortened names.

Two texts that are at most ``edits`` edits apart (a character added, dropped or changed)
become equal when up to ``edits`` characters are left out of each. So every text is indexed by the hashes of
all its shortened forms, and only texts that share one are compared. No text meets all others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import norm_key


def shortened(text: Column) -> Column:
    """All forms of ``text`` with one character left out."""
    places = F.when(F.length(text) > 0, F.sequence(F.lit(1), F.length(text))).otherwise(F.array().cast("array<int>"))
    return F.transform(places, lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))))


def index_keys(text: str, edits: int) -> Column:
    """Hashes of a text and of its forms with up to ``edits`` characters left out."""
    levels = [F.array(F.col(text))]
    for _ in range(edits):
        levels.append(F.array_distinct(F.flatten(F.transform(levels[-1], shortened))))
    return F.array_distinct(F.transform(F.concat(*levels), lambda form: F.xxhash64(form)))


def listing_text(brand: str = "brand", name: str = "perfume_name") -> Column:
    """Brand and name as one text, without outer white space and in lower case; NULL if either is."""
    return F.concat(norm_key(brand), F.lit(" "), norm_key(name))


def match_misspelled(records: DataFrame, listings: DataFrame, edits: int = 1) -> DataFrame:
    """Every record (feed_id, feed_text) with the closest listing (product_id, text): matched_id and edit_distance.

    Ties go to the lowest product_id. A record without a listing within ``edits`` edits has NULL in both: it is
    taken for a new product. Equal texts are compared once, on either side, so that repeated listings
    don't multiply. Index keys grow with the text's length to the power of ``edits``.
    """
    indexed = lambda df, text: df.select("*", F.explode(index_keys(text, edits)).alias("key"))
    texts = listings.where(F.col("text").isNotNull()).groupBy("text").agg(F.min("product_id").alias("product_id"))
    wanted = records.where(F.col("feed_text").isNotNull()).select("feed_text").distinct()
    distance = F.levenshtein("feed_text", "text", edits)  # -1 beyond that many edits
    # merged, since Spark's size estimate leaves out the many keys of a text: it would send a large index to every executor
    closest = (indexed(wanted, "feed_text").join(indexed(texts, "text").hint("merge"), "key")
               .select("feed_text", "product_id", distance.alias("edit_distance")).where(F.col("edit_distance") >= 0)
               .groupBy("feed_text").agg(F.min(F.struct("edit_distance", "product_id")).alias("best")))
    return records.join(closest, "feed_text", "left").select(
        "feed_id", "feed_text", F.col("best.product_id").alias("matched_id"), F.col("best.edit_distance").alias("edit_distance"))
