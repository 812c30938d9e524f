"""Benchmark decontamination by spaced seeds, with DataFrame functions only.

A document is contaminated if it holds a passage of a benchmark item, even one with some
words replaced. A fixed mask picks words at set distances and ignores those between.
Seeds of documents and items are hashed and joined; at each hit the two texts are laid
side by side, and the best stretch of agreeing words decides.

Most hits are a few common words that agree by chance. They are told by their number before any
text is fetched: a stretch of n words, d of them replaced, scores n - 3d. It has n - SPAN + 1
places for the mask, and a replaced word spoils three of them at most, so that a stretch of a
certain score holds at least as many seeds, less SPAN - 1.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tables import shared_copy

# Word positions that the mask looks at: no more than MISMATCH + 1, or passages would go without a seed.
MASK = (0, 1, 3)
SPAN = 4
# An agreeing word adds 1 to a stretch, a differing one takes MISMATCH away.
MISMATCH = 2
MIN_OVERLAP = 10
# A lower score, from SPAN, is enough if this share of the item's words stands in the document, and so many
# of them, or else the item as it is. Its seeds must agree at one place in so many, too.
WHOLE_ITEM, WHOLE_ITEM_WORDS, WHOLE_ITEM_PLACES = 0.6, 8, 8
# Seeds of the benchmark that are copied to every executor at a time (24 bytes each).
SEEDS_A_BLOCK = 1_000_000


def word_hashes(text: Column) -> Column:
    """Hashes of the lower-cased words (runs of letters and digits) of a text; NULL counts as empty."""
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+")
    return F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w))


def seeds(hashed: DataFrame, key: str) -> DataFrame:
    """(key, at, seed) at every word position; ``hashed`` holds ``key`` and ``words``."""
    places = F.size("words") - SPAN + 1
    every = F.transform(F.sequence(F.lit(0), places - 1), lambda i: F.xxhash64(*[F.get("words", i + step) for step in MASK]))
    return hashed.where(places > 0).select(key, F.posexplode(every).alias("at", "seed"))


def seed_hits(documents: DataFrame, benchmark: DataFrame, min_overlap: int) -> DataFrame:
    """(doc_id, item_id, shift) under which enough seeds of both agree for a passage.

    The benchmark's seeds go to the executors in blocks of bounded size, so that the
    documents are never shuffled and a benchmark of any size works.
    """
    hashed = documents.select("doc_id", word_hashes(F.col("text")).alias("words"))
    items = benchmark.select("item_id", word_hashes(F.col("text")).alias("words"))
    enough = F.least(F.ceil(F.size("words") / WHOLE_ITEM_PLACES), F.lit(max(min_overlap - SPAN + 1, 1))).alias("enough")
    known = (seeds(items.select(F.struct("item_id", enough).alias("item"), "words"), "item")
             .select("item.*", "seed", F.col("at").alias("item_at")).distinct())
    known = shared_copy(known, "benchmark-seeds")
    blocks = -(-max(known.count(), 1) // SEEDS_A_BLOCK)
    found = []
    for block in range(blocks):
        part = known.where(F.pmod(F.xxhash64("item_id", "seed"), F.lit(blocks)) == block)
        found.append(seeds(hashed, "doc_id").join(F.broadcast(part), "seed")
                     .select("doc_id", "item_id", (F.col("at") - F.col("item_at")).alias("shift"), "enough"))
    return (reduce(DataFrame.unionAll, found).groupBy("doc_id", "item_id", "shift")
            .agg(F.count("*").alias("seeds"), F.min("enough").alias("enough")).where("seeds >= enough")
            .select("doc_id", "item_id", "shift"))


def accepted_score(agrees: Column, min_overlap: int) -> Column:
    """Score of the best stretch of an item's agreeing words, NULL if it is no passage."""
    def step(acc: Column, same: Column) -> Column:
        run = F.greatest(acc["run"] + F.when(same, 1).otherwise(-MISMATCH), F.lit(0))
        return F.struct(run.alias("run"), F.greatest(acc["best"], run).alias("best"),
                        (acc["same"] + same.cast("int")).alias("same"), (acc["n"] + 1).alias("n"))

    def judge(acc: Column) -> Column:
        most = (acc["same"] >= WHOLE_ITEM * acc["n"]) & (acc["same"] >= WHOLE_ITEM_WORDS)
        whole = (acc["best"] >= SPAN) & (most | (acc["same"] == acc["n"]))
        return F.when((acc["best"] >= min_overlap) | whole, acc["best"])

    return F.aggregate(agrees, F.struct(*[F.lit(0).alias(x) for x in ("run", "best", "same", "n")]), step, judge)


def overlaps(documents: DataFrame, benchmark: DataFrame, min_overlap: int = MIN_OVERLAP) -> DataFrame:
    """(doc_id, item_id, overlap): documents and the benchmark items they hold a passage of.

    ``overlap`` is the number of agreeing words of the best stretch, less MISMATCH for every
    differing word inside it. It counts from ``min_overlap``, or if most of the item is there.
    Texts of fewer than SPAN words (also NULL and empty ones) are too short to be a passage
    and match nothing; either table may be empty; rows repeated under one id count once;
    other columns are ignored.
    """
    # the copy's size tells the planner whether the documents must be shuffled to meet it
    hits = shared_copy(seed_hits(documents, benchmark, min_overlap).groupBy("doc_id")
                       .agg(F.collect_list(F.struct("item_id", "shift")).alias("hits")), "benchmark-hits")
    items = benchmark.select("item_id", word_hashes(F.col("text")).alias("item_words"))
    aligned = (documents.select("doc_id", "text").join(hits, "doc_id")
               .select("doc_id", word_hashes(F.col("text")).alias("words"), "hits")
               .select("doc_id", "words", F.inline("hits")).join(items, "item_id"))
    agrees = F.transform("item_words", lambda w, i: F.coalesce(
        F.when(F.col("shift") + i >= 0, F.get("words", F.greatest(F.col("shift") + i, F.lit(0)))) == w, F.lit(False)))
    return (aligned.select("doc_id", "item_id", accepted_score(agrees, min_overlap).alias("overlap"))
            .groupBy("doc_id", "item_id").agg(F.max("overlap").alias("overlap"))
            .where(F.col("overlap").isNotNull()))


def contaminated_documents(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per contaminated document: doc_id, how many benchmark items it touches, and the longest overlap."""
    return (overlaps(documents, benchmark).groupBy("doc_id")
            .agg(F.count("*").alias("n_items"), F.max("overlap").alias("longest_overlap")))
