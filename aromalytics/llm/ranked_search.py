"""Ranked lexical search: the best-matching documents of every search item, by exact scores.

A score depends only on how often a document holds the items' terms and on its length
class ``m``. So documents are first restricted to the items' vocabulary. Those whose bags
(term counts and ``m``) are the same then form one class: Spark's aggregation finds them by
hash and verifies them by comparison. Every class is scored once, however many copies a
corpus holds, and only the classes that can reach the result are expanded into documents.

All scores are 64-bit integers, so the ranking is the same on every run and partitioning.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .tables import shared_copy
from .text_batches import map_texts

# Items that one pass over the documents serves; more items take more passes.
ITEMS_A_PASS = 20_000
# Cells of the table of term weights by class that a task holds at a time (8 bytes each).
CELLS = 4_000_000

_UPPER, _LOWER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz"
_SEPARATORS = bytes(c for c in range(128) if not chr(c).isalnum())
_PLAIN = bytes.maketrans(_UPPER + _SEPARATORS, _LOWER + b" " * len(_SEPARATORS))

BAG = (T.StructType().add("n_terms", T.LongType()).add("terms", T.ArrayType(T.IntegerType(), False))
       .add("counts", T.ArrayType(T.LongType(), False)))


def split_terms(text: str) -> list[bytes]:
    """The terms of a text in order: runs of ASCII letters, ASCII digits and all characters beyond ASCII.

    Only A to Z are lower-cased. Separators are all ASCII, so the UTF-8 bytes can be cut as they are.
    """
    return text.encode().translate(_PLAIN).split()


def document_bags(documents: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """(doc_id, n_terms, terms, counts): every document's length, and its counts of vocabulary terms by term number."""
    def make():
        def of_text(text):
            words = split_terms(text)
            found = sorted((vocabulary[w], n) for w, n in Counter(words).items() if w in vocabulary)
            return len(words), [t for t, _ in found], [n for _, n in found]
        return of_text

    return map_texts(documents, make, BAG)


def term_weight(documents: int, holding: int) -> int:
    """Weight of a term that ``holding`` of all ``documents`` hold: the rarer, the higher."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def first_places(scores: np.ndarray, first_ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores, ties by smaller first id."""
    return np.lexsort((first_ids, -scores))[:k]


def best_classes(classes: DataFrame, item_ids: list, item_terms: list[np.ndarray], weights: np.ndarray,
                 k: int) -> DataFrame:
    """(item_id, score, first_id, class_id): each task's ``k`` best classes of every item, scores above 0."""
    schema = T.StructType([T.StructField("item_id", T.LongType()), T.StructField("score", T.LongType()),
                           T.StructField("first_id", T.LongType()), T.StructField("class_id", T.LongType())])
    rows_at_once = max(1, min(2048, CELLS // max(len(weights), 1)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros((len(weights), rows_at_once), dtype=np.int64)
        best = [(np.empty(0, np.int64),) * 3 for _ in item_ids]
        for batch in batches:
            for at in range(0, batch.num_rows, rows_at_once):
                part = batch.slice(at, rows_at_once)
                class_id, first_id, m, terms, counts = part.columns
                class_id, first_id, m = class_id.to_numpy(), first_id.to_numpy(), m.to_numpy()
                row = np.repeat(np.arange(part.num_rows), pc.list_value_length(terms).to_numpy())
                term, tf = terms.flatten().to_numpy(), counts.flatten().to_numpy()
                table[term, row] = weights[term] * (1_000_000_000 * tf // (1000 * tf + 20 * m[row]))
                for i, own in enumerate(item_terms):
                    scores = table[own].sum(0)[:part.num_rows]
                    old = best[i]
                    least = max(1, old[0][-1]) if len(old[0]) == k else 1
                    new = np.flatnonzero(scores >= least)
                    if len(new):
                        joined = [np.concatenate(x) for x in zip(old, (scores[new], first_id[new], class_id[new]))]
                        keep = first_places(joined[0], joined[1], k)
                        best[i] = tuple(x[keep] for x in joined)
                table[term, row] = 0
        for item_id, (scores, first_ids, class_ids) in zip(item_ids, best):
            if len(scores):
                yield pa.RecordBatch.from_arrays([pa.array([item_id] * len(scores), pa.int64()), pa.array(scores),
                                                  pa.array(first_ids), pa.array(class_ids)], names=schema.names)

    return classes.select("class_id", "first_id", "m", "terms", "counts").mapInArrow(run, schema)


def search_pass(documents: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """One pass of ``ranked_search`` for ``items`` of a bounded number."""
    item_words: dict = {}
    for row in items.select("item_id", "text").collect():
        item_words.setdefault(row["item_id"], set()).update(split_terms(row["text"] or ""))
    vocabulary = {w: i for i, w in enumerate(sorted(set().union(*item_words.values())))}
    bags = shared_copy(document_bags(documents, vocabulary).where("n_terms > 0"), "term-bags")
    total, length = bags.agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(1))).first()

    # decimals hold the products of lengths and document numbers that outgrow 64 bits in very large corpora
    m = (F.lit(50) + F.expr(f"cast(50 * n_terms as decimal(20, 0)) * cast({total} as decimal(18, 0)) div {length}")).cast("long")
    bags = bags.where(F.size("terms") > 0).select("doc_id", m.alias("m"), "terms", "counts")
    bag = ["bag_hash", "m", "terms", "counts"]
    bags = bags.withColumn("bag_hash", F.xxhash64("m", "terms", "counts"))
    classes = shared_copy(bags.groupBy(*bag).agg(F.count("*").alias("members"), F.min("doc_id").alias("first_id"))
                          .withColumn("class_id", F.monotonically_increasing_id()), "bag-classes")

    holding = classes.select(F.explode("terms").alias("term"), "members").groupBy("term").agg(F.sum("members").alias("df"))
    weights = np.zeros(len(vocabulary), dtype=np.int64)
    for term, df in holding.collect():
        weights[term] = term_weight(total, df)
    item_terms = [np.array(sorted(map(vocabulary.__getitem__, words)), dtype=np.int64) for words in item_words.values()]

    place = Window.partitionBy("item_id").orderBy(F.desc("score"), "first_id", "class_id")
    best = shared_copy(best_classes(classes.where("first_id is not null"), list(item_words), item_terms, weights, k)
                       .withColumn("place", F.row_number().over(place)).where(F.col("place") <= k), "best-classes")
    # k documents of a class are enough: all score alike, and smaller ids come first
    chosen = classes.join(best.select("class_id").distinct(), "class_id", "left_semi").select("class_id", *bag)
    member = Window.partitionBy("class_id").orderBy("doc_id")
    members = (bags.where("doc_id is not null").join(chosen, bag).select("class_id", "doc_id")
               .withColumn("member", F.row_number().over(member)).where(F.col("member") <= k))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (best.select("item_id", "score", "class_id").join(members, "class_id")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("item_id", "rank", "doc_id", "score"))


def ranked_search(documents: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` documents that score highest for each item, ties by smaller doc_id.

    ``documents`` holds doc_id and text, ``items`` item_id and text. Only scores above 0 are
    returned, so an item may have fewer rows, or none.

    Defined cases: a NULL or empty text has no terms. Rows of ``items`` that share an item_id are
    one item with the terms of all. Repeated rows of ``documents`` each count and are each
    returned; rows without a doc_id count, but are not returned. Very long texts are searched
    whole, one at a time. An empty table gives an empty result. Other columns are not read.

    Items are served ``ITEMS_A_PASS`` at a time: their terms and the best classes so far are what a
    task holds in memory.
    """
    passes = -(-max(items.count(), 1) // ITEMS_A_PASS)
    part = F.pmod(F.xxhash64("item_id"), F.lit(passes))
    return reduce(DataFrame.unionAll, [search_pass(documents, items.where(part == i), k) for i in range(passes)])
