"""Ranked search, hard negatives and language identification against brute-force versions on small rows.

All texts and vectors here are made up for the tests.
"""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from aromalytics.llm import hard_negatives, language_id, ranked_search

TERMS = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
DOCS = "doc_id bigint, text string, m int, terms string, score double"


def terms_of(text: str | None) -> list[str]:
    return TERMS.findall(re.sub("[A-Z]", lambda letter: letter[0].lower(), text or ""))


def made_up_documents() -> list[tuple[int, str | None]]:
    """Texts with many copies, odd separators, letters beyond ASCII, and texts without words."""
    rng = random.Random(3)
    word = lambda: rng.choice(["oud", "Rose", "cloud", "ÉTÉ", "été", "x y", "42", "musk", "amber"])
    texts = [" ".join(word() for _ in range(rng.randint(1, 30))) for _ in range(60)]
    texts += ["Rose, oud; MUSK!"] * 20 + ["rose oud musk"] * 20 + [None, "", " \t--", "a_b/c\x7fd", "oud " * 5000]
    return list(enumerate(texts, start=-5))


def expected_ranking(documents, items, k):
    bags = [(doc_id, Counter(terms_of(text))) for doc_id, text in documents]
    lengths = [sum(bag.values()) for _, bag in bags]
    n, total = sum(x > 0 for x in lengths), sum(lengths)
    df = Counter(t for _, bag in bags for t in bag)
    rows = []
    for item_id, terms in items.items():
        scores = []
        for (doc_id, bag), length in zip(bags, lengths):
            m = 100 - 50 + (50 * length * n) // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1)))
                        * ((1_000_000_000 * bag[t]) // (1000 * bag[t] + 20 * m)) for t in terms if t in bag)
            if score > 0:
                scores.append((-score, doc_id))
        rows += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return sorted(rows)


@pytest.mark.parametrize("items_a_pass", [20_000, 2])
def test_ranked_search_scores_every_document(spark, monkeypatch, items_a_pass):
    monkeypatch.setattr(ranked_search, "ITEMS_A_PASS", items_a_pass)
    documents = made_up_documents()
    texts = {1: ["Oud oud ROSE"], 2: ["été x y", "musk"], 3: [None], 4: ["--"], 5: ["unheard"], 6: ["a b c d"]}
    items = [(item_id, text, "en") for item_id, rows in texts.items() for text in rows]
    found = ranked_search.ranked_search(
        spark.createDataFrame([(i, t, 1, "kept", 0.5) for i, t in documents], DOCS).repartition(5),
        spark.createDataFrame(items, "item_id bigint, text string, doc_id string"), k=7)
    expected = expected_ranking(documents, {i: {t for row in rows for t in terms_of(row)} for i, rows in texts.items()}, 7)
    assert sorted(map(tuple, found.collect())) == expected


def test_ranked_search_of_empty_tables(spark):
    documents, items = spark.createDataFrame([], DOCS), spark.createDataFrame([(1, "oud")], "item_id bigint, text string")
    assert ranked_search.ranked_search(documents, items).isEmpty()
    assert ranked_search.ranked_search(documents, items.limit(0)).isEmpty()


def vectors_with_ties(seed: int, rows: int, dimensions: int):
    """Vectors of uneven strength by dimension, every fourth one a copy, with rows that take no part."""
    rng = np.random.default_rng(seed)
    strength = np.linspace(60, 1, dimensions)
    points = np.floor(rng.normal(size=(rows, dimensions)) * strength).astype(int)
    points[::4] = points[0]
    found = [(i - 10, i % 3, points[i].tolist(), "kept") for i in range(rows)]
    return found + [(5000, None, points[1].tolist(), "kept"), (5001, 1, None, "kept"), (5002, 1, [], "kept")]


VECTORS = "vec_id bigint, label int, vector array<bigint>, block string"


@pytest.mark.parametrize("rows_a_block", [8192, 20])
def test_hard_negatives_match_all_pairs(spark, monkeypatch, rows_a_block):
    monkeypatch.setattr(hard_negatives, "ROWS_A_BLOCK", rows_a_block)
    rows = vectors_with_ties(4, 300, 20)
    vectors = spark.createDataFrame(rows, VECTORS)
    found = hard_negatives.mine_hard_negatives(vectors, vectors.where(F.col("vec_id") % 25 == 0), positives=3, negatives=4)
    usable = [r for r in rows if r[1] is not None and r[2]]
    expected = []
    for own_id, own_label, own, _ in usable:
        if own_id % 25:
            continue
        scored = sorted((-int(np.dot(own, v)), i, label) for i, label, v, _ in usable if i != own_id)
        for positive, positive_id, _ in [s for s in scored if s[2] == own_label][:3]:
            fits = [(i, -s) for s, i, label in scored if label != own_label and 30 * -positive <= 100 * -s <= 90 * -positive]
            expected += [(own_id, positive_id, rank, i, -positive, s) for rank, (i, s) in enumerate(fits[:4], 1)]
    assert expected
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_hard_negatives_of_empty_tables_and_single_labels(spark):
    vectors = spark.createDataFrame([(1, 0, [1, 2], ""), (2, 0, [2, 1], "")], VECTORS)
    assert hard_negatives.mine_hard_negatives(vectors, vectors).isEmpty()
    assert hard_negatives.mine_hard_negatives(vectors.limit(0), vectors).isEmpty()


def test_whole_vectors_leave_out_unusable_components(spark):
    rows = [(1, 0, [0.5, -0.001]), (2, 0, [float("nan"), 1.0]), (3, 0, [float("inf"), 1.0]), (4, 0, [None, 1.0]), (5, 0, None)]
    found = hard_negatives.whole_vectors(spark.createDataFrame(rows, "vec_id bigint, label int, embedding array<float>"))
    assert [(r["vec_id"], r["vector"]) for r in found.collect()] == [(1, [128, -1])]


SPOKEN = {"aa": "the of and with from house river", "bb": "der und mit haus fluss schön über", "cc": "le de et avec maison été rivière"}


def spoken(rng: random.Random, lang: str) -> str:
    return " ".join(rng.choice(SPOKEN[lang].split()) for _ in range(rng.randint(3, 60)))


def test_languages_of_texts_not_learned_from(spark):
    rng = random.Random(8)
    rows = [(i, spoken(rng, lang), lang) for i, lang in enumerate(["aa", "bb", "cc"] * 60)]
    rows += [(900, None, "aa"), (901, "123 --", "bb"), (902, "", None), (903, spoken(rng, "bb") * 20_000, None), (904, "DER FLUSS", None)]
    documents = spark.createDataFrame([(*r, "kept") for r in rows], "doc_id bigint, text string, lang string, score string")
    found = {r["doc_id"]: r for r in language_id.document_languages(documents).collect()}
    assert len(found) == len(rows)
    assert all(0 <= r["score"] <= 1 for r in found.values())
    assert [found[i]["lang_pred"] for i in (900, 901, 902, 903, 904)] == ["und", "und", "und", "bb", "bb"]
    tested = [found[i]["lang_pred"] == lang for i, _, lang in rows[:180] if found[i]["held_out"]]
    assert len(tested) > 20 and sum(tested) >= 0.95 * len(tested)


def test_nothing_is_learned_from_held_out_languages(spark):
    rows = spark.range(200).select(F.col("id").alias("doc_id"), F.lit("some words").alias("text"),
                                   F.when(language_id.held_out("id"), "zz").otherwise("aa").alias("lang"))
    assert {r["lang_pred"] for r in language_id.document_languages(rows).collect()} == {"aa"}
    unlabelled = rows.withColumn("lang", F.lit(None).cast("string"))
    assert {r["lang_pred"] for r in language_id.document_languages(unlabelled).collect()} == {"und"}
    assert language_id.document_languages(rows.limit(0)).isEmpty()


def test_language_scores_equal_the_kernel_with_every_landmark():
    rng = random.Random(2)
    texts, langs = zip(*[(spoken(rng, lang), lang) for lang in ["aa", "bb", "cc"] * 8])
    bits = [np.packbits(language_id.presence([t])[0].astype(np.uint8)).tobytes() for t in texts]
    model = language_id.fit_kernel_ridge(bits, list(langs), landmarks=len(texts), ridge=0.5)
    sets = language_id.presence(list(texts)).astype(float)
    kernel = sets @ sets.T / np.sqrt(np.outer(sets.sum(1), sets.sum(1)))
    targets = np.array([[float(a == b) for b in model.languages] for a in langs])
    expected = kernel @ np.linalg.solve(kernel + 0.5 * np.eye(len(texts)), targets)
    assert np.allclose(sets @ model.weights / language_id.lengths(sets), expected, atol=1e-3)


def test_long_texts_are_read_in_pieces_without_gaps(monkeypatch):
    text = "".join(random.Random(1).choice("abcdefgh é") for _ in range(500))
    whole = language_id.presence([text])
    monkeypatch.setattr(language_id, "PIECE", 7)
    assert (language_id.presence([text]) == whole).all()
