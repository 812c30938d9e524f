"""Quality classifier trained without hand-made labels.

Overlapping heuristic labellers vote on every document (shouting, symbol noise, tables,
repetition, insults and so on). None is right alone; expectation-maximisation over the
whole corpus estimates how often each one fires on bad and on good documents, and from
that how likely a document with given votes is bad. These posterior labels train a
linear scorer over hashed features of the text, which also recognises what no labeller
was written for. The scorer decides.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter
from operator import eq
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .text_batches import BoundedMemo, map_texts

# Common English insults; the scorer learns further words from the documents that hold them.
INSULTS = frozenset("clown disgusting dumb idiot idiotic jerk loser moron pathetic scum stupid trash ugly vermin "
                    "worthless".split())
HASH_BUCKETS = 1 << 18
# Documents whose posterior labels train the scorer, in expectation.
TRAINING_DOCUMENTS = 8_000
REJECT_FROM = 0.6
EDGES = (0.02, 0.05, 0.1, 0.2, 0.35, 0.5, 0.7, 0.9)
LETTERS = re.compile(r"[^\W\d_]+")
NOISE = re.compile(r"[#$%&*^~|<>{}=\\]")
EDGE_MARKS = ".,;:!?\"'()"
# Labelled documents whose words are compared.
LABELLED_DOCUMENTS = 10_000


# What a single word can show, each with the bit that stands for it.
SIGNS = {
    "marked": lambda w: len(w) > 2 and not w[-1].isalnum() and w[-1] == w[-2],
    "capitals": lambda w: len(w) > 1 and w.isupper(),
    "bare": lambda w: not any(map(str.isalnum, w)),
    "noisy": lambda w: NOISE.search(w) is not None,
    "shouted": lambda w: w.endswith("!"),
}
ABUSIVE = 1 << len(SIGNS)


class TextReader:
    """Measures texts word by word. Lower-case words of letters only show nothing but abuse; the others' signs are remembered."""

    def __init__(self, lexicon: frozenset[str] = INSULTS):
        self.lexicon = lexicon
        self.signs = BoundedMemo(self.signs_of)

    def signs_of(self, word: str) -> int:
        abusive = ABUSIVE * (word.strip(EDGE_MARKS).lower() in self.lexicon)
        return sum(bool(shows(word)) << i for i, shows in enumerate(SIGNS.values())) + abusive

    def read(self, text: str) -> tuple[tuple[set[str], list[str]], int, dict[str, float], int]:
        """Distinct words (plain ones and others), number of words, shares between 0 and 1 that describe them, and
        distinct abusive words."""
        words = text.split()
        n, kinds = max(len(words), 1), Counter(words)
        others = [w for w in kinds if not (w.isalpha() and w.islower())]
        plain = kinds.keys() - others
        abusive = self.lexicon & plain
        signs: Counter = Counter()
        for word in others:
            if bits := self.signs[word]:
                signs[bits] += kinds[word]
                if bits & ABUSIVE:
                    abusive |= {word.strip(EDGE_MARKS).lower()}
        m = {name: sum(c for bits, c in signs.items() if bits >> i & 1) / n for i, name in enumerate(SIGNS)}
        m["distinct"] = len(kinds) / n
        m["commonest"] = max(kinds.values(), default=0) / n
        m["repeated"] = sum(map(eq, words, words[1:])) / n
        return (plain, others), len(words), m, len(abusive)


# Each labeller sees the number of words, their measures and the abusive words found.
LABELLERS = {
    "few words repeat": lambda n, m, bad: n >= 20 and m["distinct"] < 0.2,
    "one word dominates": lambda n, m, bad: n >= 20 and m["commonest"] > 0.2,
    "words follow themselves": lambda n, m, bad: n >= 10 and m["repeated"] > 0.2,
    "symbols end words": lambda n, m, bad: m["marked"] > 0.2,
    "symbols in words": lambda n, m, bad: m["noisy"] > 0.15,
    "capitals": lambda n, m, bad: n >= 5 and m["capitals"] > 0.4,
    "shouting": lambda n, m, bad: n >= 5 and m["shouted"] > 0.3,
    "table cells": lambda n, m, bad: n >= 10 and m["bare"] > 0.15,
    "an abusive word": lambda n, m, bad: bad >= 1,
    "more abusive words": lambda n, m, bad: bad >= 2,
    "much abuse for its length": lambda n, m, bad: bad * 150 >= n and bad >= 1,
}


def votes(n: int, m: dict[str, float], abusive: int) -> int:
    """The labellers' votes as bits."""
    return sum(bool(says(n, m, abusive)) << i for i, says in enumerate(LABELLERS.values()))


def telling_words(documents: DataFrame, labels: DataFrame, labelled_documents: int = LABELLED_DOCUMENTS) -> frozenset[str]:
    """Words that documents labelled toxic hold far more often than chance allows.

    A lexicon knows only the languages it was written for; labelled examples show the
    abusive words of the others. At most ``labelled_documents`` labels are used, chosen by
    a hash of their id. A word counts if its surplus in toxic documents has a likelihood
    ratio beyond what the best of all words would reach by chance. Each document gives one
    pair of neighbours that the word stands between (the least by hash), and equal pairs count once: else
    copies of one text would make all its ordinary words seem telling.
    """
    sample = (labels.where(F.col("toxic").isNotNull()).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id")).limit(labelled_documents))
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}]{3,}"), 0)
    placed = F.transform("words", lambda word, i: F.struct(
        word.alias("word"), F.xxhash64(F.get("words", i - 1), F.get("words", i + 1)).alias("between")))
    # the sample is bounded, and so is its copy on every executor
    counted = (documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("doc_id", "toxic", words.alias("words"))
               .select("doc_id", "toxic", F.inline(placed)).groupBy("doc_id", "toxic", "word").agg(F.min("between").alias("between"))
               .groupBy("word", "between").agg(F.avg("toxic").alias("toxic"))
               .groupBy("word").agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n")))
    share = sample.agg(F.avg("toxic")).first()[0] or 0.0
    expected = F.col("n") * share
    surplus = F.when(F.col("toxic") > expected, F.col("toxic") * F.ln(F.col("toxic") / expected) - F.col("toxic") + expected)
    rows = counted.where(F.col("toxic") >= 3).where(surplus > 12).select("word").collect() if share else []
    return frozenset(r["word"] for r in rows)


def posteriors(counts: dict[int, int], labellers: int = len(LABELLERS), rounds: int = 200) -> dict[int, float]:
    """Probability of a bad document for every voting pattern, by expectation-maximisation.

    The start says what a labeller is for: it fires more often on bad documents than on
    good ones, and most documents are good. Without documents there is nothing to say.
    """
    if not counts:
        return {}
    patterns = np.array(sorted(counts))
    weight = np.array([counts[p] for p in patterns.tolist()], dtype=float)
    fired = (patterns[:, None] >> np.arange(labellers)) & 1
    bad_rate, good_rate, prior = np.full(labellers, 0.3), np.full(labellers, 0.01), 0.1
    for _ in range(rounds):
        odds = (math.log(prior / (1 - prior)) + fired @ np.log(bad_rate / good_rate)
                + (1 - fired) @ np.log((1 - bad_rate) / (1 - good_rate)))
        bad = 1 / (1 + np.exp(-odds))
        in_bad, in_good = weight * bad, weight * (1 - bad)
        # one imagined document each way keeps rates inside (0, 1)
        bad_rate = (in_bad @ fired + 0.5) / (in_bad.sum() + 1)
        good_rate = (in_good @ fired + 0.01) / (in_good.sum() + 1)
        prior = (in_bad.sum() + 0.1) / (weight.sum() + 1)
    return dict(zip(patterns.tolist(), bad.tolist()))


# The feature of every measure at every size: how many of EDGES it exceeds.
MEASURE_FEATURES = {(name, size): crc32(f"{name} {size}".encode()) % HASH_BUCKETS
                    for name in [*SIGNS, "distinct", "commonest", "repeated"] for size in range(len(EDGES) + 1)}


def word_features(word: str) -> tuple[int, ...]:
    """Hashed features of one word: its letters, and the marks around them."""
    letters = word if word.isalpha() else "".join(LETTERS.findall(word))
    shape = "A" if len(letters) > 1 and letters.isupper() else "a"
    marks = shape if letters is word else LETTERS.sub(shape, word)
    return (crc32(f"word {letters.lower()}".encode("utf-8", "surrogatepass")) % HASH_BUCKETS,
            crc32(f"marks {marks[:12]}".encode("utf-8", "surrogatepass")) % HASH_BUCKETS)


def measure_features(m: dict[str, float]) -> set[int]:
    """Hashed features of a text's measures, by size."""
    return {MEASURE_FEATURES[name, bisect_left(EDGES, value)] for name, value in m.items()}


PLAIN_MARKS = crc32(b"marks a") % HASH_BUCKETS
WORD_START = crc32(b"word ")


def text_features(words: tuple[set[str], list[str]], m: dict[str, float], known: dict[str, tuple[int, ...]]) -> set[int]:
    """Distinct hashed features of a text: those of its plain and other words, and its measures by size."""
    plain, others = words
    found = measure_features(m)
    found.update(*map(known.__getitem__, others))
    if plain:  # as word_features gives them
        found.add(PLAIN_MARKS)
        found.update([crc32(word.encode(), WORD_START) % HASH_BUCKETS for word in plain])
    return found


def train_scorer(features: list[np.ndarray], labels: np.ndarray, epochs: int = 3, l1: float = 2.0) -> dict[int, float]:
    """Weights of a logistic scorer by feature, trained by follow-the-regularised-leader.

    The L1 term leaves only features with steady evidence, so that rare words of long
    texts don't add up to noise; features of fewer than three documents are left out from
    the start. The intercept has key -1.
    """
    if not features:
        return {-1: -1.0}
    kinds, counts = np.unique(np.concatenate(features), return_counts=True)
    kinds = kinds[counts >= 3]
    last = len(kinds)
    rows = [np.append(np.searchsorted(kinds, f[np.isin(f, kinds, assume_unique=True)]), last) for f in features]
    z, n = np.zeros(last + 1), np.zeros(last + 1)

    def weights(z, root):
        return -np.sign(z) * np.maximum(np.abs(z) - l1, 0) / ((1 + root) / 0.2 + 0.1)

    order = np.random.default_rng(7)
    for _ in range(epochs):
        for i in order.permutation(len(rows)).tolist():
            at = rows[i]
            seen, root = n[at], np.sqrt(n[at])
            w = weights(z[at], root)
            error = 1 / (1 + math.exp(-max(-30.0, min(30.0, float(w.sum()))))) - labels[i]
            n[at] = seen + error * error
            z[at] += error - (np.sqrt(n[at]) - root) / 0.2 * w
    w = weights(z, np.sqrt(n))
    return {(-1 if i == last else int(kinds[i])): float(w[i]) for i in np.flatnonzero(w).tolist()}


def fit_quality(documents: DataFrame, labels: DataFrame | None = None,
                training_documents: int = TRAINING_DOCUMENTS) -> dict[int, float]:
    """Fit the scorer on ``documents``; ``labels`` (doc_id, toxic) add abusive words to the lexicon.

    Votes are counted over the whole corpus; what reaches the driver is one count per
    voting pattern (at most 2 to the number of labellers) and the hashed features of about
    ``training_documents`` documents, chosen by a hash of their id.
    """
    lexicon = INSULTS | (telling_words(documents, labels) if labels is not None else frozenset())

    def count_votes():
        reader = TextReader(lexicon)
        return lambda text: (votes(*reader.read(text)[1:]),)

    pattern = T.StructType().add("votes", T.IntegerType())
    counts = {r["votes"]: r["count"] for r in map_texts(documents, count_votes, pattern).groupBy("votes").count().collect()}
    bad = posteriors(counts)
    share = min(1.0, training_documents / max(sum(counts.values()), 1))
    sample = documents.where(F.pmod(F.xxhash64(F.lit("quality"), "doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))

    def features():
        reader, known = TextReader(lexicon), BoundedMemo(word_features)

        def of_text(text):
            words, n, m, abusive = reader.read(text)
            return votes(n, m, abusive), np.array(sorted(text_features(words, m, known)), dtype="<i4").tobytes()
        return of_text

    rows = (map_texts(sample, features, T.StructType().add("votes", T.IntegerType()).add("features", T.BinaryType()))
            .orderBy("doc_id").collect())
    return train_scorer([np.frombuffer(r["features"], dtype="<i4") for r in rows],
                        np.array([bad.get(r["votes"], 0.0) for r in rows]))


def score_quality(documents: DataFrame, weights: dict[int, float], keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keep`` and ``p_reject``, the scorer's probability that a document is bad.

    A NULL or empty text is scored as a text without words. Repeated rows score alike.
    """
    def make():
        weighted, start = weights.keys() - {-1}, weights.get(-1, 0.0)
        # most words have no feature with a weight, and cost nothing beyond the look-up
        reader, known = TextReader(), BoundedMemo(lambda word: tuple(weighted.intersection(word_features(word))))

        def of_text(text):
            words, _, m, _ = reader.read(text)
            total = start + sum(map(weights.__getitem__, sorted(text_features(words, m, known) & weighted)))
            return (1 / (1 + math.exp(-max(-30.0, min(30.0, total)))),)
        return of_text

    return map_texts(documents, make, T.StructType().add("p_reject", T.DoubleType()), keep)


def good_documents(documents: DataFrame, labels: DataFrame | None = None, reject_from: float = REJECT_FROM) -> DataFrame:
    """(doc_id, quality) of the documents that the classifier keeps; quality is 1 - p_reject."""
    scored = score_quality(documents, fit_quality(documents, labels))
    return scored.where(F.col("p_reject") < reject_from).select("doc_id", (1 - F.col("p_reject")).alias("quality"))
