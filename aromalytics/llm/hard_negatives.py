"""Hard negatives for contrastive training: rows of another label that score nearly as high as a positive.

The search is a threshold join over an inverted index. Rows are indexed by groups of
dimensions, the strongest first. The dimensions at a row's end are left out of the index if
their norm is too small to reach the threshold with any query. Partial scores are
accumulated list by list, and a pair is dropped as soon as its partial score and the norms
of what remains stay below the threshold. Only pairs that survive are scored exactly.

Each query asks for the best rows of one or more score windows. Thresholds start high and
are lowered until the windows are full. The first blocks of rows are searched this way;
what they find is a floor for all other blocks, which then return little more than the result.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .tables import shared_copy

ROWS_A_BLOCK = 8192
ANCHORS_A_BLOCK = 4096
# Anchors that are compared with a block at a time.
ANCHORS_AT_ONCE = 256
DIMENSIONS_A_LIST = 8
# How far down its range a threshold goes, round by round.
STEPS = (0.1, 0.4, 1.0)
FOUND = "anchor_id bigint, window int, vec_id bigint, score bigint"


def tail_norms(rows: np.ndarray) -> np.ndarray:
    """Per row: the norm of what lies behind each group of dimensions; column 0 is the whole norm."""
    squares = np.add.reduceat(rows * rows, np.arange(0, rows.shape[1], DIMENSIONS_A_LIST), axis=1)
    tails = np.cumsum(squares[:, ::-1], axis=1)[:, ::-1]
    return np.sqrt(np.hstack([tails, np.zeros((len(rows), 1))]))


class ScoreIndex:
    """Inverted index of integer vectors for pairs that score ``least`` or more with queries of norm up to ``norm``.

    Rows are sorted by the number of groups they are listed under, so every list is a prefix of them.
    """

    def __init__(self, vectors: np.ndarray, least: float, norm: float):
        points = vectors.astype(np.float64)
        self.dimensions = np.argsort(-(points * points).sum(0), kind="stable")
        points = points[:, self.dimensions]
        tails = tail_norms(points)
        listed = (tails[:, :-1] * norm * (1 + 1e-9) >= least).sum(1) if least > 0 else np.full(len(points), tails.shape[1] - 1)
        self.order = np.argsort(-listed, kind="stable")
        self.points, self.tails, self.listed = points[self.order], tails[self.order], listed[self.order]
        self.vectors = vectors[self.order]

    def join(self, queries: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(query, row, score) of all pairs that score at least the query's ``least``; rows by their input position."""
        points = queries.astype(np.float64)[:, self.dimensions]
        tails = tail_norms(points)
        partial = np.zeros((len(points), len(self.points)))
        open_pairs = np.ones(partial.shape, dtype=bool)
        groups = tails.shape[1] - 1
        for group in range(groups):
            rows = int(np.searchsorted(-self.listed, -group))
            own = slice(group * DIMENSIONS_A_LIST, (group + 1) * DIMENSIONS_A_LIST)
            partial[:, :rows] += points[:, own] @ self.points[:rows, own].T
            if 2 * group >= groups or group == groups - 1:
                done = np.minimum(group + 1, self.listed)
                rest = tails[:, done] * self.tails[np.arange(len(done)), done]
                slack = 1e-9 * tails[:, :1] * self.tails[:, 0]
                open_pairs = partial + rest + slack >= least[:, None]
                if np.count_nonzero(open_pairs) * 20 < open_pairs.size:
                    break  # few enough to score one by one
        query, row = np.nonzero(open_pairs)
        score = np.empty(len(query), dtype=np.int64)
        for at in range(0, len(query), 1 << 17):
            part = slice(at, at + (1 << 17))
            score[part] = np.einsum("ij,ij->i", queries[query[part]], self.vectors[row[part]])
        enough = score >= least[query]
        return query[enough], self.order[row[enough]], score[enough]


def fill_windows(anchors: pd.DataFrame, rows: pd.DataFrame, want: int, same_label: bool) -> pd.DataFrame:
    """The ``want`` best rows in every window of ``anchors``, ties by smaller vec_id.

    A window is (number, low, high, floor known): scores from low to high count.
    """
    vectors, ids, labels = np.stack(rows["vector"]), rows["vec_id"].to_numpy(), rows["label"].to_numpy()
    longest = float(np.sqrt((vectors.astype(np.float64) ** 2).sum(1)).max())
    found: list[tuple[np.ndarray, ...]] = []
    for at in range(0, len(anchors), ANCHORS_AT_ONCE):
        some = anchors.iloc[at:at + ANCHORS_AT_ONCE]
        queries = np.stack(some["vector"])
        own_ids, own_labels = some["vec_id"].to_numpy(), some["label"].to_numpy()
        reach = np.sqrt((queries.astype(np.float64) ** 2).sum(1)) * longest * (1 + 1e-9) + 1
        windows = [np.stack(w) for w in some["windows"]]
        left = np.arange(len(some))
        for step in STEPS:
            # down to ``step`` of the way from the highest to the lowest score that an unfilled window can take
            high = np.array([min(windows[i][:, 2].max(), reach[i]) for i in left])
            low = np.array([max(windows[i][:, 1].min(), -reach[i]) for i in left])
            known = np.array([windows[i][:, 3].all() for i in left])
            least = np.where(known | (step == 1), low, np.floor(high - step * np.maximum(high - low, 0)))
            norm = float((reach[left] / max(longest, 1e-300)).max())
            query, row, score = ScoreIndex(vectors, least.min(), norm).join(queries[left], least)
            fits = ((labels[row] == own_labels[left[query]]) == same_label) & (ids[row] != own_ids[left[query]])
            query, row, score = query[fits], row[fits], score[fits]
            order = np.lexsort((ids[row], -score, query))
            query, row, score = query[order], row[order], score[order]
            bounds = np.searchsorted(query, np.arange(len(left) + 1))
            unfilled = []
            for n, i in enumerate(left.tolist()):
                own = slice(bounds[n], bounds[n + 1])
                falling, open_windows = -score[own], []
                for window in windows[i]:
                    first, last = np.searchsorted(falling, -window[2]), np.searchsorted(falling, -window[1], "right")
                    if last - first < want and least[n] > max(window[1], -reach[i]):
                        open_windows.append(window)
                        continue
                    best = slice(own.start + first, own.start + min(last, first + want))
                    count = max(best.stop - best.start, 0)
                    found.append((np.full(count, own_ids[i]), np.full(count, window[0]), ids[row[best]], score[best]))
                if open_windows:
                    windows[i] = np.stack(open_windows)
                    unfilled.append(i)
            left = np.array(unfilled, dtype=np.int64)
            if not len(left):
                break
    columns = [np.concatenate(c) for c in zip(*found)] if found else [np.empty(0, np.int64)] * 4
    return pd.DataFrame(dict(zip(["anchor_id", "window", "vec_id", "score"], columns)))


def join_blocks(anchors: DataFrame, windows: DataFrame, vectors: DataFrame, blocks: int, searched: range,
                want: int, same_label: bool) -> DataFrame:
    """(anchor_id, window, vec_id, score): every searched block's best rows for all windows."""
    asked = windows.groupBy("anchor_id").agg(F.collect_list(F.array(
        F.col("window").cast("long"), "low", "high", F.col("known").cast("long"))).alias("windows"))
    anchors = anchors.join(asked, anchors["vec_id"] == asked["anchor_id"]).drop("anchor_id")
    groups = -(-max(anchors.count(), 1) // ANCHORS_A_BLOCK)
    deal = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    size, keys = F.size("vector").alias("size"), ["block", "anchor_block", "size"]
    left = anchors.select("*", deal(groups).alias("anchor_block"), size,
                          F.explode(F.sequence(F.lit(searched.start), F.lit(searched.stop - 1))).alias("block"))
    right = (vectors.select("*", deal(blocks).alias("block"), size).where(F.col("block").between(searched.start, searched.stop - 1))
             .withColumn("anchor_block", F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))))

    def search(a: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        if a.empty or rows.empty:
            return pd.DataFrame({"anchor_id": [], "window": [], "vec_id": [], "score": []}, dtype="int64")
        return fill_windows(a, rows, want, same_label)

    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(search, FOUND)


def best_in_windows(anchors: DataFrame, windows: DataFrame, vectors: DataFrame, want: int, same_label: bool) -> DataFrame:
    """(anchor_id, window, rank, vec_id, score): the ``want`` highest scores from low to high of every window.

    ``anchors`` and ``vectors`` hold vec_id, label and vector, ``windows`` anchor_id, window, low and high.
    Rows with the anchor's label count, or, without ``same_label``, the others.
    """
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id")
    ranked = lambda found: found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= want)
    blocks = -(-max(vectors.count(), 1) // ROWS_A_BLOCK)
    first = math.isqrt(blocks - 1) + 1
    windows = windows.withColumn("known", F.lit(False))
    early = shared_copy(ranked(join_blocks(anchors, windows, vectors, blocks, range(first), want, same_label)), "early-finds")
    if first == blocks:
        return early
    floors = early.where(F.col("rank") == want).select("anchor_id", "window", F.col("score").alias("floor"))
    raised = windows.join(floors, ["anchor_id", "window"], "left").select(
        "anchor_id", "window", F.coalesce("floor", "low").alias("low"), "high", F.col("floor").isNotNull().alias("known"))
    late = join_blocks(anchors, raised, vectors, blocks, range(first, blocks), want, same_label)
    return ranked(early.drop("rank").unionByName(late))


def mine_hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10,
                        low_percent: int = 30, high_percent: int = 90) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for every anchor and positive.

    Both tables hold vec_id, label and ``vector``, an array of integers whose inner products fit 64 bits.
    An anchor's positives are the ``positives`` highest-scoring other rows of its label. The
    negatives of a positive are the ``negatives`` highest-scoring rows of other labels whose
    score lies between ``low_percent`` and ``high_percent`` of the positive's. Equal scores go by smaller
    vec_id.

    Defined cases: rows without a label, a vector or components take no part. Vectors meet only vectors of their own
    length. A positive with a negative score has an empty window, and one that scores 0 takes
    negatives that score 0. A row that is repeated can be returned repeatedly; of anchors with one vec_id the
    smallest by label and vector counts. Empty tables give an empty result.
    """
    usable = lambda df: df.where(F.col("label").isNotNull() & (F.size("vector") > 0)).select("vec_id", "label", "vector")
    vectors = usable(vectors)
    anchors = shared_copy(usable(anchors).groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row"))
                          .select("vec_id", "row.*"), "anchors")
    everything = anchors.select(F.col("vec_id").alias("anchor_id"), F.lit(0).alias("window"),
                                F.lit(-(1 << 62)).alias("low"), F.lit(1 << 62).alias("high"))
    nearest = shared_copy(best_in_windows(anchors, everything, vectors, positives, True)
                          .select("anchor_id", F.col("rank").alias("window"), F.col("vec_id").alias("positive_id"),
                                  F.col("score").alias("positive_score")), "positives")
    percent = lambda p: F.lit(p) * F.col("positive_score")
    windows = nearest.select("anchor_id", "window", (-F.floor(-percent(low_percent) / 100)).alias("low"),
                             F.floor(percent(high_percent) / 100).alias("high")).where("low <= high")
    found = best_in_windows(anchors, windows, vectors, negatives, False)
    return (found.join(nearest, ["anchor_id", "window"])
            .select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
                    F.col("score").alias("negative_score")))


def whole_vectors(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """(vec_id, label, vector) with components floor(``scale`` * x), without rows that hold NULL, NaN or infinite ones."""
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (embeddings.where(F.col("embedding").isNotNull() & usable)
            .select("vec_id", "label", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector")))


def embedding_negatives(embeddings: DataFrame, every: int = 100) -> DataFrame:
    """Hard negatives of the rows whose vec_id is divisible by ``every``, against all rows of ``embeddings``."""
    vectors = whole_vectors(embeddings)
    return mine_hard_negatives(vectors, vectors.where(F.col("vec_id") % every == 0))
