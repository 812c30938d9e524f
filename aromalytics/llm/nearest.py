"""Exact top-k search by inner product, with two cover trees at a time.

Vectors and queries are dealt into blocks of bounded size, and every block of queries
meets every block of vectors in a task of its own. There both are indexed by a cover
tree: each node has a centre and the radius that covers its members, and its children
cover them by half of it. The search descends both trees together. The largest inner
product that two nodes can hold follows from their centres and radii; if it is below the
worst k-th score of all queries in the query node, the pair is dropped unseen.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

VECTORS_A_BLOCK = 8192
QUERIES_A_BLOCK = 4096
LEAF = 48
RESULT = "query_id bigint, vec_id bigint, score bigint"


class Node(NamedTuple):
    centre: np.ndarray
    norm: float
    radius: float
    members: np.ndarray
    children: list


def cover_tree(points: np.ndarray, members: np.ndarray | None = None) -> Node:
    """Cover tree of ``points``: separated centres, each covering its members by half the parent's radius.

    A node whose members are all about equally far apart gains nothing from children and
    stays a leaf.
    """
    members = np.arange(len(points)) if members is None else members
    own = points[members]
    centre = own[0]
    radius = float(np.sqrt(((own - centre) ** 2).sum(1).max()))
    node = Node(centre, float(np.sqrt(centre @ centre)), radius, members, [])
    if len(members) <= LEAF or radius == 0:
        return node
    groups, left = [], np.arange(len(members))
    while len(left):
        near = np.sqrt(((own[left] - own[left[0]]) ** 2).sum(1)) <= radius / 2
        groups.append(members[left[near]])
        left = left[~near]
        if len(groups) > 8 and len(groups) * LEAF > 4 * (len(members) - len(left)):
            return node
    node.children.extend(cover_tree(points, g) for g in groups)
    return node


def search_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
                 k: int) -> tuple[np.ndarray, np.ndarray]:
    """(ids, scores) of each query's best ``k`` vectors by score, then smaller id; its own id is no candidate.

    Empty places have id -1. Scores are exact integers.
    """
    best = np.full((len(queries), k), np.iinfo(np.int64).min)
    found = np.full((len(queries), k), -1, dtype=np.int64)
    as_floats = lambda x: x.astype(np.float64)
    q_points, v_points = as_floats(queries), as_floats(vectors)
    exact = np.abs(q_points).max(initial=0) * np.abs(v_points).max(initial=0) * max(queries.shape[1], 1) < 2**53

    def bound(q: Node, v: Node) -> float:
        return q.centre @ v.centre + q.norm * v.radius + v.norm * q.radius + q.radius * v.radius

    def compare(q: np.ndarray, v: np.ndarray) -> None:
        scores = (q_points[q] @ v_points[v].T).astype(np.int64) if exact else queries[q] @ vectors[v].T
        for row, at in zip(scores, q.tolist()):
            hit = np.flatnonzero((row >= best[at, -1]) & (ids[v] != query_ids[at]))
            if len(hit):
                all_scores = np.concatenate([best[at], row[hit]])
                all_ids = np.concatenate([found[at], ids[v[hit]]])
                first = np.lexsort((np.where(all_ids < 0, np.iinfo(np.int64).max, all_ids), -as_floats(all_scores)
                                    if exact else ~all_scores))[:k]
                best[at], found[at] = all_scores[first], all_ids[first]

    pairs = [(cover_tree(q_points), cover_tree(v_points))]
    while pairs:
        q, v = pairs.pop()
        worst = best[q.members, -1].min()
        most = bound(q, v)
        if most + 1e-9 * abs(most) + 1e-6 < worst:
            continue
        if not q.children and not v.children:
            compare(q.members, v.members)
        else:
            split_query = q.children and (not v.children or q.radius > v.radius)
            pairs += sorted(((c, v) for c in q.children) if split_query else ((q, c) for c in v.children),
                            key=lambda pair: bound(*pair))  # the most promising pair comes next
    return found, best


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's ``k`` largest inner products over all ``vectors``.

    Both tables hold vec_id and ``vector``, an array of integers. Ties go to the smaller
    vec_id, a vector is no candidate of the query with its own id, and a query with fewer
    candidates gets all of them. Vectors meet only vectors of their own length; NULL vectors
    take no part.
    """
    vectors = vectors.where(F.col("vector").isNotNull()).select("vec_id", "vector")
    queries = queries.where(F.col("vector").isNotNull()).select("vec_id", "vector")
    v_blocks = -(-max(vectors.count(), 1) // VECTORS_A_BLOCK)
    q_blocks = -(-max(queries.count(), 1) // QUERIES_A_BLOCK)
    block = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    size = F.size("vector").alias("size")
    keys = ["v_block", "q_block", "size"]
    left = queries.select("vec_id", "vector", block(q_blocks).alias("q_block"), every(v_blocks).alias("v_block"), size)
    right = vectors.select("vec_id", "vector", block(v_blocks).alias("v_block"), every(q_blocks).alias("q_block"), size)

    def search(q: pd.DataFrame, v: pd.DataFrame) -> pd.DataFrame:
        if q.empty or v.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        found, best = search_block(q["vec_id"].to_numpy(), np.stack(q["vector"]), v["vec_id"].to_numpy(),
                                   np.stack(v["vector"]), k)
        rows = pd.DataFrame({"query_id": np.repeat(q["vec_id"].to_numpy(), k), "vec_id": found.ravel(),
                             "score": best.ravel()})
        return rows[rows["vec_id"] >= 0]

    partial = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(search, RESULT)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (partial.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(embeddings: DataFrame, scale: int = 1024, every: int = 100, k: int = 10) -> DataFrame:
    """Top ``k`` of the rows whose vec_id is divisible by ``every``, on components floor(``scale`` * x).

    Vectors that are NULL or hold NULL, NaN or infinite components take no part.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = (embeddings.where(F.col("embedding").isNotNull() & usable)
               .select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector")))
    return top_k(vectors, vectors.where(F.col("vec_id") % every == 0), k)
