"""Near-duplicate documents by circulant MinHash, banding and exact verification.

A document is the set of its five-word shingles. One permutation scatters the shingles
over a ring of 2^32 places, a second one ranks the places, and every further coordinate
of the signature ranks them after another circular shift: two permutations stand in for
as many as the signature is long. Documents that agree in a whole band of coordinates
are compared on their full sets.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.clusters import connected_components
from .tables import shared_copy
from .text_batches import BoundedMemo, map_texts

WORDS = 5
# At a similarity of 0.75 a pair misses all bands with probability (1 - 0.75^4)^40, about 2e-7.
BANDS, ROWS = 40, 4
SHIFTS = (np.arange(BANDS * ROWS, dtype=np.uint32) * np.uint32(0x9E3779B1))[:, None]
CHUNK = 2048
# Documents of a bucket that are compared with one another at a time.
BLOCK = 512
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xFF51AFD7ED558CCD],
               dtype=np.uint64)


def shingle_set(text: str, word_hash: dict[bytes, int]) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's shingles.

    Words are runs without white space, A-Z in lower case. Fewer than five words are one
    shingle, no words are none.
    """
    words = text.encode("utf-8", "surrogatepass").translate(LOWER).split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(word_hash.__getitem__, words), np.uint64, len(words))
    if len(words) < WORDS:
        return np.array([xxhash.xxh3_64_intdigest(hashes.tobytes())], np.uint64)
    n = len(words) - WORDS + 1
    mixed = hashes[:n] * MIX[0]
    for i in range(1, WORDS):
        mixed ^= mixed >> np.uint64(29)
        mixed += hashes[i:i + n]
        mixed *= MIX[i]
    mixed ^= mixed >> np.uint64(32)
    return np.unique(mixed)


def signature(shingles: np.ndarray) -> np.ndarray:
    """Circulant MinHash signature: BANDS * ROWS coordinates of 32 bits."""
    places = (shingles >> np.uint64(32)).astype(np.uint32)
    places ^= places >> np.uint32(16)
    places *= np.uint32(0x7FEB352D)
    least = np.full(len(SHIFTS), 0xFFFFFFFF, np.uint32)
    for at in range(0, len(places), CHUNK):
        ranks = places[at:at + CHUNK] + SHIFTS
        ranks *= np.uint32(0x846CA68B)
        ranks ^= ranks >> np.uint32(15)
        ranks *= np.uint32(0xC2B2AE35)
        np.minimum(least, ranks.min(axis=1), out=least)
    return least


def sketches(documents: DataFrame) -> DataFrame:
    """Per document: size and digest of its shingle set, and its band keys."""
    def make():
        word_hash = BoundedMemo(xxhash.xxh3_64_intdigest)

        def sketch(text: str) -> tuple:
            shingles = shingle_set(text, word_hash)
            if not len(shingles):
                return 0, None, None
            bands = signature(shingles).reshape(BANDS, ROWS)
            keys = [xxhash.xxh3_64_intdigest(band.tobytes(), seed=i) - (1 << 63) for i, band in enumerate(bands)]
            return len(shingles), xxhash.xxh3_128_digest(shingles.tobytes()), keys

        return sketch

    schema = (T.StructType().add("n_shingles", T.LongType()).add("set_id", T.BinaryType())
              .add("bands", T.ArrayType(T.LongType())))
    return map_texts(documents, make, schema)


def shingle_sets(documents: DataFrame) -> DataFrame:
    """(doc_id, shingles): the full shingle set of every document."""
    def make():
        word_hash = BoundedMemo(xxhash.xxh3_64_intdigest)
        return lambda text: (shingle_set(text, word_hash).view(np.int64),)

    return map_texts(documents, make, T.StructType().add("shingles", T.ArrayType(T.LongType())))


def verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of documents that share at least ``percent`` of all their shingles."""
    side = lambda name: sets.select(F.col("doc_id").alias(name), F.col("shingles").alias(f"{name}_set"))
    shared = F.size(F.array_intersect("a_set", "b_set"))
    return (pairs.join(side("a"), "a").join(side("b"), "b")
            .select("a", "b", shared.alias("shared"), (F.size("a_set") + F.size("b_set")).alias("total"))
            .where(100 * F.col("shared") >= percent * (F.col("total") - F.col("shared"))).select("a", "b"))


def short_sets(documents: DataFrame) -> DataFrame:
    """(doc_id, hashes): the shingle set of every document by 32-bit hashes, as bytes."""
    def make():
        word_hash = BoundedMemo(xxhash.xxh3_64_intdigest)
        return lambda text: (np.unique((shingle_set(text, word_hash) >> np.uint64(32)).astype("<u4")).tobytes(),)

    return map_texts(documents, make, T.StructType().add("hashes", T.BinaryType()))


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many members every two of ``sets`` share, as products of 0-1 matrices of bounded width."""
    row = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    useful = times[column] > 1
    row, column = row[useful], (np.cumsum(times > 1) - 1)[column[useful]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, CHUNK):
        part = slice(*np.searchsorted(column, (start, start + CHUNK)))
        ones = np.zeros((len(sets), CHUNK), np.float32)
        ones[row[part], column[part] - start] = 1
        shared += ones @ ones.T
    return shared


def linked_pairs(percent: int):
    """Pairs (a, b) of one deal that lie in different components and reach ``percent``."""
    def run(table: pa.Table) -> pa.Table:
        bucket, low, high, own, ids, component = (
            table.column(c).to_numpy() for c in ("band", "low", "high", "own", "doc_id", "component"))
        hashes = [np.frombuffer(x.as_py(), "<u4") for x in table.column("hashes")]
        order = np.lexsort((high, low, bucket))
        key = np.stack([bucket, low, high])[:, order]
        starts = np.flatnonzero(np.append(True, (key[:, 1:] != key[:, :-1]).any(0)))
        found = [np.empty((2, 0), np.int64)]
        for rows in np.split(order, starts[1:]):
            sets = [hashes[i] for i in rows.tolist()]
            size, shared = np.array([len(x) for x in sets]), shared_counts(sets)
            # short hashes can coincide within very large sets; the full sets decide about what is let through
            slack = (size[:, None] + size) ** 2 // 2 ** 26
            linked = 100 * (shared + slack) >= percent * (size[:, None] + size - shared)
            linked &= (component[rows][:, None] != component[rows]) & (ids[rows][:, None] < ids[rows])
            # two blocks of a bucket are compared with each other only, each one with itself elsewhere
            linked &= (low[rows[0]] == high[rows[0]]) | (own[rows][:, None] != own[rows])
            found.append(ids[rows[np.array(np.nonzero(linked))]])
        a, b = np.concatenate(found, axis=1)
        return pa.table({"a": a, "b": b})

    return run


def components(links: DataFrame) -> DataFrame:
    """(doc_id, component): the smallest document id that each linked document reaches."""
    ends = links.select(F.col("a").alias("product_id"), F.col("a").alias("link_key")).unionAll(
        links.select(F.col("b").alias("product_id"), F.col("a").alias("link_key"))).distinct()
    found = connected_components(ends.select("product_id").distinct(), ends)
    return found.select(F.col("product_id").alias("doc_id"), F.col("cluster_id").alias("component"))


def near_duplicates(documents: DataFrame, percent: int = 75) -> DataFrame:
    """Per document: doc_id, n_shingles, component_id and kept, the first document of its component.

    Documents are linked if 100 * intersection >= ``percent`` * union of their shingle sets.
    Equal sets are one node from the start. In every bucket each document is first compared
    with the bucket's smallest id only, which joins groups of copies of any size by as many
    comparisons as they have members. Buckets that then still hold several components are
    searched for links between them by whole blocks, so that no link of a bucket is lost.
    A NULL or empty text has no shingles and no links; an empty table gives no rows; other
    columns are ignored.
    """
    sketched = shared_copy(sketches(documents), "sketches")
    # written out before they are joined: a plain table on both sides lets Spark split a hot key
    nodes = shared_copy(sketched.where(F.col("n_shingles") > 0).groupBy("set_id")
                        .agg(F.min_by(F.struct("doc_id", "n_shingles", "bands"), "doc_id").alias("first"))
                        .select("set_id", "first.*"), "distinct-sets")
    members = nodes.select("doc_id", "n_shingles", F.explode("bands").alias("band"))
    buckets = shared_copy(members.groupBy("band").agg(F.min("doc_id").alias("lead"), F.count("*").alias("n"))
                          .where(F.col("n") > 1).select("band", "lead"), "buckets")
    shared = shared_copy(members.join(buckets, "band"), "bucket-members")
    sets = shared_copy(shingle_sets(documents.select("doc_id", "text").join(
        shared_copy(shared.select("doc_id").distinct(), "candidates"), "doc_id")), "shingle-sets")

    stars = shared.where(F.col("doc_id") > F.col("lead")).select(F.col("lead").alias("a"), F.col("doc_id").alias("b"))
    links = shared_copy(verified(stars.distinct(), sets, percent), "links")
    labelled = shared_copy(shared.join(components(links), "doc_id", "left")
                           .select("band", "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component")),
                           "labelled-members")
    blocks = F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")
    mixed = shared_copy(labelled.groupBy("band").agg(F.min("component").alias("least"), F.max("component").alias("most"), blocks)
                        .where("least < most").select("band", "blocks"), "mixed-buckets")
    left = shared_copy(labelled.join(mixed, "band"), "mixed-members")
    short = shared_copy(short_sets(documents.select("doc_id", "text").join(
        shared_copy(left.select("doc_id").distinct(), "unsettled"), "doc_id")), "short-sets")
    # every block of a bucket meets every other one, so that no bucket is too large for a task
    deals = 8 * int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rest = (left.withColumn("own", F.pmod(F.xxhash64("doc_id"), "blocks").cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other"))
            .withColumn("deal", F.pmod(F.xxhash64("band", "low", "high"), F.lit(deals)).cast("int"))
            .join(short, "doc_id").groupBy("deal").applyInArrow(linked_pairs(percent), "a bigint, b bigint").distinct())
    links = links.unionAll(verified(rest, sets, percent))

    final = nodes.select("set_id", "doc_id").join(components(shared_copy(links, "all-links")), "doc_id", "left").select(
        "set_id", F.coalesce("component", "doc_id").alias("component_id"))
    return (sketched.select("doc_id", "n_shingles", "set_id").join(shared_copy(final, "components"), "set_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))
