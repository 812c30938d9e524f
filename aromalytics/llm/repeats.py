"""Exact removal of repeated passages with suffix arrays that Spark deals out.

A passage counts as repeated if LENGTH bytes of it also stand in another document. To
bring all copies of every such string together without comparing everything with
everything, each document is marked with anchors: the GRAM-byte strings whose hash is
smallest in some window of LENGTH bytes. Equal strings hold equal anchors, so

1. anchors are dealt by hash, and those that occur in one document only are dropped;
2. the surroundings of the others are dealt by anchor, which brings together every copy
   of every repeated string;
3. in each deal a suffix array with common-prefix lengths is scanned with a stack, which
   walks the tree of common-prefix intervals. An interval whose members follow different
   bytes cannot be extended to the left: it is a maximal repeat, and all its members are
   occurrences;
4. every occurrence outside the smallest document id of its repeat is removed.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import shared_copy

LENGTH = 50
GRAM = 20
#: Bytes that a string of LENGTH around an anchor can reach beyond it, on either side.
REACH = LENGTH - GRAM
WIDTH = REACH + LENGTH
# Anchors that a task gathers before it hands them on, sorted into their deals.
BATCH = 1 << 18
MULTIPLIERS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93)
M1, M2, M3, M4 = (np.uint64(m) for m in MULTIPLIERS)


def gram_hashes(text: np.ndarray, at: np.ndarray | slice) -> np.ndarray:
    """Hashes of the GRAM bytes that start at the positions ``at``."""
    words = np.ndarray((len(text) - 7,), "<u8", text, strides=(1,))
    n = len(text) - GRAM + 1
    first, second, third = words[:n][at], words[8:8 + n][at], words[GRAM - 8:GRAM - 8 + n][at]
    h = first * M1
    h ^= h >> np.uint64(31)
    h += second
    h *= M2
    h ^= h >> np.uint64(29)
    h += third
    h *= M3
    h ^= h >> np.uint64(32)
    return h * M4


def spread(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` over every window of ``width`` values, by doubling."""
    size = 1
    while 2 * size <= width:
        values = pick(values[:-size], values[size:])
        size *= 2
    return pick(values[:len(values) - (width - size)], values[width - size:]) if width > size else values


def anchors(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of a text's anchors: at least one in every LENGTH bytes."""
    if len(text) < LENGTH:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    h = gram_hashes(text, slice(None))
    least = np.zeros(len(h) + REACH, np.uint64)
    least[REACH:len(h)] = spread(h, REACH + 1, np.minimum)
    at = np.flatnonzero(spread(least, REACH + 1, np.maximum) == h)
    return at, h[at]


def packed(values: np.ndarray) -> bytes:
    """Compressed bytes of an array, those of equal weight side by side."""
    plain = values if values.ndim == 2 else values.view(np.uint8).reshape(len(values), -1).T
    return zstandard.compress(np.ascontiguousarray(plain).tobytes(), 1)


def dealt(hashes: np.ndarray, columns: list[np.ndarray], deals: int) -> Iterator[pa.RecordBatch]:
    """One row for each deal that has anchors: its number and its part of every column, as bytes."""
    deal = (hashes >> np.uint64(20)) % np.uint64(deals)
    order = np.argsort(deal, kind="stable")
    numbers, starts = np.unique(deal[order], return_index=True)
    cuts = [*starts.tolist(), len(order)]
    parts = [c[order] for c in columns]
    yield pa.RecordBatch.from_arrays(
        [pa.array(numbers.astype(np.int32))]
        + [pa.array([packed(p[a:b]) for a, b in zip(cuts, cuts[1:])], pa.binary()) for p in parts],
        names=["deal", *(f"c{i}" for i in range(len(parts)))])


def gathered(table: pa.Table, column: str, kind: str) -> np.ndarray:
    """A column of packed numbers as one array."""
    size = np.dtype(kind).itemsize
    parts = (np.frombuffer(zstandard.decompress(x), np.uint8).reshape(size, -1).T for x in table.column(column).to_pylist())
    return np.concatenate([np.ascontiguousarray(p).view(kind).ravel() for p in parts])


def as_bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)


def deal_anchors(deals: int):
    """Every anchor of every document, as (hash, doc_id, position), sorted into deals."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for i, text in enumerate(batch.column(1)):
                at, h = anchors(as_bytes(text.as_py()))
                if len(at):
                    held.append((h, np.full(len(at), ids[i]), at.astype(np.int32)))
                    size += len(at)
                if size >= BATCH:
                    columns = [np.concatenate(c) for c in zip(*held)]
                    held, size = [], 0
                    yield from dealt(columns[0], columns, deals)
        if held:
            columns = [np.concatenate(c) for c in zip(*held)]
            yield from dealt(columns[0], columns, deals)

    return run


def shared_anchors(table: pa.Table) -> pa.Table:
    """(doc_id, at) of the anchors of one deal that occur in more than one document."""
    h, docs, at = gathered(table, "c0", "<u8"), gathered(table, "c1", "<i8"), gathered(table, "c2", "<i4")
    order = np.argsort(h)
    h, docs, at = h[order], docs[order], at[order]
    starts = np.flatnonzero(np.append(True, h[1:] != h[:-1]))
    several = np.minimum.reduceat(docs, starts) != np.maximum.reduceat(docs, starts)
    keep = np.repeat(several, np.diff(np.append(starts, len(h))))
    return pa.table({"doc_id": docs[keep], "at": at[keep]})


def deal_surroundings(deals: int):
    """The WIDTH bytes around every shared anchor, as (doc_id, position, bytes), sorted into deals.

    Bytes are raised by 1, so that 0 stands for places outside the document.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def pack() -> Iterator[pa.RecordBatch]:
            columns = [np.concatenate(c) for c in zip(*held)]
            held.clear()
            return dealt(columns[0], columns[1:], deals)

        for batch in batches:
            ids = batch.column(0).to_numpy()
            for i, (text, marks) in enumerate(zip(batch.column(1), batch.column(2))):
                if not marks.is_valid:
                    continue
                raw, at = as_bytes(text.as_py()), np.sort(marks.values.to_numpy())
                padded = np.zeros(len(raw) + REACH + WIDTH, np.uint8)
                padded[REACH:REACH + len(raw)] = raw + np.uint8(1)
                around = np.lib.stride_tricks.sliding_window_view(padded, WIDTH)[at]
                held.append((gram_hashes(raw, at), np.full(len(at), ids[i]), at.astype(np.int32), around))
                size += len(at)
                if size >= BATCH // 8:
                    size = 0
                    yield from pack()
        if held:
            yield from pack()

    return run


def prefix_intervals(common: list[int], least: int) -> Iterator[tuple[int, int, int]]:
    """(depth, first, last) of every interval of suffixes that share ``depth`` >= ``least`` bytes.

    ``common[i]`` is the common prefix of suffixes i - 1 and i. Open intervals lie on a
    stack, the deepest on top; a smaller value closes those that are deeper.
    """
    stack: list[tuple[int, int]] = []
    for i, depth in enumerate([*common[1:], 0], 1):
        first = i - 1
        while stack and stack[-1][0] > depth:
            closed, first = stack.pop()
            yield closed, first, i - 1
        if depth >= least and (not stack or stack[-1][0] < depth):
            stack.append((depth, first))


def recurring(rows: np.ndarray, least: int) -> np.ndarray:
    """(offset, row) table of the strings of ``least`` bytes whose hash occurs more than once."""
    n, width = rows.shape
    powers, inverse = np.ones(width, np.uint64), np.ones(width, np.uint64)
    powers[1:], inverse[1:] = M1, np.uint64(pow(int(M1), -1, 1 << 64))
    powers, inverse = np.cumprod(powers), np.cumprod(inverse)
    sums = np.zeros((width + 1, n), np.uint64)
    np.cumsum(rows.T * powers[:, None], axis=0, out=sums[1:])
    hashes = ((sums[least:] - sums[:width - least + 1]) * inverse[:width - least + 1, None]).ravel()
    order = np.argsort(hashes)
    same = hashes[order[1:]] == hashes[order[:-1]]
    out = np.zeros(len(hashes), bool)
    out[order[1:][same]] = out[order[:-1][same]] = True
    return out.reshape(-1, n)


def maximal_repeats(rows: np.ndarray, least: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(repeat, row, offset, length) of every occurrence of every maximal repeat among ``rows``.

    ``rows`` are distinct byte strings of one width, 0 where they have ended. A repeat is
    maximal if its occurrences differ in the byte before them (or start a row) and in the
    byte after them. Strings that occur in one row only once are no repeats.
    """
    n, width = rows.shape
    # suffixes whose first bytes occur once only are in no interval and are not sorted
    offset, row = np.nonzero(recurring(rows, least) & (rows[:, :width - least + 1] > 0).T & (rows[:, least - 1:] > 0).T)
    padded = np.zeros((n, 2 * width - least), np.uint8)
    padded[:, :width] = rows
    suffixes = np.lib.stride_tricks.sliding_window_view(padded, width, axis=1)[row, offset]
    order = np.argsort(np.ascontiguousarray(suffixes).view(f"S{width}").ravel())
    suffixes, row, offset = suffixes[order], row[order], offset[order]
    same = (suffixes[1:] == suffixes[:-1]) & (suffixes[1:] > 0)
    common = np.append(0, np.where(same.all(1), width, same.argmin(1))) if len(order) else np.zeros(0, int)
    # most suffixes share nothing long enough with a neighbour and are left out of the scan
    near = np.flatnonzero((common >= least) | (np.append(common[1:], 0) >= least))
    found = np.array(list(prefix_intervals(common[near].tolist(), least)), dtype=np.int64).reshape(-1, 3)
    row, offset = row[near], offset[near]
    before = np.where(offset > 0, rows[row, np.maximum(offset - 1, 0)], 0)
    changes = np.cumsum(np.append(0, (before[1:] != before[:-1]) | (before[1:] == 0))) if len(near) else before
    depth, first, last = found[(changes[found[:, 2]] > changes[found[:, 1]])].T
    counts = last - first + 1
    member = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(first, counts)
    return np.repeat(np.arange(len(depth)), counts), row[member], offset[member], np.repeat(depth, counts)


def later_copies(table: pa.Table) -> pa.Table:
    """(doc_id, start, end) of repeated bytes in one deal whose repeat also has a smaller document."""
    docs, at = gathered(table, "c0", "<i8"), gathered(table, "c1", "<i4").astype(np.int64)
    around = np.frombuffer(b"".join(map(zstandard.decompress, table.column("c2").to_pylist())), np.uint8).reshape(-1, WIDTH)
    # equal surroundings are one row of the suffix array, owned by their smallest document
    _, one, kind = np.unique(np.ascontiguousarray(around).view(f"V{WIDTH}").ravel(), return_index=True, return_inverse=True)
    rows = around[one]
    owner = np.full(len(one), np.iinfo(np.int64).max)
    np.minimum.at(owner, kind, docs)
    inside = rows > 0
    begin, end = inside.argmax(1), WIDTH - inside[:, ::-1].argmax(1)
    copy = docs > owner[kind]
    out = [(docs[copy], (at - REACH)[copy] + begin[kind[copy]], (at - REACH)[copy] + end[kind[copy]])]
    repeat, row, offset, length = maximal_repeats(rows)
    if len(repeat):
        smallest = np.full(repeat[-1] + 1, np.iinfo(np.int64).max)
        np.minimum.at(smallest, repeat, owner[row])
        later = owner[row] > smallest[repeat]
        row, offset, length = row[later], offset[later], length[later]
        # the owner's occurrences of each row; its copies are removed as a whole above
        own = np.flatnonzero(~copy)
        own = own[np.argsort(kind[own], kind="stable")]
        low, high = np.searchsorted(kind[own], row), np.searchsorted(kind[own], row, side="right")
        counts = high - low
        pick = own[np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(low, counts)]
        start = at[pick] - REACH + np.repeat(offset, counts)
        out.append((docs[pick], start, start + np.repeat(length, counts)))
    doc, start, stop = (np.concatenate(c) for c in zip(*out))
    return pa.table({"doc_id": doc, "start": start.astype(np.int32), "end": stop.astype(np.int32)})


def merged(spans: list[dict]) -> list[tuple[int, int]]:
    """Sorted spans with touching and overlapping ones joined."""
    out: list[tuple[int, int]] = []
    for start, end in sorted((s["start"], s["end"]) for s in spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def repeated_spans(documents: DataFrame) -> DataFrame:
    """(doc_id, start, end): bytes of documents inside LENGTH equal bytes of a smaller doc_id.

    Spans may overlap. Texts shorter than LENGTH bytes, NULL ones included, have none, nor
    do passages that repeat within one document only.
    """
    spark = documents.sparkSession
    deals = 8 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = documents.select("doc_id", "text")
    shared = (texts.mapInArrow(deal_anchors(deals), "deal int, c0 binary, c1 binary, c2 binary")
              .groupBy("deal").applyInArrow(shared_anchors, "doc_id bigint, at int"))
    marked = texts.join(shared.groupBy("doc_id").agg(F.collect_list("at").alias("marks")), "doc_id", "left")
    return (marked.select("doc_id", "text", "marks")
            .mapInArrow(deal_surroundings(deals), "deal int, c0 binary, c1 binary, c2 binary")
            .groupBy("deal").applyInArrow(later_copies, "doc_id bigint, start int, end int"))


def whole_copies(documents: DataFrame) -> DataFrame:
    """doc_id of documents whose whole text, of LENGTH bytes or more, stands in a smaller doc_id.

    They go entirely, whatever else repeats, and need no search.
    """
    digests = documents.where(F.octet_length("text") >= LENGTH).select("doc_id", F.sha2("text", 256).alias("digest"))
    # written before it is joined, so that Spark can split a text with very many copies
    first = shared_copy(digests.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count("*").alias("n"))
                        .where("n > 1").select("digest", "first"), "copied-texts")
    return shared_copy(digests.join(first, "digest").where("doc_id > first").select("doc_id"), "copies")


def remove_repeats(documents: DataFrame) -> DataFrame:
    """Per document: doc_id, n_bytes, n_removed, n_spans and kept_sha256, without repeated passages.

    Bytes inside a string of LENGTH bytes that a document with a smaller id holds as well are
    removed, all of them judged on the input. A NULL text counts as empty; an empty table
    gives no rows; other columns are ignored. Documents must have distinct ids.
    """
    copies = whole_copies(documents)
    texts = documents.select("doc_id", "text").join(copies, "doc_id", "left_anti")
    spans = repeated_spans(texts).groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, found in zip(batch.column(1), batch.column(2)):
                raw = (text.as_py() or "").encode("utf-8", "surrogatepass")
                cuts = merged(found.as_py() or [])
                digest, at = sha256(), 0
                for start, end in cuts:
                    digest.update(raw[at:start])
                    at = end
                digest.update(raw[at:])
                rows.append((len(raw), sum(b - a for a, b in cuts), len(cuts), digest.hexdigest()))
            columns = list(zip(*rows)) or [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.string())],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    cut = (texts.join(spans, "doc_id", "left").select("doc_id", "text", "spans")
           .mapInArrow(run, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string"))
    size = F.octet_length("text").cast("bigint")
    gone = documents.select("doc_id", "text").join(copies, "doc_id", "left_semi").select(
        "doc_id", size.alias("n_bytes"), size.alias("n_removed"), F.lit(1).cast("bigint").alias("n_spans"),
        F.lit(sha256(b"").hexdigest()).alias("kept_sha256"))
    return cut.unionAll(gone)
