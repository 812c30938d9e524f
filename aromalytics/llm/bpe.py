"""Byte-level BPE encoding and decoding of whole texts.

Reads a public tokenizer file (vocabulary, merges and special tokens) and gives the
ids its own library gives. A text is cut into words by the tokenizer's pattern, and
each distinct word is merged once: its parts are boundaries in one contiguous list,
beside the rank of joining each part with the next. The smallest rank is found by a
scan, its boundary deleted, and the two neighbouring ranks refreshed. Words are short,
so that the scan beats a priority queue; runs of letters too long for it use a queue.
"""

from __future__ import annotations

import heapq
import json
from hashlib import sha256
from itertools import chain

import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .text_batches import BoundedMemo, map_texts

# The split pattern of byte-level BPE files.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SCAN_BYTES = 256
NEVER = 1 << 60


def byte_letters() -> dict[str, int]:
    """The letter by which tokenizer files write each byte: itself if it is visible, else one from U+0100 on."""
    visible = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    hidden = [b for b in range(256) if b not in set(visible)]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class BytePairCoder:
    """Encoder and decoder of one byte-level BPE tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        letters = byte_letters()
        as_bytes = lambda token: bytes(map(letters.__getitem__, token))
        self.ids = {as_bytes(token): i for token, i in spec["model"]["vocab"].items()}
        merges = (m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"])
        self.ranks = {as_bytes(a + b): rank for rank, (a, b) in enumerate(merges)}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = {i: token for token, i in self.ids.items()}
        self.tokens |= {i: text.encode() for text, i in self.special.items()}
        self.words = regex.compile(WORD_PATTERN)
        # longer special tokens first, as one may begin another
        marks = sorted(self.special, key=len, reverse=True)
        self.marks = regex.compile("(" + "|".join(map(regex.escape, marks)) + ")") if marks else None
        self.known = BoundedMemo(self.encode_word)

    def encode_word(self, word: str) -> tuple[int, ...]:
        if word in self.special:
            return (self.special[word],)
        raw = word.encode("utf-8", "surrogatepass")
        if raw in self.ids:
            return (self.ids[raw],)
        cuts = self.merge_by_scan(raw) if len(raw) <= SCAN_BYTES else self.merge_by_queue(raw)
        return tuple(self.ids[raw[a:b]] for a, b in zip(cuts, cuts[1:]))

    def merge_by_scan(self, raw: bytes) -> list[int]:
        """Boundaries of the tokens of one word."""
        rank, cuts = self.ranks.get, list(range(len(raw) + 1))
        joins = [rank(raw[i:i + 2], NEVER) for i in range(len(raw) - 1)]
        while joins and (least := min(joins)) != NEVER:
            i = joins.index(least)
            del cuts[i + 1], joins[i]
            end = cuts[i + 1]
            if i < len(joins):
                joins[i] = rank(raw[cuts[i]:cuts[i + 2]], NEVER)
            if i:
                joins[i - 1] = rank(raw[cuts[i - 1]:end], NEVER)
        return cuts

    def merge_by_queue(self, raw: bytes) -> list[int]:
        """The same boundaries for a long word, in time n log n."""
        n, rank = len(raw), self.ranks.get
        after, before, alive = list(range(1, n + 2)), list(range(-1, n)), [True] * n

        def entry(i: int) -> tuple[int, int, int] | None:
            j = after[i]
            if j < n and (r := rank(raw[i:after[j]])) is not None:
                return r, i, after[j]
            return None

        queue = [e for i in range(n) if (e := entry(i))]
        heapq.heapify(queue)
        while queue:
            r, i, end = heapq.heappop(queue)
            if not alive[i] or after[i] >= n or after[after[i]] != end:
                continue  # one of its parts has changed since
            alive[after[i]] = False
            after[i] = end
            if end < n:
                before[end] = i
            for k in (i, before[i]):
                if k >= 0 and (e := entry(k)):
                    heapq.heappush(queue, e)
        return [i for i in range(n) if alive[i]] + [n]

    def pieces(self, text: str) -> list[str]:
        """The words and special tokens of a text, in order; together they are the text."""
        if self.marks is None or not any(mark in text for mark in self.special):
            return self.words.findall(text)
        return list(chain.from_iterable([part] if part in self.special else self.words.findall(part)
                                        for part in self.marks.split(text)))

    def encode(self, text: str) -> list[int]:
        """Token ids; a special token's string inside the text becomes that token."""
        return list(chain.from_iterable(map(self.known.__getitem__, self.pieces(text))))

    def decode(self, ids: list[int]) -> str:
        """The text of token ids, special tokens included; broken UTF-8 gives replacement characters."""
        return b"".join(map(self.tokens.__getitem__, ids)).decode("utf-8", "replace")


def encode_documents(documents: DataFrame, tokenizer_file: str, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keep`` and ``token_ids`` of every document.

    A NULL or empty text gives an empty array, repeated rows are encoded alike, an empty
    table gives no rows, and columns outside ``keep`` are ignored.
    """
    def make():
        coder = BytePairCoder(tokenizer_file)
        return lambda text: (coder.encode(text),)

    return map_texts(documents, make, T.StructType().add("token_ids", T.ArrayType(T.IntegerType())), keep)


def decode_documents(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id`` and ``text`` of the ``token_ids`` that ``encode_documents`` gave; NULL ids stay NULL."""
    @F.udf("string", useArrow=True)
    def decode(ids):
        return None if ids is None else coder_of(tokenizer_file).decode(ids)

    return encoded.select("doc_id", decode("token_ids").alias("text"))


CODERS: dict[str, BytePairCoder] = {}


def coder_of(path: str) -> BytePairCoder:
    """One coder a worker and file."""
    if path not in CODERS:
        CODERS[path] = BytePairCoder(path)
    return CODERS[path]


def round_trip_digest(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """Per document: token count, digest of its ids, and digest of the text decoded from them."""
    def make():
        coder = BytePairCoder(tokenizer_file)

        def both_ways(word: str) -> tuple[int, str, bytes]:
            """Number and text of a word's ids, and the bytes that these ids decode to."""
            ids = coder.encode_word(word)
            return len(ids), ",".join(map(str, ids)), b"".join(map(coder.tokens.__getitem__, ids))

        known = BoundedMemo(both_ways)

        def digest(text: str) -> tuple[int, str, str]:
            counts, ids, raw = zip(*map(known.__getitem__, coder.pieces(text))) if text else ((), (), ())
            decoded = b"".join(raw).decode("utf-8", "replace")
            return sum(counts), sha256(",".join(ids).encode()).hexdigest(), sha256(decoded.encode()).hexdigest()

        return digest

    return map_texts(documents, make, T.StructType().add("n_tokens", T.LongType()).add("ids_sha256", T.StringType())
                     .add("decoded_sha256", T.StringType()))
