"""Exact token counts at every prefix of a text, by dynamic programming.

For a tokenizer with word ends (lower-cased words, each closed by an end mark), one
pass over a word finds for every prefix the last token of its encoding: the only token
that ends there and stands validly beside the last token of the prefix before it. Two
tokens are valid neighbours if no earlier merge would have joined their touching parts.
Counts follow as ``count[start of last token] + 1``, so questions such as "how many
tokens are the first 500 characters" or "how much fits into 2048 tokens" are answered
from the table, without encoding again.
"""

from __future__ import annotations

import json
import unicodedata
from bisect import bisect_left, bisect_right
from itertools import accumulate

import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .bpe import byte_letters
from .text_batches import BoundedMemo, map_texts

WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
END = "</w>"
NEVER = 1 << 60


class PrefixCounter:
    """Token counts of one tokenizer file with word ends."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        letters = byte_letters()
        vocab = spec["model"]["vocab"]
        as_bytes = lambda token: bytes(map(letters.__getitem__, token))
        #: Tokens inside a word and tokens that close one, by their bytes.
        self.inner = {as_bytes(t): i for t, i in vocab.items() if not t.endswith(END)}
        self.closing = {as_bytes(t[:-len(END)]): i for t, i in vocab.items() if t.endswith(END)}
        self.longest = max(map(len, [*self.inner, *self.closing]))
        self.joins: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            a, b, whole = vocab[left], vocab[right], vocab[left + right]
            self.joins.setdefault((a, b), rank)
            self.parts.setdefault(whole, (a, b, rank))
        self.special = [t["content"] for t in spec["added_tokens"]]
        self.marks = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))))
        self.words = regex.compile(WORD_PATTERN)
        self.edges = {side: BoundedMemo(lambda t, side=side: self.edge(t, side), 100_000) for side in (0, 1)}
        self.neighbours = BoundedMemo(self.valid, 300_000)
        self.known = BoundedMemo(self.count_word, 300_000)

    def edge(self, token: int, side: int) -> tuple[tuple[int, int], ...]:
        """Parts at the left (0) or right (1) edge of ``token`` as it grows, each with the merge that ends it."""
        chain, until = [(token, NEVER)], token
        while until in self.parts:
            rank, until = self.parts[until][2], self.parts[until][side]
            chain.append((until, rank))
        return tuple(reversed(chain))

    def valid(self, pair: tuple[int, int]) -> bool:
        """Whether both tokens survive side by side: no merge joins their touching parts first.

        Of two equal merges the left one comes first.
        """
        left, right = self.edges[1][pair[0]], self.edges[0][pair[1]]
        i = j = 0
        while True:
            (a, a_until), (b, b_until) = left[i], right[j]
            rank = self.joins.get((a, b), NEVER)
            if rank < a_until and rank <= b_until and rank < NEVER:
                return False
            if a_until == b_until == NEVER:
                return True
            if a_until <= b_until:
                i += 1
            else:
                j += 1

    def last_token(self, raw: bytes, end: int, last: list[int], tokens: dict[bytes, int]) -> tuple[int, int]:
        """Start and id of the last token of ``raw[:end]``, given those of all shorter prefixes."""
        for start in range(max(0, end - self.longest), end):
            token = tokens.get(raw[start:end])
            if token is not None and (start == 0 or self.neighbours[last[start], token]):
                return start, token
        raise ValueError(f"no encoding for {raw[:end]!r}")

    def inner_table(self, raw: bytes) -> tuple[list[int], list[int]]:
        """For every prefix with the word going on: its last token and its token count."""
        last, count = [-1], [0]
        for end in range(1, len(raw)):
            start, token = self.last_token(raw, end, last, self.inner)
            last.append(token)
            count.append(count[start] + 1)
        return last, count

    def count_word(self, word: str) -> int:
        raw = word.encode("utf-8", "surrogatepass")
        if raw in self.closing:
            return 1
        last, count = self.inner_table(raw)
        return count[self.last_token(raw, len(raw), last, self.closing)[0]] + 1

    def word_prefixes(self, word: str) -> list[int]:
        """Token count of the text ``word[:k]`` for k = 0 to its length, from one table."""
        raw = word.encode("utf-8", "surrogatepass")
        last, count = self.inner_table(raw)
        ends = accumulate((len(c.encode("utf-8", "surrogatepass")) for c in word))
        return [0] + [count[self.last_token(raw, end, last, self.closing)[0]] + 1 for end in ends]

    @staticmethod
    def normalise(text: str) -> str:
        """The text the tokenizer sees: composed, with plain spaces, each character in lower case."""
        if not text.isascii():
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        return text.lower()

    def count(self, text: str) -> int:
        """Tokens of the whole text; a special token's string inside it counts as that one token."""
        if not any(mark in text for mark in self.special):
            return sum(map(self.known.__getitem__, self.words.findall(self.normalise(text))))
        return (sum(self.count(part) for part in self.marks.split(text)) + len(self.marks.findall(text)))

    def prefixes(self, text: str) -> "PrefixCounts":
        return PrefixCounts(self, text)


class PrefixCounts:
    """Token count at every prefix of one normalised text without special tokens."""

    def __init__(self, counter: PrefixCounter, text: str):
        self.counter, self.text = counter, counter.normalise(text)
        matches = list(counter.words.finditer(self.text))
        self.starts = [m.start() for m in matches]
        self.ends = [m.end() for m in matches]
        self.totals = [0, *accumulate(counter.known[m[0]] for m in matches)]

    def tokens(self, length: int) -> int:
        """Tokens of the first ``length`` characters."""
        whole = bisect_right(self.ends, length)
        if whole == len(self.starts) or self.starts[whole] >= length:
            return self.totals[whole]
        # a cut contraction such as 'r falls apart into other words
        cut = self.counter.words.findall(self.text[self.starts[whole]:length])
        return self.totals[whole] + sum(self.counter.word_prefixes(w)[-1] for w in cut)

    def fitting(self, budget: int) -> int:
        """End of the last whole word within ``budget`` tokens (the text's length if all fits)."""
        if self.totals[-1] <= budget:
            return len(self.text)
        words = bisect_left(self.totals, budget + 1) - 1
        return self.ends[words - 1] if words else 0


def count_tokens(documents: DataFrame, tokenizer_file: str, limit: int = 2048) -> DataFrame:
    """Per document: doc_id, n_bytes, n_tokens and whether it exceeds ``limit`` tokens.

    A NULL or empty text has 0 bytes and 0 tokens, repeated rows are counted alike, an
    empty table gives no rows, and other columns are ignored.
    """
    def make():
        counter = PrefixCounter(tokenizer_file)

        def measure(text: str) -> tuple[int, int]:
            return len(text.encode("utf-8", "surrogatepass")), counter.count(text)

        return measure

    counted = map_texts(documents, make, T.StructType().add("n_bytes", T.LongType()).add("n_tokens", T.LongType()))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
