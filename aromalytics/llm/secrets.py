"""Secret scanning of whole texts, with DataFrame functions only.

Fixed rules find credentials that announce themselves: assignments such as
``password = ...``, access keys and long hexadecimal runs. A Markov model finds the
others: every long token is scored by the log-likelihood ratio of its character
transitions under *random string* against *ordinary identifier*, two models trained
from labelled samples, and tokens that look clearly random are reported as well.
"""

from __future__ import annotations

import json
import math
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "random")
ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# A run that passes its length test is the same run with the length in the pattern.
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
MIN_ASSIGNED = 12

ALPHABET = string.ascii_lowercase + string.ascii_uppercase + string.digits + "+/_=-"
TOKEN = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"
# Mean log-likelihood ratio per transition (natural log) above which a token counts as random.
MIN_RATIO = 1.0
# Documents that lend ordinary words to the training samples; as many random strings are made.
SAMPLE_DOCUMENTS = 2000


def match_spans(text: Column, pattern: str, kind: int, value_group: int = 0, min_value: int = 0) -> Column:
    """Array of (start, kind, end) of the leftmost non-overlapping matches, in code points.

    The pieces between the matches and the matches themselves alternate in the text,
    so running sums of their lengths are the positions.
    """
    gaps = F.transform(F.split(text, pattern), F.length)
    found = F.arrays_zip(gaps.alias("gap"),
                         F.transform(F.regexp_extract_all(text, F.lit(pattern), 0), F.length).alias("size"),
                         F.transform(F.regexp_extract_all(text, F.lit(pattern), value_group), F.length).alias("value"))
    span = "struct<start:bigint,kind:int,end:bigint>"

    def step(acc: Column, m: Column) -> Column:
        start = acc["at"] + m["gap"]
        end = start + m["size"]
        one = F.array(F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(m["value"] >= min_value, F.concat(acc["spans"], one))
                        .otherwise(acc["spans"]).alias("spans"))

    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast(f"array<{span}>").alias("spans"))
    spans = F.aggregate(F.filter(found, lambda m: m["size"].isNotNull()), start, step, lambda acc: acc["spans"])
    return F.when(text.rlike(pattern), spans).otherwise(F.array().cast(f"array<{span}>"))


def labelled_samples(documents: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """Training rows (value, is_random): words of sampled documents against hash-made random strings.

    The sample is about ``sample_documents`` documents, chosen by a hash of their id: the same
    ones however the table is partitioned.
    """
    share = min(1.0, sample_documents / max(documents.count(), 1))
    sample = (documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
              .where(F.pmod(F.xxhash64(F.lit("secrets"), "doc_id"), F.lit(1 << 20)) < math.ceil(share * (1 << 20))))
    words = F.regexp_extract_all("text", F.lit("[A-Za-z]{3,}"), 0)
    identifiers = F.concat(words, F.transform(F.slice(words, 1, 200), lambda w: F.concat(w, F.lit("_"), F.lower(w))))
    noise = F.transform(F.sequence(F.lit(1), F.lit(16)), lambda i: F.sha2(F.concat_ws(":", i.cast("string"), "doc_id"), 512))
    randoms = F.transform(noise, lambda n: F.regexp_replace(F.base64(F.unhex(n)), r"\s", ""))
    return (sample.select(F.explode(identifiers).alias("value"), F.lit(False).alias("is_random"))
            .unionByName(sample.select(F.explode(randoms).alias("value"), F.lit(True).alias("is_random"))))


def train_ratios(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio of every character transition, random over ordinary.

    Transitions are counted by Spark; what reaches the driver is one count per label and
    pair of characters. Add-one smoothing keeps unseen transitions finite, and without
    samples every ratio is 0, so that nothing is reported.
    """
    size = len(ALPHABET)
    chars = F.transform(F.split("value", ""), lambda c: F.instr(F.lit(ALPHABET), c) - 1)
    pairs = F.zip_with(F.slice("chars", 1, F.size("chars") - 1), F.slice("chars", 2, F.size("chars")),
                       lambda a, b: F.when((a >= 0) & (b >= 0), a * size + b))
    counted = (samples.where(F.length("value") > 1).select("is_random", chars.alias("chars"))
               .select("is_random", F.explode(pairs).alias("pair")).where(F.col("pair").isNotNull())
               .groupBy("is_random", "pair").count().collect())
    counts = {True: [1.0] * size * size, False: [1.0] * size * size}
    for row in counted:
        counts[row["is_random"]][row["pair"]] += row["count"]

    def log_odds(label: bool) -> list[float]:
        table = counts[label]
        totals = [sum(table[a * size:(a + 1) * size]) for a in range(size)]
        return [math.log(n / totals[i // size]) for i, n in enumerate(table)]

    return [round(r - o, 4) for r, o in zip(log_odds(True), log_odds(False), strict=True)]


def randomness(token: Column, ratios: list[float]) -> Column:
    """Mean log-likelihood ratio of the transitions of ``token``; above 0 leans to random."""
    size = len(ALPHABET)
    table = F.from_json(F.lit(json.dumps(ratios)), "array<double>")
    chars = F.transform(F.split(token, ""), lambda c: F.instr(F.lit(ALPHABET), c) - 1)
    total = F.aggregate(chars, F.struct(F.lit(-1).alias("last"), F.lit(0.0).alias("sum")),
                        lambda acc, c: F.struct(c.alias("last"), (acc["sum"] + F.when(
                            (acc["last"] >= 0) & (c >= 0), F.get(table, acc["last"] * size + c)).otherwise(0.0)).alias("sum")),
                        lambda acc: acc["sum"])
    return total / F.greatest(F.length(token) - 1, F.lit(1))


def find_secrets(documents: DataFrame, ratios: list[float], min_ratio: float = MIN_RATIO) -> DataFrame:
    """Add ``base`` (spans of the fixed rules) and ``spans`` (with those of the Markov model).

    Spans are (start, kind, end) in code points with an exclusive end and ``kind`` an index
    into ``KINDS``, sorted. Model spans that touch a rule's span are left out. A NULL or
    empty text has no spans; repeated rows are scanned alike; other columns pass through,
    except ones named ``base`` or ``spans``, which are replaced.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    scanned = documents.withColumn("base", F.sort_array(F.concat(
        match_spans(text, ASSIGN, 0, 2, MIN_ASSIGNED), match_spans(text, ACCESS, 1), match_spans(text, HEX, 2))))
    tokens = match_spans(text, TOKEN, 3)
    random = F.filter(tokens, lambda s: ~F.exists("base", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))
                      & (randomness(F.substr(text, s["start"].cast("int") + 1, (s["end"] - s["start"]).cast("int")),
                                    ratios) > min_ratio))
    return scanned.withColumn("spans", F.sort_array(F.concat("base", random)))


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of every span, comma-joined."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(kinds, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def redact(text: Column, spans: Column, mask: str = "[secret]") -> Column:
    """``text`` with every span replaced by ``mask``; overlapping spans become one mask."""
    def step(acc: Column, s: Column) -> Column:
        fresh = s["start"] >= acc["at"]
        gap = F.substr(text, acc["at"].cast("int") + 1, F.greatest(s["start"] - acc["at"], F.lit(0)).cast("int"))
        return F.struct(F.greatest(acc["at"], s["end"]).alias("at"),
                        F.when(fresh, F.concat(acc["out"], F.array(gap, F.lit(mask)))).otherwise(acc["out"]).alias("out"))

    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast("array<string>").alias("out"))
    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(
        spans, start, step, lambda acc: F.concat(F.array_join(acc["out"], ""), F.substr(text, acc["at"].cast("int") + 1))))


def secret_scan(documents: DataFrame) -> DataFrame:
    """Per document: how many secrets of each fixed kind it holds, and where all secrets lie."""
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")
    found = find_secrets(documents.select("doc_id", "text"), train_ratios(labelled_samples(documents)))
    return found.select("doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
                        F.sha2(span_list(F.col("base")), 256).alias("base_sha256"),
                        span_list(F.col("spans")).alias("spans"))
