"""Language identification with a string kernel.

Two texts are as similar as the sets of character n-grams (one to four characters) that they
hold: the blended spectrum kernel on presence, the size of the intersection over the root of
the product of the set sizes. Kernel ridge regression, one language against the rest, learns
from labelled texts. It is kept small by Nyström's method: texts are compared only with a
few landmark texts.

The kernel is an inner product of presence vectors, so the landmarks and their coefficients
are multiplied out once into weights by n-gram. A batch of texts is then scored by a single
matrix product, with the values that the comparison with every landmark would give.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import col_
from .tables import shared_copy
from .text_batches import map_texts

LONGEST_GRAM = 4
BUCKETS = 1 << 16
# Labelled texts that are learned from, and those among them that serve as landmarks.
TRAINING_TEXTS = 2048
LANDMARKS = 256
UNDETERMINED = "und"
# Characters of a text that are hashed at a time, and texts that are scored at a time.
PIECE = 1 << 20
TEXTS_AT_ONCE = 64


class LanguageModel(NamedTuple):
    """``weights`` by n-gram bucket (rows) and language (columns, in the order of ``languages``)."""
    languages: list[str]
    weights: np.ndarray


def has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


def mark_grams(text: str, present: np.ndarray) -> None:
    """Set ``present`` to 1 in the buckets of all n-grams of ``text``.

    Case doesn't matter, and ASCII digits and marks count as spaces. Long texts are read in pieces that
    overlap by what an n-gram spans.
    """
    text = f" {text.lower()} "
    for at in range(0, len(text), PIECE):
        chars = np.frombuffer(text[at:at + PIECE + LONGEST_GRAM - 1].encode("utf-32-le"), dtype="<u4")
        chars = np.where(chars < ord("a"), np.uint32(32), chars)
        grams = np.zeros(len(chars), dtype=np.uint32)
        for n in range(min(LONGEST_GRAM, len(chars))):
            # wraps around on purpose: a rolling hash of n + 1 characters
            grams = (grams[:len(chars) - n] + chars[n:]) * np.uint32(2654435761)
            present[(grams ^ (grams >> np.uint32(15))) & np.uint32(BUCKETS - 1)] = 1


def presence(texts: list[str]) -> np.ndarray:
    """Presence vectors of ``texts``, one row each."""
    rows = np.zeros((len(texts), BUCKETS), dtype=np.float32)
    for row, text in zip(rows, texts):
        mark_grams(text, row)
    return rows


def lengths(rows: np.ndarray) -> np.ndarray:
    """Lengths of presence vectors as a column: the roots of their set sizes."""
    return np.sqrt(np.maximum(rows.sum(1, keepdims=True, dtype=np.float32), 1))


def fit_kernel_ridge(packed: list[bytes], langs: list[str], landmarks: int = LANDMARKS,
                     ridge: float = 0.1) -> LanguageModel:
    """Fit one regression per language on packed presence bits.

    Landmarks are taken from all languages in turn. In the space that they span, the
    regression is an ordinary ridge regression.
    """
    languages = sorted(set(langs))
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0), dtype=np.float32))

    def rows(some: list[int]) -> np.ndarray:
        bits = np.unpackbits(np.frombuffer(b"".join(packed[i] for i in some), dtype=np.uint8)).reshape(len(some), -1)
        return bits.astype(np.float32) / lengths(bits)

    seen: dict[str, int] = {}
    turn = [seen.update({lang: seen.get(lang, 0) + 1}) or seen[lang] for lang in langs]
    marks = rows(sorted(range(len(langs)), key=lambda i: (turn[i], langs[i]))[:landmarks])
    kernel = np.concatenate([rows(list(range(at, min(at + 256, len(langs))))) @ marks.T
                             for at in range(0, len(langs), 256)]).astype(np.float64)
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    solid = values > 1e-6 * values[-1]
    to_space = vectors[:, solid] / np.sqrt(values[solid])
    mapped = kernel @ to_space
    targets = np.array([[float(lang == own) for lang in languages] for own in langs])
    solution = np.linalg.solve(mapped.T @ mapped + ridge * np.eye(mapped.shape[1]), mapped.T @ targets)
    return LanguageModel(languages, (marks.T @ (to_space @ solution).astype(np.float32)).astype(np.float32))


def fit_languages(labelled: DataFrame, training_texts: int = TRAINING_TEXTS) -> LanguageModel:
    """Learn the languages of ``labelled`` (doc_id, text, lang); rows without a language or a letter are left out.

    About ``training_texts`` texts are learned from, in equal shares by language and chosen by a
    hash of their id; a language with fewer gives all it has. Only their presence bits (8 KB
    each) reach the driver.
    """
    usable = labelled.where(F.col("lang").isNotNull()).select("doc_id", "text", "lang")
    sizes = shared_copy(usable.groupBy("lang").count(), "language-sizes")
    share = F.lit(training_texts) / F.lit(max(sizes.count(), 1)) / F.col("count") * (1 << 30)
    place = F.pmod(F.xxhash64(F.lit("language"), "doc_id"), F.lit(1 << 30))
    chosen = usable.join(sizes, "lang").where(place < share).select("doc_id", "text", "lang")

    def make():
        def of_text(text):
            if not has_letter(text):
                return (None,)
            row = np.zeros(BUCKETS, dtype=np.uint8)
            mark_grams(text, row)
            return (np.packbits(row).tobytes(),)
        return of_text

    rows = (map_texts(chosen, make, T.StructType().add("bits", T.BinaryType()), keep=("doc_id", "lang"))
            .where(F.col("bits").isNotNull()).orderBy("doc_id", "lang", "bits").collect())
    return fit_kernel_ridge([r["bits"] for r in rows], [r["lang"] for r in rows])


def predict(texts: list[str | None], model: LanguageModel) -> tuple[list[str], list[float]]:
    """Each text's language and the score of it; ties go to the language that comes first by name."""
    known = [i for i, text in enumerate(texts) if has_letter(text) and model.languages]
    names, scores = [UNDETERMINED] * len(texts), [0.0] * len(texts)
    if known:
        rows = presence([texts[i] for i in known])
        values = rows @ model.weights / lengths(rows)
        for i, best, row in zip(known, values.argmax(1).tolist(), values):
            names[i], scores[i] = model.languages[best], float(min(max(row[best], 0.0), 1.0))
    return names, scores


def identify_languages(documents: DataFrame, model: LanguageModel, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keep``, ``lang_pred`` and ``score`` of every document, from nothing but its text.

    ``score`` is the regression's value for the language, cut to 0 to 1; its target is 1. Texts that are
    NULL or hold no letter, and all texts if no language was learned, get 'und' and 0.
    Whole texts count, however long; repeated rows get the same answer; an empty table gives
    an empty result; columns other than ``keep`` and text are not read.
    """
    source = documents.select(*keep, F.col("text").alias("whole_text"))
    schema = T.StructType([*source.schema.fields[:-1], T.StructField("lang_pred", T.StringType()),
                           T.StructField("score", T.DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                names, scores = predict(part.columns[-1].to_pylist(), model)
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(names), pa.array(scores)],
                                                 names=schema.names)

    return source.mapInArrow(run, schema)


def held_out(doc_id: Column | str) -> Column:
    """True for the quarter of all documents that is kept for tests and never learned from."""
    return F.coalesce(F.crc32(col_(doc_id).cast("string")) % 4 == 2, F.lit(False))


def document_languages(documents: DataFrame) -> DataFrame:
    """(doc_id, held_out, lang_pred, score) of every document, learned from those that are not held out."""
    model = fit_languages(documents.where(~held_out("doc_id")))
    return (identify_languages(documents, model)
            .select("doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score"))
