"""Corpus preparation in stages: each one works on everything that the one before it kept.

``STAGES`` lists (name, function). A function takes ``(spark, docs, data_dir)``; all but the
last return the columns of ``docs``. Between stages the documents are written to the
session's shared checkpoint folder and read again, so that a lost executor never costs more
than the running stage.

Defined cases, for all stages: rows with a NULL text count as empty documents and pass
through with their NULL; an empty table gives an empty table; columns beyond doc_id and
text are carried along, whatever their names; of rows that repeat both doc_id
and text, the near-duplicate stage keeps one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aromalytics.llm import bpe, contamination, near_duplicates, quality, secrets
from aromalytics.llm.jobs import tokenizer_file
from aromalytics.llm.tables import read_corpus, shared_copy


def without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` without the documents in ``ids``, which are written first so that their size is known."""
    gone = shared_copy(ids.select(F.col("doc_id").alias("gone_id")).distinct(), "removed-ids")
    return docs.join(gone, docs["doc_id"] == gone["gone_id"], "left_anti")


def told_apart(docs: DataFrame) -> DataFrame:
    """(doc_id, text, document): every row of ``docs`` whole, under an id of its own.

    Texts that share one doc_id get ids hashed from both; rows that repeat both are one
    document. Only rows of repeated ids are shuffled. Rows without an id all stay.
    """
    whole = docs.select("doc_id", "text", F.struct("*").alias("document"))
    repeated = shared_copy(docs.groupBy("doc_id").count().where("count > 1 and doc_id is not null")
                           .select(F.col("doc_id").alias("repeated_id")), "repeated-ids")
    if repeated.isEmpty():
        return whole
    matches = whole["doc_id"] == repeated["repeated_id"]
    several = whole.join(repeated, matches, "left_semi").dropDuplicates(["doc_id", "text"])
    return whole.join(repeated, matches, "left_anti").unionByName(
        several.withColumn("doc_id", F.xxhash64("doc_id", "text")))


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    weights = quality.fit_quality(docs, read_corpus(spark, data_dir, "labels"))
    whole = docs.select("text", F.struct("*").alias("document"))
    scored = quality.score_quality(whole, weights, keep=("document",))
    return scored.where(F.col("p_reject") < quality.REJECT_FROM).select("document.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of every group of near copies."""
    rows = told_apart(docs)
    return without(rows, near_duplicates.near_duplicates(rows).where(~F.col("kept"))).select("document.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that hold a passage of the benchmark."""
    rows = told_apart(docs)
    return without(rows, contamination.overlaps(rows, read_corpus(spark, data_dir, "benchmark"))).select("document.*")


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets inside texts by a mask; ``n_chars``, where there is one, follows the new text."""
    found = secrets.find_secrets(docs.select("text", F.struct("*").alias("document")),
                                 secrets.train_ratios(secrets.labelled_samples(docs)))
    clean = found.select("document", secrets.redact(F.col("text"), F.col("spans")).alias("clean"))
    new = {"text": F.col("clean"), "n_chars": F.when(F.col("clean").isNull(), F.col("document.n_chars"))
           .otherwise(F.length("clean")).cast(docs.schema["n_chars"].dataType) if "n_chars" in docs.columns else None}
    return clean.select(*[new[c].alias(c) if c in new else F.col("document")[c].alias(c) for c in docs.columns])


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, ready for training: doc_id, n_tokens and token_ids."""
    encoded = bpe.encode_documents(docs, tokenizer_file("byte_bpe_50k.json"))
    return encoded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids")


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("secret scan", redact_secrets),
    ("token encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = read_corpus(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = shared_copy(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
