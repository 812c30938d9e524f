"""Runnable corpus jobs of ``(spark, data_dir)``, each over its whole table.

Tokenizer files are read from the folder in the environment variable TOKENIZER_DIR, which
every worker must be able to open.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from . import (bpe, contamination, language_id, licenses, near_duplicates, nearest, quality, ranked_search, repeats,
               secrets, token_counts)
from .tables import read_corpus


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold passages of the benchmark, with the longest overlap."""
    return contamination.contaminated_documents(read_corpus(spark, data_dir, "documents"),
                                                read_corpus(spark, data_dir, "benchmark"))


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document: counts by kind and the places of all findings."""
    return secrets.secret_scan(read_corpus(spark, data_dir, "documents"))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document, decode it again, and give digests of both."""
    return bpe.round_trip_digest(read_corpus(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies of every document, and the one that is kept."""
    return near_duplicates.near_duplicates(read_corpus(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that earlier documents hold as well."""
    return repeats.remove_repeats(read_corpus(spark, data_dir, "documents"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 2,048 tokens."""
    return token_counts.count_tokens(read_corpus(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def license_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licenses that every document states."""
    return licenses.license_scan(read_corpus(spark, data_dir, "documents"))


def good_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that the quality classifier keeps, with their quality."""
    return quality.good_documents(read_corpus(spark, data_dir, "documents"), read_corpus(spark, data_dir, "labels"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best matches of every hundredth embedding."""
    return nearest.nearest_embeddings(read_corpus(spark, data_dir, "embeddings"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    return language_id.document_languages(read_corpus(spark, data_dir, "documents"))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 best-matching documents of every benchmark item."""
    return ranked_search.ranked_search(read_corpus(spark, data_dir, "documents"), read_corpus(spark, data_dir, "benchmark"))
