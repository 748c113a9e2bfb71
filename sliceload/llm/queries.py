"""Queries that run the corpus operators on Parquet tables, each taking ``(spark, data_dir)``."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_sort,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from sliceload.llm.decontamination import benchmark_overlaps
from sliceload.llm.html_text import extract_text
from sliceload.llm.jaccard_join import jaccard_classes
from sliceload.llm.licenses import scan_licenses
from sliceload.llm.mixing import mix_sources
from sliceload.llm.personal_data import find_personal_data
from sliceload.llm.quality import assess_quality
from sliceload.llm.shards import new_folder_path
from sliceload.llm.token_records import read_token_records, write_token_records
from sliceload.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from sliceload.sources.tables import read_table, read_tables

TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 2

_COUNTED_PII_TYPES = ("email", "ip", "card", "phone")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and link count (5-word shingles, Jaccard threshold 0.8)."""
    return jaccard_classes(read_table(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the benchmark items that match each document on 11 of 13 consecutive words."""
    return benchmark_overlaps(*read_tables(spark, data_dir, "documents", "benchmark"))


def held_out() -> Column:
    """Return a predicate selecting the 20% of documents held out for model evaluation."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labeled documents, excluding the holdout set."""
    docs, labels = read_tables(spark, data_dir, "documents", "labels")
    return fit_toxicity(docs, labels.where(~held_out()))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and holdout flag."""
    docs = read_table(spark, data_dir, "documents")
    return score_toxicity(docs, toxicity_model(spark, data_dir)).select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        "worst_window_score",
        "n_windows",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's title and visible text, preserving layout."""
    return extract_text(read_table(spark, data_dir, "pages"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by the square root of its size."""
    return mix_sources(read_table(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics, distances from its language reference and ``kept`` flag."""
    return assess_quality(read_table(spark, data_dir, "documents"))


def license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licenses, with the coverage and span of every match."""
    matches_df = scan_licenses(read_table(spark, data_dir, "documents"))
    return matches_df.withColumn(
        "licenses", array_sort(array_distinct("matches.license"))
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: counts and a digest of the four most common types, and all spans."""

    def filter_spans(*pii_types: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*pii_types))

    def serialize_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(pii_type)).cast("long").alias(f"n_{pii_type}")
            for pii_type in _COUNTED_PII_TYPES
        ),
        sha2(serialize_spans(filter_spans(*_COUNTED_PII_TYPES)), 256).alias(
            "base_sha256"
        ),
        serialize_spans(col("spans")).alias("spans"),
    )


def write_and_digest_tokens(
    docs: DataFrame, output_dir: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write documents as token records, then read them back and checksum each record.

    ``output_dir`` defaults to a new directory in shared storage, and ``tokenizer_dir`` to the
    ``TOKENIZER_DIR`` environment variable.
    """
    spark = docs.sparkSession
    tokenizer_file = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    output_dir = output_dir or new_folder_path(spark, "tokens")
    write_token_records(docs, output_dir, tokenizer_file, EOS_TOKEN_ID)
    checksum = crc32("token_ids").alias("ids_crc32")
    return read_token_records(spark, output_dir).select(
        "doc_id", "start", "n_tokens", checksum
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write binary token files and return each document's offset, token count and checksum."""
    return write_and_digest_tokens(read_table(spark, data_dir, "documents"))
