"""Pipeline from raw documents to token files: filter, deduplicate, decontaminate, mix and encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing
``documents``, ``labels`` and ``benchmark``. Every stage except the last preserves its input
columns, including extra ones. All stages accept nulls in any column, empty and very long texts,
duplicate rows and empty input; see the underlying operators for how each case is handled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sliceload.llm.decontamination import drop_contaminated
from sliceload.llm.jaccard_join import drop_near_duplicates
from sliceload.llm.mixing import mix_sources
from sliceload.llm.queries import write_and_digest_tokens, toxicity_model
from sliceload.llm.toxicity import drop_toxic
from sliceload.sources.tables import read_table
from sliceload.storage import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with toxicity >= 0.5. Null or empty texts and non-toxic duplicates are kept."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id row per near-duplicate cluster. Texts with no words form one cluster."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap a benchmark item. Null and empty texts never match."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample one shuffled epoch. Upsampled rows keep their id; null counts as its own source."""
    return mix_sources(docs, copy_col=None)


def encode(
    spark: SparkSession, docs: DataFrame, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Write a token record per row, including duplicates, and return locations and checksums."""
    return write_and_digest_tokens(docs, folder)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix),
    ("token_records", encode),
]


def run(spark: SparkSession, sf_dir: str, token_folder: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet.

    Token files are written to ``token_folder``, which defaults to a new subdirectory of the
    shared directory.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        stage_kwargs = {"folder": token_folder} if stage is encode else {}
        docs = materialize(stage(spark, docs, sf_dir, **stage_kwargs))
    return docs
