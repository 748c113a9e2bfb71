"""End-to-end tests checking that each pipeline stage is applied to the previous stage's output."""

from itertools import pairwise

import pytest

import corpus_pipeline
from sliceload.llm.token_records import read_token_records
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    create_empty_docs,
    create_edge_case_docs,
)
from tests.llm.test_decontamination import brute_force_overlaps as overlaps
from tests.llm.test_jaccard_join import brute_force_jaccard_clusters as classes
from tests.support import to_multiset, frame, query_duckdb


@pytest.fixture
def outputs(monkeypatch):
    """Capture the rows materialized by each pipeline stage."""
    stage_outputs = []
    original_materialize = corpus_pipeline.materialize

    def materialize_and_capture(df):
        stage_outputs.append((df := original_materialize(df)).collect())
        return df

    monkeypatch.setattr(corpus_pipeline, "materialize", materialize_and_capture)
    return stage_outputs


def write_docs_with_empty_side_tables(docs, base_dir):
    docs.write.parquet(f"{base_dir}/documents.parquet")
    schemas = {
        "labels": "doc_id long, toxic int",
        "benchmark": "item_id long, text string",
    }
    for name, schema in schemas.items():
        frame(docs.sparkSession, [], schema).write.parquet(f"{base_dir}/{name}.parquet")
    return str(base_dir)


def test_pipeline_applies_every_stage_to_sample_data(spark, samples, tmp_path, outputs):
    sample_dir = str(samples / "sf0.001")
    result = corpus_pipeline.run(spark, sample_dir, str(tmp_path))
    non_toxic, deduplicated, decontaminated, mixed, token_records = outputs
    assert set(to_multiset(non_toxic)) < set(
        to_multiset(query_duckdb(sample_dir, "FROM documents"))
    )
    non_toxic_ids = {row.doc_id for row in non_toxic}
    confusion_matrix = to_multiset(
        (label, doc_id in non_toxic_ids)
        for doc_id, label in query_duckdb(
            sample_dir, "SELECT doc_id, toxic FROM labels"
        )
    )
    assert confusion_matrix[1, False] > confusion_matrix[1, True]
    assert confusion_matrix[0, True] > 15 * confusion_matrix[0, False]

    assert {row.doc_id for row in deduplicated} == {
        c[1] for c in classes(row[:2] for row in non_toxic)
    }
    expected_overlaps = overlaps(
        [row[:2] for row in deduplicated], query_duckdb(sample_dir, "FROM benchmark")
    )
    assert to_multiset(row.doc_id for row in decontaminated) == to_multiset(
        doc_id for doc_id, item_ids, _ in expected_overlaps if not item_ids
    )
    assert len(non_toxic) > len(deduplicated) > len(decontaminated)
    assert set(mixed) < set(decontaminated)
    assert max(to_multiset(mixed).values()) > 1
    assert to_multiset(row.doc_id for row in token_records) == to_multiset(
        row.doc_id for row in mixed
    )
    assert read_token_records(spark, str(tmp_path)).count() == len(mixed)
    assert all(
        a.start + a.n_tokens == b.start for a, b in pairwise(sorted(result.collect()))
    )


def test_pipeline_handles_edge_case_rows(spark, tmp_path, outputs):
    corpus_pipeline.run(
        spark, write_docs_with_empty_side_tables(create_edge_case_docs(spark), tmp_path)
    )
    non_toxic, deduplicated, decontaminated, mixed, token_records = outputs
    assert to_multiset(non_toxic) == to_multiset(
        (*row, *CONFLICTING_COLUMNS) for row in EDGE_CASE_ROWS
    )
    assert (
        to_multiset(deduplicated)
        == to_multiset(decontaminated)
        == to_multiset({r for r in non_toxic if r.doc_id not in (2, 3)})
    )
    assert to_multiset(row.doc_id for row in token_records) == to_multiset(
        row.doc_id for row in mixed
    )


def test_pipeline_handles_empty_tables(spark, tmp_path):
    result = corpus_pipeline.run(
        spark, write_docs_with_empty_side_tables(create_empty_docs(spark), tmp_path)
    )
    assert result.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
    assert result.collect() == []
