"""Tests for winnowing, banded alignment and the license scanner built on them."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sliceload.llm import queries
from sliceload.llm.license_templates import TEMPLATES
from sliceload.llm.licenses import (
    ScanSettings,
    TemplateIndex,
    banded_alignment,
    scan_licenses,
    winnow,
)
from sliceload.llm.words import TokenizedTexts, masked_shingle_hashes
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_empty_docs,
    create_edge_case_docs,
    replaced,
    text,
)
from tests.support import to_multiset, query_duckdb

INDEX = TemplateIndex(TEMPLATES, ScanSettings())
SEQUENCES = st.lists(st.integers(1, 3), min_size=1, max_size=12)


def scan(*texts):
    return INDEX.scan(pa.array(texts))


@settings(deadline=None)
@given(SEQUENCES, SEQUENCES, st.integers(-6, 6), st.integers(0, 12))
def test_alignment_score_matches_full_matrix_within_band(
    template, document, band_start, band_width
):
    scores = np.zeros((len(template) + 1, len(document) + 1), int)
    for i, a in enumerate(template):
        for j, b in enumerate(document):
            if band_start <= j - i <= band_start + band_width:
                diagonal_score = scores[i, j] + (2 if a == b else -1)
                scores[i + 1, j + 1] = max(
                    0, diagonal_score, scores[i, j + 1] - 1, scores[i + 1, j] - 1
                )
    alignment = banded_alignment(
        np.array(template), np.array(document), band_start, band_start + band_width
    )
    assert alignment.score == scores.max()
    assert (
        alignment.score
        <= 2 * alignment.n_equal
        <= 2 * (alignment.last - alignment.first + 1)
    )


def test_winnowing_selects_minimum_hash_per_window():
    words = TokenizedTexts(pa.array([text(1, 300)]))
    hashes = masked_shingle_hashes(words.hashes, "111")[:298]
    assert set(winnow(words, 3, 4)[1]) == {hashes[i : i + 4].min() for i in range(295)}


def test_detects_every_template_with_code_point_offsets():
    prefix = f"İ😀 {text(1, 30)}\n"
    for name, templates in TEMPLATES.items():
        for template in templates:
            end = len(prefix) + len(template.rstrip("/."))
            assert scan(f"{prefix}{template.upper()} zz") == [
                [(name, 1.0, len(prefix), end)]
            ]


def test_reports_coverage_of_edited_license_and_ignores_fragment():
    words = TEMPLATES["MIT"][0].replace("/", " ").split()
    edited = replaced(words, range(5, 150, 12))
    edited[60:60] = ["inserted"] * 9
    del edited[100:106]
    [(name, coverage, start, end)], fragment_matches = scan(
        " ".join(edited), " ".join(words[:60])
    )
    assert (name, start, end, fragment_matches) == (
        "MIT",
        0,
        len(" ".join(edited)) - 1,
        [],
    )
    assert coverage == pytest.approx((len(words) - 19) / len(words), abs=0.01)


def test_detects_every_notice_occurrence_and_requires_exact_match():
    repeated_matches, reworded_matches, long_text_matches = scan(
        "All rights reserved. " * 40,
        "Licensed under the Apache License, Version 1.1. All rights were reserved.",
        f"{LONG_TEXT} {TEMPLATES['ISC'][0]} {TEMPLATES['ISC'][0]}",
    )
    assert [match[2] for match in repeated_matches] == list(range(0, 840, 21))
    assert reworded_matches == []
    assert [match[:2] for match in long_text_matches] == [("ISC", 1.0)] * 2


def test_rejects_template_without_fingerprints():
    with pytest.raises(ValueError, match="too short"):
        TemplateIndex({"X": ["free"]}, ScanSettings())


def test_sample_licenses_match_substring_search(spark, samples):
    sample_dir = str(samples / "sf0.01")
    expected = [
        (
            doc_id,
            sorted(
                name
                for name in TEMPLATES
                if any(t in doc_text for t in TEMPLATES[name])
            ),
        )
        for doc_id, doc_text in query_duckdb(
            sample_dir, "SELECT doc_id, text FROM documents"
        )
    ]
    actual = dict(
        queries.license_matches(spark, sample_dir)
        .select("doc_id", "licenses")
        .collect()
    )
    assert actual == dict(expected)
    assert sum(map(len, actual.values())) > 30


def test_handles_edge_case_rows_and_empty_table(spark):
    assert to_multiset(scan_licenses(create_edge_case_docs(spark))) == to_multiset(
        (row[0], []) for row in EDGE_CASE_ROWS
    )
    assert scan_licenses(create_empty_docs(spark)).collect() == []
