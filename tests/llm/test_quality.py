"""Tests for quality rules against SQL and plain Python. The low-quality texts are synthetic."""

import math
import random
from collections import Counter
from statistics import fmean, median

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from sliceload.llm import quality, queries
from sliceload.llm.quality import (
    CHARACTER_CLASSES,
    QualityRules,
    assess_quality,
    character_class,
)
from sliceload.llm.queries_sql import BASE_QUALITY_COUNTS
from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_empty_docs,
    create_edge_case_docs,
    generate_words,
    text,
)
from tests.support import assert_matches_sql, to_multiset, frame, query_duckdb

DOCS_SCHEMA = "doc_id bigint, text string, lang string"
VERDICT_COLUMNS = ("kept", "character_distance", "word_distance")


def jensen_shannon_distance(p, q):
    terms = (
        x * math.log2(2 * x / (x + y))
        for a, b in zip(p, q)
        for x, y in ((a, b), (b, a))
        if x
    )
    return math.sqrt(sum(terms) / 2)


def compute_bin_frequencies(values, bins):
    counts = Counter(values)
    return [counts[name] / counts.total() for name in bins]


def test_sample_counts_match_sql_and_verdicts_agree_with_labels(spark, samples):
    sample_dir = str(samples / "sf0.01")
    actual = queries.quality_verdicts(spark, sample_dir)
    assert_matches_sql(actual.drop(*VERDICT_COLUMNS), sample_dir, BASE_QUALITY_COUNTS)
    labels = dict(query_duckdb(sample_dir, "SELECT doc_id, quality FROM labels"))
    outcomes = to_multiset(
        (labels.get(row.doc_id), row.base_failed, row.kept) for row in actual.collect()
    )
    assert not any(base_failed and kept for _, base_failed, kept in outcomes)
    assert outcomes[1, False, True] >= 99 * outcomes[1, False, False]
    assert outcomes[0, False, False] >= 4 * outcomes[0, False, True]


def test_edge_case_text_counts_match_sql(spark, tmp_path):
    rng = random.Random(4)
    fragments = [*"ab#|😀 \t\n\n\r\x0b\x0c\x1c\x85 ", "a a a a ", "b\nb\n"]
    texts = ["".join(rng.choices(fragments, k=n)) for n in range(150)] + [
        None,
        "a " * 8,
        "a " * 9,
    ]
    columns = {"doc_id": range(len(texts)), "text": texts, "lang": ["en"] * len(texts)}
    pq.write_table(pa.table(columns), tmp_path / "documents.parquet")
    actual = queries.quality_verdicts(spark, str(tmp_path))
    assert_matches_sql(actual.drop(*VERDICT_COLUMNS), tmp_path, BASE_QUALITY_COUNTS)


@pytest.mark.parametrize("max_broadcast", [100, 0])
def test_distances_match_python_and_duplicates_do_not_bias_reference(
    spark, monkeypatch, max_broadcast
):
    monkeypatch.setattr(quality, "MAX_BROADCAST_LANGUAGES", max_broadcast)
    keywords = " ".join(word for word in generate_words("list", 600) if len(word) > 3)
    low_quality_texts = [
        text("loud", 200).upper(),
        " ### ".join(generate_words("noisy", 200)),
        keywords,
    ]
    texts = low_quality_texts + [text(i, 30 + 10 * i) for i in range(30)]
    rows = [
        (i, doc_text, "en")
        for i, doc_text in enumerate(texts + low_quality_texts[:1] * 50)
    ]
    rows.append((-1, low_quality_texts[1], "rare"))
    assessed_df = assess_quality(
        frame(spark, rows, DOCS_SCHEMA), QualityRules(common_words=6)
    )
    rows_by_doc_id = {row.doc_id: row for row in assessed_df.collect()}

    common_words = "the of and to in is".split()
    char_freqs = [
        compute_bin_frequencies(map(character_class, doc_text), CHARACTER_CLASSES)
        for doc_text in texts
    ]
    tokenized = [doc_text.lower().replace("#", "").split() for doc_text in texts]
    word_freqs = [
        compute_bin_frequencies(
            [w if w in common_words else "" for w in tokens], [*common_words, ""]
        )
        for tokens in tokenized
    ]
    medians = [median(column) for column in zip(*char_freqs)]
    reference_char_freqs = [value / sum(medians) for value in medians]
    reference_word_freqs = [fmean(column) for column in zip(*word_freqs)]
    for i in range(len(texts)):
        word_distance = pytest.approx(
            jensen_shannon_distance(word_freqs[i], reference_word_freqs), abs=1e-5
        )
        char_distance = pytest.approx(
            jensen_shannon_distance(char_freqs[i], reference_char_freqs), abs=2e-3
        )
        assert rows_by_doc_id[i][-3:] == (
            i >= 3,
            char_distance,
            word_distance if len(tokenized[i]) >= 50 else None,
        )
    assert rows_by_doc_id[-1][-3:] == (True, None, None)


def test_handles_edge_case_rows_and_empty_table(spark):
    actual = assess_quality(
        create_edge_case_docs(spark), QualityRules(min_reference_documents=1)
    )
    expected = [
        (row[0], n_words := len((row[1] or "").encode().split()), n_words >= 20)
        for row in EDGE_CASE_ROWS
    ]
    assert to_multiset(actual.select("doc_id", "n_words", "kept")) == to_multiset(
        expected
    )
    assert actual.where("isnull(doc_id)").first().word_distance is None
    assert assess_quality(create_empty_docs(spark)).collect() == []
