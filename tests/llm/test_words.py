"""Tests for the shared array kernels, checked against plain Python implementations."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from sliceload.llm.batches import chunk_bounds, map_groups
from sliceload.llm.lookup import KeyIndex, build_bloom_filter, probe_bloom_filter
from sliceload.llm.words import TokenizedTexts, mix64
from tests.support import to_multiset, configured

TEXT_FRAGMENTS = [*"aAé水😀. \t\n\x0b\0 ’。", "abcdefgh", "y" * 63]
TEXTS_STRATEGY = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join), max_size=5
)


@settings(deadline=None)
@given(TEXTS_STRATEGY, st.booleans())
def test_word_spans_match_regex_and_hashes_do_not_collide(texts, normalize):
    pattern = "[a-zé水😀]+" if normalize else r"[^\x20\x09-\x0D]+"
    expected = [
        list(re.finditer(pattern, t.lower() if normalize else t)) for t in texts
    ]
    all_matches = [match for matches in expected for match in matches]
    words = TokenizedTexts(pa.array(["skipped", *texts])[1:], normalize)
    assert words.counts.tolist() == list(map(len, expected))
    assert [words.span(i, i) for i in range(len(words))] == [
        match.span() for match in all_matches
    ]
    tokens = [match[0] for match in all_matches]
    assert (
        len(set(zip(tokens, words.hashes)))
        == len(set(tokens))
        == len(set(words.hashes))
    )


def test_shingles_do_not_depend_on_neighbouring_texts():
    shingles, bounds = TokenizedTexts(
        pa.array(["a b", "a b c d", "", "b c d", "a  b", " "])
    ).shingles(3)
    assert bounds.tolist() == [0, 1, 3, 4, 5, 6, 7]
    assert [shingles.tolist().index(value) for value in shingles.tolist()] == [
        0,
        1,
        2,
        3,
        2,
        0,
        3,
    ]


@settings(deadline=None)
@given(st.lists(st.integers(0, 30)), st.lists(st.integers(0, 30)))
def test_key_index_finds_first_occurrence(indexed_keys, lookup_keys):
    indexed_keys = sorted(indexed_keys)
    matched, positions = KeyIndex(np.array(indexed_keys, np.uint64)).find(
        np.array(lookup_keys, np.uint64)
    )
    expected = [
        (i, indexed_keys.index(key))
        for i, key in enumerate(lookup_keys)
        if key in indexed_keys
    ]
    assert list(zip(matched, positions)) == expected


def test_chunks_cover_all_rows_without_splitting_any():
    assert list(chunk_bounds(np.array([4, 4, 4, 50, 0, 1]), 10)) == [
        (0, 3),
        (3, 4),
        (4, 6),
    ]
    assert list(chunk_bounds(np.array([], int), 10)) == []


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    hashes = mix64(np.arange(50_000, dtype=np.uint64)).view(np.int64)
    bloom = build_bloom_filter(spark.createDataFrame(pa.table({"any": hashes[:1000]})))
    hits = probe_bloom_filter(bloom.value, hashes)
    assert hits[:1000].tolist() == list(range(1000))
    assert len(hits) < 1010


def test_map_groups_does_not_split_groups_across_batches(spark):
    def compute_group_sizes(batch, bounds):
        return {"k": batch["k"].take(bounds[:-1]), "n": np.diff(bounds)}

    df = spark.range(400).selectExpr("BIGINT(sqrt(id)) AS k")
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        actual = to_multiset(
            map_groups(df, ["k"], compute_group_sizes, "k long, n long")
        )
    assert actual == to_multiset((k, 2 * k + 1) for k in range(20))
