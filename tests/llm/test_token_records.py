"""Tests that token records round-trip the tokenizer's output for whole texts exactly."""

import io
import os
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from sliceload.llm import queries, token_records, tokenizing
from sliceload.llm.token_records import (
    CorruptRecordError,
    read_frame,
    read_token_records,
    write_token_records,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_empty_docs,
    create_numbered_docs,
    create_edge_case_docs,
    text,
)
from tests.support import to_multiset, query_duckdb

WORD_BPE_PATH = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
BYTE_BPE_PATH = WORD_BPE_PATH.with_name("byte_bpe_50k.json")
TEXT_FRAGMENTS = [
    *"aB's1!.,Σİ水😀 \t\n\x0b\x1c\x85 ́\0",
    "'ll",
    "hello",
    "<|endoftext|>",
]


def encode_whole_texts(path, texts):
    encodings = Tokenizer.from_file(str(path)).encode_batch(
        texts, add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


def ids_of(row):
    return np.frombuffer(row.token_ids, "<u4").tolist()


@pytest.mark.parametrize(
    ("path", "by_words"), [(WORD_BPE_PATH, True), (BYTE_BPE_PATH, False)]
)
def test_encoder_matches_whole_text_tokenization(monkeypatch, path, by_words):
    monkeypatch.setattr(tokenizing, "_KNOWN_WORDS", 30)
    encoder = tokenizing.TextEncoder(path.read_text())
    tokenizer = Tokenizer.from_file(str(path))
    assert encoder.by_words == encoder.by_model == by_words

    @settings(deadline=None, max_examples=300)
    @given(
        st.lists(
            st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=15).map("".join),
            min_size=1,
        )
    )
    def check(texts):
        tokens, bounds = encoder.encode(pa.array(["skipped", *texts])[1:])
        expected = [
            tokenizer.encode(doc, add_special_tokens=False).ids for doc in texts
        ]
        assert [part.tolist() for part in np.split(tokens, bounds[1:-1])] == expected

    check()


def test_read_frame_detects_corruption_or_truncation_at_any_byte():
    frame = token_records.frame(7, np.array([1, 2, 3], "<u2"))
    assert read_frame(io.BytesIO(frame))[1].tolist() == [1, 2, 3]
    for i, byte in enumerate(frame):
        for corrupted in (frame[:i], frame[:i] + bytes([byte ^ 1]) + frame[i + 1 :]):
            with pytest.raises(CorruptRecordError):
                read_frame(io.BytesIO(corrupted))


def test_sample_digests_match_tokenizer(spark, samples):
    sample_dir = str(samples / "sf0.001")
    doc_ids, texts = zip(
        *query_duckdb(sample_dir, "SELECT doc_id, text FROM documents ORDER BY 1")
    )
    ids = [
        np.array([*token_ids, 2], "<u4")
        for token_ids in encode_whole_texts(WORD_BPE_PATH, texts)
    ]
    starts = accumulate(map(len, ids), initial=0)
    expected = zip(doc_ids, starts, map(len, ids), map(zlib.crc32, ids))
    assert to_multiset(queries.token_digests(spark, sample_dir)) == to_multiset(
        expected
    )


def test_shuffled_read_returns_each_record_once_across_shards(spark, tmp_path):
    texts = [text(i, i) for i in range(60)]
    output_dir = str(tmp_path)
    manifest = write_token_records(
        create_numbered_docs(spark, texts), output_dir, BYTE_BPE_PATH, 70_000, 1500
    )
    assert manifest.count() > 12
    (tmp_path / "part-00000000-000000-of-a-lost-attempt.rec").write_bytes(
        b"half a frame"
    )
    in_order = sorted(read_token_records(spark, output_dir).collect())
    assert list(map(ids_of, in_order)) == [
        [*ids, 70_000] for ids in encode_whole_texts(BYTE_BPE_PATH, texts)
    ]
    first, same_seed, other_seed = (
        read_token_records(spark, output_dir, seed).collect() for seed in (1, 1, 2)
    )
    assert first == same_seed != other_seed != in_order == sorted(first)


def test_block_shuffled_read_is_complete_and_limits_concurrent_files(spark, tmp_path):
    docs = create_numbered_docs(spark, [text(i, 20) for i in range(400)])
    output_dir = str(tmp_path)
    manifest = write_token_records(docs, output_dir, WORD_BPE_PATH, 2, shard_bytes=1000)
    file_starts = sorted(row.start for row in manifest.collect())
    shuffled = read_token_records(
        spark, output_dir, shuffle_seed=1, files_per_block=4
    ).collect()
    assert (
        shuffled
        != sorted(shuffled)
        == sorted(read_token_records(spark, output_dir).collect())
    )
    file_ids = np.searchsorted(
        file_starts, [row.start for row in shuffled], "right"
    ).tolist()
    max_concurrent_files = max(
        len(set(file_ids[:i]) & set(file_ids[i:])) for i in range(len(file_ids))
    )
    assert 1 < max_concurrent_files < len(file_starts) / 3


def test_writes_all_edge_case_rows_in_order(spark, tmp_path):
    write_token_records(create_edge_case_docs(spark), str(tmp_path), WORD_BPE_PATH, 2)
    records = sorted(
        read_token_records(spark, str(tmp_path)).collect(), key=lambda row: row.start
    )
    assert [row.doc_id for row in records] == [None, -(2**63), 1, 2, 3, 4, 4, 5, 5, 6]
    ids = encode_whole_texts(WORD_BPE_PATH, [row[1] or "" for row in EDGE_CASE_ROWS])
    expected = [
        (row[0], [*token_ids, 2]) for row, token_ids in zip(EDGE_CASE_ROWS, ids)
    ]
    assert to_multiset((row.doc_id, ids_of(row)) for row in records) == to_multiset(
        expected
    )
    assert [row.start for row in records[1:]] == [
        row.start + row.n_tokens for row in records[:-1]
    ]


def test_empty_table_round_trip(spark, tmp_path):
    assert (
        write_token_records(
            create_empty_docs(spark), str(tmp_path), WORD_BPE_PATH, 2
        ).collect()
        == []
    )
    assert read_token_records(spark, str(tmp_path), shuffle_seed=1).collect() == []
