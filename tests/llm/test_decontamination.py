"""Tests for spaced-seed decontamination against a brute-force comparison of all word windows."""

import random
import re
from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from sliceload.llm import lookup, queries
from sliceload.llm.decontamination import (
    SpacedSeeds,
    benchmark_overlaps,
    drop_contaminated,
)
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_empty_docs,
    create_numbered_docs,
    create_edge_case_docs,
    generate_words,
    replaced,
    text,
)
from tests.support import to_multiset, configured, frame, query_duckdb

ITEMS_SCHEMA = "item_id bigint, text string"
COMPARED_COLUMNS = ("doc_id", "item_ids", "n_overlap_words")


def brute_force_overlaps(docs, items):
    inverted_index = defaultdict(list)
    item_lengths = {}
    for item_id, item_text in items:
        for j, word in enumerate(re.findall(r"[^\W_]+", item_text.lower())):
            inverted_index[word].append((item_id, j))
            item_lengths[item_id] = j + 1
    for doc_id, doc_text in docs:
        matches_by_offset = defaultdict(list)
        matched_ids = set()
        covered_positions = set()
        for i, word in enumerate(re.findall(r"[^\W_]+", doc_text.lower())):
            for item_id, j in inverted_index[word]:
                matches_by_offset[item_id, i - j].append(i)
        for (item_id, _), positions in matches_by_offset.items():
            for first, eleventh in zip(positions, positions[10:]):
                if eleventh - first < 13:
                    matched_ids.add(item_id)
                    covered_positions.update(range(first, eleventh + 1))
            if len(positions) == item_lengths[item_id] >= 8:
                matched_ids.add(item_id)
                covered_positions.update(positions)
        yield doc_id, sorted(matched_ids), len(covered_positions)


def test_sample_overlaps_match_brute_force(spark, samples):
    sample_dir = str(samples / "sf0.001")
    docs = query_duckdb(sample_dir, "SELECT doc_id, text FROM documents")
    actual = queries.benchmark_contamination(spark, sample_dir)
    assert to_multiset(actual.select(*COMPARED_COLUMNS)) == to_multiset(
        brute_force_overlaps(docs, query_duckdb(sample_dir, "FROM benchmark"))
    )


def test_tolerates_two_substitutions_but_not_three(spark):
    rng = random.Random(2)
    short_item = generate_words("short", 13)
    long_item = generate_words("item", 50)
    passages = [
        replaced(short_item, positions)
        for n in (2, 3)
        for positions in combinations(range(13), n)
    ]
    passages += [replaced(long_item, rng.sample(range(50), n)) for n in range(25)]
    texts = [
        " ".join(["y"] * (i % 3) + passage + ["z"] * (i % 2))
        for i, passage in enumerate(passages)
    ]
    texts += [
        ", ".join(long_item).upper(),
        " ".join(short_item[:7]),
        " ".join(short_item[7:]),
    ]
    items = [(7, " ".join(short_item)), (8, " ".join(long_item))]
    actual = benchmark_overlaps(
        create_numbered_docs(spark, texts), frame(spark, items, ITEMS_SCHEMA)
    ).collect()
    assert to_multiset(
        [row[c] for c in COMPARED_COLUMNS] for row in actual
    ) == to_multiset(brute_force_overlaps(enumerate(texts), items))
    assert {row.doc_id for row in actual if 7 in row.item_ids} == set(range(78))


def test_short_items_require_full_exact_match(spark):
    items = {n: [f"item{n}word{i}" for i in range(n)] for n in range(6, 15)}
    passages = [
        [*prefix, *variant, *suffix]
        for words in items.values()
        for variant in (
            words,
            words[1:],
            words[:-1],
            replaced(words, [0]),
            replaced(words, [7]),
        )
        for prefix, suffix in (
            ([], []),
            (generate_words("before", 20), []),
            (["y"], generate_words("after", 20)),
        )
    ]
    texts = list(map(" ".join, passages))
    item_rows = [(n, " ".join(w)) for n, w in items.items()]
    actual = benchmark_overlaps(
        create_numbered_docs(spark, texts), frame(spark, item_rows, ITEMS_SCHEMA)
    )
    actual = actual.select(*COMPARED_COLUMNS).collect()
    assert to_multiset(actual) == to_multiset(
        brute_force_overlaps(enumerate(texts), item_rows)
    )
    assert {item_id for row in actual for item_id in row.item_ids} == set(range(8, 15))
    with pytest.raises(ValueError, match="no mask fits"):
        SpacedSeeds(min_item_words=6)


@pytest.mark.parametrize("masks", [("1111111",), ("0111",), ("1x1",), ()])
def test_rejects_masks_that_could_miss_overlaps(masks):
    with pytest.raises(ValueError, match="mask"):
        SpacedSeeds(masks)


@pytest.fixture(params=["broadcast", "Bloom filter"])
def either_lookup(request, spark, monkeypatch):
    if request.param == "Bloom filter":
        monkeypatch.setattr(lookup, "MAX_BROADCAST_KEYS", 0)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def test_clean_documents_are_not_shuffled(spark, either_lookup):
    item_text = text("item", 20)
    text_col = when(col("id") % 10 == 0, item_text).otherwise(text("clean", 20))
    docs = (
        spark.range(0, 300, numPartitions=3)
        .select("id", text_col)
        .toDF("doc_id", "text")
    )
    clean_df = drop_contaminated(docs, frame(spark, [(1, item_text)], ITEMS_SCHEMA))
    ids_by_partition = defaultdict(list)
    for partition_id, doc_id in clean_df.select(
        spark_partition_id(), "doc_id"
    ).collect():
        ids_by_partition[partition_id].append(doc_id)
    expected = [
        [i for i in range(start, start + 100) if i % 10] for start in (0, 100, 200)
    ]
    assert sorted(ids_by_partition.values()) == expected


def test_handles_edge_case_documents_and_items(spark, either_lookup):
    tail = " ".join(LONG_TEXT.split()[-20:])
    items = [
        (1, tail),
        (1, tail),
        (2, text("one", 13)),
        (None, text("no id", 11)),
        (3, None),
    ]
    items += [(4, ""), (5, text("twice", 10)), (6, text("other", 7))]
    benchmark = frame(spark, items, ITEMS_SCHEMA)
    actual = benchmark_overlaps(create_edge_case_docs(spark), benchmark).collect()
    assert to_multiset(row for row in actual if row.contaminated) == to_multiset(
        [
            (6, True, 1, [1], 20, 199_980, 199_999),
            (5, True, 1, [2], 13, 0, 12),
            (None, True, 0, [], 11, 0, 10),
            *[(4, True, 1, [5], 10, 0, 9)] * 2,
        ]
    )
    assert len(actual) == len(EDGE_CASE_ROWS)
    for items_df, dropped_indices in (
        (benchmark, (3, 4, 5, 6, 8)),
        (frame(spark, items[:-2], ITEMS_SCHEMA), (3, 6, 8)),
    ):
        expected = [
            (*row, *CONFLICTING_COLUMNS)
            for i, row in enumerate(EDGE_CASE_ROWS)
            if i not in dropped_indices
        ]
        assert to_multiset(
            drop_contaminated(create_edge_case_docs(spark), items_df)
        ) == to_multiset(expected)


def test_handles_empty_tables(spark):
    rows = [(0, text(1, 30))]
    empty_benchmark = frame(spark, [], ITEMS_SCHEMA)
    assert (
        benchmark_overlaps(
            create_empty_docs(spark), frame(spark, rows, ITEMS_SCHEMA)
        ).collect()
        == []
    )
    assert to_multiset(
        drop_contaminated(create_numbered_docs(spark, [rows[0][1]]), empty_benchmark)
    ) == to_multiset(rows)
