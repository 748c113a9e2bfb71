"""Tests for the Chosen Path similarity join against a brute-force all-pairs comparison."""

import random
import re
from itertools import combinations

import pytest

from sliceload.llm import jaccard_join, queries
from sliceload.llm.chosen_paths import ChosenPaths
from sliceload.llm.components import connected_components
from sliceload.llm.jaccard_join import drop_near_duplicates, jaccard_classes
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    create_empty_docs,
    create_numbered_docs,
    create_edge_case_docs,
    generate_words,
    replaced,
)
from tests.support import to_multiset, frame, query_duckdb


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force_jaccard_clusters(rows, threshold=0.8, size=5):
    shingles = {}
    for doc_id, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        shingles[doc_id] = {
            tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, 1))
        }
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if (n_shared := len(shingles[a] & shingles[b]))
        / (len(shingles[a]) + len(shingles[b]) - n_shared)
        >= threshold
    ]
    cluster_ids = find_connected_components(shingles, edges)
    degrees = to_multiset(node for edge in edges for node in edge)
    return to_multiset(
        (doc_id, cluster_ids[doc_id], degrees[doc_id]) for doc_id in shingles
    )


def test_sample_clusters_and_degrees_match_brute_force(spark, samples):
    sample_dir = str(samples / "sf0.001")
    expected = brute_force_jaccard_clusters(
        query_duckdb(sample_dir, "SELECT doc_id, text FROM documents")
    )
    assert to_multiset(queries.near_duplicate_classes(spark, sample_dir)) == expected


def test_finds_all_edges_in_dense_clusters_chains_and_borderline_pairs(
    spark, tiny_lanes, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "TILE_TEXTS", 25)
    rng = random.Random(1)
    base = generate_words(1, 150)
    prefix = generate_words(2, 60)
    chain_words = generate_words(3, 400)
    dense_cluster = [
        replaced(base, rng.sample(range(150), 1 + i % 4), f"c{i}") for i in range(120)
    ]
    prefixed_docs = [prefix + generate_words(f"own {i}", 10 + i) for i in range(60)]
    chain = [chain_words[start : start + 104] for start in range(0, 290, 10)]
    borderline = [
        generate_words(f"pair {i}", 104)[:n]
        for i in range(20)
        for n in (104, 84 - i % 2)
    ]
    texts = list(
        map(
            " ".join,
            [
                *dense_cluster,
                *prefixed_docs,
                *chain,
                *borderline,
                *[base] * 40,
                *dense_cluster[:9],
            ],
        )
    )
    rng.shuffle(texts)
    actual = jaccard_classes(
        create_numbered_docs(spark, texts), ChosenPaths(bucket_limit=16)
    )
    assert to_multiset(actual) == brute_force_jaccard_clusters(enumerate(texts))


def test_counts_clique_edges_without_pairwise_comparison(spark, monkeypatch):
    def fail_if_called(sets):
        raise AssertionError("pairs were compared")

    monkeypatch.setattr(jaccard_join, "TILE_TEXTS", 25)
    monkeypatch.setattr(jaccard_join, "_similarities", fail_if_called)
    texts = [
        " ".join(replaced(generate_words(1, 150), [i % 150], f"c{i}"))
        for i in range(600)
    ]
    assert to_multiset(
        jaccard_classes(create_numbered_docs(spark, texts))
    ) == to_multiset((i, 0, 599) for i in range(600))


def test_supports_custom_threshold_and_shingle_size(spark):
    texts = [
        " ".join(generate_words(i // 4, 40)[: 40 - 9 * (i % 4)]) for i in range(40)
    ] + ["a", "a ", "A"]
    actual = jaccard_classes(
        create_numbered_docs(spark, texts), ChosenPaths(threshold=0.5), shingle_words=2
    )
    assert to_multiset(actual) == brute_force_jaccard_clusters(enumerate(texts), 0.5, 2)


def test_runs_needed_increases_with_depth_and_recall():
    runs = [
        ChosenPaths(recall=r).runs_needed(d)
        for r, d in ((0.9, 3), (0.99, 3), (0.99, 12))
    ]
    assert runs == sorted(set(runs))
    assert ChosenPaths(threshold=1).runs_needed(30) == 1
    with pytest.raises(ValueError, match="recall"):
        ChosenPaths(recall=1)


def test_handles_edge_case_rows(spark):
    blank_cluster = [(1, 1, 2), (2, 1, 2), (3, 1, 2)]
    singletons = [(doc_id, doc_id, 0) for doc_id in (None, 5, 5, 6, -(2**63))]
    assert to_multiset(jaccard_classes(create_edge_case_docs(spark))) == to_multiset(
        [*blank_cluster, (4, 4, 1), (4, 4, 1), *singletons]
    )


def test_deduplication_keeps_one_row_per_cluster_with_all_columns(spark):
    expected = {
        (*row, *CONFLICTING_COLUMNS) for row in EDGE_CASE_ROWS if row[0] not in (2, 3)
    }
    assert to_multiset(
        drop_near_duplicates(create_edge_case_docs(spark))
    ) == to_multiset(expected)


def test_handles_empty_table(spark):
    assert jaccard_classes(create_empty_docs(spark)).collect() == []


def test_finds_connected_components_of_path_and_star_graphs(spark):
    edges = [(i, i + 1) for i in range(40) if i != 17] + [
        (200, i) for i in range(100, 130)
    ]
    edges += [(300, 300)]
    actual = dict(
        connected_components(frame(spark, edges, "x long, y long"), 8).collect()
    )
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert {node: expected[component] for node, component in actual.items()} == expected
    assert len(set(actual.values())) == 4
