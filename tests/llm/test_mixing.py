"""Tests for Poisson replication against inverse transform sampling in plain Python."""

import math
from collections import Counter
from itertools import accumulate, count, pairwise

import pytest
from pyspark.sql.functions import lit, xxhash64

from sliceload.llm import mixing, queries
from sliceload.llm.mixing import mix_sources, compute_repetition_rates
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    create_empty_docs,
    create_edge_case_docs,
)
from tests.support import to_multiset, configured, largest_task_share, get_plan_text

WEIGHTS = {"big": 1, "small": 2, None: 1, "absent": 9}


@pytest.fixture
def docs(spark):
    source_expr = "CASE WHEN id > 300 THEN 'big' WHEN id > 100 THEN 'small' WHEN id > 0 THEN 'other' END"
    return spark.range(4000).selectExpr(
        "id AS doc_id", "'some text' AS text", f"{source_expr} source"
    )


def poisson_quantile(rate, quantile):
    pmf = (math.exp(k * math.log(rate) - rate - math.lgamma(k + 1)) for k in count())
    return next(k for k, cdf in enumerate(accumulate(pmf)) if cdf > quantile)


@pytest.mark.parametrize("max_broadcast", [10**6, 0])
def test_copy_counts_match_poisson_quantiles_and_source_weights(
    docs, monkeypatch, max_broadcast
):
    monkeypatch.setattr(mixing, "MAX_BROADCAST_STEPS", max_broadcast)
    rates = {"big": 1000 / 3699, "small": 10, None: 1000}
    hashed_rows = docs.select(
        "doc_id", "source", xxhash64(lit(3), "doc_id", "text")
    ).collect()
    expected = [
        (doc_id, source, copy_index + 1)
        for doc_id, source, row_hash in hashed_rows
        if source in rates
        for copy_index in range(
            poisson_quantile(rates[source], (row_hash % 2**64 >> 11) / 2**53)
        )
    ]
    assert to_multiset(mix_sources(docs, WEIGHTS, seed=3).drop("text")) == to_multiset(
        expected
    )
    source_counts = Counter(row[1] for row in expected)
    assert source_counts == pytest.approx(
        {"big": 1000, "small": 2000, None: 1000}, rel=0.1
    )


def test_output_is_interleaved_balanced_and_independent_of_partitioning(spark, docs):
    mixed_df = mix_sources(docs, WEIGHTS)
    rows = mixed_df.collect()
    assert sum(a.source != b.source for a, b in pairwise(rows)) > 0.55 * len(rows)
    assert largest_task_share(mixed_df) < 0.16
    with configured(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert mix_sources(docs.repartition(5), WEIGHTS).collect() == rows


@pytest.mark.parametrize("broadcast_bytes", ["10m", "-1"])
def test_duplicate_rows_keep_their_proportion_without_skew(
    spark, tiny_lanes, broadcast_bytes
):
    docs = spark.range(6000, numPartitions=6).selectExpr(
        "nullif(id * sign(id % 3), 0) AS doc_id",
        "'some text' AS text",
        "'web' AS source",
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes}):
        mixed_df = mix_sources(docs)
        rows = mixed_df.collect()
        assert largest_task_share(mixed_df) < 0.16
        assert mix_sources(docs.repartition(5)).collect() == rows
    assert Counter(row.doc_id is None for row in rows) == pytest.approx(
        {True: 2000, False: 4000}, rel=0.1
    )
    n_sampled_duplicates = sum(row.doc_id is None and row.copy_no == 1 for row in rows)
    assert n_sampled_duplicates == pytest.approx(2000 * (1 - math.exp(-1)), rel=0.1)


def test_default_weights_are_proportional_to_sqrt_of_source_size(spark):
    df = spark.sql("VALUES ('a', repeat('é', 4)), ('b', NULL) AS t(source, text)")
    assert to_multiset(compute_repetition_rates(df, epochs=3.6)) == to_multiset(
        [("a", 9, 0.75, 3), ("b", 1, 0.25, 9)]
    )
    with pytest.raises(ValueError, match="finite"):
        compute_repetition_rates(df, {"a": -1})


def test_sample_mixture_is_about_one_epoch_and_uses_no_python_udfs(spark, samples):
    mixed_df = queries.source_mixture(spark, str(samples / "sf0.01"))
    assert mixed_df.count() == pytest.approx(1000, rel=0.1)
    assert not any(
        operator in get_plan_text(mixed_df)
        for operator in ("Python", "Arrow", "Cartesian", "Nested")
    )


def test_handles_edge_case_rows_and_empty_table(spark):
    mixed_df = mix_sources(create_edge_case_docs(spark), epochs=50, copy_col=None)
    assert set(to_multiset(mixed_df.distinct())) == {
        (*row, *CONFLICTING_COLUMNS) for row in EDGE_CASE_ROWS
    }
    renumbered_df = mix_sources(create_edge_case_docs(spark), {"a": 0}, copy_col="a.b")
    assert renumbered_df.dtypes == [*mixed_df.dtypes[:-1], ("a.b", "bigint")]
    assert (
        renumbered_df.collect() == mix_sources(create_empty_docs(spark)).collect() == []
    )
