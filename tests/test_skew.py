"""Tests that skew handling distributes hot keys across tasks without changing results."""

import random
from bisect import bisect_right

import pytest
from pyspark.sql.functions import col

from sliceload.operators.buckets import with_cumulative_weight
from sliceload.operators.ordered import (
    group_max,
    group_sum,
    max_before,
    prepare_ordered_rows,
    running_max,
    running_sum,
)
from sliceload.operators.search import with_cut_rank
from sliceload.operators.skew import (
    two_sided_salted_join,
    salt_bucket_count,
    measure_skew,
    salted_join,
)
from tests.support import (
    to_multiset,
    configured,
    with_read_counter,
    frame,
    largest_task_share,
)

pytestmark = pytest.mark.usefixtures("tiny_lanes")


@pytest.fixture
def many_tasks(spark):
    """Simulate a cluster shuffle by disabling automatic broadcast joins and partition coalescing."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "32",
    }
    with configured(spark, settings):
        yield


def create_skewed_rows(spark, hot_key="0L"):
    """Return a DataFrame where a third of the rows share one key, and half of those tie on `moment`."""
    return spark.range(6000, numPartitions=6).selectExpr(
        "id",
        f"IF(id % 3 = 0, {hot_key}, id % 500) AS key",
        "CASE WHEN id % 6 = 0 THEN 50 WHEN id % 11 > 0 THEN id * 7 % 100 END AS moment",
        "nullif(id % 9, 4) AS weight",
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("hot_key", ["0L", "-1L", "BIGINT(NULL)"])
def test_salted_join_matches_unsalted_join(spark, how, hot_key):
    left = create_skewed_rows(spark, hot_key)
    right = spark.range(400).selectExpr("nullif(id % 300, 7) AS key", "id AS extra")
    assert measure_skew(left, ["key"]).lanes
    assert to_multiset(salted_join(left, right, ["key"], how)) == to_multiset(
        left.join(right, "key", how)
    )


def test_salted_join_distributes_hot_key_across_tasks(spark, many_tasks):
    left = create_skewed_rows(spark)
    right = spark.range(500).toDF("key")
    assert largest_task_share(left.join(right, "key")) > 1 / 3
    assert largest_task_share(salted_join(left, right, ["key"])) < 0.1


def test_two_sided_salted_join_distributes_keys_skewed_on_both_sides(spark, many_tasks):
    left = create_skewed_rows(spark).where("id < 600").select("key", "id")
    right = left.toDF("key", "other")
    joined_df = two_sided_salted_join(left, right, ["key"])
    assert to_multiset(joined_df) == to_multiset(left.join(right, "key"))
    assert largest_task_share(joined_df) < 0.1


def test_salted_join_rejects_full_join_and_mismatched_key_types(spark):
    left = create_skewed_rows(spark)
    with pytest.raises(ValueError, match="full join"):
        salted_join(left, left, ["key"], "full")
    with pytest.raises(TypeError, match="same types"):
        salted_join(left, left.selectExpr("INT(key) AS key"), ["key"])


def test_measure_skew_ignores_uniform_keys_and_caps_salt_buckets(spark):
    df = spark.range(100_000)
    assert not measure_skew(df.selectExpr("id % 1000 AS key"), ["key"]).lanes
    assert sum(measure_skew(df, []).lanes.values()) == salt_bucket_count(spark)


@pytest.mark.parametrize(
    ("by", "hot_key"), [([], "0L"), (["key"], "0L"), (["key"], "NULL")]
)
def test_running_aggregates_match_window_functions_with_ties(
    spark, many_tasks, by, hot_key
):
    df = create_skewed_rows(spark, hot_key)
    aggregated = prepare_ordered_rows(df, ["moment"], by).add(
        a=running_sum("weight"),
        b=running_max("id"),
        c=group_sum("weight"),
        d=group_max("id"),
    )
    partition_clause = "PARTITION BY key" if by else ""
    expected_df = df.selectExpr(
        "*",
        f"sum(weight) OVER ({partition_clause} ORDER BY moment NULLS LAST)",
        f"max(id) OVER ({partition_clause} ORDER BY moment NULLS LAST)",
        f"sum(weight) OVER ({partition_clause})",
        f"max(id) OVER ({partition_clause})",
    )
    assert to_multiset(aggregated.rows) == to_multiset(expected_df)
    assert largest_task_share(aggregated.rows) < 0.12


def test_aggregates_can_reference_earlier_aggregates(spark):
    df = create_skewed_rows(spark)
    aggregated = prepare_ordered_rows(df, ["moment", "id"], ["key"]).add(
        a=running_sum("weight")
    )
    window = "PARTITION BY key ORDER BY moment NULLS LAST, id"
    expected_df = df.selectExpr("*", f"sum(weight) OVER ({window}) AS a").selectExpr(
        "*",
        f"max(a % 997) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)",
    )
    assert to_multiset(aggregated.add(b=max_before("a % 997")).rows) == to_multiset(
        expected_df
    )


@pytest.mark.parametrize("n_cuts", [0, 1, 7, 8, 300])
def test_cut_rank_matches_bisect_for_any_number_of_cuts(spark, n_cuts):
    keys = [
        (n, text) for n in range(-40, 40) for text in ("", "'${x}\\", "é", "😀", None)
    ]
    cut_indices = sorted(random.Random(3).sample(range(len(keys)), n_cuts))
    df = frame(
        spark,
        [(*key, i) for i, key in enumerate(keys)],
        "n bigint, `a b` string, i int",
    )
    cut_values = [(str(keys[i][0]), keys[i][1]) for i in cut_indices]
    ranked_df = with_cut_rank(
        df.repartition(col("i")), ["n", "a b"], cut_values, "rank", on_cut="on_cut"
    )
    expected = [
        (i, bisect_right(cut_indices, i), i in cut_indices) for i in range(len(keys))
    ]
    assert to_multiset(ranked_df.select("i", "rank", "on_cut")) == to_multiset(expected)


def test_cumulative_weight_scans_input_at_most_three_times(spark, tiny_lanes):
    df, read_counter = with_read_counter(spark.range(1, 2001))
    assert (
        max(row.cum for row in with_cumulative_weight(df, ["id"], "id").collect())
        == 1000 * 2001
    )
    assert read_counter.value <= 3 * 2000


def test_salted_join_with_broadcastable_table_scans_large_table_once(spark):
    left, read_counter = with_read_counter(spark.range(2000))
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "1m"}):
        assert salted_join(left, spark.range(10), ["id"]).count() == 10
    assert read_counter.value == 2000
