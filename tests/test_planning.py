"""Tests for partitioning weighted units into slices."""

import random
import re
from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sliceload import Source, splits
from sliceload.errors import BadSlices
from sliceload.functions.numbers import assign_bucket
from sliceload.operators.balance import recommend_slice_count, compute_optimal_balance
from sliceload.operators.extents import plan_address_ranges
from sliceload.operators.intervals import assign_ranges, find_overlapping_ranges
from sliceload.operators.packing import pack_by_capacity
from sliceload.operators.profiling import (
    approximate_cuts,
    approximate_quantiles,
    find_frequent_values,
)
from sliceload.operators.skew import salt_bucket_count
from sliceload.operators.slicing import (
    RangePlan,
    plan_from_record,
    plan_to_record,
    range_scan,
)
from tests import brute_force
from tests.support import to_multiset, frame, get_plan_text, count_shuffled_rows

EXTENT_SCHEMA = "file_no int, block_id bigint, blocks bigint"
RANGE = "part_num int, lo_file bigint, lo_block bigint, hi_file bigint, hi_block bigint"
EVEN_EXTENTS = [
    *((4, 128, 8), (4, 136, 8), (4, 256, 16), (4, 512, 32)),
    *((5, 128, 8), (5, 256, 24), (6, 128, 16), (6, 256, 16)),
]


def test_extent_ending_on_boundary_is_assigned_to_lower_slice(spark):
    assert sorted(
        to_multiset(
            plan_address_ranges(frame(spark, EVEN_EXTENTS, EXTENT_SCHEMA), 4, by=[])
        )
    ) == [
        (1, 0, 4, 128, 4, 271, 32),
        (2, 1, 4, 512, 4, 543, 32),
        (3, 2, 5, 128, 5, 279, 32),
        (4, 3, 6, 128, 6, 271, 32),
    ]


def test_oversized_extent_yields_fewer_consecutively_numbered_slices(spark):
    extents_df = frame(
        spark,
        [(1, 0, 8), (1, 8, 8), (1, 128, 1024), (2, 0, 8), (3, 0, 0)],
        EXTENT_SCHEMA,
    )
    assert sorted(to_multiset(plan_address_ranges(extents_df, 4, by=[]))) == [
        (1, 0, 1, 0, 1, 15, 16),
        (2, 3, 1, 128, 2, 7, 1032),
    ]
    with pytest.raises(BadSlices):
        plan_address_ranges(extents_df, 0, by=[])


@pytest.mark.parametrize("n", [1, 16, 250])
def test_assign_bucket_is_exact_up_to_max_bigint(spark, n):
    totals = [1, 16, 1000, 2**53 + 1, 2**62, 2**63 - 1]
    cases = [
        (cum, t) for t in totals for cum in (1, t // 2, t // 2 + 1, t - 1, t) if cum > 0
    ]
    result_df = frame(spark, cases, "cum bigint, t bigint").withColumn(
        "grp", assign_bucket("cum", "t", n)
    )
    assert to_multiset(result_df) == to_multiset(
        (cum, t, (cum - Fraction(1, 100)) * n // t) for cum, t in cases
    )


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(st.lists(st.none() | st.integers(-40, 40), max_size=200), st.integers(1, 40))
def test_slices_are_complete_ordered_and_balanced(spark, keys, n_slices):
    df = frame(spark, zip(keys), "key int")
    plan = splits.by_blocks("key", 3)(Source("S.T", df), n_slices)
    assert plan == splits.by_blocks("key", 3)(
        Source("S.T", df.repartition(5)), n_slices
    )
    assert len(plan.planned) <= n_slices

    assigned = to_multiset(plan.assign(df))
    assert assigned.pop((None, 0), 0) == keys.count(None)
    part_nums = [part_num for _, part_num in sorted(assigned.elements())]
    assert part_nums == [
        part_num for part_num, weight in plan.planned.items() for _ in range(weight)
    ]
    max_unit_weight = max(
        Counter(key // 3 for key in keys if key is not None).values(), default=1
    )
    assert max(plan.weights) < len(part_nums) / n_slices + max_unit_weight


def create_weighted_groups(spark):
    rng = random.Random(5)
    groups = {
        "mixed": [rng.choice([1, 2, 7, 30, 99]) for _ in range(400)],
        None: [3] * 250,
        "giants": [
            rng.choice([1, 1, 1, 5, 10**12 + rng.randrange(10**11)]) for _ in range(150)
        ],
        "single": [5],
    }
    rows = [
        (name, i, w) for name, weights in groups.items() for i, w in enumerate(weights)
    ]
    return groups, frame(spark, rows, "name string, place int, weight bigint")


@pytest.mark.parametrize("max_gathered", [1000, 1])
def test_optimal_balance_matches_brute_force_for_array_and_join_strategies(
    spark, tiny_lanes, max_gathered
):
    groups, units_df = create_weighted_groups(spark)
    result_df = compute_optimal_balance(
        units_df, ["place"], "weight", 5, ["name"], max_gathered
    )
    assert to_multiset(result_df) == to_multiset(
        (
            name,
            sum(w),
            brute_force.lightest_heaviest_slice(w, 5),
            brute_force.heaviest_bucket(w, 5),
        )
        for name, w in groups.items()
    )


@pytest.mark.parametrize(
    "options", [(1, 2, 4, 8, 16, 32), (12, 3, 11, 7), (5,), (1, 1024)]
)
def test_recommended_slice_count_matches_brute_force(spark, tiny_lanes, options):
    groups, units_df = create_weighted_groups(spark)
    assert to_multiset(
        recommend_slice_count(units_df, ["place"], "weight", ["name"], options)
    ) == to_multiset(
        (name, sum(w), *brute_force.recommend_slicing(w, options))
        for name, w in groups.items()
    )


def test_recommendation_keeps_ties_together_and_skips_groups_without_positive_weight(
    spark,
):
    rows = [
        *[("repeated", 1, 8)] * 3,
        *[(None, None, 4), (None, 1, 4), (None, 2, None)],
        *[("", 1, 100), ("", 2, 10)],
        *[("over a tenth", 1, 100), ("over a tenth", 2, 11)],
        *[("weightless", 1, 0), ("weightless", 2, -5), ("weightless", 3, None)],
    ]
    units_df = frame(spark, rows, "name string, place int, `a weight` bigint")
    assert to_multiset(
        recommend_slice_count(units_df, ["place"], "a weight", ["name"])
    ) == to_multiset(
        [
            ("repeated", 24, 1, 1, 24),
            (None, 8, 2, 2, 4),
            ("", 110, 1, 1, 110),
            ("over a tenth", 111, 16, 2, 100),
        ]
    )
    for group_cols in (["name"], []):
        assert not to_multiset(
            recommend_slice_count(units_df.limit(0), ["place"], "a weight", group_cols)
        )


def test_skewed_group_does_not_inflate_recommendation_shuffle(spark, tiny_lanes):
    units_df = spark.range(5000, numPartitions=4).selectExpr(
        "IF(id < 1000, 0, id div 20) AS name", "id AS place", "1 + id % 7 AS weight"
    )
    recommendation_df = recommend_slice_count(units_df, ["place"], "weight", ["name"])
    assert 5000 <= count_shuffled_rows(recommendation_df) < 5500


@pytest.mark.parametrize("capacity", [1, 10, 100, 5000])
def test_distributed_packing_matches_sequential_greedy_packing(
    spark, tiny_lanes, capacity
):
    groups, units_df = create_weighted_groups(spark)
    packed_df = pack_by_capacity(units_df, ["place"], "weight", capacity, ["name"])
    assert to_multiset(packed_df.drop("weight")) == to_multiset(
        (name, position, part_num)
        for name, weights in groups.items()
        for position, part_num in enumerate(
            brute_force.assign_slices_greedily(weights, capacity)
        )
    )


@pytest.mark.parametrize("max_inline", [1000, 3])
def test_assign_ranges_matches_brute_force_for_inline_and_sweep_line_strategies(
    spark, tiny_lanes, max_inline
):
    rng = random.Random(8)
    points = [
        (file_no, block) for file_no in range(4) for block in (*range(30), 2**63 - 1)
    ]
    starts = [rng.randrange(3, len(points) - 20) for _ in range(40)]
    ranges = [
        (n, *points[i], *points[i + rng.randrange(-2, 15)])
        for n, i in enumerate(starts, 1)
    ]
    covering_ranges = {
        p: [r[0] for r in ranges if r[1:3] <= p <= r[3:]] for p in points
    }
    points_df = frame(spark, points * 2, "file_no bigint, block_no bigint")
    result_df = assign_ranges(points_df, frame(spark, ranges, RANGE), max_inline)
    assert to_multiset(result_df) == to_multiset(
        [(*p, min(c, default=0), len(c)) for p, c in covering_ranges.items()] * 2
    )


def test_overlap_detection_avoids_all_pairs_comparison_on_large_run(spark):
    ranges_df = spark.range(100_000).selectExpr(
        "1L AS run_id",
        "INT(id) AS part_num",
        "1L AS lo_file",
        "10 * id AS lo_block",
        "1L AS hi_file",
        "10 * id + IF(id = 500, 400, 9) AS hi_block",
    )
    overlaps_df = find_overlapping_ranges(ranges_df, ["run_id"]).select(
        "part_a", "part_b"
    )
    assert to_multiset(overlaps_df) == to_multiset(
        (500, part_b) for part_b in range(501, 541)
    )


def test_finds_frequent_values_in_high_cardinality_column(spark):
    df = spark.range(64_000, numPartitions=8).selectExpr(
        "CASE WHEN id < 2001 THEN -1 WHEN id < 4001 THEN -2 WHEN id > 9000 THEN id END AS key"
    )
    assert to_multiset(find_frequent_values(df, ["key"], 32)) == to_multiset(
        [("key", "-1", 2001)]
    )


def test_approximate_cuts_coalesce_input_partitions_to_limit_sketch_count(spark):
    cuts_df = approximate_cuts(spark.range(100_000, numPartitions=1_000), "id", 4)
    assert [cut.cut_key for cut in cuts_df.collect()] == pytest.approx(
        [25e3, 50e3, 75e3], abs=51
    )
    assert re.search(
        rf"Coalesce\n.*\nArguments: {salt_bucket_count(spark)}\n",
        get_plan_text(cuts_df),
    )


def test_hot_key_quantiles_stay_accurate_after_two_stage_merge(spark):
    df = spark.range(300_003, numPartitions=300).selectExpr(
        "CASE WHEN id < 300000 THEN 'hot' WHEN id = 300002 THEN 'only nulls' END AS link",
        "IF(id <= 300000, id, NULL) AS micros",
    )
    result_rows = approximate_quantiles(df, "micros", [0.5, 0.99], ["link"]).collect()
    assert {link: (n_rows, quantiles) for link, n_rows, quantiles in result_rows} == {
        "hot": (300_000, pytest.approx([150_000, 297_000], abs=600)),
        None: (1, [300_000, 300_000]),
    }


def test_plan_restrict_is_consistent_with_assign(spark):
    values = [None, 1, 2, 3]
    df = frame(spark, [(a, b) for a in values for b in values], "a int, b int")
    plan = RangePlan(("a", "b"), (("1", "3"), ("2", None), ("3", "2")), (1, 1, 1, 1))
    assert plan_from_record(plan_to_record(plan)) == plan
    assigned = to_multiset(plan.assign(df))
    for part_nums in ([], [0], [1], [2], [3], [4], [0, 1, 3, 4], [1, 2, 3, 4, 9]):
        assert to_multiset(plan.restrict(df, part_nums)) == to_multiset(
            r[:2] for r in assigned if r[2] in part_nums
        )


def test_range_scan_is_inclusive_and_pushes_down_predicates(spark, workspace):
    spark.range(100).selectExpr("id div 10 AS a", "id % 10 AS b").write.parquet(
        workspace.folder
    )
    scan_df = range_scan(
        spark.read.parquet(workspace.folder), ["a", "b"], (2, 8), (4, 1)
    )
    assert to_multiset(scan_df) == to_multiset(divmod(i, 10) for i in range(28, 42))
    assert "GreaterThan(a,2)" in get_plan_text(scan_df)
    assert "LessThan(a,4)" in get_plan_text(scan_df)
