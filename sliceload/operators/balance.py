"""Measure how evenly ordered, weighted rows can be sliced, and recommend a slice count."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import groupby, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    array_remove,
    coalesce,
    col,
    expr,
    lit,
    size,
    struct,
    when,
)

from sliceload.functions.numbers import assign_bucket
from sliceload.functions.sql import quoted
from sliceload.operators.buckets import check_slice_count, assign_weighted_buckets
from sliceload.operators.ordered import (
    group_max,
    group_sum,
    prepare_ordered_rows,
    running_sum,
)
from sliceload.storage import materialize

# Maximum number of candidate cut positions collected into an array per group (about 2 MB).
MAX_COLLECTED_POSITIONS = 250_000

_LIMITS_PER_PASS = 1024
_CELLS_PER_GROUP = 65_536


def recommend_slice_count(
    df: DataFrame,
    order_by: Sequence[str],
    weight: str,
    by: Sequence[str],
    slice_counts: Sequence[int] = (1, 2, 4, 8, 16, 32),
    tolerance_percent: int = 10,
) -> DataFrame:
    """Return the smallest slice count per group that is nearly as fast as the largest candidate.

    Copy time is determined by the heaviest slice. Each candidate's buckets are unions of the
    buckets for the least common multiple of ``slice_counts``, so the rows are sorted and summed
    only once. This yields one row per group, with a weight for each interval between cut points.
    The candidates are compared within that row, which avoids another shuffle.
    """
    num_buckets = check_slice_count(math.lcm(*slice_counts))
    cuts = sorted(
        {cut for n in slice_counts for cut in range(0, num_buckets, num_buckets // n)}
    )
    interval_sums = [
        expr(f"sum(IF(grp >= {lo} AND grp < {hi}, {quoted(weight)}, 0)) AS _piece{lo}")
        for lo, hi in pairwise([*cuts, num_buckets])
    ]

    def build_slice_weights(n: int) -> list[Column]:
        slices = groupby(cuts, key=lambda cut: cut * n // num_buckets)
        return [
            _sum_columns([f"_piece{cut}" for cut in slice_cuts])
            for _, slice_cuts in slices
        ]

    def build_plan_if_within_tolerance(n: int) -> Column:
        max_weight = array_max(f"_slices{n}")
        baseline = array_max(f"_slices{max(slice_counts)}")
        plan = struct(
            lit(n).alias("advised_n"),
            size(array_remove(f"_slices{n}", 0)).alias("n_slices"),
            max_weight.alias("heaviest"),
        )
        return when(100 * max_weight <= (100 + tolerance_percent) * baseline, plan)

    return (
        assign_weighted_buckets(df, order_by, weight, num_buckets, by)
        .groupBy(*by)
        .agg(*interval_sums)
        .where(
            "isnotnull(_piece0)"
        )  # With an empty ``by``, empty input would still yield a row
        .withColumn("total", build_slice_weights(1)[0])
        .withColumns(
            {f"_slices{n}": array(*build_slice_weights(n)) for n in slice_counts}
        )
        .withColumn(
            "advice",
            coalesce(*map(build_plan_if_within_tolerance, sorted(slice_counts))),
        )
        .select(*by, "total", "advice.*")
    )


def _sum_columns(columns: Sequence[str]) -> Column:
    """Sum the columns as a balanced tree, since a long chain would be too deep for the planner."""
    mid = len(columns) // 2
    return (
        _sum_columns(columns[:mid]) + _sum_columns(columns[mid:])
        if mid
        else col(columns[0])
    )


def compute_optimal_balance(
    df: DataFrame,
    order_by: Sequence[str],
    weight: str,
    n: int,
    by: Sequence[str],
    max_collected: int = MAX_COLLECTED_POSITIONS,
) -> DataFrame:
    """Return each group's max slice weight under bucketing (``rule``) and optimal cuts (``best``).

    The optimum is found by binary search: a weight limit is feasible if greedy packing needs at
    most ``n`` slices. The limit ``total / n + max row weight`` is always feasible, so a position
    is a candidate cut only if the weights before and after it fit into ``n`` slices of that size.
    This leaves a few candidates near each multiple of ``total / n``, regardless of group size,
    which are collected into an array. The rare group with more than ``max_collected`` candidates
    falls back to a join-based search. The ordering must have no ties.
    """
    check_slice_count(n)
    weighted_df = df.where(f"{quoted(weight)} > 0").selectExpr(
        *map(quoted, (*by, *order_by)), f"{quoted(weight)} AS unit_weight"
    )
    limit = f"(total div {n} + heaviest_unit)"
    is_candidate = f"(cum + {limit} - 1) div {limit} + (total - cum + {limit} - 1) div {limit} <= {n}"
    cumulative_df = (
        prepare_ordered_rows(weighted_df, order_by, by)
        .add(
            cum=running_sum("unit_weight"),
            total=group_sum("unit_weight"),
            heaviest_unit=group_max("unit_weight"),
        )
        .add(n_positions=group_sum(f"INT({is_candidate})"))
        .rows.withColumn("crowded", expr(f"n_positions > {max_collected}"))
    )
    group_cols = [*by, "total", "heaviest_unit", "crowded"]
    balance_df = materialize(
        cumulative_df.groupBy(*group_cols, assign_bucket("cum", "total", n))
        .agg(
            expr("sum(unit_weight) AS bucket_weight"),
            expr(
                f"collect_list(IF({is_candidate} AND NOT crowded, cum, NULL)) AS positions"
            ),
        )
        .groupBy(*group_cols)
        .agg(
            expr("max(bucket_weight) AS rule"),
            expr("sort_array(flatten(collect_list(positions))) AS positions"),
        )
        .withColumn("lo", expr(f"greatest(heaviest_unit, (total + {n - 1}) div {n})"))
        .selectExpr(
            *group_cols, "rule", "lo", f"IF(crowded, NULL, {_bisection_sql(n)}) AS best"
        )
    )
    output_cols = [*by, "total", "best", "rule"]
    oversized_df = balance_df.where("crowded")
    if oversized_df.isEmpty():
        return balance_df.select(*output_cols)
    fallback_df = _bisect_with_joins(
        cumulative_df.where("crowded"), oversized_df, n, by
    )
    return (
        balance_df.where("NOT crowded")
        .select(*output_cols)
        .unionByName(fallback_df.select(*output_cols))
    )


def _bisection_sql(n: int) -> str:
    """Build SQL to find the lowest feasible limit in ``[lo, rule]``, cutting at ``positions``."""
    limit = "(b.lo + (b.hi - b.lo) div 2)"
    slices_needed = f"""
        aggregate(positions, named_struct('slices', 1L, 'start', 0L, 'last', 0L),
            (s, p) -> IF(p - s.start <= {limit},
                named_struct('slices', s.slices, 'start', s.start, 'last', p),
                named_struct('slices', s.slices + IF(p - s.last <= {limit}, 1, {n}),
                             'start', s.last, 'last', p))).slices"""
    return f"""
        aggregate(sequence(1, length(bin(rule - lo))), named_struct('lo', lo, 'hi', rule),
            (b, step) -> CASE
                WHEN b.lo >= b.hi THEN b
                WHEN {slices_needed} <= {n} THEN named_struct('lo', b.lo, 'hi', {limit})
                ELSE named_struct('lo', {limit} + 1, 'hi', b.hi) END).hi"""


def _bisect_with_joins(
    cumulative_df: DataFrame, groups_df: DataFrame, n: int, by: Sequence[str]
) -> DataFrame:
    """Find the lowest feasible limit with one join per greedy step, without collecting a group.

    Cumulative weight is binned into cells, which turns the range lookup for the row containing a
    position into an equi-join. Each pass tests many limits at once.
    """
    group_key = struct(*map(quoted, by)).alias("_key")
    to_cell_sql = f"div (total div {_CELLS_PER_GROUP} + 1)"
    cells_df = materialize(
        cumulative_df.select(
            group_key,
            expr("cum - unit_weight AS unit_start"),
            expr("cum AS unit_end"),
            expr(
                f"explode(sequence((cum - unit_weight) {to_cell_sql}, (cum - 1) {to_cell_sql})) AS cell"
            ),
        ).withColumnRenamed("_key", "_unit_key")
    )
    overflow_condition = expr(
        f"""_key = _unit_key AND (reached + cap) {to_cell_sql} = cell
            AND unit_start <= reached + cap AND reached + cap < unit_end"""
    )
    bounds_df = groups_df.select(
        group_key, "total", "rule", "lo", col("rule").alias("best")
    )
    while not bounds_df.where("lo < best").isEmpty():
        limits_sql = f"explode(sequence(lo, best, (best - lo) div {_LIMITS_PER_PASS} + 1)) AS cap"
        trials_df = bounds_df.selectExpr("*", limits_sql, "0L AS reached")
        for _ in range(n):
            trials_df = (
                trials_df.join(cells_df, overflow_condition, "left")
                .withColumn("reached", coalesce("unit_start", "total"))
                .drop(*cells_df.columns)
            )
        bounds_df = materialize(
            trials_df.groupBy("_key", "total", "rule").agg(
                expr("max(IF(reached < total, cap + 1, lo)) AS lo"),
                expr("min(IF(reached < total, best, cap)) AS best"),
            )
        )
    return bounds_df.select("_key.*", "total", "best", "rule")
