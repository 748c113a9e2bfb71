"""Match address ranges against rows, extents and other ranges.

A range has a ``part_num`` and the inclusive bounds ``lo_file, lo_block, hi_file, hi_block``. A
range join would compare every pair within a group. These operators use a sweep line instead: they
union the range endpoints with the lookup points and compute running aggregates in address order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from sliceload.functions.names import DEFAULT_PARTITION, PART_NUM
from sliceload.functions.numbers import LONG_MAX
from sliceload.operators.extents import BOUND_COLUMNS
from sliceload.operators.ordered import (
    max_before,
    prepare_ordered_rows,
    running_max,
    running_sum,
)
from sliceload.operators.search import with_cut_rank
from sliceload.operators.skew import salted_join
from sliceload.storage import materialize

# Up to this many ranges are inlined as literals in the query plan to avoid shuffling the rows.
MAX_INLINE_RANGES = 1_000

_RANKS_PER_CHUNK = 16

_RANGE_START_SQL = "struct(lo_file AS file_no, lo_block AS block_no)"
_RANGE_END_SQL = "struct(hi_file AS file_no, hi_block AS block_no)"

# Events at the same address are ordered: range starts, then point lookups, then range ends.
_SWEEP_ORDER = ("file_no", "block_no", "_turn")
_OPEN, _POINT, _CLOSE = 0, 1, 2


def _explode_endpoints(ranges_df: DataFrame) -> DataFrame:
    """Emit a start event and an end event for each non-empty range."""
    endpoints_sql = f"stack(2, lo_file, lo_block, {_OPEN}, hi_file, hi_block, {_CLOSE})"
    return ranges_df.where(f"{_RANGE_START_SQL} <= {_RANGE_END_SQL}").selectExpr(
        "*", f"{endpoints_sql} AS ({', '.join(_SWEEP_ORDER)})"
    )


def assign_ranges(
    df: DataFrame, ranges_df: DataFrame, max_inline: int = MAX_INLINE_RANGES
) -> DataFrame:
    """Match each row to the ranges that contain its ``(file_no, block_no)``.

    Adds ``n_ranges``, the number of matches, and ``part_num``, the lowest matching partition or
    the default partition if none match. The ranges may overlap and leave gaps.
    """
    ranges_df = ranges_df.select(PART_NUM, *BOUND_COLUMNS)
    collected_ranges = ranges_df.limit(max_inline + 1).collect()
    if len(collected_ranges) <= max_inline:
        return _assign_inline(df, collected_ranges)
    intervals_df = materialize(_build_elementary_intervals(materialize(ranges_df)))
    events_df = df.withColumn("_turn", lit(_POINT)).unionByName(
        intervals_df, allowMissingColumns=True
    )
    sweep_df = (
        prepare_ordered_rows(events_df, _SWEEP_ORDER)
        .add(_found=running_max("_stretch"))
        .rows
    )
    return (
        sweep_df.where(f"_turn = {_POINT}")
        .withColumn(PART_NUM, expr(f"coalesce(_found.lowest, {DEFAULT_PARTITION})"))
        .withColumn("n_ranges", expr("INT(coalesce(_found.depth, 0))"))
        .drop("_turn", "_stretch", "_found")
    )


def _assign_inline(df: DataFrame, ranges: Sequence[Row]) -> DataFrame:
    spans = [
        (r.part_num, (r.lo_file, r.lo_block), (r.hi_file, r.hi_block + 1))
        for r in ranges
    ]
    starts = sorted({address for _, *endpoints in spans for address in endpoints})
    covering_parts = [
        [],
        *(
            [part_num for part_num, lo, end in spans if lo <= start < end]
            for start in starts
        ),
    ]
    cuts = [
        (str(file_no), str(block) if block <= LONG_MAX else None)
        for file_no, block in starts
    ]
    min_parts_sql = ", ".join(
        str(min(parts, default=DEFAULT_PARTITION)) for parts in covering_parts
    )
    range_counts_sql = ", ".join(str(len(parts)) for parts in covering_parts)
    return (
        with_cut_rank(df, ["file_no", "block_no"], cuts, "_rank")
        .withColumn(PART_NUM, expr(f"array({min_parts_sql})[_rank]"))
        .withColumn("n_ranges", expr(f"array({range_counts_sql})[_rank]"))
        .drop("_rank")
    )


def _build_elementary_intervals(ranges_df: DataFrame) -> DataFrame:
    """Return the range count and lowest ``part_num`` covering the interval after each endpoint.

    The lowest ``part_num`` comes from a segment tree over the numbered intervals. On each level, a
    range marks the first and last node that it covers, and an interval looks up its ancestor.
    """
    sweep = prepare_ordered_rows(_explode_endpoints(ranges_df), _SWEEP_ORDER).add(
        number=running_sum("1"), depth=running_sum(f"{_POINT} - _turn")
    )
    endpoints_df = materialize(sweep.rows)
    levels_sql = f"explode(sequence(0, {endpoints_df.count().bit_length()})) AS level"
    first_node = "shiftright(first - 1, level) + 1"
    last_node = "shiftright(beyond, level) - 1"
    nodes_df = (
        endpoints_df.groupBy(PART_NUM, *BOUND_COLUMNS)
        .agg(F.min("number").alias("first"), F.max("number").alias("beyond"))
        .selectExpr("*", levels_sql)
        .where(f"{first_node} <= {last_node}")
        .selectExpr(
            PART_NUM, "level", f"explode(array({first_node}, {last_node})) AS node"
        )
        .groupBy("level", "node")
        .agg(F.min(PART_NUM).alias("lowest"))
    )
    interval_cols = [*_SWEEP_ORDER, "number", "depth"]
    lookups_df = (
        endpoints_df.select(*interval_cols).distinct().selectExpr("*", levels_sql)
    )
    lookups_df = lookups_df.withColumn("node", expr("shiftright(number, level)"))
    return (
        salted_join(lookups_df, nodes_df, ["level", "node"], "left")
        .groupBy(*interval_cols)
        .agg(F.min("lowest").alias("lowest"))
        .selectExpr(*_SWEEP_ORDER, "struct(number, depth, lowest) AS _stretch")
    )


def compute_extent_usage(df: DataFrame, extents_df: DataFrame) -> DataFrame:
    """Count the rows and used blocks in each extent, and per file those outside all extents.

    An extent's counts are the difference between the prefix sums at its two endpoints, which is
    correct even when extents overlap.
    """
    block_counts_df = (
        df.groupBy("file_no", "block_no")
        .agg(count("*").alias("held"))
        .selectExpr("*", "1 AS used", "0 AS opens")
    )
    endpoints_df = extents_df.selectExpr(
        "file_no",
        "block_id",
        "blocks",
        "0L AS held",
        "0 AS used",
        "stack(2, block_id, 1, block_id + greatest(blocks, 0), -1) AS (block_no, opens)",
    )
    events_df = materialize(
        endpoints_df.unionByName(block_counts_df, allowMissingColumns=True)
    )
    sweep = prepare_ordered_rows(events_df, ["block_no", "used"], ["file_no"]).add(
        held_so_far=running_sum("held"),
        used_so_far=running_sum("used"),
        depth=running_sum("opens"),
    )
    return (
        sweep.rows.where("opens <> 0 OR depth = 0")
        .groupBy("file_no", "block_id", "blocks")
        .agg(
            expr("sum(held - opens * held_so_far) AS n_rows"),
            expr("sum(used - opens * used_so_far) AS used_blocks"),
        )
    )


def compute_extent_coverage(
    extents_df: DataFrame, ranges_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Return each extent's ``blocks`` and flag whether it is fully covered by no range in its
    group (``missed``) or by more than one (``doubled``).

    Of the ranges that start at or before an extent, only the two with the highest ends matter.
    """
    range_starts_df = ranges_df.selectExpr(
        *by,
        "lo_file AS file_no",
        "lo_block AS block_no",
        f"{_OPEN} AS _turn",
        f"{_RANGE_END_SQL} AS last",
        PART_NUM,
    )
    lookups_df = extents_df.selectExpr(
        *by,
        "file_no",
        "block_id AS block_no",
        f"{_POINT} AS _turn",
        "struct(file_no, block_id + (blocks - 1) AS block_no) AS last",
        "blocks",
    )
    events_df = range_starts_df.unionByName(lookups_df, allowMissingColumns=True)
    is_range = f"_turn = {_OPEN}"
    second_end_sql = (
        f"IF({is_range} AND isnotnull(farthest), least(last, farthest), NULL)"
    )
    sweep = (
        prepare_ordered_rows(events_df, [*_SWEEP_ORDER, PART_NUM], by)
        .add(farthest=max_before(f"IF({is_range}, last, NULL)"))
        .add(second_farthest=running_max(second_end_sql))
    )
    return sweep.rows.where(f"_turn = {_POINT}").selectExpr(
        *by,
        "blocks",
        "(farthest >= last) IS NOT TRUE AS missed",
        "(second_farthest >= last) IS TRUE AS doubled",
    )


def find_overlapping_ranges(ranges_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return each pair of overlapping ranges within a group, along with their intersection.

    With ranges ranked by start address, a range overlaps exactly those later ranges that start
    before it ends, and these have consecutive ranks. The cost therefore scales with the number of
    overlaps, and a group without any needs only the sweep.
    """
    sweep = prepare_ordered_rows(
        _explode_endpoints(ranges_df.select(*by, PART_NUM, *BOUND_COLUMNS)),
        [*_SWEEP_ORDER, PART_NUM],
        by,
    )
    ranked_df = (
        sweep.add(opened=running_sum(f"INT(_turn = {_OPEN})"))
        .rows.groupBy(*by, PART_NUM, *BOUND_COLUMNS)
        .agg(F.min("opened").alias("rank"), F.max("opened").alias("reach"))
    )
    range_sql = f"struct({PART_NUM}, {_RANGE_START_SQL} AS lo, {_RANGE_END_SQL} AS hi, rank, reach)"
    chunks_sql = (
        f"sequence((rank + 1) div {_RANKS_PER_CHUNK}, reach div {_RANKS_PER_CHUNK})"
    )
    earlier_df = ranked_df.where("reach > rank").selectExpr(
        *by, f"{range_sql} AS a", f"explode({chunks_sql}) AS chunk"
    )
    later_df = ranked_df.selectExpr(
        *by, f"{range_sql} AS b", f"rank div {_RANKS_PER_CHUNK} AS chunk"
    )
    return (
        earlier_df.join(later_df, [*by, "chunk"])
        .where("b.rank > a.rank AND b.rank <= a.reach")
        .selectExpr(
            *by,
            "least(a.part_num, b.part_num) AS part_a",
            "greatest(a.part_num, b.part_num) AS part_b",
            "b.lo.file_no AS from_file",
            "b.lo.block_no AS from_block",
            "least(a.hi, b.hi).file_no AS to_file",
            "least(a.hi, b.hi).block_no AS to_block",
            "a.lo = b.lo AND a.hi = b.hi AS identical",
        )
    )
