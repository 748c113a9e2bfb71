"""Strategies for splitting a source into slices.

A split strategy builds a plan from a source and a slice count. Most first scan the key column once
to profile the source as ordered, weighted *units*, then assign those to buckets by cumulative weight.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, lit, when
from pyspark.sql.types import DatetimeType, IntegralType, StringType

from sliceload.functions.numbers import assign_bucket
from sliceload.functions.sql import quoted
from sliceload.operators.buckets import with_cumulative_weight
from sliceload.operators.extents import ADDRESS_COLUMNS, TABLE, filter_segment_extents
from sliceload.operators.profiling import approximate_cuts
from sliceload.operators.search import CutPoint, to_cut_strings
from sliceload.operators.shaping import find_fields
from sliceload.operators.slicing import ComputedPlan, RangePlan, SlicePlan
from sliceload.sources.links import UNIT_WEIGHT, Source
from sliceload.storage import materialize

SplitStrategy = Callable[[Source, int], SlicePlan]

_TO_DATE_SQL = "CAST({0} AS DATE)"


def split_by_extents(
    extents_df: DataFrame, address_columns: Sequence[str] = ("file_no", "block_no")
) -> SplitStrategy:
    """Split on storage addresses, weighting extents by block count. Reads no source rows."""

    def build_plan(source: Source, num_slices: int) -> RangePlan:
        find_fields(source.rows.schema, address_columns, "source")
        units_df = filter_segment_extents(extents_df.where("blocks > 0"), source.name)
        order_columns = _unit_key(address_columns)
        units_df = units_df.select(*TABLE, *ADDRESS_COLUMNS, "blocks").toDF(
            *TABLE, *order_columns, UNIT_WEIGHT
        )
        weighted_df = with_cumulative_weight(
            units_df, order_columns, UNIT_WEIGHT, TABLE
        )
        return replace(
            _build_range_plan(weighted_df, address_columns, num_slices),
            has_default=False,
        )

    return build_plan


def by_blocks(column: str, width: int = 64) -> SplitStrategy:
    """Split an integer column between blocks of ``width`` consecutive values.

    Database sources return all block counts over a single connection, so use wide blocks for them.
    """
    return _split_by_units(
        column, f"{{0}} - MOD(MOD({{0}}, {width}) + {width}, {width})"
    )


def by_days(column: str) -> SplitStrategy:
    """Split a date or timestamp column on calendar day boundaries."""
    return _split_by_units(column, _TO_DATE_SQL)


def by_prefix(column: str, length: int = 3) -> SplitStrategy:
    """Split a string column by its prefix of ``length`` code points."""
    return scattered(_split_by_units(column, f"SUBSTRING({{0}}, 1, {length})"))


def by_quantiles(column: str) -> SplitStrategy:
    """Split a numeric or datetime column at approximate quantiles.

    This is the cheapest strategy for a very large table with a high-cardinality key, since no
    profile is shuffled or materialized. Cut points may vary slightly between runs.
    """

    def build_plan(source: Source, num_slices: int) -> RangePlan:
        find_fields(source.rows.schema, [column], "source")
        cuts_df = approximate_cuts(
            source.rows, column, num_slices, accuracy=max(2_000, 20 * num_slices)
        )
        cuts = sorted(
            cuts_df.select("cut_no", "n_rows", *to_cut_strings(["cut_key"])).collect()
        )
        total_rows = (
            cuts[0].n_rows
            if cuts
            else source.rows.select(count(quoted(column))).first()[0]
        )
        row_offsets: dict[CutPoint, int] = {}
        for cut in cuts:
            row_offsets.setdefault(
                (cut.cut_key,), total_rows * cut.cut_no // num_slices
            )
        return RangePlan(
            (column,),
            tuple(row_offsets),
            _consecutive_differences([0, *row_offsets.values(), total_rows]),
        )

    return build_plan


def by_column(column: str) -> SplitStrategy:
    """Split on a column, choosing the strategy from its data type."""

    def build_plan(source: Source, num_slices: int) -> SlicePlan:
        (field,) = find_fields(source.rows.schema, [column], "source")
        factories_by_type = {
            IntegralType: by_blocks,
            DatetimeType: by_days,
            StringType: by_prefix,
        }
        for data_type, strategy_factory in factories_by_type.items():
            if isinstance(field.dataType, data_type):
                return strategy_factory(column)(source, num_slices)
        return _split_by_units(column, "{0}")(source, num_slices)

    return build_plan


def split_by_values(*key_columns: str) -> SplitStrategy:
    """Split between distinct values of a composite key. Each source is profiled only once."""
    profile_cache: dict[str, DataFrame] = {}

    def build_plan(source: Source, num_slices: int) -> RangePlan:
        if source.name not in profile_cache:
            find_fields(source.rows.schema, key_columns, "source")
            grouped = source.rows.where(f"isnotnull({quoted(key_columns[0])})").groupBy(
                *map(quoted, key_columns)
            )
            units_df = grouped.agg(count("*").alias(UNIT_WEIGHT))
            profile_cache[source.name] = materialize(
                _with_cumulative_weight(source, units_df, key_columns)
            )
        return _build_range_plan(profile_cache[source.name], key_columns, num_slices)

    return build_plan


def split_by_skewed_key(
    column: str, time_column: str, hot_keys: list[str] | None = None
) -> SplitStrategy:
    """Split by key, and additionally by day for hot keys that are too large for one slice.

    Pass a precomputed ``find_hot_keys`` result as ``hot_keys`` to avoid an extra scan.
    """

    def build_plan(source: Source, num_slices: int) -> RangePlan:
        _, time_field = find_fields(source.rows.schema, [column, time_column], "source")
        day = expr(_TO_DATE_SQL.format(quoted(time_column))).cast(time_field.dataType)
        resolved_hot_keys = (
            find_hot_keys(source.rows, column, num_slices)
            if hot_keys is None
            else hot_keys
        )
        is_hot_key = col(quoted(column)).cast("string").isin(resolved_hot_keys)
        units_df = (
            source.rows.where(f"isnotnull({quoted(column)})")
            .groupBy(quoted(column), when(is_hot_key, day).alias("_hot_day"))
            .agg(F.min(day).alias(time_column), count("*").alias(UNIT_WEIGHT))
        )
        key_columns = [column, time_column]
        return _build_range_plan(
            _with_cumulative_weight(source, units_df, key_columns),
            key_columns,
            num_slices,
        )

    return scattered(build_plan)


def find_hot_keys(df: DataFrame, column: str, num_slices: int) -> list[str]:
    """Return the keys that each account for over ``1/num_slices`` of the rows with a non-null key.

    Keys are returned as strings, and there are always fewer than ``num_slices`` of them.
    """
    counts_df = df.where(f"isnotnull({quoted(column)})").groupBy(quoted(column)).count()
    top_keys_df = (
        counts_df.toDF("key", "n")
        .rollup("key")
        .agg(F.sum("n").alias("n"))
        .orderBy(desc("n"))
        .limit(num_slices + 1)
        .select(*to_cut_strings(["key"]), "n")
    )
    row_counts = dict(top_keys_df.collect())
    total_rows = row_counts.pop(None, 0)
    return [
        key
        for key, row_count in row_counts.items()
        if row_count * num_slices > total_rows
    ]


def split_by_hash(*columns: str) -> SplitStrategy:
    """Hash-partition rows on the given columns (all by default). Requires no key or profiling."""

    def build_plan(source: Source, num_slices: int) -> ComputedPlan:
        fields = find_fields(
            source.rows.schema, columns or source.rows.columns, "source"
        )
        return source.hash_plan(fields, num_slices)

    return build_plan


def build_month_plan(column: str) -> ComputedPlan:
    """Build a plan with one slice per month of the year. Nulls go to the default partition."""
    return ComputedPlan(f"coalesce(month({quoted(column)}), 0)", 12)


def scattered(strategy: SplitStrategy) -> SplitStrategy:
    """Wrap a strategy to indicate that the source is not physically ordered by the split key.

    This is assumed for strings, skewed keys and hashes. IDs, timestamps and storage addresses
    are usually stored in ascending order.
    """
    return lambda source, num_slices: replace(
        strategy(source, num_slices), scattered=True
    )


def split_by_plan(plan: SlicePlan) -> SplitStrategy:
    """Return a strategy that reuses an existing plan."""
    return lambda source, num_slices: plan


def _split_by_units(column: str, unit_start_template: str) -> SplitStrategy:
    def build_plan(source: Source, num_slices: int) -> RangePlan:
        return _build_range_plan(
            _with_cumulative_weight(
                source, source.units(column, unit_start_template), [column]
            ),
            [column],
            num_slices,
        )

    return build_plan


def _unit_key(key_columns: Sequence[str]) -> list[str]:
    """Return key column aliases that cannot collide with the columns added to the units."""
    return [f"_key{i}" for i in range(len(key_columns))]


def _with_cumulative_weight(
    source: Source, units_df: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Add cumulative weights, materializing the units first so the source is scanned only once."""
    units_df = units_df.select(lit(source.name), *map(quoted, key_columns), UNIT_WEIGHT)
    materialized_df = materialize(
        units_df.toDF("source", *_unit_key(key_columns), UNIT_WEIGHT)
    )
    return with_cumulative_weight(
        materialized_df, _unit_key(key_columns), UNIT_WEIGHT, ["source"]
    )


def _build_range_plan(
    units_df: DataFrame, key_columns: Sequence[str], num_slices: int
) -> RangePlan:
    """Build a range plan by bucketing one table's distinct units on their cumulative weight.

    A slice starts at each unit whose bucket differs from that of the previous unit. Only these
    boundary units are collected to the driver. Empty input produces a single empty slice.
    """
    offset_sql = f"cum - {UNIT_WEIGHT}"
    is_slice_start = expr(f"{offset_sql} = 0") | (
        assign_bucket(offset_sql, "total", num_slices)
        < assign_bucket("cum", "total", num_slices)
    )
    starts_df = units_df.where(is_slice_start).select(
        expr(offset_sql), "total", *to_cut_strings(_unit_key(key_columns))
    )
    starts = sorted(starts_df.collect())
    offsets = [*(start[0] for start in starts), starts[0].total] if starts else [0, 0]
    return RangePlan(
        tuple(key_columns),
        tuple(tuple(start[2:]) for start in starts[1:]),
        _consecutive_differences(offsets),
    )


def _consecutive_differences(offsets: Sequence[int]) -> tuple[int, ...]:
    return tuple(end - start for start, end in pairwise(offsets))
