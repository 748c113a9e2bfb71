"""Greedily pack ordered rows into capacity-bounded slices, in parallel even for skewed groups.

A slice boundary depends on all preceding rows, but the only state that a zone (a contiguous range
of rows) needs from them is the remaining capacity of the open slice. Each zone of a hot group
therefore precomputes its result for every possible remaining capacity. A short sequential pass over
these summaries gives each zone its initial state, and all zones then assign slice numbers in
parallel. A summary has one entry per row that fits in a slice, so this approach suits capacities of
up to a few thousand rows.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import asc_nulls_last, broadcast, lit, row_number, struct
from pyspark.sql.types import IntegerType, StructField, StructType

from sliceload.functions.names import PART_NUM
from sliceload.functions.sql import quoted
from sliceload.operators.ordered import ZONE, prepare_ordered_rows

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SUMMARY_SCHEMA = "needs array<bigint>, opened array<bigint>, room array<bigint>"
_ZONE_START_SCHEMA = "_slices bigint, _room bigint"


def pack_by_capacity(
    df: DataFrame,
    order_by: Sequence[str],
    weight: str,
    capacity: int,
    group_by: Sequence[str],
) -> DataFrame:
    """Add ``part_num`` by next-fit packing: a row goes in the open slice if it fits, else a new one.

    This minimizes the number of contiguous slices. A row that exceeds the capacity gets its own
    slice, and rows without a positive weight are dropped. The ordering must have no ties.
    """
    if capacity < 1:
        raise ValueError(f"the capacity must be at least 1, not {capacity}")
    ordered = prepare_ordered_rows(
        df.where(f"{quoted(weight)} > 0"), order_by, group_by
    )
    sort_cols = [asc_nulls_last(quoted(name)) for name in order_by]

    def with_position(zoned_df: DataFrame) -> DataFrame:
        zoned_df = zoned_df.select(
            *map(quoted, df.columns), struct(*group_by).alias("_key"), ZONE
        )
        position = row_number().over(
            Window.partitionBy("_key", ZONE).orderBy(*sort_cols)
        )
        return zoned_df.withColumn("_position", position)

    numbered_df = with_position(ordered.zoned)
    if ordered.skew.lanes:
        hot_df = with_position(ordered.zoned.where(ordered.skew.is_hot("_group")))
        starts_df = broadcast(_compute_zone_starts(hot_df, weight, capacity))
        numbered_df = numbered_df.join(starts_df, ["_key", ZONE], "left").fillna(
            0, ["_slices", "_room"]
        )
    else:
        numbered_df = numbered_df.withColumns({"_slices": lit(0), "_room": lit(0)})

    schema = StructType([*numbered_df.schema, StructField(PART_NUM, IntegerType())])
    packed_df = numbered_df.sortWithinPartitions("_key", ZONE, "_position").mapInArrow(
        partial(_number_slices, weight, capacity), schema
    )
    return packed_df.select(*map(quoted, df.columns), PART_NUM)


def _compute_zone_starts(hot_df: DataFrame, weight: str, capacity: int) -> DataFrame:
    """Return each zone's preceding slice count and the capacity remaining in the open slice.

    The result has at most a few rows per salt bucket.
    """
    zone_ddl = hot_df.select("_key", ZONE).schema.toDDL()
    return (
        hot_df.select("_key", ZONE, "_position", quoted(weight))
        .groupBy("_key", ZONE)
        .applyInArrow(
            lambda table: _summarize_zone(table, weight, capacity),
            f"{zone_ddl}, {_SUMMARY_SCHEMA}",
        )
        .groupBy("_key")
        .applyInArrow(_chain_zone_summaries, f"{zone_ddl}, {_ZONE_START_SCHEMA}")
    )


def _summarize_zone(table: pa.Table, weight: str, capacity: int) -> pa.Table:
    """Precompute a zone's result for each number ``i`` of leading rows an open slice could take.

    ``needs`` is the capacity those rows require, ``opened`` is the number of new slices for the
    remaining rows, and ``room`` is the capacity left in the last new slice.
    """
    prefix_sums = np.concatenate(
        [[0], np.cumsum(table.sort_by("_position")[weight].to_numpy())]
    )
    num_rows = table.num_rows
    fit_ends = np.searchsorted(prefix_sums, prefix_sums + capacity, side="right") - 1
    next_starts = np.maximum(fit_ends, np.arange(1, num_rows + 2)).tolist()
    slice_counts = [0] * (num_rows + 1)
    remaining = (capacity - (prefix_sums[-1] - prefix_sums)).tolist()
    for i in reversed(range(num_rows)):
        slice_counts[i] = slice_counts[next_starts[i]] + 1
        if next_starts[i] < num_rows:
            remaining[i] = remaining[next_starts[i]]

    summary = table.select(["_key", ZONE]).slice(0, 1)
    for name, values in {
        "needs": prefix_sums,
        "opened": slice_counts,
        "room": remaining,
    }.items():
        entries = pa.array([values[: fit_ends[0] + 1]], pa.list_(pa.int64()))
        summary = summary.append_column(name, entries)
    return summary


def _chain_zone_summaries(summaries: pa.Table) -> pa.Table:
    """Scan one group's summaries in zone order to compute each zone's initial state."""
    summaries = summaries.sort_by(ZONE)
    slice_offsets, remaining = [0], [0]
    zones = zip(summaries["needs"], summaries["opened"], summaries["room"], strict=True)
    for prefix_sums, slice_counts, end_remaining in zones:
        num_fit = max(
            int(
                np.searchsorted(
                    prefix_sums.values.to_numpy(), remaining[-1], side="right"
                )
            )
            - 1,
            0,
        )
        new_slices = slice_counts[num_fit].as_py()
        slice_offsets.append(slice_offsets[-1] + new_slices)
        remaining.append(
            end_remaining[num_fit].as_py()
            if new_slices
            else remaining[-1] - prefix_sums[num_fit].as_py()
        )
    starts = summaries.select(["_key", ZONE])
    return starts.append_column("_slices", [slice_offsets[:-1]]).append_column(
        "_room", [remaining[:-1]]
    )


def _number_slices(
    weight: str, capacity: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Assign slice numbers to a sorted partition, in constant memory and one iteration per slice."""
    slice_num = remaining = 0
    for batch in batches:
        inputs = batch.select(["_position", "_slices", "_room", weight])
        positions, slice_offsets, initial_remaining, weights = (
            c.to_numpy() for c in inputs.columns
        )
        prefix_sums = np.concatenate([[0], np.cumsum(weights)])
        part_nums = np.empty(len(batch), np.int32)
        start = 0
        for zone_end in [*np.flatnonzero(positions == 1), len(batch)]:
            while start < zone_end:
                if positions[start] == 1:
                    slice_num = slice_offsets[start]
                    remaining = initial_remaining[start]
                if weights[start] > remaining:
                    slice_num, remaining = slice_num + 1, capacity
                fit_end = (
                    prefix_sums.searchsorted(
                        prefix_sums[start] + remaining, side="right"
                    )
                    - 1
                )
                end = min(max(fit_end, start + 1), zone_end)
                part_nums[start:end] = slice_num
                remaining = remaining - (prefix_sums[end] - prefix_sums[start])
                start = end
        yield batch.append_column(PART_NUM, pa.array(part_nums))
