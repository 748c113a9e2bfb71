"""Skew-tolerant running aggregates over ordered groups of any size.

A window function sends each group to a single task. Here, a group too large for one task is
range-partitioned into *zones*, with boundaries taken from a sample. The window runs within each
zone, and the other zones' contributions (the carry-in) are joined from a table with one row per
zone of a hot group. The rows are shuffled once either way, and the result does not depend on the
boundaries::

    prepare_ordered_rows(df, ["read_at"], by=["account_id"]).add(cum=running_sum("quantity")).rows
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, replace
from enum import Enum

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, broadcast, expr, lit

from sliceload.functions.sql import quoted
from sliceload.operators.search import CutPoint, to_cut_strings, with_cut_rank
from sliceload.operators.skew import (
    SkewProfile,
    key_hash_sql,
    salt_sql,
    sample_rate,
    estimate_skew_from_sample,
)

ZONE = "_zone"

_SAMPLES_PER_ZONE = 16
_SEED = 23


class _WindowFrame(Enum):
    THROUGH = "RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
    BEFORE = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    GROUP = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


@dataclass(frozen=True)
class WindowAggregate:
    """An aggregate of the SQL expression ``value`` over a window frame within a row's group."""

    function: str
    value: str
    frame: _WindowFrame

    def merged(self, carry_sql: str, local_sql: str) -> str:
        """Build SQL that merges the carry-in from other zones with the zone-local aggregate."""
        if self.frame is _WindowFrame.GROUP:
            return f"coalesce({carry_sql}, {local_sql})"
        if self.function == "max":
            return f"greatest({carry_sql}, {local_sql})"
        return f"coalesce({carry_sql} + {local_sql}, {carry_sql}, {local_sql})"


def running_sum(value: str) -> WindowAggregate:
    """Return the cumulative sum through the current row, including ties."""
    return WindowAggregate("sum", value, _WindowFrame.THROUGH)


def running_max(value: str) -> WindowAggregate:
    """Return the cumulative maximum through the current row, including ties."""
    return WindowAggregate("max", value, _WindowFrame.THROUGH)


def max_before(value: str) -> WindowAggregate:
    """Return the maximum over the preceding rows. The ordering must have no ties.

    For a struct that starts with the ordering columns, this gives the previous row, like ``lag``.
    """
    return WindowAggregate("max", value, _WindowFrame.BEFORE)


def group_sum(value: str) -> WindowAggregate:
    return WindowAggregate("sum", value, _WindowFrame.GROUP)


def group_max(value: str) -> WindowAggregate:
    return WindowAggregate("max", value, _WindowFrame.GROUP)


@dataclass(frozen=True)
class OrderedRows:
    """Rows prepared for running aggregates. Successive ``add`` calls share one shuffle."""

    zoned: DataFrame
    by: tuple[str, ...]
    order_by: tuple[str, ...]
    skew: SkewProfile

    @property
    def rows(self) -> DataFrame:
        return self.zoned.drop("_group", ZONE, "_tied", "_tie_lane")

    def add(self, **aggregates: WindowAggregate) -> OrderedRows:
        """Add one column per aggregate, named after its keyword."""
        zoned_df = self.zoned
        if not self.skew.lanes:
            window_exprs = {
                name: self._window(agg, self.by) for name, agg in aggregates.items()
            }
            return replace(
                self, zoned=zoned_df.withColumns(_parse_expressions(window_exprs))
            )

        partition_cols = ("_group", *self.by, ZONE, "_tie_lane")
        local_exprs = {
            f"_local_{name}": self._window(agg, partition_cols)
            for name, agg in aggregates.items()
        }
        merged_exprs = {
            name: agg.merged(f"_carried_{name}", f"IF(_tied, NULL, _local_{name})")
            for name, agg in aggregates.items()
        }
        join_condition = " AND ".join(
            f"{quoted(name)} <=> _zone_key{i}"
            for i, name in enumerate((*self.by, ZONE))
        )
        carry_df = self._carried(aggregates)
        return replace(
            self,
            zoned=zoned_df.withColumns(_parse_expressions(local_exprs))
            .join(broadcast(carry_df), expr(join_condition), "left")
            .withColumns(_parse_expressions(merged_exprs))
            .drop(*local_exprs, *carry_df.columns),
        )

    def _window(self, agg: WindowAggregate, partition_by: Sequence[str]) -> str:
        agg_sql = f"{agg.function}({agg.value})"
        return _window_sql(agg_sql, partition_by, self.order_by, agg.frame)

    def _carried(self, aggregates: dict[str, WindowAggregate]) -> DataFrame:
        """Compute the carry-in for each zone of a hot group.

        The result has only a few rows per salt bucket, so it is safe to broadcast.
        """
        zone_totals_df = (
            self.zoned.where(self.skew.is_hot("_group"))
            .groupBy(*map(quoted, self.by), ZONE, "_tied")
            .agg(
                *(
                    expr(f"{agg.function}({agg.value}) AS _all_{name}")
                    for name, agg in aggregates.items()
                )
            )
        )
        select_exprs = [
            f"{quoted(name)} AS _zone_key{i}" for i, name in enumerate((*self.by, ZONE))
        ]
        for name, agg in aggregates.items():
            agg_sql = f"{agg.function}(_all_{name})"
            carry_sql = _window_sql(agg_sql, self.by, [ZONE], agg.frame)
            if agg.frame is _WindowFrame.THROUGH:
                preceding_sql = _window_sql(
                    agg_sql, self.by, [ZONE], _WindowFrame.BEFORE
                )
                carry_sql = f"IF(_tied, {carry_sql}, {preceding_sql})"
            select_exprs.append(f"{carry_sql} AS _carried_{name}")
        return zone_totals_df.selectExpr(*select_exprs)


def prepare_ordered_rows(
    df: DataFrame,
    order_by: Sequence[str],
    by: Sequence[str] = (),
    sample_from: DataFrame | None = None,
) -> OrderedRows:
    """Prepare rows for running aggregates per ``by`` group, ascending with nulls last.

    The key columns are sampled eagerly. Pass ``sample_from`` if it is cheaper to scan than ``df``.
    Hot groups are scanned again to compute zone totals, so ``df`` must be deterministic.

    When many rows tie on one sort key, they form their own zone. They all get the same result, so
    that zone needs no window and is salted across many tasks.
    """
    group_hash = expr(key_hash_sql(by))
    sample_source_df = df if sample_from is None else sample_from
    key_cols = ["_group", *order_by]
    skew, sampled_keys = _sample_hot_groups(
        sample_source_df.withColumn("_group", group_hash), key_cols
    )
    if not skew.lanes:
        return OrderedRows(
            df.withColumn(ZONE, lit(0)), tuple(by), tuple(order_by), skew
        )

    cuts = list(dict.fromkeys(sampled_keys[_SAMPLES_PER_ZONE::_SAMPLES_PER_ZONE]))
    zoned_df = with_cut_rank(
        df.withColumn("_group", group_hash), key_cols, cuts, ZONE, on_cut="_tied"
    )
    num_tie_salts = max(Counter(sampled_keys).values(), default=0) // _SAMPLES_PER_ZONE
    if num_tie_salts > 1:
        partition_exprs = {
            ZONE: f"2 * {ZONE} - INT(_tied)",
            "_tie_lane": salt_sql(df, f"IF(_tied, {num_tie_salts}, 1)"),
        }
    else:
        partition_exprs = {"_tied": "false", "_tie_lane": "0"}
    return OrderedRows(
        zoned_df.withColumns(_parse_expressions(partition_exprs)),
        tuple(by),
        tuple(order_by),
        skew,
    )


def _sample_hot_groups(
    df: DataFrame, key_cols: Sequence[str]
) -> tuple[SkewProfile, list[CutPoint]]:
    """Detect hot groups and sample a fixed number of sorted keys per salt bucket, in one scan."""
    rate = sample_rate(df.sparkSession)
    sample_df = df.select(*map(quoted, key_cols)).sample(rate, _SEED).persist()
    try:
        skew = estimate_skew_from_sample(sample_df.select("_group"))
        if not skew.lanes:
            return skew, []
        hot_sample_df = (
            sample_df.where(skew.is_hot("_group"))
            .sample(min(1.0, _SAMPLES_PER_ZONE / skew.lane_rows / rate), -_SEED)
            .orderBy(*(asc_nulls_last(quoted(name)) for name in key_cols))
            .limit(2 * _SAMPLES_PER_ZONE * sum(skew.lanes.values()))
            .select(*to_cut_strings(key_cols))
        )
        return skew, [tuple(row) for row in hot_sample_df.collect()]
    finally:
        sample_df.unpersist()


def _window_sql(
    agg_sql: str,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    frame: _WindowFrame,
) -> str:
    partition_clause = (
        f"PARTITION BY {', '.join(map(quoted, partition_by))}" if partition_by else ""
    )
    order_sql = ", ".join(f"{quoted(name)} NULLS LAST" for name in order_by)
    return f"{agg_sql} OVER ({partition_clause} ORDER BY {order_sql} {frame.value})"


def _parse_expressions(expressions: dict[str, str]) -> dict:
    return {name: expr(sql) for name, sql in expressions.items()}
