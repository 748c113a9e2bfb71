"""Keyed merge-on-read tables that store only the changes from each streaming micro-batch."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count, expr, lit, max_by, struct

from sliceload.operators.skew import salted_join
from sliceload.sinks.target import Target, build_partition_filter

LAYER = "layer"

# Number of layers in one tier that are compacted into a single layer of the next tier.
FAN_IN = 8

# Broadcasting this many keys takes tens of megabytes; larger key sets use a shuffle join.
MAX_BROADCAST_KEYS = 1_000_000

_MAX_SPANS = 64

MergeFunction = Callable[[DataFrame], DataFrame]


class LayerStore(Target):
    partitioning = f"{LAYER} int"


def latest(key: Sequence[str], version: Sequence[str]) -> MergeFunction:
    """Return a merge function that deduplicates by key, keeping the highest version."""

    def deduplicate(rows: DataFrame) -> DataFrame:
        value_struct = struct(*(name for name in rows.columns if name not in key))
        latest_df = rows.groupBy(*key).agg(
            max_by(value_struct, struct(*version)).alias("_latest")
        )
        return latest_df.select(*key, "_latest.*").select(*rows.columns)

    return deduplicate


class BatchKeyFilter:
    """Filters stored rows to the keys present in a batch. The key column must not contain nulls.

    Keys are grouped into one min/max range per value of the ``neighbourhood`` expression, such as
    a day. Scans skip the data between ranges, so a single late-arriving event does not force a
    read of all the history since that event.
    """

    def __init__(self, batch_df: DataFrame, key_column: str, neighbourhood: str):
        self._column = key_column
        self._keys = batch_df.select(key_column).distinct()
        bound_exprs = (
            expr(f"STRING({agg_name}({key_column}))") for agg_name in ("min", "max")
        )
        agg_exprs = [*bound_exprs, count("*")]
        ranges_df = (
            self._keys.groupBy(expr(neighbourhood).alias("near"))
            .agg(*agg_exprs)
            .drop("near")
        )
        if len(key_ranges := ranges_df.take(_MAX_SPANS + 1)) > _MAX_SPANS:
            key_ranges = self._keys.agg(*agg_exprs).collect()
        self._n_keys = sum(n_keys for _, _, n_keys in key_ranges)
        range_predicates = (
            col(key_column).between(lower, upper) for lower, upper, _ in key_ranges
        )
        self._within = reduce(or_, range_predicates, lit(False))

    def pick(self, rows: DataFrame) -> DataFrame:
        in_range_df = rows.where(self._within)
        if self._n_keys <= MAX_BROADCAST_KEYS:
            matched_df = in_range_df.join(
                broadcast(self._keys), self._column, "left_semi"
            )
        else:
            matched_df = salted_join(
                in_range_df, self._keys, [self._column], "left_semi"
            )
        return matched_df.select(*rows.columns)


@dataclass(frozen=True)
class LayeredTable:
    """A table with one partition, or *layer*, per batch. Reads apply ``merge`` across all layers.

    ``merge`` must be associative and idempotent. Compaction is tiered: eight layers are merged
    into one, then eight of those, and so on. Each row is therefore rewritten a logarithmic number
    of times, readers scan few layers, and an interruption at any point is safe.
    """

    table: LayerStore
    merge: MergeFunction

    def read(self, keys: BatchKeyFilter | None = None) -> DataFrame:
        rows = self.table.read().drop(LAYER)
        return self.merge(keys.pick(rows) if keys else rows)

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Commit a batch atomically, unless a previous attempt already committed it."""
        layers = self.table.partitions()
        if batch_id not in layers:
            self._compact(layers, batch_id)
            self._write(rows, batch_id)

    def _compact(self, layers: set[int], batch_id: int) -> None:
        """Merge the layers in the compaction window that ends just before ``batch_id``."""
        window_size = 1
        while batch_id and batch_id % (window_size * FAN_IN) == 0:
            window_size *= FAN_IN
        layers_to_merge = sorted(
            layer for layer in layers if batch_id - window_size <= layer < batch_id
        )
        if len(layers_to_merge) > 1:
            self._write(
                self.table.read()
                .where(build_partition_filter(layers_to_merge, LAYER))
                .drop(LAYER),
                layers_to_merge[-1],
            )
            self.table.drop(layers_to_merge[:-1])

    def _write(self, rows: DataFrame, layer: int) -> None:
        """Merge and write a layer, sorted by the first column to enable data skipping."""
        columns = self.table.schema.names[:-1]
        merged_df = self.merge(rows.select(*columns)).sortWithinPartitions(columns[0])
        self.table.swap_in(self.table.stage_partition(merged_df, layer), [layer])
