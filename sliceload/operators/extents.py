"""Plan address ranges from storage catalog metadata, without scanning the tables.

An *extent* is a run of ``blocks`` contiguous blocks starting at address ``(file_no, block_id)``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, struct

from sliceload.functions.names import PART_NUM
from sliceload.operators.buckets import (
    DEFAULT_SLICES,
    compute_bucket_bounds,
    plan_ranges,
)
from sliceload.operators.skew import salted_join

TABLE = ("owner", "segment_name")
ADDRESS_COLUMNS = ("file_no", "block_id")
BOUND_COLUMNS = ("lo_file", "lo_block", "hi_file", "hi_block")

_EXTENT_START_SQL = "struct(file_no AS lo_file, block_id AS lo_block)"
_EXTENT_END_SQL = "struct(file_no AS hi_file, block_id + (blocks - 1) AS hi_block)"


def filter_segment_extents(extents_df: DataFrame, table_name: str) -> DataFrame:
    """Return the extents for a qualified table name, which may be given in any case."""
    owner, _, segment_name = table_name.upper().partition(".")
    return extents_df.where(
        (col("owner") == owner) & (col("segment_name") == segment_name)
    )


def filter_table_extents(extents_df: DataFrame) -> DataFrame:
    """Return non-empty extents, excluding indexes, which may share their table's name."""
    table_extents_df = extents_df.where("blocks > 0 AND segment_type <> 'INDEX'")
    return table_extents_df.select(*TABLE, *ADDRESS_COLUMNS, "blocks")


def plan_address_ranges(
    extents_df: DataFrame, n: int = DEFAULT_SLICES, by: Sequence[str] = TABLE
) -> DataFrame:
    """Split each group of extents into at most ``n`` ranges with inclusive address bounds."""
    ranges_df = plan_ranges(
        extents_df,
        ADDRESS_COLUMNS,
        expr(_EXTENT_START_SQL),
        expr(_EXTENT_END_SQL),
        "blocks",
        n,
        by,
    )
    return ranges_df.select(*by, PART_NUM, "grp", "lo.*", "hi.*", "weight")


def compute_slice_bounds(extents_df: DataFrame, by: Sequence[str] = TABLE) -> DataFrame:
    """Return the inclusive address bounds and weight of the extents in each ``part_num``."""
    bucketed_df = extents_df.withColumnRenamed(PART_NUM, "grp")
    ranges_df = compute_bucket_bounds(
        bucketed_df,
        ADDRESS_COLUMNS,
        expr(_EXTENT_START_SQL),
        expr(_EXTENT_END_SQL),
        "blocks",
        by,
    )
    return ranges_df.selectExpr(*by, f"grp AS {PART_NUM}", "lo.*", "hi.*", "weight")


def plan_object_ranges(
    extents_df: DataFrame, objects_df: DataFrame, n: int = DEFAULT_SLICES
) -> DataFrame:
    """Plan address ranges for every table and table partition that has its own storage.

    Addresses are only meaningful within one storage object, so each is planned separately.
    The join key is a struct of the segment columns, so null partition names compare equal.
    """
    table_types = ("TABLE", "TABLE PARTITION")
    segment_cols = (*TABLE, "partition_name", "segment_type")
    ranges_df = plan_address_ranges(
        extents_df.where(col("segment_type").isin(*table_types)), n, segment_cols
    )
    stored_objects_df = (
        objects_df.where(
            col("object_type").isin(*table_types) & col("data_object_id").isNotNull()
        )
        .withColumnsRenamed(
            {
                "object_name": "segment_name",
                "subobject_name": "partition_name",
                "object_type": "segment_type",
            }
        )
        .select("object_id", "data_object_id", struct(*segment_cols).alias("segment"))
    )
    joined_df = salted_join(
        stored_objects_df,
        ranges_df.withColumn("segment", struct(*segment_cols)),
        ["segment"],
    )
    return joined_df.select(
        "object_id", PART_NUM, "data_object_id", *BOUND_COLUMNS, "weight"
    )
