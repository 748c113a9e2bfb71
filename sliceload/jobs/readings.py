"""Source, filter and split definitions shared by the meter readings jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, expr

from sliceload.functions.names import PART_NUM
from sliceload.plans.splits import SplitStrategy, split_by_extents
from sliceload.sinks.target import Target
from sliceload.sources.links import FolderLink, Source
from sliceload.sources.tables import read_table
from sliceload.workspace import Workspace

READINGS = "GRID.METER_READINGS"

# Predicate for the readings that belong in the readings_copy target.
BILLABLE = "channel = 'manual' OR quantity > 0"

# Meter dials have at most nine digits, so a longer value is a data entry error.
DIAL_DIGITS = {"dial_text": 9}

BLOCK_ADDRESS = ("file_no", "block_no")
ROW_ADDRESS = (*BLOCK_ADDRESS, "slot_no")


def build_readings_link(spark: SparkSession, data_dir: str) -> FolderLink:
    return FolderLink(spark, data_dir, {READINGS: "meter_readings"})


def open_readings_source(spark: SparkSession, data_dir: str) -> Source:
    return build_readings_link(spark, data_dir).open(READINGS)


def build_extent_split(spark: SparkSession, data_dir: str) -> SplitStrategy:
    return split_by_extents(
        read_table(spark, data_dir, "storage_extents"), BLOCK_ADDRESS
    )


def init_existing_target(workspace: Workspace, data_dir: str) -> Target:
    """Create a target seeded with ``readings_copy``, the output of the previous load."""
    return workspace.target_holding(
        read_table(workspace.spark, data_dir, "readings_copy")
    )


def summarize_partitions(df: DataFrame, *agg_exprs: str) -> DataFrame:
    """Return ``n_rows`` and the given SQL aggregates for each non-empty partition."""
    return df.groupBy(PART_NUM).agg(count("*").alias("n_rows"), *map(expr, agg_exprs))


def summarize_charges(df: DataFrame) -> DataFrame:
    return summarize_partitions(df, "sum(charge) AS charge_sum")


def compare_partitions(
    before_df: DataFrame, after_df: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Compare ``old_rows`` in ``before_df`` with the charge summary of ``after_df``, per partition in either."""
    return (
        before_df.unionByName(summarize_charges(after_df), allowMissingColumns=True)
        .groupBy(PART_NUM)
        .agg(
            *extra_aggs,
            expr("coalesce(max(old_rows), 0) AS old_rows"),
            expr("coalesce(max(n_rows), 0) AS n_rows"),
            expr("max(charge_sum) AS charge_sum"),
        )
    )
