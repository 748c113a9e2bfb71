"""Jobs that build or evaluate slice plans without copying any data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import octet_length, upper

from sliceload.jobs.readings import READINGS, ROW_ADDRESS
from sliceload.monitoring import runs as history
from sliceload.operators import balance, buckets, extents, intervals, packing, profiling
from sliceload.operators.extents import ADDRESS_COLUMNS, TABLE
from sliceload.sources.tables import read_table, read_tables


def _read_meter_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "meter_readings")


def _read_table_extents(spark: SparkSession, data_dir: str) -> DataFrame:
    return extents.filter_table_extents(read_table(spark, data_dir, "storage_extents"))


def _load_readings_extents(spark: SparkSession, data_dir: str) -> DataFrame:
    return extents.filter_segment_extents(
        read_table(spark, data_dir, "storage_extents"), READINGS
    )


def extent_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the readings in blocks of 1024 IDs, with the row count and note bytes of each block."""
    readings_df = _read_meter_readings(spark, data_dir)
    return profiling.profile_key_blocks(
        readings_df, "reading_id", 1024, note_bytes=octet_length("note")
    )


def running_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the cumulative positive quantity, in time order, and the grand total to each reading."""
    readings_df = _read_meter_readings(spark, data_dir)
    weighted_df = readings_df.selectExpr(
        *ROW_ADDRESS, "read_at", "greatest(quantity, 0) AS weight"
    )
    return buckets.with_cumulative_weight(weighted_df, ["read_at"], "weight").drop(
        "read_at"
    )


def weighted_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each account's readings, in time order, into 16 buckets of roughly equal quantity."""
    readings_df = _read_meter_readings(spark, data_dir).select(
        *ROW_ADDRESS, "account_id", "read_at", "quantity"
    )
    bucketed_df = buckets.assign_weighted_buckets(
        readings_df, ["read_at"], "quantity", 16, ["account_id"]
    )
    return bucketed_df.drop("read_at", "quantity")


def bucket_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each language's documents into 16 ID ranges with roughly equal character counts."""
    documents_df = read_table(spark, data_dir, "documents").select(
        "lang", "doc_id", "n_chars"
    )
    bucketed_df = buckets.assign_weighted_buckets(
        documents_df, ["doc_id"], "n_chars", 16, ["lang"]
    )
    return buckets.compute_bucket_bounds(
        bucketed_df, ["doc_id"], "doc_id", "doc_id", "n_chars", ["lang"]
    )


def plan_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the readings into at most 16 address ranges using only extent metadata."""
    return extents.plan_address_ranges(
        _load_readings_extents(spark, data_dir), 16
    ).drop(*TABLE)


def object_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each table and table partition in the catalog into at most 16 address ranges."""
    tables = read_tables(spark, data_dir, "storage_extents", "catalog_objects")
    return extents.plan_object_ranges(*tables, 16)


def assign_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each reading to a range from the latest run, flagging rows in gaps and overlaps."""
    runs_df, slices_df = read_tables(spark, data_dir, "copy_runs", "run_slices")
    ranges_df = history.get_latest_ranges(
        runs_df.where(upper("source_table") == READINGS), slices_df
    )
    return intervals.assign_ranges(
        _read_meter_readings(spark, data_dir).select(*ROW_ADDRESS), ranges_df
    )


def extent_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each extent of the readings table, and the rows that match no extent."""
    return intervals.compute_extent_usage(
        _read_meter_readings(spark, data_dir), _load_readings_extents(spark, data_dir)
    )


def parallelism_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend, per table, the lowest slice count that performs within 10% of 32 slices."""
    recommendations_df = balance.recommend_slice_count(
        _read_table_extents(spark, data_dir), ADDRESS_COLUMNS, "blocks", TABLE
    )
    return recommendations_df.withColumnsRenamed(
        {"total": "total_blocks", "heaviest": "heaviest_blocks"}
    )


def plan_min_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each table's largest of 16 slices under weighted bucketing with the optimal split."""
    balance_df = balance.compute_optimal_balance(
        _read_table_extents(spark, data_dir), ADDRESS_COLUMNS, "blocks", 16, TABLE
    )
    return balance_df.withColumnsRenamed(
        {name: f"{name}_blocks" for name in ("total", "best", "rule")}
    )


def plan_by_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each table into the fewest address ranges of at most 2048 blocks."""
    extents_df = _read_table_extents(spark, data_dir)
    return extents.compute_slice_bounds(
        packing.pack_by_capacity(extents_df, ADDRESS_COLUMNS, "blocks", 2048, TABLE)
    )


def plan_ranges_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate, in one pass, the 15 ``reading_id`` split points for 16 equal-sized slices."""
    return profiling.approximate_cuts(
        _read_meter_readings(spark, data_dir), "reading_id", 16
    )


def split_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare five candidate split keys by null count and approximate distinct count."""
    candidate_keys = ["reading_id", "account_id", "meter_code", "read_at", "channel"]
    return profiling.compute_key_statistics(
        _read_meter_readings(spark, data_dir), candidate_keys
    )


def hot_split_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot values in four candidate split keys: those with more than 1/32 of the rows."""
    candidate_keys = ["account_id", "meter_code", "channel", "quantity"]
    hot_values_df = profiling.find_frequent_values(
        _read_meter_readings(spark, data_dir), candidate_keys, 32
    )
    return hot_values_df.withColumnRenamed("n_rows", "est_rows")


def plan_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the ranges last used for each source still cover its extents exactly once."""
    tables = read_tables(spark, data_dir, "copy_runs", "run_slices", "storage_extents")
    return history.plan_coverage(*tables)


def plan_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List slice pairs within a run whose address ranges overlap, causing duplicate loads."""
    return intervals.find_overlapping_ranges(
        read_table(spark, data_dir, "run_slices"), ["run_id"]
    )
