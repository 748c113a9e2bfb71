"""Jobs that validate copies against the catalog and analyze table lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sliceload.monitoring import catalog, lineage
from sliceload.sources.tables import read_table, read_tables


def ordered_listagg(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each table, build the sorted list of columns that a copy into it would load."""
    return catalog.list_copied_columns(read_table(spark, data_dir, "catalog_columns"))


def request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each copy request against the catalog."""
    tables = read_tables(
        spark, data_dir, "copy_runs", "catalog_objects", "catalog_columns"
    )
    return catalog.validate_requests(*tables)


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report column-level schema drift between each source and its target."""
    return catalog.detect_schema_drift(
        *read_tables(spark, data_dir, "copy_runs", "catalog_columns")
    )


def refresh_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topologically sort tables into refresh waves and flag those blocked by cycles."""
    return lineage.compute_refresh_waves(read_table(spark, data_dir, "copy_runs"))


def refresh_critical_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each table's earliest ready time from the critical path of its upstream copies."""
    tables = read_tables(spark, data_dir, "copy_runs", "run_slices", "load_audit")
    return lineage.estimate_refresh_times(*tables)


def failure_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every table downstream of a failed copy, along with its nearest upstream failure."""
    return lineage.trace_failure_impact(
        *read_tables(spark, data_dir, "copy_runs", "load_audit")
    )
