"""Jobs that report on past runs from their audit events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sliceload.monitoring import failures, runs, timings
from sliceload.sources.tables import read_table, read_tables


def _read_history_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "copy_runs", "run_slices", "load_audit")


def run_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate slice events into counts and a status for each run."""
    return runs.run_status(*_read_history_tables(spark, data_dir))


def restart_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the slices that must be reloaded to complete each target's latest run."""
    return runs.find_slices_to_reload(*_read_history_tables(spark, data_dir))


def target_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each target is usable and when it was last loaded successfully."""
    return runs.target_freshness(*_read_history_tables(spark, data_dir))


def row_count_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag successful runs whose row count is under half or over twice that of the previous one."""
    return runs.row_count_drift(*_read_history_tables(spark, data_dir))


def run_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs that started while another run on the same source was active."""
    return runs.find_concurrent_runs(
        *read_tables(spark, data_dir, "copy_runs", "load_audit")
    )


def slice_stragglers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find slices that took more than three times their run's median slice duration."""
    return timings.find_stragglers(
        *read_tables(spark, data_dir, "load_audit", "run_slices")
    )


def run_speed_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run's actual parallel speedup with its planned speedup."""
    return timings.parallel_efficiency(
        *read_tables(spark, data_dir, "load_audit", "run_slices")
    )


def slice_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate slice load duration quantiles per link, as a basis for timeouts."""
    return timings.duration_quantiles(
        *read_tables(spark, data_dir, "load_audit", "copy_runs")
    )


def link_peak_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent slice loads per link and day."""
    return timings.peak_sessions(
        *read_tables(spark, data_dir, "load_audit", "copy_runs")
    )


def error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize load errors by link and error code."""
    return failures.summarize_errors(
        *read_tables(spark, data_dir, "load_audit", "copy_runs")
    )


def retry_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the failed slices that were retried, and those that recovered, per error code."""
    return failures.summarize_retries(read_table(spark, data_dir, "load_audit"))


def error_cause_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster error messages, with or without a code, by text; return one row per likely cause."""
    return failures.summarize_causes(
        failures.assign_error_causes(read_table(spark, data_dir, "load_audit"))
    )


def error_report_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the error code of each free-text report, inferring it from the text if absent."""
    return failures.infer_error_codes(read_table(spark, data_dir, "error_reports"))
