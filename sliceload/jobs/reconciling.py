"""Jobs that reconcile the existing target table against the billable source readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from sliceload.jobs.readings import BILLABLE
from sliceload.monitoring.verification import summarize_check_sessions
from sliceload.operators import reconcile
from sliceload.operators.shaping import copied_columns, filter_rows
from sliceload.sinks.table import PublishedTable
from sliceload.sources.tables import read_table, read_tables
from sliceload.workspace import Workspace


def _read_source_and_target(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    readings, target = read_tables(spark, data_dir, "meter_readings", "readings_copy")
    return filter_rows(readings, BILLABLE), target


def reconcile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the row count of the billable readings with that of the full target table."""
    return reconcile.reconcile_counts(*_read_source_and_target(spark, data_dir))


def reconcile_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare source and target content fingerprints for each day."""
    source, target = _read_source_and_target(spark, data_dir)
    dated_dfs = [
        df.withColumn("read_day", expr("DATE(read_at)")) for df in (source, target)
    ]
    return reconcile.compare_fingerprints(
        *dated_dfs, ["read_day"], copied_columns(target.schema)
    )


def reconcile_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an exact diff of the missing and extra rows in the target, including duplicates."""
    source, target = _read_source_and_target(spark, data_dir)
    return reconcile.diff_rows(source, target, copied_columns(target.schema))


def reconcile_drill_down(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row diff, shuffling only rows in hash buckets with mismatched fingerprints."""
    source, target = _read_source_and_target(spark, data_dir)
    return reconcile.diff_rows_by_bucket(source, target, copied_columns(target.schema))


def reconcile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mismatched values per partition and column, joining on ``reading_id``."""
    source, target = _read_source_and_target(spark, data_dir)
    value_columns = [
        name for name in copied_columns(target.schema) if name != "reading_id"
    ]
    return reconcile.diff_columns(source, target, "reading_id", value_columns)


def reconcile_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate missing and extra IDs per month from persisted source and target sketches."""
    workspace = Workspace.fresh(spark, "sketches")

    def publish_sketches(name: str, df: DataFrame) -> DataFrame:
        monthly_df = df.withColumn("read_month", expr("trunc(DATE(read_at), 'MONTH')"))
        sketches = reconcile.build_key_sketches(
            monthly_df, ["read_month"], "reading_id"
        )
        table = workspace.table(PublishedTable, name, sketches.schema)
        table.publish(sketches)
        return table.read()

    sketches = map(
        publish_sketches, ("source", "target"), _read_source_and_target(spark, data_dir)
    )
    return reconcile.compare_key_sketches(*sketches, ["read_month"])


def double_load_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect slices loaded twice and cross-partition duplicates, reading only the target."""
    target = read_table(spark, data_dir, "readings_copy")
    return reconcile.detect_duplicate_loads(target, copied_columns(target.schema))


def verify_log_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a verdict for each session in the row count verification log."""
    return summarize_check_sessions(read_table(spark, data_dir, "verify_log"))
