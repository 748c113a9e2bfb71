"""Schemas and readers for the standard tables, stored in one folder as ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_READING_SCHEMA = """
    reading_id bigint, account_id bigint, meter_code string, read_at timestamp_ntz,
    channel string, quantity bigint, charge decimal(12,2), dial_text string, note string,
    flags array<string>, device struct<model: string, firmware: int>"""
_ROW_ADDRESS_SCHEMA = "file_no bigint, block_no bigint, slot_no int"

SCHEMAS = {
    "meter_readings": f"{_READING_SCHEMA}, {_ROW_ADDRESS_SCHEMA}",
    "reading_changes": f"""
        change_id bigint, commit_no bigint, committed_at timestamp_ntz, change_type string,
        {_ROW_ADDRESS_SCHEMA}, {_READING_SCHEMA}""",
    "readings_copy": """
        charge decimal(12,2), reading_id bigint, row_id string, note string, account_id bigint,
        read_at timestamp_ntz, quantity bigint, part_num int""",
    "storage_extents": """
        owner string, segment_name string, partition_name string, segment_type string,
        file_no bigint, block_id bigint, blocks bigint""",
    "catalog_objects": """
        object_id bigint, owner string, object_name string, subobject_name string,
        object_type string, data_object_id bigint""",
    "catalog_columns": """
        owner string, table_name string, column_name string, data_type string, column_no int""",
    "copy_jobs": """
        job_id bigint, source_table string, target_table string, max_slices int,
        use_exchange boolean, filter_text string, column_list string""",
    "copy_runs": """
        run_id bigint, started_at timestamp_ntz, source_table string, target_table string,
        db_link string, max_slices int, use_exchange boolean, filter_text string""",
    "run_slices": """
        run_id bigint, part_num int, lo_file bigint, lo_block bigint, hi_file bigint,
        hi_block bigint, planned_blocks bigint""",
    "load_audit": """
        event_id bigint, run_id bigint, part_num int, status string, logged_at timestamp_ntz,
        n_rows bigint, error_text string""",
    "error_reports": """
        report_id bigint, run_id bigint, reported_at timestamp_ntz, error_text string""",
    "verify_log": "line_id bigint, session_id bigint, log_name string, message string",
    "param_store": "name string, value string, description string",
    "param_calls": """
        call_id bigint, called_at timestamp_ntz, call_type string, name string, value string""",
}


def table_path(folder: str, name: str) -> str:
    return f"{str(folder).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table from the folder, using its declared schema if it is a standard table."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(table_path(folder, name))


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, folder, name) for name in names]
