"""Load valid rows into a target and quarantine invalid rows instead of failing their slices."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from sliceload.functions.names import PART_NUM
from sliceload.functions.sql import quoted
from sliceload.operators.shaping import Projection
from sliceload.operators.slicing import SlicePlan
from sliceload.sinks.table import COMPRESSION
from sliceload.sinks.target import Target
from sliceload.sources.delimited import CORRUPT_RECORD_COLUMN, read_extract
from sliceload.storage import materialize


def load_valid_rows(
    df: DataFrame,
    target: Target,
    quarantine_path: str,
    error_column: str | None = None,
    text_digits: Mapping[str, int] | None = None,
) -> DataFrame:
    """Append the valid rows to the target and return the quarantined rows.

    ``df`` must have a ``part_num`` column, and ``quarantine_path`` must not exist yet. Invalid rows
    are written there with their original values and a ``misfits`` column naming the columns that
    failed validation. A row with a non-null value in ``error_column`` is always invalid.
    """
    projection = Projection(df, target.schema, text_digits=text_digits)
    errors = expr(projection.misfits_sql)
    columns = [*projection.source_columns, PART_NUM]
    if error_column:
        errors = when(col(quoted(error_column)).isNull(), errors).otherwise(
            error_column.upper()
        )
        columns.append(error_column)
    invalid_df = df.select(*map(quoted, columns), errors.alias("misfits")).where(
        "isnotnull(misfits)"
    )
    invalid_df.write.parquet(quarantine_path, compression=COMPRESSION)
    target.append(projection.target_rows(df.where(errors.isNull())))
    return df.sparkSession.read.schema(invalid_df.schema).parquet(quarantine_path)


def load_extract(
    folder: str,
    columns: list[str],
    target: Target,
    plan: SlicePlan,
    quarantine_path: str,
    text_digits: Mapping[str, int] | None = None,
) -> DataFrame:
    """Load delimited text files with the given columns and return the quarantined rows.

    Column types come from the target schema. Parsing is the bottleneck, so the parsed records are
    materialized once for both outputs, and a header mismatch fails before either is written.
    """
    parsed_df = materialize(read_extract(target.spark, folder, columns))
    return load_valid_rows(
        plan.assign(parsed_df),
        target,
        quarantine_path,
        CORRUPT_RECORD_COLUMN,
        text_digits,
    )
