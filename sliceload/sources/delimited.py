"""CSV extracts that round-trip arbitrary strings losslessly.

Every file has a header and uses LF line endings. Fields are quoted where needed, and embedded
quotes are doubled. Null is written as an unquoted empty field, which distinguishes it from an
empty string and from the string NULL. Records may span lines, so files are not splittable and
each is read by one task. Deliver many files to get parallel reads.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from sliceload.errors import BadColumns
from sliceload.operators.search import to_cut_strings
from sliceload.storage import generate_unique_token

# Holds the raw text of records with the wrong number of fields; null for all other records.
CORRUPT_RECORD_COLUMN = "broken_record"

_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_extract(df: DataFrame, path: str, rows_per_file: int = 1_000_000) -> None:
    """Write a DataFrame as CSV files in a new directory."""
    if len(df.columns) < 2:
        raise BadColumns(
            "a null in a single column would be a blank line, which readers skip"
        )
    writer = df.select(*to_cut_strings(df.columns)).write
    writer.options(**_CSV_OPTIONS, maxRecordsPerFile=rows_per_file).csv(path)


def read_extract(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read the declared columns as strings, failing if a file's header does not match them.

    Casting happens downstream, so that values that fail to cast can still be reported.
    """
    schema = StructType(
        [StructField(name, StringType()) for name in (*columns, CORRUPT_RECORD_COLUMN)]
    )
    # Spark reads any field equal to nullValue as null, so use a sentinel that cannot occur in the data.
    read_options = {
        "multiLine": "true",
        "enforceSchema": "false",
        "nullValue": generate_unique_token(),
    }
    return (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS, **read_options)
        .csv(path, mode="PERMISSIVE", columnNameOfCorruptRecord=CORRUPT_RECORD_COLUMN)
    )
