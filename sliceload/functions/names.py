"""Naming constants and helpers for columns, tables, links and counters."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, lit, upper

# Metadata columns of a target table. These are never populated from the source.
PART_NUM = "part_num"
ROW_ID = "row_id"
METADATA_COLUMNS = (ROW_ID, PART_NUM)

# Partition for rows that are not assigned to a numbered slice.
DEFAULT_PARTITION = 0

# Number of partitions in a standard target, excluding the default partition.
STANDARD_PARTITIONS = 32

# Link used when a run does not specify one.
DEFAULT_LINK = "MAINLINE"


def qualified_name(owner_col: str, table_col: str) -> Column:
    """Concatenate two columns into an ``OWNER.TABLE`` name."""
    return concat(owner_col, lit("."), table_col)


def link_name(link: str) -> Column:
    """Return the uppercased link name, or ``DEFAULT_LINK`` if it is null."""
    return coalesce(upper(link), lit(DEFAULT_LINK))
