"""Arithmetic on TIMESTAMP_NTZ values. Results are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

MICROS_PER_SECOND = 1_000_000


def micros_between(start: str, end: str) -> Column:
    """Return the number of microseconds between two timestamp expressions."""
    return expr(f"BIGINT(CAST({end} - {start} AS DECIMAL(19,6)) * {MICROS_PER_SECOND})")


def epoch_micros(timestamp: str) -> Column:
    return micros_between("TIMESTAMP_NTZ '1970-01-01 00:00:00'", timestamp)


def hour_start(timestamp: str) -> Column:
    """Truncate to the hour. ``date_trunc`` would convert to the session time zone first."""
    return expr(
        f"CAST(DATE({timestamp}) AS TIMESTAMP_NTZ) + make_dt_interval(0, hour({timestamp}))"
    )
