"""Exact integer arithmetic and string-to-integer parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

from sliceload.functions.sql import sql_string_literal

LONG_MAX = 2**63 - 1

# Maximum number of digits in a valid counter value.
COUNTER_DIGITS = 18


def integer_sql(text_expr: str, max_digits: int | None = COUNTER_DIGITS) -> str:
    """Build a SQL expression that parses a string as a BIGINT, or yields null if it is invalid.

    Valid input is an optional sign followed by 1 to ``max_digits`` digits, optionally padded
    with spaces. If ``max_digits`` is None, any value that fits in 64 bits is accepted.
    """
    pattern = sql_string_literal(rf"\A *[+-]?[0-9]{{1,{max_digits or ''}}} *\z")
    return f"IF({text_expr} RLIKE {pattern}, try_cast({text_expr} AS BIGINT), NULL)"


def floor_div(dividend: str, divisor: int) -> Column:
    """Compute ``floor(dividend / divisor)`` exactly for any bigint, without casting to double."""
    return expr(f"({dividend} div {divisor}) - IF({dividend} % {divisor} < 0, 1, 0)")


def assign_bucket(cum_weight: str, total_weight: str, n_buckets: int) -> Column:
    """Compute the bucket index ``floor((cum_weight - 0.01) * n_buckets / total_weight)`` exactly.

    Each unit is assigned to the bucket that contains its cumulative weight. Subtracting 0.01
    keeps a unit that ends exactly on a boundary in the lower bucket. Decimal arithmetic is slow,
    so it is used only when a bigint could overflow.
    """

    def build_bucket_sql(data_type: str) -> str:
        return f"((100 * CAST({cum_weight} AS {data_type}) - 1) * {n_buckets}) div (100 * CAST({total_weight} AS {data_type}))"

    fits_bigint = f"{total_weight} <= {LONG_MAX // (100 * n_buckets)}"
    return expr(
        f"INT(IF({fits_bigint}, {build_bucket_sql('BIGINT')}, {build_bucket_sql('DECIMAL(20,0)')}))"
    )
