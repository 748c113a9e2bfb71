"""Split ordered, weighted rows into contiguous buckets of roughly equal weight."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, max_by, min_by, row_number

from sliceload.errors import BadSlices
from sliceload.functions.names import PART_NUM
from sliceload.functions.numbers import assign_bucket
from sliceload.functions.sql import quoted
from sliceload.operators.ordered import group_sum, prepare_ordered_rows, running_sum

DEFAULT_SLICES = 16


def check_slice_count(n: int | None) -> int:
    if n is None or n < 1:
        raise BadSlices(f"the slice count must be at least 1, not {n}")
    return n


def with_cumulative_weight(
    df: DataFrame, order_by: Sequence[str], weight: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``cum``, the running weight including ties, and ``total``, the group's total weight."""
    weight_sql = quoted(weight)
    return (
        prepare_ordered_rows(df, order_by, by)
        .add(cum=running_sum(weight_sql), total=group_sum(weight_sql))
        .rows
    )


def assign_weighted_buckets(
    df: DataFrame,
    order_by: Sequence[str],
    weight: str,
    n: int = DEFAULT_SLICES,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``grp``, an order-preserving, weight-balanced bucket number from 0 to ``n - 1``.

    Rows without a positive weight cannot be bucketed and are dropped. A row is never split across
    buckets, so a heavy row can leave gaps in the ``grp`` values.
    """
    bucket = assign_bucket("cum", "total", check_slice_count(n))
    cumulative_df = with_cumulative_weight(
        df.where(f"{quoted(weight)} > 0"), order_by, weight, by
    )
    return cumulative_df.withColumn("grp", bucket).drop("cum", "total")


def compute_bucket_bounds(
    bucketed_df: DataFrame,
    order_by: Sequence[str],
    lo: Column | str,
    hi: Column | str,
    weight: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return each non-empty bucket's first ``lo``, last ``hi``, total weight and row count."""
    nulls_last_sql = ", ".join(
        f"isnull({name}), {name}" for name in map(quoted, order_by)
    )
    sort_key = expr(f"struct({nulls_last_sql})")
    return bucketed_df.groupBy(*by, "grp").agg(
        min_by(lo, sort_key).alias("lo"),
        max_by(hi, sort_key).alias("hi"),
        F.sum(quoted(weight)).alias("weight"),
        count("*").alias("n_units"),
    )


def plan_ranges(
    df: DataFrame,
    order_by: Sequence[str],
    lo: Column | str,
    hi: Column | str,
    weight: str,
    n: int = DEFAULT_SLICES,
    by: Sequence[str] = (),
) -> DataFrame:
    """Split each group into at most ``n`` ordered ranges, numbered consecutively from 1.

    The ranges cover every row with a positive weight.
    """
    bucketed_df = assign_weighted_buckets(df, order_by, weight, n, by)
    part_num = row_number().over(Window.partitionBy(*by).orderBy("grp"))
    return compute_bucket_bounds(bucketed_df, order_by, lo, hi, weight, by).withColumn(
        PART_NUM, part_num
    )
