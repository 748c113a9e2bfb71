"""Profile a table's key columns to choose a split key and estimate its cut points."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    spark_partition_id,
    struct,
    when,
)

from sliceload.functions.numbers import floor_div
from sliceload.functions.sql import quoted
from sliceload.operators.buckets import check_slice_count
from sliceload.operators.search import to_cut_strings
from sliceload.operators.skew import salt_bucket_count

# HyperLogLog sketches use 2^14 registers: 8 KB, with a standard error of 0.8%.
_REGISTER_BITS = 14

# Per-task sketches are pre-merged in this many partitions before the final single-task merge.
_MERGE_PARTITIONS = 256

# KLL quantile sketches of this size take about 100 KB, with a rank error below 0.1%.
_QUANTILE_SKETCH_SIZE = 4_096


def profile_key_blocks(
    df: DataFrame, key: str, width: int, **weights: Column
) -> DataFrame:
    """Return one row per non-empty block of ``width`` key values, plus one for null keys.

    Each row has the block's minimum and maximum key, its row count and the sum of each weight.
    """
    weight_sums = (
        coalesce(F.sum(value), lit(0)).alias(name) for name, value in weights.items()
    )
    return df.groupBy(floor_div(quoted(key), width).alias("block_id")).agg(
        F.min(quoted(key)).alias("lo"),
        F.max(quoted(key)).alias("hi"),
        count("*").alias("n_rows"),
        *weight_sums,
    )


def approximate_cuts(
    df: DataFrame, key: str, num_slices: int, accuracy: int = 2_000
) -> DataFrame:
    """Estimate the ``num_slices - 1`` upper bounds that split the rows into equal-sized slices.

    Takes a single pass and no sort. Each cut point is off by at most ``1 / accuracy`` of the rows.
    Null keys are ignored.
    """
    percentiles = ", ".join(
        f"{i / num_slices}D" for i in range(1, check_slice_count(num_slices) + 1)
    )
    return (
        _coalesce_for_sketches(df)
        .selectExpr(
            f"percentile_approx({quoted(key)}, array({percentiles}), {accuracy}) AS ends",
            f"count({quoted(key)}) AS n_rows",
        )
        .selectExpr(
            f"posexplode(slice(ends, 1, {num_slices - 1})) AS (position, cut_key)",
            "n_rows",
        )
        .selectExpr("position + 1 AS cut_no", "cut_key", "n_rows")
    )


def approximate_quantiles(
    df: DataFrame, column: str, probabilities: Sequence[float], group_by: Sequence[str]
) -> DataFrame:
    """Return the exact ``n_rows`` and approximate ``quantiles`` of an integer column per group.

    Each estimate is an actual value from the group, and nulls are ignored. Sketches are merged in
    two stages, so the final task receives a bounded number of them even for the largest group.
    """
    value_col = quoted(column)
    group_cols = list(map(quoted, group_by))
    ranks = array(*(lit(float(probability)) for probability in probabilities))
    return (
        df.where(isnotnull(value_col))
        .withColumn("_lane", spark_partition_id() % _MERGE_PARTITIONS)
        .groupBy(*group_cols, "_lane")
        .agg(
            count("*").alias("_n_rows"),
            kll_sketch_agg_bigint(value_col, _QUANTILE_SKETCH_SIZE).alias("_sketch"),
        )
        .groupBy(*group_cols)
        .agg(
            F.sum("_n_rows").alias("n_rows"),
            kll_merge_agg_bigint("_sketch", _QUANTILE_SKETCH_SIZE).alias("_sketch"),
        )
        .withColumn("quantiles", kll_sketch_get_quantile_bigint("_sketch", ranks))
        .drop("_sketch")
    )


def compute_key_statistics(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return exact row and null counts and an approximate distinct count for each column."""

    def build_partial_agg(name: str) -> Column:
        column = quoted(name)
        sketch = f"hll_sketch_agg(IF(isnull({column}), NULL, xxhash64({column})), {_REGISTER_BITS})"
        return expr(
            f"struct(count_if(isnull({column})) AS nulls, {sketch} AS sketch) {column}"
        )

    def build_final_agg(name: str) -> Column:
        partials = col(quoted(name))
        return struct(
            coalesce(F.sum(partials["nulls"]), lit(0)).alias("null_rows"),
            hll_sketch_estimate(hll_union_agg(partials["sketch"])).alias(
                "distinct_values"
            ),
        ).alias(name)

    return (
        df.withColumn("_lane", spark_partition_id() % _MERGE_PARTITIONS)
        .groupBy("_lane")
        .agg(count("*").alias("_n_rows"), *map(build_partial_agg, columns))
        .agg(
            expr("coalesce(sum(_n_rows), 0) AS _n_rows"), *map(build_final_agg, columns)
        )
        .unpivot("_n_rows", None, "column_name", "found")
        .selectExpr("column_name", "_n_rows AS n_rows", "found.*")
    )


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], num_slices: int
) -> DataFrame:
    """Return the values in more than ``1 / num_slices`` of the rows, as strings with exact counts.

    The first pass finds ``2 * num_slices`` candidates per column with the Misra-Gries algorithm,
    which has no false negatives. The second pass counts only those candidates, so high-cardinality
    columns are never shuffled in full.
    """
    strings_df = df.select(*to_cut_strings(columns))
    support = 1 / (2 * check_slice_count(num_slices))
    candidates = (
        _coalesce_for_sketches(strings_df)
        .freqItems(list(map(quoted, columns)), support)
        .first()
    )
    candidate_cols = (
        when(strings_df[quoted(name)].isin(values), strings_df[quoted(name)]).alias(
            name
        )
        for name, values in zip(columns, candidates, strict=True)
    )
    return (
        strings_df.select(*candidate_cols)
        .unpivot([], None, "column_name", "key_value")
        .groupBy("column_name", "key_value")
        .agg(count("*").alias("n_rows"))
        .withColumn("all_rows", expr("sum(n_rows) OVER (PARTITION BY column_name)"))
        .where(f"isnotnull(key_value) AND n_rows * {num_slices} > all_rows")
        .drop("all_rows")
    )


def _coalesce_for_sketches(df: DataFrame) -> DataFrame:
    """Coalesce input partitions ahead of sketches that Spark merges in a single task.

    The number of sketches then scales with cluster size rather than table size, without a shuffle.
    """
    return df.coalesce(salt_bucket_count(df.sparkSession))
