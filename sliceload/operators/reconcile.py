"""Reconcile a source with its target, from row counts down to individual values.

The two sides are unioned and aggregated rather than joined. Partial aggregation then collapses
duplicate rows and hot keys before the shuffle, and comparisons are null-safe by default.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    rank,
    row_number,
    theta_sketch_agg,
    theta_union_agg,
)

from sliceload.functions.hashing import content_hash_sql
from sliceload.functions.names import PART_NUM
from sliceload.functions.sql import quoted
from sliceload.operators.skew import key_hash_sql, measure_skew

# Theta sketches retain 2^16 hashes: 0.5 MB, with a standard error of 0.4%.
SKETCH_BITS = 16

# Pre-merge sketches in this many partitions so that no task receives one from every input split.
_MERGE_PARTITIONS = 256

# Number of hash buckets in a bucketed diff. This also bounds the list of mismatched buckets.
_DIGEST_BUCKETS = 4_096


def _union_sides(
    source_df: DataFrame, target_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Union the given columns of both sides, flagging source rows with ``in_source``."""
    quoted_cols = [quoted(name) for name in dict.fromkeys(columns)]
    return source_df.selectExpr(*quoted_cols, "true AS in_source").unionByName(
        target_df.selectExpr(*quoted_cols, "false AS in_source")
    )


def _row_count_aggregates() -> list:
    return [
        expr("count_if(in_source) AS source_rows"),
        expr("count_if(NOT in_source) AS target_rows"),
    ]


def reconcile_counts(source_df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Return a single row comparing the source and target row counts."""
    counts_df = _union_sides(source_df, target_df, []).agg(*_row_count_aggregates())
    return counts_df.selectExpr(
        "*",
        "target_rows - source_rows AS difference",
        "target_rows = source_rows AS matches",
    )


def compute_fingerprints(
    df: DataFrame, group_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return ``n_rows`` and an order-independent content ``digest`` for each group.

    The digest is based on the sums of two independent row hashes. Sums are used instead of XOR so
    that duplicate rows do not cancel out.
    """
    schema = df.select(*map(quoted, columns)).schema
    hash_sums = [
        f"sum(CAST({content_hash_sql(schema, seed)} AS DECIMAL(28,0)))"
        for seed in (1, 2)
    ]
    digest = expr(
        f"sha2(concat_ws(':', count(*), {', '.join(hash_sums)}), 256) AS digest"
    )
    return df.groupBy(*group_by).agg(count("*").alias("n_rows"), digest)


def compare_fingerprints(
    source_df: DataFrame,
    target_df: DataFrame,
    group_by: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Return both row counts, both digests and a match flag for each group on either side."""
    fingerprint_dfs = [
        compute_fingerprints(df, group_by, columns) for df in (source_df, target_df)
    ]
    return (
        _union_sides(*fingerprint_dfs, [*group_by, "n_rows", "digest"])
        .groupBy(*group_by)
        .agg(
            expr("sum(IF(in_source, n_rows, 0)) AS source_rows"),
            expr("sum(IF(in_source, 0, n_rows)) AS target_rows"),
            expr(
                "coalesce(max(IF(in_source, digest, NULL)), 'empty') AS source_digest"
            ),
            expr(
                "coalesce(max(IF(in_source, NULL, digest)), 'empty') AS target_digest"
            ),
        )
        .withColumn("content_matches", expr("source_digest = target_digest"))
    )


def diff_rows(
    source_df: DataFrame, target_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the distinct rows whose counts differ between source and target. Requires no key."""
    finding_sql = """
        CASE WHEN target_rows = 0 THEN 'MISSING' WHEN source_rows = 0 THEN 'EXTRA'
             WHEN target_rows < source_rows THEN 'TOO_FEW' ELSE 'TOO_MANY' END"""
    counts_df = (
        _union_sides(source_df, target_df, columns)
        .groupBy(*map(quoted, columns))
        .agg(*_row_count_aggregates())
    )
    return counts_df.where("source_rows <> target_rows").withColumn(
        "finding", expr(finding_sql)
    )


def diff_rows_by_bucket(
    source_df: DataFrame, target_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the same result as ``diff_rows``, optimized for large tables with few differences.

    The first scan compares digests per hash bucket, and only rows in mismatched buckets are
    shuffled. Identical tables cost one scan of each side, with no rows shuffled.
    """
    schema = source_df.select(*map(quoted, columns)).schema
    bucket_sql = f"pmod({content_hash_sql(schema)}, {_DIGEST_BUCKETS})"
    bucketed_dfs = [
        df.withColumn("_bucket", expr(bucket_sql)) for df in (source_df, target_df)
    ]
    mismatched_df = compare_fingerprints(*bucketed_dfs, ["_bucket"], columns).where(
        "NOT content_matches"
    )
    bucket_ids = ", ".join(
        str(bucket_id) for (bucket_id,) in mismatched_df.select("_bucket").collect()
    )
    bucket_filter = f"_bucket IN ({bucket_ids})" if bucket_ids else "false"
    return diff_rows(*(df.where(bucket_filter) for df in bucketed_dfs), columns)


def diff_columns(
    source_df: DataFrame, target_df: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Count value mismatches between rows with the same key, per target partition and column.

    Only keys that occur exactly once on each side are compared. ``n_lost`` counts values that are
    null only in the target, and ``n_gained`` those that are null only in the source.
    """
    source_df = source_df.withColumn(PART_NUM, lit(None).cast("int"))
    value_aggs, count_aggs, unpivot_cols = [], [], []
    for i, name in enumerate(columns):
        value_aggs += [
            f"first(IF(in_source, {quoted(name)}, NULL), true) AS source{i}",
            f"first(IF(in_source, NULL, {quoted(name)}), true) AS target{i}",
        ]
        count_aggs.append(
            f"""struct(
                count_if(NOT source{i} <=> target{i}) AS n_different,
                count_if(isnotnull(source{i}) AND isnull(target{i})) AS n_lost,
                count_if(isnull(source{i}) AND isnotnull(target{i})) AS n_gained) AS tally{i}"""
        )
        unpivot_cols.append(col(f"tally{i}").alias(name))
    matched_df = (
        _union_sides(source_df, target_df, [key, PART_NUM, *columns])
        .where(f"isnotnull({quoted(key)})")
        .groupBy(quoted(key))
        .agg(
            *_row_count_aggregates(),
            F.max(PART_NUM).alias(PART_NUM),
            *map(expr, value_aggs),
        )
        .where("source_rows = 1 AND target_rows = 1")
    )
    return (
        matched_df.groupBy(PART_NUM)
        .agg(count("*").alias("n_pairs"), *map(expr, count_aggs))
        .unpivot([PART_NUM, "n_pairs"], unpivot_cols, "column_name", "tally")
        .select(PART_NUM, "column_name", "n_pairs", "tally.*")
    )


def build_key_sketches(df: DataFrame, group_by: Sequence[str], key: str) -> DataFrame:
    """Build a theta sketch of each group's distinct keys, small enough to send between systems."""
    return (
        df.where(f"isnotnull({quoted(key)})")
        .selectExpr(
            *group_by,
            quoted(key),
            f"spark_partition_id() % {_MERGE_PARTITIONS} AS _lane",
        )
        .groupBy(*group_by, "_lane")
        .agg(theta_sketch_agg(quoted(key), SKETCH_BITS).alias("sketch"))
        .groupBy(*group_by)
        .agg(theta_union_agg("sketch", SKETCH_BITS).alias("sketch"))
    )


def compare_key_sketches(
    source_df: DataFrame, target_df: DataFrame, group_by: Sequence[str]
) -> DataFrame:
    """Estimate source, target, missing and extra key counts from two ``build_key_sketches`` results."""

    def cardinality_sql(sketch: str) -> str:
        return f"coalesce(theta_sketch_estimate({sketch}), 0)"

    def difference_count_sql(left: str, right: str) -> str:
        return cardinality_sql(f"coalesce(theta_difference({left}, {right}), {left})")

    return (
        _union_sides(source_df, target_df, [*group_by, "sketch"])
        .groupBy(*group_by)
        .agg(
            expr("first(IF(in_source, sketch, NULL), true) AS in_a"),
            expr("first(IF(in_source, NULL, sketch), true) AS in_b"),
        )
        .selectExpr(
            *group_by,
            f"{cardinality_sql('in_a')} AS source_keys",
            f"{cardinality_sql('in_b')} AS target_keys",
            f"{difference_count_sql('in_a', 'in_b')} AS missing_keys",
            f"{difference_count_sql('in_b', 'in_a')} AS extra_keys",
        )
    )


def _preaggregate_hot_rows(target_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``part_num``, the given columns and ``_rows``, the number of input rows represented.

    Rows with too many duplicates for one task are pre-aggregated map-side into one row per target
    partition. They are detected with a sampled scan, which affects performance but never results.
    """
    quoted_cols = [quoted(name) for name in dict.fromkeys([PART_NUM, *columns])]
    df = target_df.selectExpr(*quoted_cols, "1L AS _rows")
    skew = measure_skew(df, columns)
    if not skew.lanes:
        return df
    is_hot = skew.is_hot(key_hash_sql(columns))
    hot_counts_df = (
        df.where(is_hot).groupBy(*quoted_cols).agg(count("*").alias("_rows"))
    )
    return df.where(~is_hot).unionByName(hot_counts_df)


def detect_duplicate_loads(target_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return per-partition duplicate statistics that reveal double-loaded or overlapping slices.

    ``usual_copies`` is the most common number of copies of a distinct row in the partition, and
    ``shared_contents`` is the number of its distinct rows that also occur in other partitions.
    Rows are shuffled once, by ``columns``, then deduplicated within each target partition, keeping
    the first row along with its copy count.
    """
    window = Window.partitionBy(*map(quoted, columns)).orderBy(PART_NUM)
    start = Window.unboundedPreceding
    current = Window.currentRow
    end = Window.unboundedFollowing
    count_before_row = F.sum("_rows").over(window.rowsBetween(start, current)) - col(
        "_rows"
    )
    count_through_partition = F.sum("_rows").over(window.rangeBetween(start, current))
    return (
        _preaggregate_hot_rows(target_df, columns)
        .select(
            PART_NUM,
            (row_number().over(window) == rank().over(window)).alias("_first"),
            (count_through_partition - count_before_row).alias("_copies"),
            F.sum("_rows").over(window.rowsBetween(start, end)).alias("_all_copies"),
        )
        .where("_first")
        .groupBy(PART_NUM, "_copies")
        .agg(
            count("*").alias("contents"),
            expr("count_if(_all_copies > _copies) AS shared"),
        )
        .groupBy(PART_NUM)
        .agg(
            expr("sum(_copies * contents) AS n_rows"),
            expr("sum(contents) AS n_contents"),
            expr("min_by(_copies, struct(-contents, _copies)) AS usual_copies"),
            expr("sum(shared) AS shared_contents"),
        )
    )
