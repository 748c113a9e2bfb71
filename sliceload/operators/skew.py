"""Detect hot keys and mitigate join skew with salting.

A *salt bucket* (``lane`` in field and column names) is a subset of rows small enough for one task.
Sampling affects only how rows are distributed across buckets, never the result.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import desc, expr
from pyspark.sql.types import AtomicType, VariantType

from sliceload.functions.sql import quoted

# Groups up to this size are never split, since the task overhead would outweigh the benefit.
MIN_BUCKET_ROWS_SETTING = "spark.sliceload.minLaneRows"
DEFAULT_MIN_BUCKET_ROWS = 5_000

# Bounds the number of hot keys, and therefore the data collected or broadcast to handle them.
MAX_SALT_BUCKETS = 16_384

_BUCKETS_PER_TASK = 4
_SAMPLES_PER_BUCKET = 32
_SEED = 11


@dataclass(frozen=True)
class SkewProfile:
    """A table's hot keys: ``lanes`` maps key hash to number of salt buckets of ``lane_rows`` rows."""

    lanes: dict[int, int]
    lane_rows: float

    def is_hot(self, key_hash: str) -> Column:
        return expr(_in_hashes_sql(key_hash, self.lanes))

    def lanes_of(self, key_hash: str) -> Column:
        """Return a key's salt bucket count, rounded up to a power of two to limit set lookups."""
        hashes_by_count: dict[int, list[int]] = {}
        for hash_value, num_buckets in self.lanes.items():
            hashes_by_count.setdefault(1 << (num_buckets - 1).bit_length(), []).append(
                hash_value
            )
        cases = " ".join(
            f"WHEN {_in_hashes_sql(key_hash, hashes)} THEN {n}"
            for n, hashes in hashes_by_count.items()
        )
        return expr(f"CASE {cases} ELSE 1 END")


def _in_hashes_sql(key_hash: str, hashes: Iterable[int]) -> str:
    return f"{key_hash} IN ({', '.join(f'{hash_value}L' for hash_value in hashes)})"


def key_hash_sql(keys: Sequence[str]) -> str:
    """Build SQL for the key hash used by ``SkewProfile``. Without keys, all rows form one group."""
    return f"xxhash64({', '.join(map(quoted, keys))})" if keys else "0L"


def salt_sql(df: DataFrame, num_buckets_sql: str) -> str:
    """Build SQL that assigns each row a salt bucket, deterministically across task retries.

    The hash includes the input partition ID so that identical rows do not all land in one bucket.
    """
    hashable_cols = [
        quoted(field.name)
        for field in df.schema
        if isinstance(field.dataType, AtomicType)
        and not isinstance(field.dataType, VariantType)
    ]
    return f"IF({num_buckets_sql} > 1, pmod(hash({', '.join(['spark_partition_id()', *hashable_cols])}), {num_buckets_sql}), 0)"


def salt_bucket_count(spark: SparkSession) -> int:
    """Return the number of salt buckets per table, based on the session's parallelism."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_tasks = max(shuffle_partitions, spark.sparkContext.defaultParallelism)
    return min(_BUCKETS_PER_TASK * num_tasks, MAX_SALT_BUCKETS)


def measure_skew(df: DataFrame, keys: Sequence[str]) -> SkewProfile:
    """Find the keys that need more than one salt bucket, in one pass over the key columns."""
    hashes_df = df.selectExpr(f"{key_hash_sql(keys)} AS key_hash")
    return estimate_skew_from_sample(
        hashes_df.sample(sample_rate(df.sparkSession), _SEED)
    )


def sample_rate(spark: SparkSession) -> float:
    """Return the sampling fraction needed to detect any key that could fill a salt bucket."""
    return min(1.0, _SAMPLES_PER_BUCKET / _min_bucket_rows(spark))


def _min_bucket_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(MIN_BUCKET_ROWS_SETTING, str(DEFAULT_MIN_BUCKET_ROWS)))


def estimate_skew_from_sample(hashes_df: DataFrame) -> SkewProfile:
    """Estimate a table's skew from a single column of key hashes sampled at ``sample_rate``."""
    spark = hashes_df.sparkSession
    min_rows = _min_bucket_rows(spark)
    fraction = sample_rate(spark)
    num_buckets = salt_bucket_count(spark)
    top_counts = (
        hashes_df.toDF("key_hash")
        .rollup("key_hash")
        .count()
        .orderBy(desc("count"))
        .limit(num_buckets + 1)
        .collect()
    )
    estimated_sizes = {
        hash_value: sample_count / fraction for hash_value, sample_count in top_counts
    }
    bucket_rows = max(min_rows, estimated_sizes.pop(None, 0) / num_buckets)
    hot_key_buckets = {
        key: math.ceil(size / bucket_rows)
        for key, size in estimated_sizes.items()
        if size > bucket_rows
    }
    return SkewProfile(hot_key_buckets, bucket_rows)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    skew: SkewProfile | None = None,
) -> DataFrame:
    """Join on keys with matching names and types, salting the keys that are skewed in ``left``.

    For each hot key, the left rows are distributed across salt buckets and the right rows are
    replicated once per bucket. Other keys are joined as usual. Pass ``skew`` if it is cheaper to
    measure upstream of ``left``. Skew detection is skipped if ``right`` is small enough to
    broadcast, since the join then needs no shuffle.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join cannot repeat the rows of its right side")
    if _is_auto_broadcast(right):
        skew = SkewProfile({}, math.inf)
    left, right, salt_cols = _salt_join_sides(
        left, right, keys, skew or measure_skew(left, keys), "_lane"
    )
    return left.join(right, [*keys, *salt_cols], how).drop(*salt_cols)


def _is_auto_broadcast(df: DataFrame) -> bool:
    """Return whether the optimizer's size estimate is within the auto-broadcast join threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    query_execution = df._jdf.queryExecution()
    return (
        threshold >= 0
        and int(query_execution.optimizedPlan().stats().sizeInBytes()) <= threshold
    )


def two_sided_salted_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Perform an inner ``salted_join`` on many-to-many keys that may be skewed on either side."""
    left_skew = measure_skew(left, keys)
    right_skew = measure_skew(right, keys)
    left, right, left_salt_cols = _salt_join_sides(
        left, right, keys, left_skew, "_left_lane"
    )
    right, left, right_salt_cols = _salt_join_sides(
        right, left, keys, right_skew, "_right_lane"
    )
    return left.join(right, [*keys, *left_salt_cols, *right_salt_cols]).drop(
        *left_salt_cols, *right_salt_cols
    )


def _salt_join_sides(
    skewed_df: DataFrame,
    other_df: DataFrame,
    keys: Sequence[str],
    skew: SkewProfile,
    salt_col: str,
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt ``skewed_df``, replicate ``other_df`` to match, and return both with any extra join keys."""
    if (
        skewed_df.select(*map(quoted, keys)).dtypes
        != other_df.select(*map(quoted, keys)).dtypes
    ):
        raise TypeError(f"the keys {list(keys)} must have the same types on both sides")
    if not skew.lanes:
        return skewed_df, other_df, []
    num_buckets = skew.lanes_of(key_hash_sql(keys))
    salt = expr(salt_sql(skewed_df, "_lanes"))
    exploded_salts = expr("explode(sequence(0, _lanes - 1))")
    return (
        skewed_df.withColumn("_lanes", num_buckets)
        .withColumn(salt_col, salt)
        .drop("_lanes"),
        other_df.withColumn("_lanes", num_buckets)
        .withColumn(salt_col, exploded_salts)
        .drop("_lanes"),
        [salt_col],
    )
