"""Set similarity join that recursively buckets sets by sampled MinHash tokens.

Implements the chosen-path join of Christiani, Pagh and Sivertsen (ICDE 2018). Each set is
represented by a *sketch* of 128 MinHash tokens. A bucket samples 1 / threshold sketch positions on
average and, for each position, assigns its sets to child buckets by their token at that position.
A pair at the threshold therefore shares one bucket per level in expectation, while dissimilar
pairs are quickly separated.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    xxhash64,
)

from sliceload.llm.batches import Columns, map_groups
from sliceload.llm.components import find_local_roots
from sliceload.llm.words import mix64
from sliceload.operators.skew import SkewProfile, salt_bucket_count, salted_join
from sliceload.storage import materialize

SKETCH_SIZE = 128

_LEVELS_PER_PASS = 3
_EXPECTED_DEPTH = 9
_PERMUTATIONS = (
    mix64(np.arange(1, SKETCH_SIZE + 1, dtype=np.uint64)).astype(np.uint32) | 1
)


def sketches(shingles: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Compute a MinHash sketch for each non-empty range of hashes, keeping 16 bits per minimum."""
    high_bits = (shingles >> np.uint64(32)).astype(np.uint32)
    minima = [
        np.minimum.reduceat(high_bits * factor, bounds[:-1]) for factor in _PERMUTATIONS
    ]
    tokens = np.stack(minima, axis=1).astype(np.int16)
    return pa.FixedSizeListArray.from_arrays(tokens.ravel(), SKETCH_SIZE)


@dataclass(frozen=True)
class ChosenPaths:
    """Finds each pair with similarity of at least ``threshold`` with probability ``recall``.

    A bucket is compared by brute force once it needs at most ``bucket_limit`` comparisons per set
    on average.
    """

    threshold: float = 0.8
    recall: float = 0.99
    bucket_limit: int = 512
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1 and 0 < self.recall < 1 and self.bucket_limit >= 2
        ):
            raise ValueError(
                "need 0 < threshold <= 1, 0 < recall < 1 and bucket_limit >= 2"
            )

    def candidate_edges(self, sets: DataFrame) -> DataFrame:
        """Return edges that connect sets with similar sketches, given ``(set_id, sketch)`` rows.

        The edges span each cluster of similar sets rather than listing all pairs. Runs are batched
        into Spark jobs and repeated until the target recall holds even for a pair in the deepest
        bucket of every run.
        """
        sets = sets.select("set_id", "sketch")
        miss_prob = np.ones(SKETCH_SIZE + 1)
        edges, first_run, depth = [], 0, _EXPECTED_DEPTH
        while n_runs := self.runs_needed(depth, miss_prob):
            new_edges, depth = self._run(sets, range(first_run, first_run + n_runs))
            edges += new_edges
            miss_prob *= self._parting_chance(depth) ** n_runs
            first_run += n_runs
        return reduce(DataFrame.union, edges)

    def runs_needed(self, depth: int, miss_prob: np.ndarray | float = 1.0) -> int:
        """Return how many more runs at ``depth`` reach the recall, given ``miss_prob`` so far."""
        run_miss_prob = self._parting_chance(depth)
        n_runs = 0
        similar = slice(self._min_agreement, None)
        while (self._agreement_odds * (1 - miss_prob * run_miss_prob**n_runs))[
            similar
        ].sum() < self.recall:
            n_runs += 1
        return n_runs

    @cached_property
    def _agreement_odds(self) -> np.ndarray:
        """Binomial PMF of the number of matching sketch positions for a pair at the threshold."""
        n, p = SKETCH_SIZE, self.threshold
        return np.array(
            [math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)]
        )

    @cached_property
    def _min_agreement(self) -> int:
        """Minimum matching positions for similar sketches. Uses 1% of the false negative budget."""
        return int(
            np.cumsum(self._agreement_odds).searchsorted((1 - self.recall) / 100)
        )

    def _parting_chance(self, depth: int) -> np.ndarray:
        """Return the probability that two sets share no bucket at ``depth``, per match count."""
        agreement = np.linspace(0, 1, SKETCH_SIZE + 1)
        extra_branch_prob, n_branches = math.modf(1 / self.threshold)
        miss_prob = np.zeros_like(agreement)
        for _ in range(depth):
            branch_miss_prob = 1 - agreement * (1 - miss_prob)
            miss_prob = branch_miss_prob**n_branches * (
                1 - extra_branch_prob + extra_branch_prob * branch_miss_prob
            )
        return miss_prob

    def _run(self, sets: DataFrame, runs: range) -> tuple[list[DataFrame], int]:
        """Execute the given runs and return their edges and the maximum bucket depth.

        Splitting does not separate near-duplicates, so a bucket full of them never shrinks. Sets
        similar to the bucket's pivot are connected directly, leaving only the outliers (counted in
        ``n_strays``) to compare. Once few enough remain, they are replicated to every tile of the
        bucket.
        """
        roots = array(*(xxhash64(lit(self.seed), lit(run)) for run in runs))
        paths = self._split(sets.withColumn("bucket", explode(roots))).drop("sketch")
        bucketed = materialize(self._in_shared_buckets(paths).join(sets, "set_id"))
        edges, tiles, depth = [], [], _LEVELS_PER_PASS
        while True:
            is_small = col("size") <= self.bucket_limit
            tiles.append(
                bucketed.where(is_small).selectExpr(
                    "bucket", "0L", "false", "set_id", "sketch"
                )
            )
            if bucketed.where(~is_small).isEmpty():
                break
            oversized = materialize(self._around_pivots(bucketed.where(~is_small)))
            edges.append(oversized.where("near").select("set_id", "hub"))
            tile_expr = "explode(IF(near, array(tile), sequence(0, n_tiles - 1)))"
            to_compare = oversized.where(col("n_strays").between(1, self.bucket_limit))
            tiles.append(
                to_compare.selectExpr("bucket", tile_expr, "near", "set_id", "sketch")
            )
            to_split = oversized.where(col("n_strays") > self.bucket_limit)
            if to_split.isEmpty():
                break
            bucketed = materialize(self._in_shared_buckets(self._split(to_split)))
            depth += _LEVELS_PER_PASS
        tiled = reduce(DataFrame.union, tiles).toDF(
            "bucket", "tile", "near", "set_id", "sketch"
        )
        return [*edges, _brute_force(tiled, self._min_agreement)], depth

    def _split(self, df: DataFrame) -> DataFrame:
        """Split buckets ``_LEVELS_PER_PASS`` times. Sampling depends only on the bucket ID."""
        n_branches_expr = f"INT({1 / self.threshold}D + pmod(bucket, 65536) / 65536)"
        hash_expr = "xxhash64(bucket, branch)"
        child_expr = f"xxhash64({hash_expr}, sketch[INT(pmod({hash_expr}, {SKETCH_SIZE}))]) AS bucket"
        for _ in range(_LEVELS_PER_PASS):
            df = df.withColumn(
                "branch", expr(f"explode(sequence(1, {n_branches_expr}))")
            )
            df = df.selectExpr("set_id", "sketch", child_expr)
        return df

    def _in_shared_buckets(self, paths: DataFrame) -> DataFrame:
        """Drop singleton buckets and add the bucket ``size`` to the remaining rows.

        The largest buckets, a few per task, are salted to avoid skew in the join.
        """
        sizes = paths.groupBy("bucket").agg(count("*").alias("size"))
        sizes = materialize(sizes.where("size > 1"))
        n_salts = salt_bucket_count(paths.sparkSession)
        oversized = sizes.where(col("size") > self.bucket_limit).select(
            xxhash64("bucket"), "size"
        )
        salt_counts = {
            bucket_hash: min(math.ceil(2 * size / self.bucket_limit), n_salts)
            for bucket_hash, size in oversized.orderBy(desc("size")).take(n_salts)
        }
        return salted_join(
            paths,
            sizes,
            ["bucket"],
            skew=SkewProfile(salt_counts, self.bucket_limit / 2),
        )

    def _around_pivots(self, df: DataFrame) -> DataFrame:
        """Hash-partition large buckets into tiles and flag the sets ``near`` the bucket's pivot."""

        def add_bucket_aggregates(tiled: DataFrame, *agg_exprs: str) -> DataFrame:
            per_bucket = tiled.groupBy("bucket", "n_tiles").agg(*map(expr, agg_exprs))
            per_tile = per_bucket.withColumn(
                "tile", expr("explode(sequence(0, n_tiles - 1))")
            )
            return tiled.join(per_tile.drop("n_tiles"), ["bucket", "tile"])

        df = df.withColumn("n_tiles", ceil(col("size") / self.bucket_limit))
        df = df.withColumn("tile", expr("pmod(xxhash64(set_id), n_tiles)"))
        df = add_bucket_aggregates(
            df, "min_by(sketch, xxhash64(bucket, sketch)) AS pivot"
        )
        agreement = expr("size(filter(sketch, (token, i) -> token = pivot[i]))")
        df = df.withColumn("near", agreement >= self._min_agreement).drop("pivot")
        hub_expr = "min(IF(near, set_id, NULL)) AS hub"
        return add_bucket_aggregates(df, "count_if(NOT near) AS n_strays", hub_expr)


def _brute_force(tiles: DataFrame, min_agreement: int) -> DataFrame:
    """Compare each outlier with all later sets in its tile and return a star graph per cluster."""

    def compare_tiles(batch: pa.RecordBatch, bounds: np.ndarray) -> Columns:
        tokens = batch["sketch"].flatten().to_numpy().reshape(-1, SKETCH_SIZE)
        ids, set_idx = np.unique(batch["set_id"].to_numpy(), return_inverse=True)
        labels = np.arange(len(ids))
        tile_end = np.repeat(bounds[1:], np.diff(bounds))
        outliers = np.flatnonzero(~batch["near"].to_numpy(zero_copy_only=False))
        for offset in range(1, np.diff(bounds).max()):
            outliers = outliers[outliers + offset < tile_end[outliers]]
            left = outliers[
                labels[set_idx[outliers]] != labels[set_idx[outliers + offset]]
            ]
            left = left[
                (tokens[left] == tokens[left + offset]).sum(axis=1) >= min_agreement
            ]
            if len(left):
                nodes, roots = find_local_roots(
                    labels[set_idx[left]], labels[set_idx[left + offset]]
                )
                labels[nodes] = roots
                labels = labels[labels]
        has_parent = labels != np.arange(len(ids))
        return {"set_id": ids[has_parent], "hub": ids[labels[has_parent]]}

    return map_groups(
        tiles, ["bucket", "tile"], compare_tiles, "set_id long, hub long", ["near"]
    )
