"""Vectorized map-side lookups of 64-bit keys, used to filter rows before a shuffle."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    explode,
    expr,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from sliceload.llm.words import HASH_MULTIPLIER
from sliceload.storage import materialize

# Maximum number of keys to broadcast directly, assuming a few numeric fields per key.
MAX_BROADCAST_KEYS = 500_000

_BITS_PER_KEY = 128
_MAX_FILTER_BITS = 1 << 28
_PROBE_SHIFTS = (0, 18, 36)


class KeyIndex:
    """An index over a small sorted key array, optimized for lookups that mostly miss."""

    def __init__(self, sorted_keys: np.ndarray):
        self._keys = sorted_keys
        slot_bits = min((64 * len(sorted_keys) + 1).bit_length(), 24)
        self._shift = np.uint64(64 - slot_bits)
        self._taken = np.zeros(1 << slot_bits, bool)
        self._taken[self._slots(sorted_keys)] = True

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys * HASH_MULTIPLIER >> self._shift).view(np.int64)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of matching ``keys`` and their first positions in the sorted array."""
        candidates = np.flatnonzero(self._taken[self._slots(keys)])
        positions = np.minimum(
            self._keys.searchsorted(keys[candidates]), len(self._keys) - 1
        )
        is_present = self._keys[positions] == keys[candidates]
        return candidates[is_present], positions[is_present]


def build_bloom_filter(hashes: DataFrame) -> Broadcast:
    """Build and broadcast a Bloom filter of at most 32 MB from one column of 64-bit hashes.

    The filter is computed on the cluster and is used to drop non-matching rows before a join.
    Exceeding its capacity raises the false positive rate but never causes false negatives.
    """
    n_bits = min(
        1 << (_BITS_PER_KEY * (hashes.count() + 1)).bit_length(), _MAX_FILTER_BITS
    )
    probes = [
        shiftrightunsigned("hash", n).bitwiseAND(n_bits - 1) for n in _PROBE_SHIFTS
    ]
    nonzero_blocks = (
        hashes.toDF("hash")
        .select(explode(array(*probes)).alias("bit"))
        .groupBy(shiftright("bit", 6).alias("block"))
        .agg(expr("bit_or(shiftleft(1L, INT(bit & 63))) AS bits"))
        .toArrow()
    )
    blocks = np.zeros(n_bits // 64, "<i8")
    blocks[nonzero_blocks["block"].to_numpy()] = nonzero_blocks["bits"].to_numpy()
    return hashes.sparkSession.sparkContext.broadcast(blocks.view(np.uint8))


def probe_bloom_filter(bloom: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the positions of the hashes that may be in the Bloom filter.

    ``bloom`` is the value of the broadcast returned by ``build_bloom_filter``.
    """
    hashes = hashes.view(np.int64)
    positions = np.arange(len(hashes))
    for shift in _PROBE_SHIFTS:
        bits = hashes >> shift & (8 * len(bloom) - 1)
        hits = np.flatnonzero(bloom[bits >> 3] >> (bits.astype(np.uint8) & 7) & 1)
        positions, hashes = positions[hits], hashes[hits]
    return positions


def anti_join_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows whose ``key`` is not in ``keys``. Keys are small, non-null numeric structs.

    This anti-join is optimized for wide rows of which few are removed. A small key set is
    broadcast, so no rows are shuffled. With a large key set, the rows are scanned twice and only
    those that match a Bloom filter are shuffled.
    """
    keys = materialize(keys.select("key"))
    if keys.count() <= MAX_BROADCAST_KEYS:
        return rows.join(broadcast(keys), "key", "left_anti")
    bloom = build_bloom_filter(keys.select(xxhash64("key")))

    @arrow_udf("boolean")
    def might_contain(hashes: pa.Array) -> pa.Array:
        mask = np.zeros(len(hashes), bool)
        mask[probe_bloom_filter(bloom.value, hashes.to_numpy())] = True
        return pa.array(mask)

    is_candidate = might_contain(xxhash64("key"))
    return (
        rows.where(is_candidate)
        .join(keys, "key", "left_anti")
        .unionByName(rows.where(~is_candidate))
    )
