"""Detect benchmark contamination in training documents, tolerating word substitutions.

A *spaced seed* hashes the words at the 1 positions of a fixed mask and skips the 0 positions.
Document seeds are joined with benchmark seeds, and each hit is verified by comparing the
surrounding words. Words are lowercased alphanumeric runs, so matching ignores case and punctuation.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set, expr, sort_array, struct, xxhash64

from sliceload.llm.batches import (
    Columns,
    select_id_and_text,
    as_id_column,
    map_batches,
    pack_rows,
    iter_text_chunks,
    as_text_column,
)
from sliceload.llm.lookup import build_bloom_filter, probe_bloom_filter, anti_join_keys
from sliceload.llm.words import TokenizedTexts, masked_shingle_hashes
from sliceload.operators.skew import salted_join
from sliceload.storage import materialize

_SEEDS_PER_BATCH = 50_000


@dataclass(frozen=True)
class SpacedSeeds:
    """Spaced seed configuration for overlap detection.

    An *overlap* is ``window`` aligned words with at most ``substitutions`` mismatches. A benchmark
    item too short for that still counts as an overlap if it matches exactly and has at least
    ``min_item_words`` words. Shorter items are too likely to be common phrases.

    The masks must be lossless: for any placement of the substitutions, at least one mask fits in
    the window without sampling a substituted word. Masks that could miss an overlap are rejected.
    """

    masks: tuple[str, ...] = ("1111111", "1110010111", "10101110011")
    window: int = 13
    substitutions: int = 2
    min_item_words: int = 8

    def __post_init__(self) -> None:
        if not all(
            set(mask) <= {"0", "1"} and mask[:1] == mask[-1:] == "1"
            for mask in self.masks
        ):
            raise ValueError("a mask is made of 0 and 1, and begins and ends with 1")
        if not 0 <= self.substitutions < self.window:
            raise ValueError("need 0 <= substitutions < window")
        placements = [
            {shift + i for i, bit in enumerate(mask) if bit == "1"}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for replaced in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(replaced) for placement in placements):
                raise ValueError(
                    f"the masks miss an overlap with the words {replaced} replaced"
                )
        if min(map(len, self.masks)) > self.min_item_words:
            raise ValueError(
                f"no mask fits into an item of {self.min_item_words} words"
            )

    @property
    def context(self) -> np.ndarray:
        """Word offsets, relative to a seed's first word, covering all windows that contain it."""
        return np.arange(min(map(len, self.masks)) - self.window, self.window)


def benchmark_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    seeds: SpacedSeeds = SpacedSeeds(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Report each document's overlaps with the ``(item_id, text)`` rows of the benchmark.

    Returns one row per input row with ``doc_id``, ``contaminated``, ``n_items``, ``item_ids``
    (the overlapping items, sorted), ``n_overlap_words`` (the number of words inside an overlap),
    and ``first_word`` and ``last_word`` (the zero-based range of those words, null for clean rows).

    Positions past the end of either text count as mismatches. Texts that are null, empty or too
    short for ``seeds`` never match. Long texts are not truncated. Rows with duplicate or null ids
    are each evaluated on their own text. Duplicate items count once, and items with a null id flag
    a document as contaminated but are not listed. Other columns are ignored. Empty ``docs`` gives
    an empty result, and an empty ``benchmark`` leaves every document clean.
    """
    overlaps = _find_overlaps(docs, benchmark, seeds, id_col, text_col)
    keys = docs.select(
        _row_key(as_id_column(id_col), xxhash64(as_text_column(text_col))).alias("key")
    )
    return keys.join(overlaps, "key", "left").selectExpr(
        "key.doc_id",
        "isnotnull(words) AS contaminated",
        "BIGINT(size(coalesce(item_ids, array()))) AS n_items",
        "coalesce(item_ids, array()) AS item_ids",
        "BIGINT(size(coalesce(words, array()))) AS n_overlap_words",
        "array_min(words) AS first_word",
        "array_max(words) AS last_word",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    seeds: SpacedSeeds = SpacedSeeds(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows ``benchmark_overlaps`` reports as clean, keeping duplicates and all columns.

    Clean rows stay in their input partition, which avoids shuffling the corpus to drop a few rows.
    """
    overlaps = _find_overlaps(docs, benchmark, seeds, id_col, text_col)
    rows = pack_rows(
        docs, key=_row_key(as_id_column(id_col), xxhash64(as_text_column(text_col)))
    )
    return anti_join_keys(rows, overlaps).select("row.*")


def _row_key(doc_id: Column, text_hash: Column) -> Column:
    """Build a null-safe join key that distinguishes different texts with the same id."""
    return struct(doc_id.alias("doc_id"), text_hash.alias("text_hash"))


def _find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    seeds: SpacedSeeds,
    id_col: str,
    text_col: str,
) -> DataFrame:
    """Return the ``item_ids`` and overlapping positions (``words``) per contaminated row ``key``.

    Each hit includes its context words, so texts are read once and never shuffled. A Bloom filter
    drops nearly all seeds that are absent from the benchmark before the join.
    """
    item_seeds = _extract_seeds(select_id_and_text(benchmark, "item_id", "text"), seeds)
    item_seeds = item_seeds.selectExpr(
        "seed", "doc_id AS item_id", "context AS item_context"
    )
    item_seeds = materialize(item_seeds.distinct())
    texts = select_id_and_text(docs, id_col, text_col)
    hits = materialize(
        _extract_seeds(
            texts, seeds, among=build_bloom_filter(item_seeds.select("seed"))
        )
    )
    return (
        _verify_hits(salted_join(hits, item_seeds, ["seed"]), seeds)
        .withColumn("word", expr("explode(sequence(first_word, last_word))"))
        .groupBy(_row_key(col("doc_id"), col("text_hash")).alias("key"))
        .agg(
            sort_array(collect_set("item_id")).alias("item_ids"),
            collect_set("word").alias("words"),
        )
    )


def _extract_seeds(
    texts: DataFrame, seeds: SpacedSeeds, among: Broadcast | None = None
) -> DataFrame:
    """Return each seed with its position and context word hashes, zero-padded outside the text.

    If ``among`` is given, only seeds that pass that broadcast Bloom filter are returned.
    """

    def extract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in iter_text_chunks(batches):
            words = TokenizedTexts(batch["text"], folded=True)
            for mask in seeds.masks:
                hashes = masked_shingle_hashes(words.hashes, mask).view(np.int64)
                candidates = (
                    probe_bloom_filter(among.value, hashes)
                    if among
                    else np.arange(len(words))
                )
                candidates = candidates[words.remaining[candidates] >= len(mask)]
                for offset in range(0, len(candidates), _SEEDS_PER_BATCH):
                    starts = candidates[offset : offset + _SEEDS_PER_BATCH]
                    yield {
                        "seed": hashes[starts],
                        **_build_seed_contexts(batch, words, starts, seeds),
                    }

    schema = "seed long, doc_id long, text_hash long, position long, context array<int>"
    return map_batches(
        texts.withColumn("text_hash", xxhash64("text")), extract_partition, schema
    )


def _build_seed_contexts(
    batch: pa.RecordBatch, words: TokenizedTexts, starts: np.ndarray, seeds: SpacedSeeds
) -> Columns:
    text_idx = words.text_no[starts]
    word_idx = starts[:, None] + seeds.context
    in_bounds = (word_idx >= words.bounds[text_idx, None]) & (
        word_idx < words.bounds[text_idx + 1, None]
    )
    context = (
        words.hashes.take(word_idx, mode="clip").astype(np.int32) | 1
    ) * in_bounds
    return {
        "doc_id": batch["doc_id"].take(text_idx),
        "text_hash": batch["text_hash"].take(text_idx),
        "position": starts - words.bounds[text_idx],
        "context": pa.FixedSizeListArray.from_arrays(
            context.ravel(), len(seeds.context)
        ),
    }


def _verify_hits(hits: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """Filter hits to confirmed overlaps and return their first and last matching word positions."""
    offsets = seeds.context
    window_starts = offsets[: len(offsets) - seeds.window + 1, None]
    in_window = (offsets >= window_starts) & (offsets < window_starts + seeds.window)

    def verify_batch(batch: pa.RecordBatch) -> Columns:
        doc_context, item_context = (
            batch[name].flatten().to_numpy().reshape(-1, len(offsets))
            for name in ("context", "item_context")
        )
        matches = (doc_context == item_context) & (doc_context != 0)
        n_matches = sliding_window_view(matches, seeds.window, axis=1).sum(axis=2)
        in_overlap = (n_matches >= seeds.window - seeds.substitutions) @ in_window
        overlapping = matches & (
            in_overlap
            | _is_exact_item_match(matches, item_context != 0, seeds)[:, None]
        )
        verified_idx = np.flatnonzero(overlapping.any(axis=1))
        position = batch["position"].to_numpy()[verified_idx]
        overlapping = overlapping[verified_idx]
        return {
            **{
                name: batch[name].take(verified_idx)
                for name in ("doc_id", "text_hash", "item_id")
            },
            "first_word": position + offsets[0] + overlapping.argmax(axis=1),
            "last_word": position + offsets[-1] - overlapping[:, ::-1].argmax(axis=1),
        }

    schema = (
        "doc_id long, text_hash long, item_id long, first_word long, last_word long"
    )
    return map_batches(hits, lambda batches: map(verify_batch, batches), schema)


def _is_exact_item_match(
    matches: np.ndarray, in_item: np.ndarray, seeds: SpacedSeeds
) -> np.ndarray:
    """Flag hits whose item fits within the context, matches exactly and meets the minimum length."""
    fits_context = ~in_item[:, 0] & ~in_item[:, -1]
    return (
        fits_context
        & (matches == in_item).all(axis=1)
        & (in_item.sum(axis=1) >= seeds.min_item_words)
    )
