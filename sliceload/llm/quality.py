"""Flag documents that are too short, too repetitive, or outliers for their language.

Each document has two histograms: one of character classes and one of its language's most frequent
words. Each is compared with the language's reference distribution by Jensen-Shannon distance.
"""

from __future__ import annotations

import math
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    expr,
    lit,
    log2,
    nullifzero,
    row_number,
    sort_array,
    sqrt,
    when,
    xxhash64,
    zip_with,
)

from sliceload.llm.batches import (
    Columns,
    as_id_column,
    map_batches,
    map_texts,
    iter_text_chunks,
    as_text_column,
)
from sliceload.llm.lookup import KeyIndex
from sliceload.llm.words import TokenizedTexts, masked_shingle_hashes, mix64
from sliceload.operators.skew import salted_join
from sliceload.storage import materialize

CHARACTER_CLASSES = (
    "lower",
    "upper",
    "uncased",
    "digit",
    "space",
    "punctuation",
    "symbol",
)

# Per-language tables are broadcast up to this many rows; larger ones use a salted join.
MAX_BROADCAST_LANGUAGES = 10_000

_SYMBOLS = "#*$%&|<>"
_REPEAT_WINDOW = 8
_PENDING_COUNTS = 1_500_000


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for keeping a document. Distances range from 0 (identical) to 1 (disjoint).

    A histogram is tested only if both the document and its language's reference sample are large
    enough. Its threshold is then relaxed by a ``noise`` multiplier times the divergence expected
    from sampling alone. The multiplier is larger for characters, which occur in same-class runs.
    """

    min_words: int = 20
    max_repeated_percent: int = 30
    common_words: int = 24
    max_character_distance: float = 0.15
    max_word_distance: float = 0.28
    character_noise: float = 10.0
    word_noise: float = 1.5
    min_characters_tested: int = 80
    min_words_tested: int = 50
    min_reference_documents: int = 10


def assess_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """Return text metrics, both distances and a ``kept`` flag for each input row.

    Words are split on ASCII whitespace. ``word_chars`` counts their code points, ``n_symbols``
    the characters in ``#*$%&|<>``, ``n_dup_lines`` the non-blank lines that duplicate an earlier
    line, and ``n_repeat_words`` the words in 8-grams that occur more than once. Rows that are too
    short or too repetitive are flagged ``base_failed``. The rest are kept unless a distance exceeds
    its threshold; a distance is null when the document or reference sample is too small to test.

    Reference distributions are computed from the deduplicated texts that pass the base rules, so
    duplicates do not bias them. Null and empty texts have no words and fail; long texts are not
    truncated. Rows with a null or empty language form one group, tested on characters only. Null
    IDs and duplicate rows pass through, other columns are ignored, and empty input gives an empty
    result. Texts are scanned twice and are only shuffled if the number of languages exceeds
    ``MAX_BROADCAST_LANGUAGES``.
    """
    texts_df = docs.select(
        as_id_column(id_col), as_text_column(text_col), as_text_column(lang_col)
    )
    texts_df = texts_df.toDF("doc_id", "text", "lang")
    texts_df = _join_language_stats(
        texts_df, _top_words_by_language(texts_df, rules.common_words)
    )
    schema = """doc_id long, lang string, text_hash long, n_words long, word_chars long,
        n_symbols long, n_dup_lines long, n_repeat_words long,
        characters array<int>, words array<int>"""
    metrics_df = map_texts(
        texts_df.withColumn("text_hash", xxhash64("text")),
        lambda batch: _compute_batch_metrics(batch, rules.common_words),
        schema,
    )
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeated_percent * col(
        "n_words"
    )
    base_failed = (col("n_words") < rules.min_words) | is_repetitive
    metrics_df = materialize(metrics_df.withColumn("base_failed", base_failed))

    n_bins = {"characters": len(CHARACTER_CLASSES), "words": rules.common_words + 1}
    reference_df = _build_reference_distributions(metrics_df, n_bins).where(
        col("n") >= rules.min_reference_documents
    )
    has_language = col("lang") != ""
    distances_df = _join_language_stats(metrics_df, reference_df).withColumns(
        {
            "character_distance": _jensen_shannon_distance(
                "characters", rules.min_characters_tested
            ),
            "word_distance": when(
                has_language, _jensen_shannon_distance("words", rules.min_words_tested)
            ),
        }
    )

    def passes_threshold(
        distance_col: str, histogram_col: str, threshold: float, noise: float
    ) -> Column:
        expected_divergence = (
            (n_bins[histogram_col] - 1)
            / (8 * math.log(2))
            / nullifzero(_histogram_total(histogram_col))
        )
        within_threshold = (
            col(distance_col) ** 2 <= threshold**2 + noise * expected_divergence
        )
        return coalesce(within_threshold, lit(True))

    character_params = rules.max_character_distance, rules.character_noise
    is_kept = (
        ~col("base_failed")
        & passes_threshold("character_distance", "characters", *character_params)
        & passes_threshold(
            "word_distance", "words", rules.max_word_distance, rules.word_noise
        )
    )
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    result_cols = (
        "base_failed",
        is_kept.alias("kept"),
        "character_distance",
        "word_distance",
    )
    return distances_df.select("doc_id", *count_cols, *result_cols)


def _join_language_stats(rows: DataFrame, stats_df: DataFrame) -> DataFrame:
    stats_df = materialize(stats_df)
    if stats_df.count() <= MAX_BROADCAST_LANGUAGES:
        return rows.join(broadcast(stats_df), "lang", "left")
    return salted_join(rows, stats_df, ["lang"], "left")


def _top_words_by_language(texts_df: DataFrame, n: int) -> DataFrame:
    """Return the hashes of the ``n`` most frequent words per language, using exact counts."""

    def merge_counts(tables: list[pa.Table]) -> pa.Table:
        grouped = pa.concat_tables(tables).group_by(["lang", "word"], use_threads=False)
        return grouped.aggregate([("n", "sum")]).rename_columns({"n_sum": "n"})

    def iter_partial_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        pending = []
        for batch in iter_text_chunks(batches):
            words = TokenizedTexts(batch["text"], folded=True)
            key_columns = {
                "lang": batch["lang"].take(words.text_no),
                "word": words.hashes.view(np.int64),
            }
            pending.append(
                merge_counts(
                    [pa.table(key_columns | {"n": np.ones(len(words), np.int64)})]
                )
            )
            if sum(map(len, pending)) > _PENDING_COUNTS:
                yield merge_counts(pending)
                pending = []
        if pending:
            yield merge_counts(pending)

    def count_partition_words(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for table in iter_partial_counts(batches):
            for batch in table.to_batches(65_536):
                yield {name: batch[name] for name in table.column_names}

    frequency_window = Window.partitionBy("lang").orderBy(desc("n"), "word")
    return (
        map_batches(
            texts_df.select("lang", "text"),
            count_partition_words,
            "lang string, word long, n long",
        )
        .groupBy("lang", "word")
        .agg(F.sum("n").alias("n"))
        .withColumn("place", row_number().over(frequency_window))
        .where(col("place") <= n)
        .groupBy("lang")
        .agg(sort_array(collect_list("word")).alias("common"))
    )


def _compute_batch_metrics(batch: pa.RecordBatch, n_top_words: int) -> Columns:
    words = TokenizedTexts(batch["text"])
    return {
        **{name: batch[name] for name in ("doc_id", "lang", "text_hash")},
        "n_words": words.counts,
        **_count_characters(words),
        "n_dup_lines": _count_duplicate_lines(batch["text"]),
        "n_repeat_words": _count_repeated_words(words),
        "words": _word_histograms(
            TokenizedTexts(batch["text"], folded=True), batch["common"], n_top_words
        ),
    }


def character_class(character: str) -> str:
    category = unicodedata.category(character)
    if character.isspace():
        return "space"
    if category[0] in "LM":
        return {"Ll": "lower", "Lu": "upper", "Lt": "upper"}.get(category, "uncased")
    if category[0] == "N":
        return "digit"
    return (
        "punctuation"
        if category[0] == "P" and character not in "#%&*@\\_{}"
        else "symbol"
    )


def _count_characters(words: TokenizedTexts) -> Columns:
    """Count characters by text, class and role (regular, word separator or one of ``_SYMBOLS``)."""
    text_bytes = words.data[words.text_starts[0] : words.text_starts[-1]]
    code_points = np.frombuffer(str(text_bytes, "utf-8").encode("utf-32-le"), "<u4")
    lengths = words.count_per_text(words.data[: words.text_starts[-1]] & 0xC0 != 0x80)
    frequency = np.bincount(code_points)
    bin_lookup = np.zeros(len(frequency), np.uint8)
    for code_point in np.flatnonzero(frequency).tolist():
        role = (
            1
            if chr(code_point) in " \t\n\v\f\r"
            else 2 if chr(code_point) in _SYMBOLS else 0
        )
        bin_lookup[code_point] = (
            3 * CHARACTER_CLASSES.index(character_class(chr(code_point))) + role
        )
    shape = len(lengths), len(CHARACTER_CLASSES), 3
    bin_indices = (
        np.repeat(np.arange(shape[0]) * shape[1] * 3, lengths) + bin_lookup[code_points]
    )
    counts = np.bincount(bin_indices, minlength=math.prod(shape)).reshape(shape)
    counts[
        :, CHARACTER_CLASSES.index("space"), 1
    ] -= 1  # Exclude each text's newline terminator.
    return {
        "word_chars": counts[:, :, [0, 2]].sum(axis=(1, 2)),
        "n_symbols": counts[:, :, 2].sum(axis=1),
        "characters": _to_list_array(counts.sum(axis=2)),
    }


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines = pc.split_pattern(texts, "\n")
    is_non_blank = pc.not_equal(pc.ascii_ltrim_whitespace(lines.values), "")
    line_ids = lines.values.filter(is_non_blank).dictionary_encode().indices.to_numpy()
    text_indices = (
        pc.list_parent_indices(lines).filter(is_non_blank).to_numpy().astype(np.int64)
    )
    keys = np.sort(text_indices << 32 | line_ids)
    return np.bincount(keys[1:][keys[1:] == keys[:-1]] >> 32, minlength=len(texts))


def _count_repeated_words(words: TokenizedTexts) -> np.ndarray:
    starts = np.flatnonzero(words.remaining >= _REPEAT_WINDOW)
    shingle_hashes = masked_shingle_hashes(words.hashes, "1" * _REPEAT_WINDOW)
    keys = (shingle_hashes + words.text_no.view(np.uint64))[starts]
    sorted_keys = np.sort(keys)
    repeated, _ = KeyIndex(sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]]).find(
        keys
    )
    is_covered = np.zeros(len(words), bool)
    for offset in range(_REPEAT_WINDOW):
        is_covered[starts[repeated] + offset] = True
    return np.bincount(words.text_no[is_covered], minlength=len(words.counts))


def _word_histograms(
    words: TokenizedTexts, top_words: pa.ListArray, n_top_words: int
) -> pa.Array:
    """Count each text's occurrences of its ``top_words``, with a final bin for all other words."""
    text_indices = pc.list_parent_indices(top_words).to_numpy().astype(np.int64)
    salts = mix64(np.arange(len(words.counts), dtype=np.uint64))
    keys = top_words.flatten().to_numpy().view(np.uint64) + salts[text_indices]
    bin_indices = (
        text_indices * (n_top_words + 1)
        + np.arange(len(text_indices))
        - text_indices.searchsorted(text_indices)
    )
    order = np.argsort(keys)
    _, match_indices = KeyIndex(keys[order]).find(
        words.hashes + np.repeat(salts, words.counts)
    )
    counts = np.bincount(
        bin_indices[order][match_indices],
        minlength=len(words.counts) * (n_top_words + 1),
    )
    counts = counts.reshape(-1, n_top_words + 1)
    counts[:, -1] = words.counts - counts.sum(axis=1)
    return _to_list_array(counts)


def _to_list_array(counts: np.ndarray) -> pa.Array:
    return pa.FixedSizeListArray.from_arrays(
        counts.astype(np.int32).ravel(), counts.shape[1]
    )


def _build_reference_distributions(
    metrics_df: DataFrame, n_bins: dict[str, int]
) -> DataFrame:
    """Compute each language's reference character and word distributions.

    Uses the ``n`` distinct texts that pass the base rules. Character proportions are the most
    sensitive to low-quality text, so they use medians, with values rounded to bound the aggregation
    state. Word proportions use means because the top words are absent from most short texts.
    """
    deduplicated_df = (
        metrics_df.where("NOT base_failed")
        .select("lang", "text_hash", *n_bins)
        .distinct()
    )
    class_indices = range(n_bins["characters"])
    median_exprs = [
        f"median(round(characters[{i}] / n_characters, 3))" for i in class_indices
    ]
    mean_exprs = [f"avg(words[{i}] / n_words)" for i in range(n_bins["words"])]
    return (
        deduplicated_df.withColumns(
            {f"n_{name}": nullifzero(_histogram_total(name)) for name in n_bins}
        )
        .groupBy("lang")
        .agg(
            F.count("*").alias("n"),
            array(*map(expr, median_exprs)).alias("medians"),
            array(*map(expr, mean_exprs)).alias("usual_words"),
        )
        .withColumn("total", nullifzero(_histogram_total("medians")))
        .withColumn(
            "usual_characters", expr("transform(medians, share -> share / total)")
        )
        .drop("medians", "total")
    )


def _histogram_total(histogram_col: str) -> Column:
    return aggregate(histogram_col, lit(0.0), lambda acc, count: acc + count)


def _jensen_shannon_distance(histogram_col: str, min_total: int) -> Column:
    """Compute the base-2 Jensen-Shannon distance from a histogram to its language's reference."""

    def kl_term(p: Column, q: Column) -> Column:
        return when(p == 0, 0.0).otherwise(p * log2(2 * p / (p + q)))

    def compute_distance(total: Column) -> Column:
        terms = zip_with(
            histogram_col,
            f"usual_{histogram_col}",
            lambda count, q: kl_term(count / total, q) + kl_term(q, count / total),
        )
        divergence = aggregate(terms, lit(0.0), lambda acc, term: acc + term) / 2
        return when(total >= max(min_total, 1), F.round(sqrt(F.abs(divergence)), 6))

    return aggregate(
        histogram_col, lit(0.0), lambda acc, count: acc + count, compute_distance
    )
