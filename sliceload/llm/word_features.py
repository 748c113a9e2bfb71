"""Select and encode the word and character n-gram features embedded by a text classifier."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from sliceload.llm.lookup import KeyIndex
from sliceload.llm.recurrent import EmbeddingInputs
from sliceload.llm.words import (
    BYTE_MASKS,
    TokenizedTexts,
    sliding_uint64_view,
    concat_ranges,
)

_NGRAM_BYTES = range(3, 9)


@dataclass(frozen=True)
class Vocabulary:
    """Sorted feature ``keys``: word hashes and n-gram bytes packed into integers."""

    keys: np.ndarray

    @classmethod
    def select(
        cls, words: TokenizedTexts, labels: np.ndarray, size: int
    ) -> tuple[Vocabulary, np.ndarray]:
        """Return the features most predictive of label 1 and their scaled log frequency ratios.

        A feature must pass a G-test corrected for multiple comparisons, which prevents overfitting
        to rare words. The most frequent words are also included to provide context.
        """
        unique_idx, doc_freqs = _document_frequencies(words, labels)
        pos_rate = (doc_freqs[1].sum() + 1) / (sum(doc_freqs).sum() + 2)
        frequent_idx = unique_idx[
            np.argsort(-doc_freqs[0], kind="stable")[: size // 64]
        ]
        candidates = [
            (
                words.hashes[frequent_idx],
                np.full(len(frequent_idx), np.inf),
                np.zeros(len(frequent_idx)),
            )
        ]
        for is_ngram, word_ids, keys in _iter_feature_keys(words, unique_idx):
            keys, g_stat, log_ratio = _select_discriminative_features(
                keys, word_ids, doc_freqs, pos_rate
            )
            # Downweight n-grams, since each word has dozens and their log ratios are summed.
            candidates.append((keys, g_stat, log_ratio / (40 if is_ngram else 4)))
        keys, g_stat, log_ratios = map(np.concatenate, zip(*candidates, strict=True))
        top_idx = np.argsort(-g_stat, kind="stable")[:size]
        keys, key_ids = np.unique(keys[top_idx], return_inverse=True)
        return cls(keys), np.bincount(key_ids, log_ratios[top_idx], len(keys))

    @cached_property
    def _index(self) -> KeyIndex:
        return KeyIndex(self.keys)

    def encode(self, words: TokenizedTexts) -> tuple[np.ndarray, EmbeddingInputs]:
        """Return each word's input row index (0 if it has no known features) and the input rows."""
        unique_idx, inverse = _factorize_words(words)
        matches = []
        for is_ngram, word_ids, keys in _iter_feature_keys(words, unique_idx):
            match_idx, feature_ids = self._index.find(keys)
            matches.append(
                (word_ids[match_idx], feature_ids, np.full(len(match_idx), is_ngram))
            )
        word_ids, feature_ids, is_ngram = map(
            np.concatenate, zip(*matches, strict=True)
        )
        is_known = np.bincount(word_ids, minlength=len(unique_idx)) > 0
        rows = np.cumsum(is_known) * is_known
        return rows[inverse], EmbeddingInputs(
            int(is_known.sum()) + 1, rows[word_ids], feature_ids, is_ngram
        )


def _select_discriminative_features(
    keys: np.ndarray, word_ids: np.ndarray, doc_freqs: list[np.ndarray], pos_rate: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return keys significantly overrepresented in label 1, with their G statistic and log ratio."""
    keys, key_ids = np.unique(keys, return_inverse=True)
    n_neg, n_pos = (
        np.bincount(key_ids, freqs[word_ids], len(keys)) + 1e-9 for freqs in doc_freqs
    )
    log_lift = np.log(n_pos / (n_pos + n_neg) / pos_rate)
    g_stat = 2 * (
        n_pos * log_lift + n_neg * np.log(n_neg / (n_pos + n_neg) / (1 - pos_rate))
    )
    mask = (log_lift > 0) & (g_stat > 2 * np.log(len(keys) + 1))
    return (
        keys[mask],
        g_stat[mask],
        np.log((n_pos[mask] / pos_rate + 1) / (n_neg[mask] / (1 - pos_rate) + 1)),
    )


def _factorize_words(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of one occurrence of each distinct word, and the inverse mapping."""
    hashes, inverse = np.unique(words.hashes, return_inverse=True)
    unique_idx = np.empty(len(hashes), np.int64)
    unique_idx[inverse] = np.arange(len(words))
    return unique_idx, inverse


def _document_frequencies(
    words: TokenizedTexts, labels: np.ndarray
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return one occurrence index per distinct word, and its document frequency for each label."""
    unique_idx, inverse = _factorize_words(words)
    text_ids, word_ids = np.divmod(
        np.unique(words.text_no * len(unique_idx) + inverse), max(len(unique_idx), 1)
    )
    return unique_idx, [
        np.bincount(word_ids[labels[text_ids] == y], minlength=len(unique_idx))
        for y in (0, 1)
    ]


def _iter_feature_keys(
    words: TokenizedTexts, indices: np.ndarray
) -> Iterator[tuple[bool, np.ndarray, np.ndarray]]:
    """Yield the selected words' keys, then their n-gram keys, with spaces as word boundaries."""
    yield False, np.arange(len(indices)), words.hashes[indices]
    lengths = words.ends[indices] - words.starts[indices]
    word_ids = np.repeat(np.arange(len(indices), dtype=np.int32), lengths)
    starts = concat_ranges(words.starts[indices] - 1, lengths)
    max_lengths = np.minimum(
        words.ends[indices][word_ids] + 1 - starts, _NGRAM_BYTES[-1]
    ).astype(np.int8)
    blocks = sliding_uint64_view(
        np.maximum(words.data * words.in_word, np.uint8(0x20))
    )[starts]
    del starts
    for n in _NGRAM_BYTES:
        fits = max_lengths >= n
        word_ids = word_ids[fits]
        max_lengths = max_lengths[fits]
        blocks = blocks[fits]
        yield True, word_ids, blocks & BYTE_MASKS[n]
