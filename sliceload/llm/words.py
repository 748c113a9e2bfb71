"""Vectorized word tokenization of text batches into flat arrays of offsets and 64-bit hashes."""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype=np.uint64)

# Longer words are hashed individually instead of in vectorized 8-byte blocks.
_LONG_WORD_BYTES = 64


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixing function in which each input bit affects all output bits."""
    values = values * HASH_MULTIPLIER
    values ^= values >> np.uint64(32)
    values *= HASH_MULTIPLIER
    values ^= values >> np.uint64(29)
    return values


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = np.cumsum(lengths) - lengths
    return np.repeat(starts - offsets, lengths) + np.arange(lengths.sum())


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a view in which element i is bytes i to i + 7 read as a little-endian uint64."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


def masked_shingle_hashes(tokens: np.ndarray, mask: str) -> np.ndarray:
    """Hash the shingle starting at each position, using only tokens where ``mask`` is ``1``."""
    padded = np.concatenate([tokens, np.zeros(len(mask), np.uint64)])
    hashes = np.full(len(tokens), xxhash.xxh64_intdigest(mask.encode()), np.uint64)
    for offset, bit in enumerate(mask):
        if bit == "1":
            hashes *= HASH_MULTIPLIER
            hashes += padded[offset : offset + len(tokens)]
    return mix64(hashes)


def _is_not_space(data: np.ndarray) -> np.ndarray:
    return (data != 0x20) & (data - np.uint8(0x09) > 0x0D - 0x09)


def _is_letter_or_digit(data: np.ndarray) -> np.ndarray:
    """Flag lowercase alphanumerics and non-ASCII bytes, except Latin-1, general and CJK punctuation."""
    is_alnum = (
        (data - np.uint8(ord("a")) < 26)
        | (data - np.uint8(ord("0")) < 10)
        | (data >= 0x80)
    )
    lead_idx = np.flatnonzero((data == 0xC2) | (data == 0xE2) | (data == 0xE3))
    prefixes = data[lead_idx].astype(np.int32) << 8 | data[lead_idx + 1]
    is_alnum[lead_idx[data[lead_idx] == 0xC2, None] + np.arange(2)] = False
    is_alnum[
        lead_idx[np.isin(prefixes, (0xE280, 0xE281, 0xE380)), None] + np.arange(3)
    ] = False
    return is_alnum


class TokenizedTexts:
    """A batch of texts split into words on ASCII whitespace, without normalization.

    With ``folded``, words are lowercased alphanumeric runs instead. Text t spans the words
    ``bounds[t]:bounds[t + 1]``, and word w spans the bytes ``data[starts[w]:ends[w]]``.
    """

    def __init__(self, texts: pa.Array, folded: bool = False):
        texts = texts.cast(pa.string())
        lines = pc.binary_join_element_wise(
            pc.utf8_lower(texts) if folded else texts, "", "\n"
        )
        self.text_starts = np.concatenate(
            [[1], 1 + np.cumsum(pc.binary_length(lines).to_numpy())]
        )
        n_bytes = self.text_starts[-1] - 1
        self.data = np.full(n_bytes + 9, 0x20, np.uint8)
        self.data[1 : n_bytes + 1] = np.frombuffer(
            lines.buffers()[2] or b"", np.uint8, n_bytes
        )
        self.in_word = (_is_letter_or_digit if folded else _is_not_space)(self.data)
        boundaries = np.flatnonzero(self.in_word[1:] != self.in_word[:-1])
        self.starts = boundaries[::2] + 1
        self.ends = boundaries[1::2] + 1
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def text_no(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def remaining(self) -> np.ndarray:
        """The number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.bounds[1:], self.counts) - np.arange(len(self))

    @cached_property
    def hashes(self) -> np.ndarray:
        blocks = sliding_uint64_view(self.data)
        lengths = self.ends - self.starts
        hashes = mix64(blocks[self.starts] & BYTE_MASKS[np.minimum(lengths, 8)])
        hashes += lengths.astype(np.uint64)
        pending_idx = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining_bytes = lengths[pending_idx] - offset
            block = (
                blocks[self.starts[pending_idx] + offset]
                & BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
            hashes[pending_idx] = mix64(hashes[pending_idx] ^ block)
            pending_idx = pending_idx[remaining_bytes > 8]
        for word_idx in pending_idx:
            hashes[word_idx] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[word_idx] : self.ends[word_idx]]
            )
        return hashes

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all ``size``-word shingles and the offsets that delimit each text.

        A text with fewer words, including an empty text, yields one shingle of all its words.
        """
        counts = np.maximum(self.counts - size + 1, 1)
        offsets = np.concatenate([[0], np.cumsum(counts)])
        window_hashes = np.append(
            masked_shingle_hashes(self.hashes, "1" * size), np.uint64(0)
        )
        shingles = window_hashes[concat_ranges(self.bounds[:-1], counts)]
        for text_idx in np.flatnonzero(self.counts < size):
            word_hashes = self.hashes[self.bounds[text_idx] : self.bounds[text_idx + 1]]
            shingles[offsets[text_idx]] = xxhash.xxh3_64_intdigest(
                word_hashes.tobytes()
            )
        return shingles, offsets

    def count_per_text(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes of ``data`` selected by ``mask`` in each text."""
        return np.add.reduceat(
            mask.view(np.uint8), self.text_starts[:-1], dtype=np.int64
        )

    def span(self, first: int, last: int) -> tuple[int, int]:
        """Return the half-open code point range of words ``first`` through ``last`` in their text."""
        text_start = self.text_starts[self.text_no[first]]
        byte_offsets = np.array([text_start, self.starts[first], self.ends[last]])
        origin, start, end = (
            byte_offsets - self._continuations.searchsorted(byte_offsets)
        ).tolist()
        return start - origin, end - origin

    @cached_property
    def _continuations(self) -> np.ndarray:
        return np.flatnonzero(self.data & 0xC0 == 0x80)
