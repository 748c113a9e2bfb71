"""Encode texts as token ids using the ``tokenizers`` library."""

from __future__ import annotations

import re
import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

_SPACING_PROBE = (
    "  It's 12 34 o'clock,\tİs IT ?!  -\n\nnew york e \u0301 漢 字 's\x0b.\x0c.\r\n"
)
_PLAIN_PROBES = [
    *string.ascii_letters,
    string.ascii_letters * 3,
    "The",
    "camelCase.",
    "IT,",
    "s.",
]
_PLAIN_WORD = re.compile(r"([A-Za-z]+)([.,]?)")

_KNOWN_WORDS = 1_500_000
_WORDS_PER_CALL = 4096


class TextEncoder:
    """Batch encoder that produces the same ids as the tokenizer, without special tokens.

    Probe strings detect whether two fast paths apply. If the tokenizer drops whitespace and never
    merges across it, each distinct word is encoded once and cached. If it only lowercases plain
    ASCII words and splits off their punctuation, those words are passed directly to its model.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.n_ids = max(self._tokenizer.get_vocab().values()) + 1
        (text_ids,), per_word_ids = self._whole([_SPACING_PROBE]), self._whole(
            _SPACING_PROBE.split()
        )
        self.by_words = text_ids == [token for ids in per_word_ids for token in ids]
        self.by_model = self._by_model(_PLAIN_PROBES) == self._whole(_PLAIN_PROBES)
        self._words = pa.array([], pa.string())
        self._ids = _to_list_array([])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and the offsets that delimit each text."""
        if not self.by_words:
            ids = _to_list_array(self._whole(texts.to_pylist()))
            return ids.values.to_numpy(), ids.offsets.to_numpy()
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        words = word_lists.values.dictionary_encode()
        ids = self._of_distinct(words.dictionary).take(words.indices)
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[word_lists.offsets.to_numpy()],
        )

    def _of_distinct(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of each distinct word, encoding only cache misses."""
        if len(self._words) > _KNOWN_WORDS:
            # Evict the newest entries, since words seen first tend to be the most frequent.
            self._words, self._ids = (
                a[: _KNOWN_WORDS * 2 // 3] for a in (self._words, self._ids)
            )
        input_idx = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_idx = np.full(len(words), -1)
        cache_idx[input_idx[input_idx >= 0]] = np.flatnonzero(input_idx >= 0)
        new_words = words.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._words) + np.arange(len(new_words))

        encode = self._by_model if self.by_model else self._whole
        chunks = (
            new_words[i : i + _WORDS_PER_CALL]
            for i in range(0, len(new_words), _WORDS_PER_CALL)
        )
        new_ids = [_to_list_array(encode(chunk.to_pylist())) for chunk in chunks]
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids = pa.concat_arrays([self._ids, *new_ids])
        return self._ids.take(cache_idx)

    def _whole(self, texts: list[str]) -> list[list[int]]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]

    def _by_model(self, words: list[str]) -> list[list[int]]:
        tokenize = self._tokenizer.model.tokenize
        punct_ids = dict(zip(("", ".", ","), self._whole(["", ".", ","]), strict=True))
        matches = list(map(_PLAIN_WORD.fullmatch, words))
        fallback_ids = iter(
            self._whole(
                [w for w, match in zip(words, matches, strict=True) if not match]
            )
        )
        return [
            (
                [t.id for t in tokenize(match[1].lower())] + punct_ids[match[2]]
                if match
                else next(fallback_ids)
            )
            for match in matches
        ]


def _to_list_array(ids: list[list[int]]) -> pa.ListArray:
    return pa.array(ids, pa.list_(pa.uint32()))
