"""Detect licence texts and notices in documents, reporting the coverage and span of each match.

Templates and documents are reduced to winnowed fingerprints (Schleimer, Wilkerson and Aiken,
SIGMOD 2003). The template fingerprints form an inverted index that is shipped to every task. Hits
on nearby diagonals form a candidate, which is verified by a word-level banded local alignment.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sliceload.llm.batches import select_id_and_text, map_texts
from sliceload.llm.license_templates import TEMPLATES
from sliceload.llm.lookup import KeyIndex
from sliceload.llm.words import TokenizedTexts, masked_shingle_hashes, concat_ranges

# Cap the index size, since it is shipped to every task.
MAX_TEMPLATE_WORDS = 2_000_000

_NOTICE_GRAM = _NOTICE_WINDOW = 2
_MATCH, _MISMATCH, _GAP = 2, -1, -1


@dataclass(frozen=True)
class ScanSettings:
    """Fingerprinting and alignment parameters for a licence scan.

    Any shared run of ``gram + window - 1`` words is guaranteed to produce a common fingerprint.
    An alignment may deviate up to ``band`` words from its hits and must cover ``min_coverage`` of
    the template. Notices (templates under ``exact_below`` words) must match exactly, because a
    single word can change the licence. They use finer fingerprints that need only three words.
    """

    gram: int = 4
    window: int = 4
    band: int = 16
    min_fingerprint_share: float = 0.15
    min_coverage: float = 0.6
    exact_below: int = 20


class Alignment(NamedTuple):
    """A local alignment matching ``n_equal`` template words in text words ``first`` to ``last``."""

    score: int
    n_equal: int
    first: int
    last: int


def winnow(
    words: TokenizedTexts, gram: int, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and hashes of the minimum-hash word n-gram in each sliding window."""
    hashes = masked_shingle_hashes(words.hashes, "1" * gram)
    starts = np.flatnonzero(words.remaining >= gram + window - 1)
    min_pos, min_hash = starts, hashes[starts]
    for offset in range(1, window):
        candidate = hashes[starts + offset]
        min_pos = np.where(candidate <= min_hash, starts + offset, min_pos)
        min_hash = np.minimum(candidate, min_hash)
    positions = min_pos[np.diff(min_pos, prepend=-1) != 0]
    return positions, hashes[positions]


def banded_alignment(
    template: np.ndarray, text: np.ndarray, low: int, high: int
) -> Alignment:
    """Find the best local alignment pairing template word i with a word from i + low to i + high.

    Each row of the band is vectorized, with a running maximum to resolve gaps within the row. Each
    cell tracks the start position and match count of its best path, so no traceback is needed.
    """
    offsets = np.arange(high - low + 1)
    positions = np.arange(low, high + len(template))
    padded_text = np.where(
        (positions >= 0) & (positions < len(text)), text.take(positions, mode="clip"), 0
    )
    cells = np.zeros((3, len(offsets) + 1), np.int64)
    best = Alignment(0, 0, 0, 0)
    for i, word in enumerate(template):
        is_match = padded_text[i : i + len(offsets)] == word
        score, n_equal, first = cells[:, :-1]
        diagonal_step = [
            score + np.where(is_match, _MATCH, _MISMATCH),
            np.where(score > 0, n_equal, 0) + is_match,
            np.where(score > 0, first, i + low + offsets),
        ]
        gap_step = cells[:, 1:] + [[_GAP], [0], [0]]
        row = np.where(diagonal_step[0] >= gap_step[0], diagonal_step, gap_step)
        gap_adjusted = row[0] - _GAP * offsets
        running_max = np.maximum.accumulate(gap_adjusted)
        cells[:, :-1] = row[
            :, np.maximum.accumulate(np.where(gap_adjusted == running_max, offsets, 0))
        ]
        cells[0, :-1] = np.maximum(running_max + _GAP * offsets, 0)
        if cells[0, best_offset := int(cells[0].argmax())] > best.score:
            best = Alignment(*cells[:, best_offset].tolist(), i + low + best_offset)
    return best


class _Postings:
    """An inverted index from fingerprint to template and offset, for a subset of the templates."""

    def __init__(
        self,
        templates: TokenizedTexts,
        template_mask: np.ndarray,
        gram: int,
        window: int,
    ):
        if (templates.counts[template_mask] < gram + window - 1).any():
            raise ValueError("a template is too short to have a fingerprint")
        self._shape = gram, window
        positions, hashes = winnow(templates, gram, window)
        order = np.argsort(hashes, kind="stable")
        order = order[template_mask[templates.text_no[positions[order]]]]
        self._fingerprints = hashes[order]
        self.template_no = templates.text_no[positions[order]]
        self._offset = positions[order] - templates.bounds[self.template_no]
        self._lookup = KeyIndex(self._fingerprints)

    def hits(self, words: TokenizedTexts) -> np.ndarray:
        """Return one column per hit: diagonal (implied template start), template and text index."""
        positions, hashes = winnow(words, *self._shape)
        matched, starts = self._lookup.find(hashes)
        n_postings = self._fingerprints.searchsorted(hashes[matched], "right") - starts
        posting = concat_ranges(starts, n_postings)
        position = np.repeat(positions[matched], n_postings)
        text_no = words.text_no[position]
        diagonal = position - words.bounds[text_no] - self._offset[posting]
        return np.stack([diagonal, self.template_no[posting], text_no])


class TemplateIndex:
    """A fingerprint index of licence templates, used to scan batches of texts."""

    def __init__(self, templates: Mapping[str, Sequence[str]], settings: ScanSettings):
        self._settings = settings
        self._names = [name for name, texts in templates.items() for _ in texts]
        texts = pa.array(
            [text for texts in templates.values() for text in texts], pa.string()
        )
        words = TokenizedTexts(texts, folded=True)
        if len(words) > MAX_TEMPLATE_WORDS:
            raise ValueError(
                f"the templates have over {MAX_TEMPLATE_WORDS} words; scan in parts"
            )
        self._templates = [
            words.hashes[start:end] for start, end in pairwise(words.bounds)
        ]
        is_notice = words.counts < settings.exact_below
        self._postings = [
            _Postings(words, is_notice, _NOTICE_GRAM, _NOTICE_WINDOW),
            _Postings(words, ~is_notice, settings.gram, settings.window),
        ]
        n_fingerprints = sum(
            np.bincount(postings.template_no, minlength=len(texts))
            for postings in self._postings
        )
        self._hits_needed = (
            np.where(is_notice, 1, settings.min_fingerprint_share) * n_fingerprints
        )

    def scan(self, texts: pa.Array) -> list[list[tuple[str, float, int, int]]]:
        """Return the ``(license, coverage, start, end)`` matches for each text.

        Where matches overlap, only the highest-scoring one is kept.
        """
        words = TokenizedTexts(texts, folded=True)
        matches_by_text = [[] for _ in range(len(texts))]
        for text_no, template_no, diagonals in self._candidates(words):
            text_hashes = words.hashes[
                words.bounds[text_no] : words.bounds[text_no + 1]
            ]
            matches_by_text[text_no] += [
                (a, template_no)
                for a in self._confirm(template_no, text_hashes, diagonals)
            ]
        return [
            self._best(words, words.bounds[text_no], matches)
            for text_no, matches in enumerate(matches_by_text)
        ]

    def _candidates(
        self, words: TokenizedTexts
    ) -> Iterator[tuple[int, int, np.ndarray]]:
        """Yield ``(text_no, template_no, diagonals)`` for each large enough cluster of hits."""
        hits = np.hstack([postings.hits(words) for postings in self._postings])
        diagonal, template_no, text_no = hits = hits[:, np.lexsort(hits)]
        deltas = np.diff(hits, prepend=-1)
        starts = np.flatnonzero(
            (deltas[0] > self._settings.band) | deltas[1:].any(axis=0)
        )
        ends = np.append(starts, len(text_no))[1:]
        has_min_hits = ends - starts >= self._hits_needed[template_no[starts]]
        for start, end in zip(starts[has_min_hits], ends[has_min_hits], strict=True):
            yield text_no[start], template_no[start], diagonal[start:end]

    def _confirm(
        self, template_no: int, text: np.ndarray, hits: np.ndarray
    ) -> Iterator[Alignment]:
        """Verify a candidate by aligning around its diagonals in descending order of hit count."""
        template = self._templates[template_no]
        settings = self._settings
        is_notice = len(template) < settings.exact_below
        band, min_coverage = (
            (0, 1) if is_notice else (settings.band, settings.min_coverage)
        )
        diagonals, n_hits = np.unique(hits, return_counts=True)
        for diagonal in diagonals[np.argsort(-n_hits, kind="stable")].tolist():
            in_band = slice(
                *diagonals.searchsorted([diagonal - band, diagonal + band + 1])
            )
            if n_hits[in_band].sum() >= self._hits_needed[template_no]:
                n_hits[in_band] = 0
                low, high = diagonals[in_band][[0, -1]].tolist()
                alignment = banded_alignment(template, text, low - band, high + band)
                if alignment.n_equal >= min_coverage * len(template):
                    yield alignment

    def _best(
        self,
        words: TokenizedTexts,
        word_offset: int,
        matches: list[tuple[Alignment, int]],
    ) -> list[tuple]:
        def sort_key(match: tuple[Alignment, int]) -> tuple[int, int]:
            return -match[0].score, len(self._templates[match[1]])

        covered_positions, selected = set(), []
        for (_, n_equal, first, last), template_no in sorted(matches, key=sort_key):
            if covered_positions.isdisjoint(range(first, last + 1)):
                covered_positions.update(range(first, last + 1))
                coverage = n_equal / len(self._templates[template_no])
                span = words.span(word_offset + first, word_offset + last)
                selected.append((self._names[template_no], coverage, *span))
        return sorted(selected, key=lambda match: match[2])


def scan_licenses(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    settings: ScanSettings = ScanSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id`` and the licence ``matches``, ordered by position, for each input row.

    Each match has the ``license``, the ``coverage`` (fraction of template words matched), and its
    ``start`` and ``end`` offsets in code points. Ties are broken in favour of the shorter template,
    then the earlier one. Null and empty texts have no matches, and long texts are not truncated.
    Null ids and duplicate rows pass through, other columns are ignored, and empty input gives empty
    output. No shuffle is required.
    """
    index = TemplateIndex(templates, settings)
    match_type = "struct<license: string, coverage: double, start: int, end: int>"
    return map_texts(
        select_id_and_text(docs, id_col, text_col),
        lambda batch: {"doc_id": batch["doc_id"], "matches": index.scan(batch["text"])},
        f"doc_id long, matches array<{match_type}>",
    )
