"""Detect licence texts and notices in documents.

Templates are fingerprinted by winnowing (Schleimer, Wilkerson and Aiken, 2003), and an inverted
index maps fingerprints to templates. On a fingerprint hit, the document and template are aligned
word by word in a band around that diagonal, which tolerates substitutions, insertions and
deletions. For long templates, only the range around the matched fingerprints is aligned.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hustings.llm.arrays import ngram_hashes
from hustings.llm.batches import make_text_udf
from hustings.llm.words import WordSpans

MAX_TEMPLATE_BYTES = 32 << 20
_GRAM_WORDS = 3
# Long licences share many trigrams with ordinary prose, so they use longer n-grams.
_LONG_GRAM_WORDS = 8
_REACH_WORDS = 250
_WINNOWING_WINDOW = 4
_MATCH_SCORE, _EDIT_COST = 2, 1
_FINDING_ARROW_TYPE = pa.struct(
    {
        "license": pa.string(),
        "coverage": pa.float64(),
        "matched_words": pa.int64(),
        "span_start": pa.int64(),
        "span_end": pa.int64(),
    }
)
_FINDINGS_SCHEMA = """array<struct<
    license: string, coverage: double, matched_words: long, span_start: long, span_end: long
>>"""


class Alignment(NamedTuple):
    """An aligned word span ``[start, end)`` in which ``matched`` words match the template."""

    score: int
    matched: int
    start: int
    end: int


class _Candidate(NamedTuple):
    """Template words ``[first, last)`` to align, with the template at text offset ``diagonal``."""

    template: int
    diagonal: int
    first: int
    last: int


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[tuple[str, str]],
    min_coverage: float = 0.9,
    band: int = 16,
    min_words: int = 25,
) -> DataFrame:
    """Return one row per licence match in each document's full ``text``.

    ``templates`` holds (licence ID, text) pairs, each with at least three words. They are sent to
    every task and may total at most ``MAX_TEMPLATE_BYTES``. Matching ignores case, punctuation and
    line breaks, and allows the alignment to drift by up to ``band`` words in either direction.

    A full match covers at least ``min_coverage`` of a template's words. A partial match falls
    below that but has at least ``min_words`` matching words. It reports the closest template,
    whose missing terms may not apply, and never overrides a full match of another licence.

    Output columns are ``doc_id``, ``license``, ``matched_words``, template ``coverage``, and the
    zero-based character offsets ``span_start`` and ``span_end`` (exclusive). Overlaps are resolved
    by alignment score, then coverage, then template order. Null or empty text produces no rows,
    duplicate rows produce duplicate findings, null IDs are preserved, and extra columns are
    ignored. Empty input produces empty output.
    """
    if sum(len(text.encode()) for _, text in templates) > MAX_TEMPLATE_BYTES:
        raise ValueError("too many templates for one scan; split them over several")
    index = _TemplateIndex(templates, min_coverage, band, min_words)
    findings = make_text_udf(index.scan, _FINDINGS_SCHEMA)("text")
    return documents.select("doc_id", findings.alias("found")).select(
        "doc_id", F.inline("found")
    )


def winnow(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of each window's rightmost minimum hash. Short input forms one window."""
    windows = sliding_window_view(hashes, min(window_size, len(hashes)))
    last_indices = np.arange(len(windows)) + windows.shape[1] - 1
    return np.unique(last_indices - windows[:, ::-1].argmin(axis=1))


def align(
    template: Sequence[int], words: Sequence[int], low: int, high: int
) -> Alignment:
    """Find the best local alignment using the banded Smith-Waterman algorithm.

    Template word ``n`` is compared only with the words from ``n + low`` to ``n + high``.
    """
    empty_cell = (0, 0, 0)
    best, prev_row = Alignment(0, 0, 0, 0), {}
    for row, template_word in enumerate(template):
        curr_row = {}
        for pos in range(max(row + low, 0), min(row + high + 1, len(words))):
            diagonal = prev_row.get(pos - 1, empty_cell)
            best_prev = max(
                diagonal,
                prev_row.get(pos, empty_cell),
                curr_row.get(pos - 1, empty_cell),
            )
            cell = (best_prev[0] - _EDIT_COST, *best_prev[1:])
            if words[pos] == template_word:
                score, matched, start = diagonal
                cell = max(
                    cell, (score + _MATCH_SCORE, matched + 1, start if matched else pos)
                )
                if cell[0] > best.score:
                    best = Alignment(*cell, pos + 1)
            if cell[0] > 0:
                curr_row[pos] = cell
        prev_row = curr_row
    return best


class _TemplateIndex:
    """Tokenised templates and an inverted index from fingerprints to (template, position) pairs."""

    def __init__(
        self,
        templates: Sequence[tuple[str, str]],
        min_coverage: float,
        band: int,
        min_words: int,
    ):
        self._min_coverage = min_coverage
        self._band = band
        self._min_words = min_words
        self._licenses = [name for name, _ in templates]
        self._templates: list[list[int]] = []
        self._widths: set[int] = set()
        self._holders: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for template_id, (name, text) in enumerate(templates):
            hashes = WordSpans(pa.array([text]), fold=True, bare=True).hashes()
            if len(hashes) < _GRAM_WORDS:
                raise ValueError(
                    f"a template of {name} has fewer than {_GRAM_WORDS} words"
                )
            self._templates.append(hashes.tolist())
            width = _LONG_GRAM_WORDS if len(hashes) > _REACH_WORDS else _GRAM_WORDS
            self._widths.add(width)
            ngrams = ngram_hashes(hashes, width)[: len(hashes) - width + 1]
            for pos in winnow(ngrams, _WINNOWING_WINDOW).tolist():
                self._holders[int(ngrams[pos])].append((template_id, pos))
        self._fingerprints = pd.Index(np.fromiter(self._holders, np.uint64))

    def scan(self, texts: pa.Array) -> pa.Array:
        """Return the licence findings for each text."""
        words = WordSpans(texts, fold=True, bare=True)
        hashes = words.hashes()
        findings = [[] for _ in range(len(texts))]
        for text_idx, seeds in self._seeds(words, hashes).items():
            start, end = words.offsets[text_idx : text_idx + 2]
            data = words.data[
                words.text_starts[text_idx] : words.text_starts[text_idx + 1]
            ]
            char_starts = words.text_starts[text_idx] + np.flatnonzero(
                data & 0xC0 != 0x80
            )
            for template_id, match in self._best_alignments(
                hashes[start:end].tolist(), seeds
            ):
                byte_span = (
                    words.starts[start + match.start],
                    words.ends[start + match.end - 1],
                )
                char_span = np.searchsorted(char_starts, byte_span).tolist()
                coverage = match.matched / len(self._templates[template_id])
                findings[text_idx].append(
                    (self._licenses[template_id], coverage, match.matched, *char_span)
                )
        return pa.array(findings, pa.list_(_FINDING_ARROW_TYPE))

    def _seeds(
        self, words: WordSpans, hashes: np.ndarray
    ) -> dict[int, list[_Candidate]]:
        """Return the candidate template ranges around each text's fingerprint hits."""
        hit_positions = defaultdict(list)
        for width in self._widths:
            starts, text_indices = words.window_starts(width)
            ngrams = ngram_hashes(hashes, width)[starts]
            hits = np.flatnonzero(self._fingerprints.get_indexer(ngrams) >= 0)
            hit_fields = (
                text_indices[hits],
                starts[hits] - words.offsets[text_indices[hits]],
                ngrams[hits],
            )
            for text_idx, pos, ngram in zip(*(field.tolist() for field in hit_fields)):
                for template_id, template_pos in self._holders[ngram]:
                    hit_positions[text_idx, template_id, pos - template_pos].append(
                        template_pos
                    )
        seeds = defaultdict(list)
        for (text_idx, template_id, diagonal), positions in hit_positions.items():
            last = min(max(positions) + _REACH_WORDS, len(self._templates[template_id]))
            seeds[text_idx].append(
                _Candidate(
                    template_id, diagonal, max(min(positions) - _REACH_WORDS, 0), last
                )
            )
        return seeds

    def _best_alignments(
        self, words: list[int], seeds: list[_Candidate]
    ) -> Iterator[tuple[int, Alignment]]:
        ranked = sorted(
            (-match.score, len(self._templates[template_id]), template_id, match)
            for template_id, match in self._alignments(words, seeds)
        )
        findings = [(template_id, match) for *_, template_id, match in ranked]
        full_matches = [(i, match) for i, match in findings if self._covers(i, match)]
        license_by_pos = {
            pos: self._licenses[template_id]
            for template_id, match in _drop_overlapping(full_matches, len(words))
            for pos in range(match.start, match.end)
        }

        def has_no_conflict(template_id: int, match: Alignment) -> bool:
            name = self._licenses[template_id]
            return all(
                license_by_pos.get(pos, name) == name
                for pos in range(match.start, match.end)
            )

        return _drop_overlapping(
            [finding for finding in findings if has_no_conflict(*finding)], len(words)
        )

    def _covers(self, template_id: int, match: Alignment) -> bool:
        return match.matched / len(self._templates[template_id]) >= self._min_coverage

    def _alignments(
        self, words: list[int], seeds: list[_Candidate]
    ) -> Iterator[tuple[int, Alignment]]:
        """Align the candidates, skipping any already covered by a match at least twice as long."""
        longest_match = np.zeros(len(words), int)
        for template_id, diagonal, first, last in sorted(
            seeds, key=lambda seed: seed.first - seed.last
        ):
            template, start = self._templates[template_id], diagonal + first
            if longest_match[max(start, 0) : diagonal + last].min() >= 2 * (
                last - first
            ):
                continue
            min_matched = min(self._min_words, self._min_coverage * len(template))
            # Keep the band under half the template length so it cannot drift into an adjacent copy.
            band = min(self._band, (len(template) - 1) // 2)
            band_words = set(words[max(start - band, 0) : diagonal + last + band])
            if sum(word in band_words for word in template[first:last]) >= min_matched:
                match = align(template[first:last], words, start - band, start + band)
                if match.matched >= min_matched:
                    span = longest_match[match.start : match.end]
                    np.maximum(span, match.matched, out=span)
                    yield template_id, match


def _drop_overlapping(
    findings: list[tuple[int, Alignment]], word_count: int
) -> Iterator[tuple[int, Alignment]]:
    """Yield findings in order, skipping any that overlap one already yielded."""
    is_covered = np.zeros(word_count, bool)
    for template_id, match in findings:
        if not is_covered[match.start : match.end].any():
            is_covered[match.start : match.end] = True
            yield template_id, match
