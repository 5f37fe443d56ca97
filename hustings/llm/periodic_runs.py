"""Detect and collapse periodic runs (tandem repeats) in text.

Each text is compressed into a Re-Pair grammar. Every run has a unique lowest node in the
derivation tree that contains it, and it crosses the boundary between that node's two symbols.
Boundary-crossing runs are therefore computed once per rule (Main and Lorentz, 1984), copied to
every occurrence of the rule, and merged into maximal intervals. Words are compared exactly, never
by hash.
"""

from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hustings.llm.arrays import (
    matches,
    numbered,
    concat_ranges,
    run_offsets,
    to_lists,
    to_structs,
)
from hustings.llm.batches import map_texts
from hustings.llm.grammars import Derivation, re_pair
from hustings.llm.words import WordSpans

_PERIOD_BATCH_SIZE = 1 << 18
_RESULT_SCHEMA = """
    doc_id long, n_words long, n_dropped long,
    runs array<struct<start: long, length: long, period: long>>, text string
"""


class Runs(NamedTuple):
    """Intervals ``[start, end)`` in which words ``period`` positions apart are equal."""

    start: np.ndarray
    end: np.ndarray
    period: np.ndarray


def collapse_periodic_runs(documents: DataFrame, min_words: int = 12) -> DataFrame:
    """Find all periodic runs in each full ``text`` and collapse each run to its first period.

    Words are split on ASCII whitespace and compared byte for byte. A run is at least
    ``min_words`` words long, spans at least twice its smallest period, and cannot be extended in
    either direction. Runs may nest and overlap; a word is dropped if it falls after the first
    period of any run that contains it.

    Returns one row per input row with ``doc_id``, ``n_words``, ``n_dropped``, ``text`` (the
    remaining words joined by spaces) and ``runs`` (zero-based ``start``, ``length`` and
    ``period``, sorted by start and then period). Null or empty text yields no runs and an empty
    string. Rows are processed independently, so duplicate rows and null ids are preserved and
    empty input yields empty output. Other columns are ignored. No shuffle is required, and a text
    of n words uses O(n log n) memory.
    """
    if min_words < 2:
        raise ValueError("a run has at least two words")
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    return map_texts(
        texts, partial(_collapse_batch, min_words=min_words), _RESULT_SCHEMA
    )


def maximal_runs(word_ids: np.ndarray, offsets: np.ndarray, min_words: int) -> Runs:
    """Return maximal runs sorted by start and then period. Input must be valid for ``re_pair``."""
    nodes = re_pair(word_ids, offsets)
    lce_index = _CommonExtensionIndex(word_ids)
    representatives = numbered(nodes.rule)[1]
    representatives = representatives[
        lce_index.may_repeat(nodes.middle[representatives], min_words)
    ]
    batch_ids = (
        np.cumsum(nodes.end[representatives] - nodes.start[representatives])
        // _PERIOD_BATCH_SIZE
    )
    run_batches = [np.zeros((4, 0), np.int64)]
    for batch_start, batch_end in pairwise(run_offsets(batch_ids)):
        rules = Derivation(
            *(field[representatives[batch_start:batch_end]] for field in nodes)
        )
        run_batches.append(_crossing_runs(rules, lce_index, min_words))
    rule, start, end, period = np.concatenate(run_batches, axis=1)

    rule_order = np.argsort(rule, kind="stable")
    node_idx, run_idx = matches(rule[rule_order], nodes.rule)
    run_idx = rule_order[run_idx]
    shift = nodes.start[node_idx]
    return _merge_overlapping_runs(
        Runs(start[run_idx] + shift, end[run_idx] + shift, period[run_idx])
    )


class _CommonExtensionIndex:
    """Index for longest common extension (LCE) queries, built by prefix doubling.

    At each power-of-two width, equal word sequences share an id, and a sequence that occurs only
    once gets a unique negative id (Karp, Miller and Rosenberg, 1972).
    """

    def __init__(self, word_ids: np.ndarray):
        self._names: list[np.ndarray] = []
        positions = np.arange(len(word_ids))
        codes = word_ids
        while not self._names or len(positions):
            is_repeated = np.bincount(codes)[codes] > 1
            positions = positions[is_repeated]
            ids = ~np.arange(len(word_ids) + 1, dtype=np.int32)
            ids[positions] = codes[is_repeated]
            next_ids = ids.take(positions + (1 << len(self._names)), mode="clip")
            positions = positions[next_ids >= 0]
            next_ids = next_ids[next_ids >= 0]
            codes = pd.factorize(ids[positions].astype(np.int64) << 32 | next_ids)[0]
            self._names.append(ids)

    def may_repeat(self, positions: np.ndarray, min_words: int) -> np.ndarray:
        """Return a mask of positions with repeated context on either side, as any run requires."""
        before, after = self._beside(positions, min_words)
        return (before >= 0) | (after >= 0)

    def may_agree(
        self, left: np.ndarray, right: np.ndarray, min_words: int
    ) -> np.ndarray:
        """Return a mask of position pairs that share enough context to be one period apart."""
        left_ids = self._beside(left, min_words)
        right_ids = self._beside(right, min_words)
        return (left_ids[0] == right_ids[0]) | (left_ids[1] == right_ids[1])

    def length(
        self,
        left: np.ndarray,
        right: np.ndarray,
        max_lengths: np.ndarray,
        backwards: bool = False,
    ) -> np.ndarray:
        """Count matching words from (or before) each position pair, capped at ``max_lengths``."""
        lengths = np.zeros(len(left), np.int64)
        for level, ids in reversed(list(enumerate(self._names))):
            width = 1 << level
            active = np.flatnonzero(lengths + width <= max_lengths)
            shift = -lengths[active] - width if backwards else lengths[active]
            lengths[active] += width * (
                ids[left[active] + shift] == ids[right[active] + shift]
            )
        return lengths

    def _beside(
        self, positions: np.ndarray, min_words: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids of the context windows before and after each position.

        At least half of a run matches itself when shifted by one period, so at least a quarter
        matches on one side of a position. This bounds the window width.
        """
        level = min(((min_words + 3) // 4).bit_length(), len(self._names)) - 1
        ids = self._names[level]
        return ids.take(positions - (1 << level), mode="clip"), ids.take(positions)


def _crossing_runs(
    rules: Derivation, lce_index: _CommonExtensionIndex, min_words: int
) -> np.ndarray:
    """Return the rule, start, end and period of the runs that cross each rule's boundary.

    Positions are relative to the rule's first word, and runs are clipped to the rule's span. A
    crossing run has a full period adjacent to the boundary, so all remaining positions in the
    rule are candidates for the other end of that period.
    """
    sizes = rules.end - rules.start
    boundaries = np.repeat(rules.middle, sizes)
    endpoints = concat_ranges(rules.start, sizes)
    endpoints += endpoints >= boundaries
    candidates = np.flatnonzero(lce_index.may_agree(boundaries, endpoints, min_words))
    left, right = np.sort([boundaries[candidates], endpoints[candidates]], axis=0)
    rule_idx = np.searchsorted(np.cumsum(sizes), candidates, "right")
    rule_start = rules.start[rule_idx]
    rule_end = rules.end[rule_idx]
    period = right - left
    start = left - lce_index.length(left, right, left - rule_start, backwards=True)
    end = right + lce_index.length(left, right, rule_end - right)
    runs = np.array(
        [rules.rule[rule_idx], start - rule_start, end - rule_start, period]
    )
    runs = runs[:, end - start >= np.maximum(2 * period, min_words)]
    # Multiples of the smallest period yield the same interval; deduplicate, keeping the smallest.
    runs = runs[:, np.lexsort(runs[::-1])]
    return runs[:, run_offsets(*runs[:3])[:-1]]


def _merge_overlapping_runs(runs: Runs) -> Runs:
    """Merge runs that have the same period and overlap by at least that period."""
    order = np.lexsort([runs.start, runs.period])
    start, end, period = (field[order] for field in runs)
    # Offset each period into a disjoint range so one cumulative maximum covers all periods.
    period_offset = period * (end.max(initial=0) + 1)
    max_end = np.maximum.accumulate(end + period_offset)
    group_starts = np.flatnonzero(
        start + period_offset + period > np.append(0, max_end)[:-1]
    )
    start = start[group_starts]
    end = np.maximum.reduceat(end, group_starts)
    period = period[group_starts]
    order = np.lexsort([period, start])
    return Runs(start[order], end[order], period[order])


def _collapse_batch(rows: pa.RecordBatch, min_words: int) -> pa.RecordBatch:
    words = WordSpans(rows["text"])
    word_ids = pd.factorize(words.owners() << 32 | words.ids())[0]
    start, end, period = maximal_runs(word_ids, words.offsets, min_words)
    n_starts, n_ends = (
        np.bincount(edge, minlength=len(word_ids) + 1) for edge in (start + period, end)
    )
    text, n_kept = words.joined(np.cumsum(n_starts - n_ends)[:-1] == 0)
    offsets = np.searchsorted(start, words.offsets)
    relative_start = start - np.repeat(words.offsets[:-1], np.diff(offsets))
    return pa.record_batch(
        {
            "doc_id": rows["doc_id"],
            "n_words": words.counts,
            "n_dropped": words.counts - n_kept,
            "runs": to_lists(
                to_structs(start=relative_start, length=end - start, period=period),
                offsets,
            ),
            "text": text,
        }
    )
