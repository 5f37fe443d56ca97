"""The pigeonhole filter of Deng, Li, Wen and Feng (2015) for exact set similarity joins.

Sets are grouped into bands by size, and each band hash-partitions the token universe into its own
number of segments. Two sets that differ in at most ``d`` tokens cannot differ much in every
segment. A probe allocates one unit to a segment to find exact matches on it, and a second unit to
find matches that differ by one token. Any allocation of ``d + 1`` units finds every set within
distance ``d``.
"""

from dataclasses import dataclass

import numpy as np

from hustings.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)
from hustings.llm.postings import assign_buckets


@dataclass(frozen=True)
class Segmentation:
    """Candidate filter for a Jaccard similarity of at least ``percent``.

    Sets are ragged arrays of token hashes. Each set probes for candidates no larger than itself.
    """

    percent: int

    def index_keys(
        self, tokens: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the set index and key of every segment and of all its one-deletion neighbours.

        A set is indexed in every band that could contain a matching set of equal or larger size.
        """
        sizes = np.diff(offsets)
        min_bands = _bit_lengths(sizes)
        band_counts = _bit_lengths(sizes * 100 // self.percent) - min_bands + 1
        set_idx = np.repeat(np.arange(len(sizes)), band_counts)
        tokens = tokens[concat_ranges(offsets[set_idx], sizes[set_idx])]
        offsets = lengths_to_offsets(sizes[set_idx])
        signatures, segment_offsets, segment_idx = self._segments(
            tokens, offsets, concat_ranges(min_bands, band_counts)
        )
        parent_idx = np.append(parent_indices(segment_offsets), parent_indices(offsets))
        return set_idx[parent_idx], np.append(
            signatures, _deletion_keys(signatures[segment_idx] - tokens)
        )

    def lookups(
        self, tokens: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the set index, unit and key of every lookup that a probe could make.

        Unit ``2 n`` matches segment ``n`` exactly; ``2 n + 1`` matches it with one token added or
        removed.
        """
        signatures, segment_offsets, segment_idx = self._segments(
            tokens, offsets, _bit_lengths(np.diff(offsets))
        )
        set_idx = parent_indices(segment_offsets)
        units = 2 * concat_ranges(0, np.diff(segment_offsets))
        return (
            np.concatenate([set_idx, set_idx, set_idx[segment_idx]]),
            np.concatenate([units, units + 1, units[segment_idx] + 1]),
            np.concatenate(
                [
                    signatures,
                    _deletion_keys(signatures),
                    signatures[segment_idx] - tokens,
                ]
            ),
        )

    def filled_segments(
        self, tokens: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the exact-match keys of the non-empty segments and their per-set offsets."""
        signatures, segment_offsets, segment_idx = self._segments(
            tokens, offsets, _bit_lengths(np.diff(offsets))
        )
        is_nonempty = np.bincount(segment_idx, minlength=len(signatures)) > 0
        return signatures[is_nonempty], lengths_to_offsets(is_nonempty)[segment_offsets]

    def allocate(self, size: int, units: np.ndarray, costs: np.ndarray) -> np.ndarray:
        """Return a mask of the lookups to run for a set, using posting list lengths as ``costs``.

        Units are selected cheapest first, but a segment's second unit never precedes its first.
        Units with no lookups have zero cost. This avoids high-frequency segments where possible.
        """
        unit_costs = np.bincount(
            units, costs, 2 * self._segment_counts(_bit_lengths(size))
        ).reshape(-1, 2)
        cost_order = np.argsort(
            np.maximum.accumulate(unit_costs, axis=1).ravel(), kind="stable"
        )
        return np.isin(units, cost_order[: self._max_distance(size) + 1])

    def _max_distance(self, sizes):
        return 2 * sizes * (100 - self.percent) // (100 + self.percent)

    def _segment_counts(self, bands):
        return self._max_distance(2**bands - 1) + 1

    def _segments(
        self, tokens: np.ndarray, offsets: np.ndarray, bands: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the segment signatures, their per-set offsets, and each token's segment index."""
        counts = self._segment_counts(bands)
        segment_offsets = lengths_to_offsets(counts)
        set_idx = parent_indices(offsets)
        segment_idx = segment_offsets[set_idx] + assign_buckets(tokens, counts[set_idx])
        signatures = mix64(concat_ranges(bands << 32, counts))
        np.add.at(signatures, segment_idx, tokens)
        return signatures, segment_offsets, segment_idx


def _bit_lengths(sizes):
    """Return the bit length of each size."""
    return np.frexp(sizes)[1].astype(np.int64)


def _deletion_keys(signatures: np.ndarray) -> np.ndarray:
    """Return the keys under which these signatures are indexed as one-deletion neighbours."""
    return signatures ^ GOLDEN_GAMMA
