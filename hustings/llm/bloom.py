"""A sharded log-frequency Bloom filter (Talbot and Osborne, 2007).

Counts are quantised to levels on a logarithmic scale. A key at level ``q`` is inserted ``q``
times, paired with 1 to ``q``, and is looked up by probing 1, 2 and so on until a probe fails.
Errors are one-sided: a level is never underestimated, and each additional level of overestimate
is about fifty times less likely. All entries for a key are stored in one cache line.

Most keys occur only once. Each shard stores these singletons in a separate bit array, so the much
smaller array of repeated keys can be loaded even where the full shard does not fit.
"""

from dataclasses import dataclass

import numpy as np

from hustings.llm.arrays import mix64
from hustings.llm.postings import assign_buckets

BITS_PER_ENTRY = 12
MAX_LEVEL = np.iinfo(np.int16).max
_BITS_SET = 5
_WORDS_PER_LINE = 8
_PATTERN_BITS = 13


@dataclass(frozen=True)
class LogScale:
    """A logarithmic quantisation scale where level ``q`` starts at count ``base ** (q - 1)``."""

    base: float = 2.0

    def levels(self, counts: np.ndarray) -> np.ndarray:
        """Quantise counts to levels; only a count of zero maps to level 0."""
        exponents = np.floor(np.log(np.maximum(counts, 1)) / np.log(self.base) + 1e-9)
        return exponents.astype(np.int64) + (counts > 0)

    def counts(self, levels: np.ndarray) -> np.ndarray:
        """Return the midpoint of each level's count range."""
        lower_bounds = self.base ** np.arange(levels.max(initial=0))
        return np.append(0, (lower_bounds * (1 + self.base) - 1) / 2)[levels]


@dataclass(frozen=True)
class FilterPart:
    """The 64-bit words and offsets of a contiguous range of shards, starting at shard ``first``.

    ``single`` may cover fewer shards than ``repeated``.
    """

    first: int
    repeated: tuple[np.ndarray, np.ndarray]
    single: tuple[np.ndarray, np.ndarray]

    def levels(self, keys: np.ndarray, max_level: int) -> np.ndarray:
        """Look up levels up to ``max_level``; keys stored in another part get ``max_level + 1``."""
        levels = np.full(len(keys), max_level + 1, np.int16)
        shards = (keys >> 32) - self.first
        in_range = np.flatnonzero(shards < len(self.repeated[1]) - 1)
        repeated_levels = probe_levels(
            *self.repeated, keys[in_range], max_level, self.first
        )
        levels[in_range[repeated_levels > 1]] = repeated_levels[repeated_levels > 1]
        pending = in_range[
            (repeated_levels <= 1) & (shards[in_range] < len(self.single[1]) - 1)
        ]
        levels[pending] = probe_levels(
            *self.single, keys[pending], min(max_level, 1), self.first
        )
        return levels


def build_shard(keys: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """Build a filter shard from keys and their levels, returned as an array of 64-bit words."""
    n_cache_lines = int(levels.sum()) * BITS_PER_ENTRY // (64 * _WORDS_PER_LINE) + 1
    words = np.zeros(n_cache_lines * _WORDS_PER_LINE, np.uint64)
    patterns = _bit_patterns()
    hashes = mix64(keys)
    for level in range(1, int(levels.max(initial=0)) + 1):
        hashes = hashes[levels >= level]
        levels = levels[levels >= level]
        word_idx, pattern_idx = _locate_entries(
            hashes, assign_buckets(hashes, len(words)), level
        )
        np.bitwise_or.at(words, word_idx, patterns[pattern_idx])
    return words


def probe_levels(
    words: np.ndarray,
    offsets: np.ndarray,
    keys: np.ndarray,
    at_most: int = MAX_LEVEL,
    first_shard: int = 0,
) -> np.ndarray:
    """Look up the level of each key, capped at ``at_most``.

    ``offsets`` splits ``words`` into shards numbered from ``first_shard``. The upper 32 bits of a
    key are its shard id.
    """
    levels = np.zeros(len(keys), np.int16)
    patterns = _bit_patterns()
    shards = (keys >> 32).view(np.int64) - first_shard
    active, hashes = np.arange(len(keys)), mix64(keys)
    buckets = offsets[shards] + assign_buckets(hashes, np.diff(offsets)[shards])
    for level in range(1, at_most + 1):
        word_idx, pattern_idx = _locate_entries(hashes, buckets, level)
        hits = np.flatnonzero(patterns.take(pattern_idx) & ~words.take(word_idx) == 0)
        if not len(hits):
            break
        active = active.take(hits)
        hashes = hashes.take(hits)
        buckets = buckets.take(hits)
        levels[active] = level
    return levels


def _locate_entries(
    hashes: np.ndarray, buckets: np.ndarray, level: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and bit pattern index of each key's entry at ``level``."""
    rehashed = hashes * (mix64(np.array([level])) | 1)
    return buckets ^ (level % _WORDS_PER_LINE), (rehashed >> (64 - _PATTERN_BITS)).view(
        np.int64
    )


def _bit_patterns() -> np.ndarray:
    """Return the lookup table of bitmasks that an entry can set."""
    samples = mix64(np.arange(_BITS_SET << _PATTERN_BITS)).reshape(_BITS_SET, -1)
    return np.bitwise_or.reduce(np.uint64(1) << (samples & 63))
