"""Compute the set of word shingles for each text in a batch."""

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from hustings.llm.arrays import (
    ngram_hashes,
    mix64,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    to_binary,
)
from hustings.llm.words import WordSpans


def hashed_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shingles of each text as 64-bit hashes, with per-text offsets.

    ASCII letters are lowercased. A text with fewer than ``width`` words yields a single shingle,
    and a text with no words yields none.
    """
    words = WordSpans(texts, fold=True)
    padded, starts, offsets = _pad_tokens(words, words.hashes(), width)
    hashes = ngram_hashes(padded, width)[starts]
    return _deduplicate(hashes, hashes + mix64(parent_indices(offsets)), offsets)


def numbered_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Like ``hashed_shingles``, but return collision-free, dictionary-encoded shingle ids."""
    words = WordSpans(texts, fold=True)
    padded, starts, offsets = _pad_tokens(words, words.ids(), width)
    shingles = sliding_window_view(padded, width)[starts]
    shingles = to_binary(
        shingles.ravel(), np.arange(len(starts) + 1) * width * padded.itemsize
    )
    shingle_ids = shingles.dictionary_encode().indices.to_numpy()
    return _deduplicate(
        shingle_ids, parent_indices(offsets) * len(shingle_ids) + shingle_ids, offsets
    )


def _pad_tokens(
    words: WordSpans, tokens: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Append ``width`` zeros to each text; return the tokens, shingle starts and their offsets."""
    padded_offsets = lengths_to_offsets(words.counts + width)
    padded = np.zeros(padded_offsets[-1], tokens.dtype)
    padded[concat_ranges(padded_offsets[:-1], words.counts)] = tokens
    shingle_counts = np.maximum(words.counts - width + 1, np.minimum(words.counts, 1))
    return (
        padded,
        concat_ranges(padded_offsets[:-1], shingle_counts),
        lengths_to_offsets(shingle_counts),
    )


def _deduplicate(
    values: np.ndarray, keys: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    is_first = ~pd.Index(keys).duplicated()
    return values[is_first], lengths_to_offsets(is_first)[offsets]
