"""NumPy helpers for ragged arrays: a flat array of values, split into lists by ``offsets``."""

from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to unsigned 64-bit values with the bijective SplitMix64 mixer."""
    values = values.astype(np.uint64)
    values += GOLDEN_GAMMA
    values ^= values >> 30
    values *= _FIRST_MULTIPLIER
    values ^= values >> 27
    values *= _SECOND_MULTIPLIER
    values ^= values >> 31
    return values


def ngram_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the n-gram of ``width`` values starting at each position, zero-padding the end."""
    padded = np.concatenate([hashes, np.zeros(width, np.uint64)])
    ngrams = hashes.copy()
    for shift in range(1, width):
        ngrams *= GOLDEN_GAMMA
        ngrams += padded[shift : shift + len(hashes)]
    return mix64(ngrams)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that each value belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def list_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each list, or zero for an empty list."""
    non_empty = np.flatnonzero(np.diff(offsets))
    non_empty_sums = np.add.reduceat(values, offsets[non_empty])
    sums = np.zeros(len(offsets) - 1, non_empty_sums.dtype)
    sums[non_empty] = non_empty_sums
    return sums


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of consecutive rows that are equal in all columns."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = reduce(
        np.logical_or, (column[1:] != column[:-1] for column in columns)
    )
    return is_boundary.nonzero()[0]


def numbered(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Factorize values in order of appearance; return the codes and each code's first index."""
    codes = pd.factorize(values)[0]
    return codes, np.flatnonzero(np.diff(np.maximum.accumulate(codes), prepend=-1))


def matches(
    sorted_values: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Equi-join ``keys`` with a sorted array; return the key and value indices of all matches."""
    starts = np.searchsorted(sorted_values, keys, "left")
    match_counts = np.searchsorted(sorted_values, keys, "right") - starts
    return np.repeat(np.arange(len(keys)), match_counts), concat_ranges(
        starts, match_counts
    )


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Wrap values and offsets as an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_lists(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the values and offsets of an Arrow list array, treating nulls as empty lists."""
    return lists.flatten(), lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def to_binary(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Wrap bytes and offsets as an Arrow binary array."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def from_binary(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of an Arrow string array, treating nulls as empty strings."""
    strings = strings.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[strings.offset :][: len(strings) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_structs(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Zip named arrays into an Arrow struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
