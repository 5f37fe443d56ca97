"""Vectorized word tokenization and hashing that avoids creating a Python object per word."""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hustings.llm.arrays import (
    GOLDEN_GAMMA,
    from_binary,
    list_sums,
    mix64,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    to_binary,
    to_lists,
)

LINE_END = ord("\n")
_NOT_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
_ALPHANUMERIC = bytes(bytes([byte]).isalnum() or byte >= 0x80 for byte in range(256))


class WordSpans:
    """Word boundaries in ``data``, a UTF-8 buffer of concatenated, newline-terminated texts.

    Words are split on ASCII whitespace and, with ``bare``, on punctuation too. ``fold`` lowercases
    ASCII letters. A null text is treated as empty. The words of text ``n`` are those from
    ``offsets[n]`` to ``offsets[n + 1]``, and its bytes begin at ``text_starts[n]``.
    """

    def __init__(self, texts: pa.Array, fold: bool = False, bare: bool = False):
        data, byte_offsets = from_binary(texts)
        buffer = np.insert(data, byte_offsets[1:], LINE_END).tobytes()
        self.data = np.frombuffer(buffer.lower() if fold else buffer, np.uint8)
        self.text_starts = byte_offsets + np.arange(len(byte_offsets))
        self._inside = (
            _alphanumeric_mask(buffer) if bare else _byte_mask(buffer, _NOT_SPACE)
        )
        boundaries = np.flatnonzero(np.diff(self._inside, prepend=False))
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2].copy()
        self.offsets = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return parent_indices(self.offsets)

    def strings(self) -> pa.BinaryArray:
        """Return the words as a binary array."""
        return to_binary(
            self.data[self._inside], lengths_to_offsets(self.ends - self.starts)
        )

    def joined(self, keep_mask: np.ndarray) -> tuple[pa.StringArray, np.ndarray]:
        """Join each text's selected words with spaces; return the texts and their word counts."""
        offsets = lengths_to_offsets(keep_mask)[self.offsets]
        texts = pc.binary_join(
            to_lists(self.strings().filter(keep_mask), offsets), b" "
        )
        return texts.view(pa.string()), np.diff(offsets)

    def ids(self) -> np.ndarray:
        """Dictionary-encode the words as ids starting at 1, so equal ids mean equal bytes."""
        return self.strings().dictionary_encode().indices.to_numpy() + 1

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, deterministic across tasks."""
        return hash_spans(self.data, self.starts, self.ends - self.starts)

    def window_starts(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and text index of every ``width``-word window in a text."""
        n_windows = np.maximum(self.counts - width + 1, 0)
        return concat_ranges(self.offsets[:-1], n_windows), parent_indices(
            lengths_to_offsets(n_windows)
        )


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash spans of bytes, eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    hash_at = partial(
        _hash_chunks, np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    )
    hashes = hash_at(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    n_tail_chunks = (lengths[long_spans] - 1) // 8
    span_indices = np.repeat(long_spans, n_tail_chunks)
    chunk_offsets = 8 * concat_ranges(1, n_tail_chunks)
    tail_hashes = hash_at(
        starts[span_indices] + chunk_offsets, lengths[span_indices] - chunk_offsets
    )
    hashes[long_spans] += list_sums(tail_hashes, lengths_to_offsets(n_tail_chunks))
    return hashes


def _hash_chunks(
    eights: np.ndarray, starts: np.ndarray, remaining: np.ndarray
) -> np.ndarray:
    remaining = remaining.astype(np.uint64)
    return mix64(
        (eights[starts] << (64 - 8 * np.minimum(remaining, 8)))
        + remaining * GOLDEN_GAMMA
    )


def _byte_mask(buffer: bytes, lookup_table: bytes) -> np.ndarray:
    return np.frombuffer(buffer.translate(lookup_table), bool)


def _alphanumeric_mask(buffer: bytes) -> np.ndarray:
    """Flag the bytes of ASCII alphanumerics and of non-ASCII characters, except common symbols."""
    data = np.frombuffer(buffer, np.uint8)
    mask = _byte_mask(buffer, _ALPHANUMERIC).copy()
    # UTF-8 lead bytes C2 (U+0080 to U+00BF) and E2 (U+2000 to U+2FFF) cover spaces, quotes, dashes.
    for lead_byte, size in ((0xC2, 2), (0xE2, 3)):
        mask.put(
            np.flatnonzero(data == lead_byte)[:, None] + np.arange(size),
            False,
            mode="clip",
        )
    return mask
