"""Byte-level byte-pair encoding (BPE) and decoding, using an inverted index of token pairs.

Instead of merging one word at a time, a task concatenates the distinct words in its rows and
indexes every position at which each token pair occurs. It applies the matching merges in
ascending rank order, each vectorized over all its positions, and adds the resulting pairs to the
index for later merges.
"""

import heapq
import json
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hustings.llm.arrays import (
    from_binary,
    from_lists,
    lengths_to_offsets,
    run_offsets,
    to_binary,
    to_lists,
    to_structs,
)
from hustings.llm.batches import SLICE_BYTES, make_text_udf

# Byte-level pre-tokenizer regex. It splits text into pieces, whose boundaries merges never cross.
_PRETOKENIZE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_PLAIN_WORD = r"\A ?\pL+\z"
# Bytes that map to themselves in a vocabulary file; the rest map to code points from U+0100 up.
_PRINTABLE = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
_NONE = -1


@dataclass(frozen=True)
class Vocabulary:
    """Token bytes by id, and each merge's ``left``, ``right`` and ``merged`` token ids by rank."""

    tokens: pa.BinaryArray
    byte_ids: np.ndarray
    special_ids: dict[str, int]
    left: np.ndarray
    right: np.ndarray
    merged: np.ndarray


def read_vocabulary(path: str) -> Vocabulary:
    """Read a byte-level BPE file in the JSON format of the ``tokenizers`` library."""
    spec = json.loads(Path(path).read_text(encoding="utf-8"))
    _check_supported(spec)
    ids = spec["model"]["vocab"]
    non_printable = [byte for byte in range(256) if byte not in _PRINTABLE]
    byte_to_char = {byte: chr(byte) for byte in _PRINTABLE}
    byte_to_char |= {byte: chr(0x100 + i) for i, byte in enumerate(non_printable)}
    codepoint_to_byte = {ord(char): byte for byte, char in byte_to_char.items()}
    special_ids = {token["content"]: token["id"] for token in spec["added_tokens"]}
    tokens = {
        token_id: token.translate(codepoint_to_byte).encode("latin-1")
        for token, token_id in ids.items()
        if token not in special_ids
    }
    tokens |= {token_id: token.encode() for token, token_id in special_ids.items()}
    pairs = (
        pair.split(" ") if isinstance(pair, str) else pair
        for pair in spec["model"]["merges"]
    )
    merges = [(ids[left], ids[right], ids[left + right]) for left, right in pairs]
    if len({merged for _, _, merged in merges}) < len(merges):
        raise ValueError("every token must be the result of one merge at most")
    return Vocabulary(
        pa.array(
            [tokens.get(token_id, b"") for token_id in range(max(tokens) + 1)],
            pa.binary(),
        ),
        np.array([ids[byte_to_char[byte]] for byte in range(256)], np.int32),
        special_ids,
        *np.array(merges, np.int32).reshape(-1, 3).T.copy(),
    )


def encode(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize the full ``text`` into an ``ids`` column, replacing any existing one.

    Null or empty text produces no tokens. Special tokens are never inserted, but any that appear
    literally in the text are mapped to their ids. Rows are encoded independently, so duplicate
    rows and null document ids are preserved. Empty input returns an empty DataFrame.
    """
    udf = make_text_udf(
        lambda texts: _encode(texts, vocabulary), "array<int>", 2 * SLICE_BYTES
    )
    return documents.withColumn("ids", udf("text"))


def decode(sequences: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` text column, replacing any existing one.

    A null list decodes to an empty string, and null or unknown ids are skipped. Invalid UTF-8,
    such as a sequence truncated mid-character, is replaced with U+FFFD.
    """

    @F.arrow_udf("string")
    def decode_udf(ids: pa.Array) -> pa.Array:
        return _decode(ids, vocabulary)

    return sequences.withColumn("decoded", decode_udf("ids"))


def encode_and_decode(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Apply ``encode`` followed by ``decode`` in a single round trip to the Python worker."""

    def encode_and_decode_batch(texts: pa.Array) -> pa.Array:
        ids = _encode(texts, vocabulary)
        return to_structs(ids=ids, decoded=_decode(ids, vocabulary))

    udf = make_text_udf(
        encode_and_decode_batch,
        "struct<ids: array<int>, decoded: string>",
        2 * SLICE_BYTES,
    )
    encoded = documents.withColumn("ids", udf("text"))
    return encoded.withColumns(
        {name: F.col("ids")[name] for name in ("ids", "decoded")}
    )


class _PairIndex:
    """An index from merge rank to pair positions, over pieces stored as doubly linked lists."""

    def __init__(self, vocabulary: Vocabulary, ids: np.ndarray, offsets: np.ndarray):
        self._vocabulary = vocabulary
        pairs = _pair_keys(vocabulary.left, vocabulary.right)
        self._pairs, self._ranks = np.unique(pairs, return_index=True)
        # A trailing sentinel acts as the missing neighbour at both ends of every piece.
        self._ids = np.append(ids, np.int32(_NONE))
        self._after = np.arange(1, len(ids) + 2, dtype=np.int32)
        self._before = self._after - 2
        self._after[offsets - 1] = self._before[offsets] = _NONE
        self._positions: dict[int, list[np.ndarray]] = {}
        self._active: list[int] = []
        self._list(np.arange(len(ids), dtype=np.int32))

    def merge_all(self) -> np.ndarray:
        """Apply all merges and return the token id starting at each position, or -1 if none."""
        while self._active:
            self._merge(heapq.heappop(self._active))
        return self._ids[:-1]

    def _list(self, positions: np.ndarray) -> None:
        keys = _pair_keys(self._ids[positions], self._ids[self._after[positions]])
        order = keys.argsort()
        keys, positions = keys[order], positions[order]
        offsets = run_offsets(keys)
        pairs = keys[offsets[:-1]]
        pair_idx = self._pairs.searchsorted(pairs)
        has_merge = self._pairs.take(pair_idx, mode="clip") == pairs
        entries = (
            self._ranks[pair_idx[has_merge]],
            offsets[:-1][has_merge],
            offsets[1:][has_merge],
        )
        for rank, start, end in zip(*(column.tolist() for column in entries)):
            if rank not in self._positions:
                heapq.heappush(self._active, rank)
            self._positions.setdefault(rank, []).append(positions[start:end])

    def _merge(self, rank: int) -> None:
        left = self._vocabulary.left[rank]
        right = self._vocabulary.right[rank]
        starts = np.concatenate(self._positions.pop(rank))
        left_pos = starts[
            (self._ids[starts] == left) & (self._ids[self._after[starts]] == right)
        ]
        if not len(left_pos):
            return
        if left == right:
            left_pos = self._without_overlaps(np.sort(left_pos))
        right_pos = self._after[left_pos]
        self._ids[left_pos], self._ids[right_pos] = self._vocabulary.merged[rank], _NONE
        self._after[left_pos] = self._after[right_pos]
        self._before[self._after[left_pos]] = left_pos
        prev_pos = self._before[left_pos]
        prev_pos = prev_pos[
            (prev_pos != _NONE) & (self._ids[prev_pos] != self._ids[left_pos])
        ]
        self._list(np.concatenate([prev_pos, left_pos]))

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Drop overlapping pairs in runs of one token, keeping every other pair from the left."""
        indices = np.arange(len(positions))
        overlaps_previous = np.append(
            False, self._after[positions[:-1]] == positions[1:]
        )
        run_starts = np.maximum.accumulate(np.where(overlaps_previous, 0, indices))
        return positions[(indices - run_starts) % 2 == 0]


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left.astype(np.int64) << 32) + right


def _encode(texts: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    """Encode texts by splitting into chunks, then pieces, processing each distinct value once."""
    data, text_offsets = from_binary(texts)
    splits = _safe_split_points(data, vocabulary)
    splits[text_offsets] = True
    splits = np.flatnonzero(splits)
    chunks = to_binary(data, splits).dictionary_encode()
    pieces, piece_offsets = from_lists(_pretokenize(chunks.dictionary, vocabulary))
    pieces = pieces.dictionary_encode()
    piece_tokens = _encode_pieces(pieces.dictionary, vocabulary)
    chunk_tokens = _concat_lists(piece_tokens.take(pieces.indices), piece_offsets)
    return _concat_lists(
        chunk_tokens.take(chunks.indices), np.searchsorted(splits, text_offsets)
    )


def _safe_split_points(data: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    """Flag known piece boundaries: a space after visible ASCII, or "." or "," after a letter."""
    prev_bytes, next_bytes = data[:-1], data[1:]
    is_split = np.zeros(len(data) + 1, bool)
    is_split[1:-1] = (
        (next_bytes == ord(" ")) & (prev_bytes > 0x20) & (prev_bytes < 0x7F)
    )
    follows_letter = (prev_bytes | 0x20) - np.uint8(ord("a")) < 26
    for punctuation in set(".,") - set("".join(vocabulary.special_ids)):
        is_split[1:-1] |= follows_letter & (next_bytes == ord(punctuation))
    return is_split


def _pretokenize(chunks: pa.BinaryArray, vocabulary: Vocabulary) -> pa.ListArray:
    """Split each chunk into pieces, with a fast path for the common case of a single word."""
    strings = chunks.view(pa.string())
    is_word = pc.match_substring_regex(strings, _PLAIN_WORD).to_numpy(
        zero_copy_only=False
    )
    words = to_lists(strings.filter(is_word), np.arange(is_word.sum() + 1))
    split_chunks = pa.array(_pieces(chunks.filter(~is_word), vocabulary), words.type)
    indices = (
        np.where(is_word, np.cumsum(is_word), len(words) + np.cumsum(~is_word)) - 1
    )
    return pa.concat_arrays([words, split_chunks]).take(indices)


def _pieces(chunks: pa.BinaryArray, vocabulary: Vocabulary) -> Iterator[list[str]]:
    find_pieces = regex.compile(_PRETOKENIZE_PATTERN).findall
    longest_first = sorted(vocabulary.special_ids, key=len, reverse=True)
    special_pattern = regex.compile(
        f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
    )
    for chunk in chunks.to_pylist():
        segment, *rest = special_pattern.split(chunk.decode(errors="replace"))
        pieces = find_pieces(segment)
        for token, segment in zip(rest[0::2], rest[1::2]):
            pieces += [token, *find_pieces(segment)]
        yield pieces


def _encode_pieces(pieces: pa.StringArray, vocabulary: Vocabulary) -> pa.ListArray:
    data, offsets = from_binary(pieces)
    ids = _PairIndex(vocabulary, vocabulary.byte_ids[data], offsets).merge_all()
    is_special = pc.is_in(pieces, pa.array(list(vocabulary.special_ids), pa.string()))
    for i in pc.indices_nonzero(is_special).to_pylist():
        ids[offsets[i] : offsets[i + 1]] = _NONE
        ids[offsets[i]] = vocabulary.special_ids[pieces[i].as_py()]
    return to_lists(ids[ids != _NONE], lengths_to_offsets(ids != _NONE)[offsets])


def _concat_lists(lists: pa.ListArray, group_offsets: np.ndarray) -> pa.ListArray:
    values, offsets = from_lists(lists)
    return to_lists(values, offsets[group_offsets])


def _decode(
    sequences: pa.Array, vocabulary: Vocabulary, batch_size: int = 256
) -> pa.StringArray:
    texts = []
    for start in range(0, len(sequences), batch_size):
        ids, offsets = from_lists(sequences[start : start + batch_size])
        ids = ids.fill_null(_NONE).to_numpy()
        valid_ids = pa.array(ids, mask=(ids < 0) | (ids >= len(vocabulary.tokens)))
        data, token_offsets = from_binary(vocabulary.tokens.take(valid_ids))
        byte_strings = to_binary(data, token_offsets[offsets]).to_pylist()
        texts += [text.decode(errors="replace") for text in byte_strings]
    return pa.array(texts, pa.string())


def _check_supported(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or spec.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(map(model.get, model_options))
    ):
        raise ValueError("only plain byte-level BPE without a normalizer is supported")
    for token in spec["added_tokens"]:
        if " " in token["content"] or any(
            map(token.get, ("lstrip", "rstrip", "single_word"))
        ):
            raise ValueError(f"the added token {token['content']!r} depends on spaces")
