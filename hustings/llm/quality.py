"""Score document quality with a linear-chain conditional random field (CRF) over lines of text.

Each line is classified as good or bad from its own surface features and from the features and
labels of adjacent lines. A document's score is the expected fraction of its characters that are
in good lines.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hustings.llm.arrays import (
    from_lists,
    list_sums,
    mix64,
    parent_indices,
    concat_ranges,
    to_lists,
    to_structs,
)
from hustings.llm.batches import make_text_udf
from hustings.llm.fitting import sample_texts
from hustings.llm.random_fields import Forest, RandomField, fit_random_field
from hustings.llm.words import LINE_END, WordSpans

THRESHOLD = 0.5
_GOOD_LABEL = 1
_SHARE_EDGES = (0.001, 0.02, 0.05, 0.1, 0.2, 0.35, 0.5, 0.7, 0.9)
_WORD_COUNT_EDGES = (2, 3, 5, 9, 17, 33, 65, 129, 257)
_WORD_LENGTH_EDGES = (2, 3, 4, 5, 6, 7, 9, 12, 20)
# Each feature is discretized into ten bins; an eleventh marks a missing adjacent line.
_ABSENT, _BINS = 10, 11
_CHARACTER_CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".,;:'\"()-",
    b"!?",
    b"#$%&*+/<=>@[\\]^_`{|}~",
)
_NUM_LINE_FEATURES = len(_CHARACTER_CLASSES) + 7
_TRAINING_CHAIN_LENGTH = 64
_SCORE_SCHEMA = "struct<score: double, lines: array<struct<line: long, good: double>>>"


@dataclass(frozen=True)
class _Lines:
    """Per-text line numbers, lengths and binned features of the non-blank lines in a batch."""

    offsets: np.ndarray
    numbers: np.ndarray
    lengths: np.ndarray
    bins: np.ndarray


def train_quality(
    documents: DataFrame, labels: DataFrame, max_documents: int = 4_000
) -> RandomField:
    """Train the CRF on at most ``max_documents`` documents with ``label`` 1 (good) or 0 (bad).

    Every line inherits its document's label, so training memory grows with document length.
    Documents are concatenated so that the model also sees transitions between good and bad text.
    Null ids and labels are ignored, and duplicate ids count once. With no labelled lines, the
    model assigns every line a probability of 0.5.
    """

    def extract_feature_bins(texts: pa.Array) -> pa.Array:
        lines = _extract_line_features(texts)
        return to_lists(lines.bins.ravel(), lines.offsets * _NUM_LINE_FEATURES)

    sample_df = sample_texts(documents, labels, max_documents).select(
        F.xxhash64("doc_id").alias("place"),
        F.col("label").cast("int"),
        make_text_udf(extract_feature_bins, "array<tinyint>")("text").alias("bins"),
    )
    table = sample_df.toArrow().sort_by("place")
    bins, offsets = from_lists(table["bins"].combine_chunks())
    bins = bins.to_numpy().reshape(-1, _NUM_LINE_FEATURES)
    line_labels = table["label"].to_numpy()[
        parent_indices(offsets // _NUM_LINE_FEATURES)
    ]
    chains = _build_chains(bins, np.arange(len(bins)) % _TRAINING_CHAIN_LENGTH)
    return fit_random_field(
        chains, line_labels, 3 * _NUM_LINE_FEATURES * _BINS, state_count=2
    )


def score_quality(
    documents: DataFrame, model: RandomField, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``score``, ``predicted`` (1 if ``score >= threshold``) and ``lines`` columns.

    ``lines`` holds each non-blank line's zero-based number and its probability of being ``good``.
    Null or blank text has no such lines and scores 0. Each row is scored independently on its
    full text, so duplicate rows and null ids are preserved. Existing columns with these three
    names are overwritten, and empty input yields empty output. Inference is vectorized across
    each batch, with one array step per line of the longest text.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        lines = _extract_line_features(texts)
        good_probs = model.marginals(
            _build_chains(lines.bins, concat_ranges(0, np.diff(lines.offsets)))
        )[:, _GOOD_LABEL]
        good_probs = np.clip(good_probs, 0, 1)
        char_counts = np.maximum(list_sums(lines.lengths, lines.offsets), 1)
        return to_structs(
            score=list_sums(good_probs * lines.lengths, lines.offsets) / char_counts,
            lines=to_lists(
                to_structs(line=lines.numbers, good=good_probs), lines.offsets
            ),
        )

    scored_df = documents.withColumn(
        "score", make_text_udf(score_batch, _SCORE_SCHEMA, 4 << 20)("text")
    )
    score = F.col("score")["score"]
    lines = F.col("score")["lines"]
    return scored_df.withColumns(
        {"score": score, "predicted": (score >= threshold).cast("int"), "lines": lines}
    )


def _extract_line_features(texts: pa.Array) -> _Lines:
    """Extract binned, language-independent surface features for each non-blank line."""
    words = WordSpans(texts)
    line_bounds = np.append(0, np.flatnonzero(words.data == LINE_END) + 1)
    nonblank_idx = np.flatnonzero(np.diff(np.searchsorted(words.starts, line_bounds)))
    starts = line_bounds[nonblank_idx]
    ends = line_bounds[nonblank_idx + 1] - 1
    word_offsets = np.append(np.searchsorted(words.starts, starts), len(words.starts))
    word_counts = np.diff(word_offsets)
    offsets = np.searchsorted(starts, words.text_starts)
    text_idx = parent_indices(offsets)
    data = words.data.tobytes()

    def count_bytes(byte_class: bytes) -> np.ndarray:
        mask = data.translate(bytes(byte in byte_class for byte in range(256)))
        positions = np.flatnonzero(np.frombuffer(mask, bool))
        return np.searchsorted(positions, ends) - np.searchsorted(positions, starts)

    def compute_word_ratio(mask: np.ndarray) -> np.ndarray:
        return list_sums(mask, word_offsets) / word_counts

    lengths = np.maximum(ends - starts - count_bytes(bytes(range(0x80, 0xC0))), 1)
    hashes = words.hashes()
    line_word_keys = hashes + mix64(parent_indices(word_offsets))
    ratios = [
        *(count_bytes(char_class) / lengths for char_class in _CHARACTER_CLASSES),
        compute_word_ratio(pd.Index(line_word_keys).duplicated()),
        compute_word_ratio(
            pd.Index(mix64(line_word_keys) + _lag(line_word_keys)).duplicated()
        ),
        compute_word_ratio(line_word_keys == _lag(line_word_keys)),
        pd.Index(list_sums(hashes, word_offsets) + mix64(text_idx)).duplicated(),
        np.isin(words.data[words.ends[word_offsets[1:] - 1] - 1], list(b'.?"')),
    ]
    bins = [
        np.digitize(word_counts, _WORD_COUNT_EDGES),
        np.digitize(lengths / word_counts, _WORD_LENGTH_EDGES),
        *(np.digitize(ratio, _SHARE_EDGES) for ratio in ratios),
    ]
    line_numbers = (
        nonblank_idx - np.searchsorted(line_bounds, words.text_starts)[text_idx]
    )
    return _Lines(offsets, line_numbers, lengths, np.column_stack(bins).astype(np.int8))


def _lag(hashes: np.ndarray) -> np.ndarray:
    return np.append(np.uint64(0), hashes)[:-1]


def _build_chains(bins: np.ndarray, positions: np.ndarray) -> Forest:
    """Build linear chains of lines, appending the previous and next lines' features to each."""
    is_chain_start = (positions == 0)[:, None]
    prev_bins = np.where(is_chain_start, _ABSENT, np.roll(bins, 1, axis=0))
    next_bins = np.where(
        np.roll(is_chain_start, -1), _ABSENT, np.roll(bins, -1, axis=0)
    )
    features = np.hstack([bins, prev_bins, next_bins]) + _BINS * np.arange(
        3 * _NUM_LINE_FEATURES, dtype=np.int16
    )
    return Forest(features, np.arange(len(bins)) - 1, positions)
