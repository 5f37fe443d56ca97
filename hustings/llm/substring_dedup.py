"""Substring deduplication against earlier documents, using relative Lempel-Ziv parsing.

Documents are partitioned into reference blocks. Each block is indexed and other documents are
greedily factored against it (Kuruppu, Puglisi and Zobel, 2010); factors of at least ``min_words``
words are duplicates. Only a block that shares a window of that length with a document can yield
such a factor, so a shuffle of window hashes first routes each part of a document to its candidate
blocks. This keeps the work linear in the corpus size. Factors are verified word for word.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hustings.llm.arrays import (
    from_lists,
    ngram_hashes,
    mix64,
    numbered,
    parent_indices,
    concat_ranges,
    run_offsets,
    to_lists,
    to_structs,
)
from hustings.llm.batches import BATCH_BYTES, map_texts, cogroup_in_batches
from hustings.llm.postings import (
    RecordLayout,
    Records,
    bucket_count,
    assign_buckets,
    reduce_buckets,
    salt_repeated_keys,
    text_bytes,
    with_lowest_owner,
)
from hustings.llm.steps import stored_step
from hustings.llm.words import WordSpans
from hustings.operators.bloom import BloomFilter
from hustings.operators.joins import skew_join
from hustings.operators.rows import union_all
from hustings.sources.scratch import materialize, materialize_counted, materialize_with

# Documents are routed in pieces; each covers the windows that start in a range of this many words.
_PIECE_WORDS = 64
_PIECES_PER_VISIT = 5_000
_TEXT_BYTES_PER_BLOCK = 4 << 20
_WINDOWS = RecordLayout(key=6, owner=8, piece=3)
_SPANS_SCHEMA = "array<struct<start: long, end: long>>"


def remove_repeated_passages(documents: DataFrame, min_words: int = 13) -> DataFrame:
    """Remove every sequence of ``min_words`` words that also occurs in a document with a lower id.

    Words are split on ASCII whitespace and compared byte for byte. Matching uses the original
    input, not the text left after removal. Each input row produces one row with ``doc_id``,
    ``n_words``, ``n_removed``, the ``removed`` spans (zero-based word positions, end exclusive),
    and ``text``, the remaining words joined by spaces.

    A null text has no words. Rows with the same id are never matched against each other, and rows
    with a null id are excluded from matching. Other columns are ignored, and empty input gives
    empty output. A text that shares no passage with another is rarely shuffled.
    """
    documents = documents.select(F.col("doc_id").cast("long"), "text")
    spans = duplicate_spans(documents.where("doc_id IS NOT NULL"), min_words)
    bloom_filter = BloomFilter(spans.select("doc_id"), spans.count())
    candidates = _with_variant(bloom_filter.passing(documents))
    docs_with_spans = union_all(
        skew_join(candidates, spans.hint("merge"), ["doc_id", "variant"], "left"),
        bloom_filter.failing(documents),
    )
    schema = f"doc_id long, n_words long, n_removed long, removed {_SPANS_SCHEMA}, text string"
    return map_texts(docs_with_spans, _remove_spans, schema)


@stored_step
def duplicate_spans(documents: DataFrame, min_words: int) -> DataFrame:
    """Return the duplicate ``spans``, which may overlap, of each document that has any.

    ``variant`` is a hash of the text that distinguishes rows with the same ``doc_id``.
    """
    size = text_bytes(documents)
    routes = _routes(documents, min_words, bucket_count(documents, size))
    assignments = _plans(routes, size)
    candidates = BloomFilter(assignments.select("doc_id"), assignments.count()).passing(
        documents
    )
    # Use sort-merge joins: assignments and spans grow with the corpus and are far larger in
    # memory than on disk.
    assigned_docs = _deduplicate_rows(
        skew_join(_with_variant(candidates), assignments.hint("merge"), "doc_id")
    )
    references = assigned_docs.select(
        F.explode("blocks").alias("block"), "doc_id", "text"
    )
    passages = map_texts(
        assigned_docs.where("size(trips) > 0").drop("blocks"),
        partial(_extract_passages, min_words=min_words),
        "block long, doc_id long, variant long, start long, text binary",
    )
    factors = cogroup_in_batches(
        references.withColumn("text", F.col("text").cast("binary")),
        passages,
        "block",
        partial(_factor_passages, min_words=min_words),
        "doc_id long, variant long, start long, end long",
    )
    return factors.groupBy("doc_id", "variant").agg(
        F.collect_set(F.struct("start", "end")).alias("spans")
    )


def greedy_factors(
    ids: np.ndarray,
    targets: np.ndarray,
    sources: np.ndarray,
    max_lengths: np.ndarray,
    min_words: int,
) -> Iterator[tuple[int, int]]:
    """Yield the start and end in ``ids`` of each factor of at least ``min_words``, left to right.

    For each of the ascending ``targets``, ``sources`` gives a candidate position in the references
    and ``max_lengths`` the number of words before either text ends. A factor extends as far as the
    words match. Parsing then resumes at the first window that crosses the factor's end, since a
    window that straddles two factors may be a duplicate even if the second factor is short.
    """
    candidate = 0
    while candidate < len(targets):
        start = int(targets[candidate])
        length = _common_prefix_length(
            ids, start, int(sources[candidate]), int(max_lengths[candidate])
        )
        if length >= min_words:
            yield start, start + length
        candidate = targets.searchsorted(start + max(length - min_words, 0), "right")


def _common_prefix_length(
    ids: np.ndarray, left: int, right: int, max_length: int
) -> int:
    length = 0
    while length < max_length:
        stop = min(4 * length + 128, max_length)
        mismatches = (
            ids[left + length : left + stop] != ids[right + length : right + stop]
        )
        if mismatches.any():
            return length + int(mismatches.argmax())
        length = stop
    return max_length


def _with_variant(documents: DataFrame) -> DataFrame:
    return documents.withColumn("variant", F.xxhash64("text"))


def _deduplicate_rows(documents: DataFrame) -> DataFrame:
    """Materialize and deduplicate the rows, shuffling only the texts of likely duplicates."""
    materialized = materialize(documents)
    key = ["doc_id", "variant"]
    duplicate_keys, count = materialize_counted(
        materialized.groupBy(*key).count().where("count > 1")[key]
    )
    if not count:
        return materialized
    bloom_filter = BloomFilter(duplicate_keys, count)
    return bloom_filter.failing(materialized).union(
        materialize(bloom_filter.passing(materialized).dropDuplicates(key))
    )


@stored_step
def _routes(documents: DataFrame, min_words: int, buckets: int) -> DataFrame:
    """List the ``pieces`` of each document that share a window with an earlier ``source``."""

    def pack_windows(rows: pa.RecordBatch) -> pa.RecordBatch:
        words = WordSpans(rows["text"])
        starts, text_indices = words.window_starts(min_words)
        doc_ids = rows["doc_id"].to_numpy()[text_indices]
        pieces = (starts - words.offsets[text_indices]) // _PIECE_WORDS
        selected, keys = salt_repeated_keys(
            ngram_hashes(words.hashes(), min_words)[starts], doc_ids
        )
        fields = {"key": keys, "owner": doc_ids[selected], "piece": pieces[selected]}
        return _WINDOWS.pack(assign_buckets(keys, buckets), **fields)

    def find_earlier_sources(
        _: int, bucket: Iterator[Records]
    ) -> Iterator[pa.RecordBatch]:
        for records, lowest in with_lowest_owner(bucket):
            doc_ids = records["owner"]
            duplicates = np.flatnonzero(doc_ids > doc_ids[lowest])
            columns = [
                doc_ids[duplicates],
                doc_ids[lowest[duplicates]],
                records["piece"][duplicates],
            ]
            yield pa.record_batch(columns, ["doc_id", "source", "piece"])

    packed = map_texts(documents, pack_windows, _WINDOWS.schema, BATCH_BYTES)
    schema = "doc_id long, source long, piece long"
    matches = reduce_buckets(_WINDOWS, packed, find_earlier_sources, schema)
    pieces = F.collect_list("piece").alias("pieces")
    return matches.distinct().groupBy("doc_id", "source").agg(pieces)


@stored_step
def _plans(routes: DataFrame, size: int) -> DataFrame:
    """Assign source documents to reference ``blocks`` and route pieces to them as ``trips``.

    A source that many documents copy is replicated across several blocks to spread the load.
    """
    loads = routes.groupBy("source").agg(F.sum(F.size("pieces")).alias("load"))
    loads, total_pieces = materialize_with(loads, F.coalesce(F.sum("load"), F.lit(0)))
    n_blocks = 1 + math.floor(
        size / _TEXT_BYTES_PER_BLOCK + total_pieces / _PIECES_PER_VISIT
    )
    n_replicas = F.ceil(F.col("load") / _PIECES_PER_VISIT)
    block = F.pmod(F.xxhash64("source", "replica"), F.lit(n_blocks)).alias("block")
    source_replicas = loads.withColumn(
        "replica", F.explode(F.sequence(F.lit(0), n_replicas - 1))
    )
    probes = skew_join(routes, loads, "source")
    probes = probes.withColumn("replica", F.pmod(F.xxhash64("doc_id"), n_replicas))
    assignments = union_all(
        source_replicas.select(F.col("source").alias("doc_id"), block),
        probes.select("doc_id", F.struct(block, "pieces").alias("trip")),
    )
    return assignments.groupBy("doc_id").agg(
        F.collect_set("block").alias("blocks"), F.collect_list("trip").alias("trips")
    )


def _extract_passages(rows: pa.RecordBatch, min_words: int) -> pa.RecordBatch:
    """Extract one passage for each run of consecutive pieces routed to the same block."""
    words = WordSpans(rows["text"])
    probes, probe_offsets = from_lists(rows["trips"])
    blocks, piece_lists = probes.flatten()
    pieces, piece_offsets = from_lists(piece_lists)
    probe_indices = parent_indices(piece_offsets)
    piece_routes = [
        parent_indices(probe_offsets)[probe_indices],
        blocks.to_numpy()[probe_indices],
        pieces.to_numpy(),
    ]
    text_indices, blocks, pieces = np.unique(piece_routes, axis=1)
    runs = run_offsets(text_indices, blocks, pieces - np.arange(len(pieces)))
    # Routes are keyed by id, so a piece may belong to a longer text with the same id.
    in_bounds = pieces[runs[:-1]] * _PIECE_WORDS < words.counts[text_indices[runs[:-1]]]
    first = runs[:-1][in_bounds]
    last = runs[1:][in_bounds] - 1
    text_indices = text_indices[first]
    starts = pieces[first] * _PIECE_WORDS
    ends = np.minimum(
        (pieces[last] + 1) * _PIECE_WORDS + min_words - 1, words.counts[text_indices]
    )
    offsets = words.offsets[text_indices]
    byte_ranges = zip(
        words.starts[offsets + starts].tolist(), words.ends[offsets + ends - 1].tolist()
    )
    passages = [words.data[start:end].tobytes() for start, end in byte_ranges]
    return pa.record_batch(
        {
            "block": blocks[first],
            "doc_id": rows["doc_id"].take(text_indices),
            "variant": rows["variant"].take(text_indices),
            "start": starts,
            "text": pa.array(passages, pa.binary()),
        }
    )


def _factor_passages(
    references: pa.RecordBatch, passages: pa.RecordBatch, min_words: int
) -> pa.RecordBatch:
    """Index each reference window by its first occurrence in id order, then factor the passages."""
    rows = pa.concat_batches([references.sort_by("doc_id"), passages])
    words = WordSpans(rows["text"])
    doc_ids = rows["doc_id"].to_numpy()
    ids = words.ids()
    starts, text_indices = words.window_starts(min_words)
    codes, first_indices = numbered(ngram_hashes(mix64(ids), min_words)[starts])
    first = first_indices[codes]
    is_reference = text_indices < len(references)
    candidates = np.flatnonzero(
        ~is_reference
        & is_reference[first]
        & (doc_ids[text_indices[first]] < doc_ids[text_indices])
    )
    remaining = words.offsets[text_indices + 1] - starts
    max_lengths = np.minimum(remaining[candidates], remaining[first[candidates]])
    factors = greedy_factors(
        ids, starts[candidates], starts[first[candidates]], max_lengths, min_words
    )
    factor_starts, factor_ends = np.fromiter(factors, (np.int64, 2)).T
    row_indices = np.searchsorted(words.offsets, factor_starts, "right") - 1
    matched_rows = rows.select(["doc_id", "variant", "start"]).take(row_indices)
    shift = matched_rows["start"].to_numpy() - words.offsets[row_indices]
    columns = [
        matched_rows["doc_id"],
        matched_rows["variant"],
        factor_starts + shift,
        factor_ends + shift,
    ]
    return pa.record_batch(columns, ["doc_id", "variant", "start", "end"])


def _remove_spans(rows: pa.RecordBatch) -> pa.RecordBatch:
    words = WordSpans(rows["text"])
    spans, span_offsets = from_lists(rows["spans"])
    starts, ends = (field.to_numpy() for field in spans.flatten())
    keep_mask = np.ones(len(words.starts), bool)
    keep_mask[
        concat_ranges(
            words.offsets[parent_indices(span_offsets)] + starts, ends - starts
        )
    ] = False
    text, n_kept = words.joined(keep_mask)

    removed_indices = np.flatnonzero(~keep_mask)
    text_indices = np.searchsorted(words.offsets, removed_indices, "right") - 1
    runs = run_offsets(text_indices, removed_indices - np.arange(len(removed_indices)))
    positions = removed_indices - words.offsets[text_indices]
    removed = to_structs(start=positions[runs[:-1]], end=positions[runs[1:] - 1] + 1)
    return pa.record_batch(
        {
            "doc_id": rows["doc_id"],
            "n_words": words.counts,
            "n_removed": words.counts - n_kept,
            "removed": to_lists(
                removed, text_indices[runs[:-1]].searchsorted(np.arange(len(rows) + 1))
            ),
            "text": text,
        }
    )
