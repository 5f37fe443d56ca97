"""An n-gram language model backed by a log-frequency Bloom filter.

N-grams are counted over the full training corpus, and the quantised counts take about two bytes
each. The filter is broadcast, and tasks probe it repeatedly to compute smoothed probabilities. Its
contents depend only on the corpus. If it exceeds the broadcast limit, the part that fits is
broadcast, repeated n-grams first. The remaining probes are shuffled to shards of the same filter,
so scores are unaffected.

Exact word counts are stored alongside the filter to give each text an add-one unigram baseline.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hustings.llm.arrays import (
    GOLDEN_GAMMA,
    from_binary,
    list_sums,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    to_binary,
    to_lists,
)
from hustings.llm.batches import BATCH_BYTES, SLICE_BYTES, map_texts, cogroup_in_batches
from hustings.llm.bloom import MAX_LEVEL, FilterPart, LogScale, build_shard
from hustings.llm.postings import (
    RecordLayout,
    Records,
    assign_buckets,
    reduce_buckets,
    text_bytes,
)
from hustings.llm.steps import stored_step
from hustings.llm.words import WordSpans, hash_spans
from hustings.operators.joins import skew_join
from hustings.operators.partitions import repartition_by_key
from hustings.operators.rows import union_all
from hustings.sources.scratch import materialize

# Most n-grams occur only once per text slice, so they are shuffled without a count (``once``).
_SINGLES = RecordLayout(once=4)
_REPEATS = RecordLayout(key=4, count=4)
_COUNTS = RecordLayout(once=4, key=4, count=4)
_PROBES = RecordLayout(key=4)
_TIERS = ("repeated", "single")
_EMPTY_SHARD = build_shard(np.zeros(0, np.uint64), np.zeros(0, np.int64)).tobytes()
_WORD_OVERHEAD_BYTES = 12
_BYTES_PER_FETCH = 16 << 20
# Every key includes its bucket, so the bucket count must depend only on the corpus.
_TEXT_BYTES_PER_BUCKET = 4 << 20
_MIN_BUCKETS = 128
# Buckets are counted in multiple passes; each pass frees its disk space for the next.
_NUM_PASSES = 2
# Score in multiple passes to cap the text on disk awaiting probe results at roughly this fraction.
_MAX_PENDING_FRACTION = 0.25
_TEXT_COLUMNS = ("doc_id", "n_tokens", "n_frequent", "frequent_logs", "others", "row")


@dataclass(frozen=True)
class Smoothing:
    """Parameters for interpolating each n-gram order with the next lower order.

    ``weight`` is the maximum interpolation weight of a context, and ``patience`` is the context
    count at which it reaches half that weight. ``discount`` shifts part of the context count to
    the lower order, which down-weights rare contexts that would overfit the training documents.
    """

    order: int = 3
    weight: float = 0.2
    patience: float = 5.0
    scale: LogScale = LogScale()
    discount: float = 0.75


@dataclass(frozen=True)
class LanguageModel:
    """A trained model, as returned by ``train_language_model``.

    ``shards`` holds the full filter, one row per bucket. ``shared`` broadcasts the counts of the
    most frequent words and part of the filter: the repeated tier of the first
    ``repeated_buckets`` buckets, and both tiers of the first ``shared_buckets`` buckets.
    """

    smoothing: Smoothing
    tokens: int
    vocabulary: int
    buckets: int
    repeated_buckets: int
    shared_buckets: int
    shared: Broadcast
    word_counts: DataFrame
    shards: DataFrame

    @property
    def total(self) -> int:
        """The add-one denominator: the token count, plus one per word and one for unseen words."""
        return self.tokens + self.vocabulary + 1

    @property
    def top_level(self) -> int:
        """The maximum quantisation level of any n-gram."""
        return int(self.smoothing.scale.levels(np.array(self.tokens)))


def train_language_model(
    documents: DataFrame,
    smoothing: Smoothing = Smoothing(),
    max_filter_bytes: int = 96 << 20,
    max_word_bytes: int = 4 << 20,
) -> LanguageModel:
    """Train a model by counting the tokens and n-grams in each document's full ``text``.

    Text is split on ASCII whitespace, A-Z is lowercased, and an end-of-text token is appended.
    Null text is treated as empty, and duplicate rows are each counted. ``max_filter_bytes`` and
    ``max_word_bytes`` cap the broadcast size; anything beyond them is looked up via a shuffle.
    """
    texts = documents.select("text")
    buckets = max(text_bytes(texts) // _TEXT_BYTES_PER_BUCKET, _MIN_BUCKETS)
    word_counts = _count_words(texts)
    num_tokens, vocab_size = word_counts.agg(F.sum("count"), F.count("*")).first()
    binned = word_counts.withColumn("grade", F.floor(4 * F.log2("count")))
    bin_sizes = binned.groupBy("grade").agg(
        F.sum(F.length("word") + _WORD_OVERHEAD_BYTES)
    )
    min_bin = _lowest_level_within_limit(dict(bin_sizes.collect()), max_word_bytes)
    frequent_words = binned.where(F.col("grade") >= min_bin).drop("grade").toArrow()

    shards = union_all(
        *(_build_shards(texts, smoothing, buckets, i) for i in range(_NUM_PASSES))
    )
    bloom = _collect_filter_part(shards, buckets, max_filter_bytes)
    broadcast = documents.sparkSession.sparkContext.broadcast(
        (bloom, frequent_words.combine_chunks())
    )
    buckets_per_tier = [
        len(offsets) - 1 for _, offsets in (bloom.repeated, bloom.single)
    ]
    return LanguageModel(
        smoothing,
        num_tokens or 0,
        vocab_size,
        buckets,
        *buckets_per_tier,
        broadcast,
        word_counts,
        shards,
    )


@stored_step
def score_texts(
    documents: DataFrame, model: LanguageModel, trained_on: Column | None = None
) -> DataFrame:
    """Return the base-10 log probability of each document's full ``text``.

    Each input row produces one row with ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in
    training), the exact add-one unigram ``base_score`` and the n-gram ``score``. Null or empty
    text has only the end-of-text token. Duplicate rows and null IDs are scored normally, extra
    columns are ignored, and empty input produces empty output. A model trained on an empty corpus
    scores every text as 0.

    ``trained_on`` optionally flags rows from the training set; null is treated as false. It does
    not affect scores, but lets those rows skip shuffled probes whose result is already known.
    """
    texts = documents.select(
        F.col("doc_id").cast("long"),
        "text",
        F.coalesce(F.lit(trained_on), F.lit(False)).alias("trained"),
    )
    num_passes = _count_scoring_passes(texts, model)
    pass_dfs = []
    for i in range(num_passes):
        pass_df = _score_wave(
            texts.where(F.pmod(F.xxhash64("doc_id"), num_passes) == i), model
        )
        pass_dfs.append(pass_df.withColumn("row", F.col("row") * num_passes + i))
    scored = union_all(*pass_dfs)
    rare_words = scored.select("row", F.explode("others").alias("word"))
    rare_word_stats = (
        skew_join(rare_words, model.word_counts, "word")
        .groupBy("row")
        .agg(
            F.count("*").alias("n_others"),
            F.expr("sum(log10(count + 1)) AS other_logs"),
        )
    )
    return scored.join(rare_word_stats, "row", "left").selectExpr(
        "doc_id",
        "n_tokens",
        "n_frequent + coalesce(n_others, 0) AS n_known",
        f"frequent_logs + coalesce(other_logs, 0) - n_tokens * log10({model.total}) AS base_score",
        "score",
    )


def _count_scoring_passes(texts: DataFrame, model: LanguageModel) -> int:
    """Return the number of passes needed to keep pending text within ``_MAX_PENDING_FRACTION``."""
    if model.shared_buckets == model.buckets:
        return 1
    size = F.octet_length("text")
    may_need_shuffle = ~F.col("trained") | F.lit(model.repeated_buckets < model.buckets)
    pending_bytes, total_bytes = texts.agg(
        F.sum(F.when(may_need_shuffle, size)), F.sum(size)
    ).first()
    return (
        math.ceil(pending_bytes / total_bytes / _MAX_PENDING_FRACTION)
        if pending_bytes
        else 1
    )


@stored_step
def _score_wave(texts: DataFrame, model: LanguageModel) -> DataFrame:
    """Compute a ``row`` ID, the ``score`` and the unigram baseline components for each text."""
    smoothing = model.smoothing
    buckets = model.buckets
    broadcast = model.shared
    total = model.total
    top = model.top_level
    repeated_buckets = model.repeated_buckets
    level_type = np.min_scalar_type(top + 1)
    bucket_type = np.min_scalar_type(buckets)

    def score_from_broadcast(batch: pa.RecordBatch) -> pa.RecordBatch:
        (bloom, frequent_words), tokens = broadcast.value, _Tokens(batch["text"])
        lengths = np.diff(tokens.offsets)
        keys, levels = _read_levels(tokens, smoothing.order, buckets, bloom, top)
        # Every training n-gram is in the filter, so a miss in the repeated tier means a count of 1.
        in_training = np.repeat(
            batch["trained"].to_numpy(zero_copy_only=False), lengths
        )
        levels[
            (levels > top) & in_training[:, None] & (keys < repeated_buckets << 32)
        ] = 1
        is_pending = (
            list_sums(levels.ravel() > top, tokens.offsets * smoothing.order) > 0
        )
        is_pending_token = np.repeat(is_pending, lengths)
        offsets = lengths_to_offsets(lengths[is_pending])
        probes = _pending_probes(
            keys[is_pending_token], levels[is_pending_token], offsets, top, bucket_type
        )
        scores = _log_probabilities(
            levels[~is_pending_token],
            lengths_to_offsets(lengths[~is_pending]),
            smoothing,
            total,
        )
        baseline = pa.record_batch(
            {"doc_id": batch["doc_id"], **_baseline_parts(tokens, frequent_words)}
        )
        return _union_batches(
            _append_columns(baseline.filter(is_pending), **probes),
            _append_columns(baseline.filter(~is_pending), score=scores),
        )

    def score_pending(pending: pa.Table, probe_results: pa.Table) -> pa.Table:
        pending = pending.sort_by("row")
        probe_results = probe_results.sort_by(
            [("bucket", "ascending"), ("row", "ascending")]
        )
        levels = _unpack_values(pending["levels"].combine_chunks(), level_type).copy()
        probe_buckets = _unpack_values(pending["buckets"].combine_chunks(), bucket_type)
        sort_order = np.argsort(probe_buckets, kind="stable")
        probe_indices = np.flatnonzero(levels > top)[sort_order]
        # A bucket with no n-grams has no shard, so its probes return no results.
        has_result = np.isin(
            probe_buckets[sort_order], probe_results["bucket"].to_numpy()
        )
        levels[probe_indices[~has_result]] = 0
        levels[probe_indices[has_result]] = _unpack_values(
            probe_results["levels"].combine_chunks(), level_type
        )
        offsets = lengths_to_offsets(pending["n_tokens"].to_numpy())
        scores = _log_probabilities(
            levels.reshape(-1, smoothing.order), offsets, smoothing, total
        )
        return pending.select(_TEXT_COLUMNS).append_column("score", pa.array(scores))

    partial_df = map_texts(
        texts,
        score_from_broadcast,
        """doc_id long, n_tokens long, n_frequent long, frequent_logs double, others array<binary>,
        place long, levels binary, buckets binary, keys binary, score double""",
        2 * SLICE_BYTES,
    ).withColumn("row", F.monotonically_increasing_id())
    if model.shared_buckets == buckets:
        return partial_df.select(*_TEXT_COLUMNS, "score")
    partial_df = materialize(partial_df)
    scored_df = partial_df.where(F.col("place").isNull()).select(
        *_TEXT_COLUMNS, "score"
    )
    pending_df = partial_df.dropna(subset="place").withColumn(
        "block", F.col("row") - F.col("place")
    )
    cogroup_inputs = pending_df.select(
        "block", *_TEXT_COLUMNS, "levels", "buckets"
    ), _ask_shards(pending_df, model)
    pending_groups, result_groups = (
        repartition_by_key(df, "block").groupBy("block") for df in cogroup_inputs
    )
    return union_all(
        scored_df,
        pending_groups.cogroup(result_groups).applyInArrow(
            score_pending, scored_df.schema
        ),
    )


class _Tokens:
    """Dictionary-encoded tokens: ``ids`` index into ``words``. The empty word marks end of text."""

    def __init__(self, texts: pa.Array):
        spans = WordSpans(texts, fold=True)
        encoded = spans.strings().dictionary_encode()
        self.words = pa.concat_arrays([encoded.dictionary, pa.array([b""])])
        self.ids = np.insert(
            encoded.indices.to_numpy(), spans.offsets[1:], len(self.words) - 1
        )
        self.offsets = lengths_to_offsets(spans.counts + 1)

    def grams(
        self, order: int, buckets: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each length, yield the keys of the n-grams ending at each token and a validity mask.

        Each text is also preceded by an end-of-text token. A key packs a bucket and 32 hash bits.
        """
        data, offsets = from_binary(self.words)
        unigram_hashes = hashes = hash_spans(data, offsets[:-1], np.diff(offsets))[
            self.ids
        ]
        positions = concat_ranges(0, np.diff(self.offsets))
        for length in range(1, order + 1):
            if length > 1:
                hashes = mix64(np.roll(hashes, 1) * GOLDEN_GAMMA + unigram_hashes)
            yield _pack_keys(
                assign_buckets(hashes, buckets), hashes
            ), positions >= length - 2


def _lowest_level_within_limit(sizes: dict[int, int], max_bytes: int) -> int:
    """Return the lowest level whose cumulative size, summed from the top, fits in ``max_bytes``."""
    min_level, total_bytes = MAX_LEVEL, 0
    for level in sorted(sizes, reverse=True):
        if total_bytes + sizes[level] > max_bytes:
            break
        min_level = level
        total_bytes = total_bytes + sizes[level]
    return min_level


def _pack_keys(buckets: np.ndarray | int, hashes: np.ndarray) -> np.ndarray:
    return np.asarray(buckets, np.uint64) << 32 | hashes.astype(np.uint32)


def _read_levels(
    tokens: _Tokens, order: int, buckets: int, bloom: FilterPart, top: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return n-gram keys and levels, with one row per token and one column per n-gram length.

    An n-gram is probed only if both of its (n-1)-grams may be present, which reduces probes and
    false positives. N-grams that ``bloom`` cannot resolve get the sentinel level ``top + 1``.
    """
    keys = np.empty((len(tokens.ids), order), np.uint64)
    levels = np.zeros(keys.shape, np.min_scalar_type(top + 1))
    maybe_present = np.ones(len(keys), bool)
    for column, (ngram_keys, is_valid) in enumerate(tokens.grams(order, buckets)):
        probe_indices = np.flatnonzero(
            maybe_present & np.roll(maybe_present, 1) & is_valid
        )
        codes, unique_keys = pd.factorize(ngram_keys[probe_indices])
        keys[:, column], levels[probe_indices, column] = (
            ngram_keys,
            bloom.levels(unique_keys, top)[codes],
        )
        maybe_present = levels[:, column] > 0
    return keys, levels


def _baseline_parts(
    tokens: _Tokens, frequent_words: pa.Table
) -> dict[str, np.ndarray | pa.Array]:
    """Aggregate each text's frequent words; list words with no broadcast count in ``others``."""
    indices = pc.index_in(tokens.words, frequent_words["word"])
    counts = frequent_words["count"].take(indices).fill_null(0).to_numpy()[tokens.ids]
    rare_words = tokens.words.take(tokens.ids[counts == 0])
    return {
        "n_tokens": np.diff(tokens.offsets),
        "n_frequent": list_sums(counts > 0, tokens.offsets),
        "frequent_logs": list_sums(np.log10(counts + 1), tokens.offsets),
        "others": to_lists(rare_words, lengths_to_offsets(counts == 0)[tokens.offsets]),
    }


def _log_probabilities(
    levels: np.ndarray, offsets: np.ndarray, smoothing: Smoothing, total: int
) -> np.ndarray:
    """Return the log probability of each text from the levels of its n-grams."""
    positions = concat_ranges(0, np.diff(offsets))
    counts = smoothing.scale.counts(levels[:, 0])
    probs = np.minimum((counts + 1) / total, 1)
    for column in range(1, smoothing.order):
        context_counts = np.roll(counts, 1) * (positions >= column - 1)
        counts = np.minimum(
            smoothing.scale.counts(levels[:, column]),
            np.minimum(counts, context_counts),
        )
        discounted_counts = np.maximum(context_counts - smoothing.discount, 0)
        weights = (
            smoothing.weight * discounted_counts / (context_counts + smoothing.patience)
        )
        probs += weights * (counts / np.maximum(context_counts, 1) - probs)
    return list_sums(np.log10(probs), offsets)


@stored_step
def _count_words(texts: DataFrame) -> DataFrame:
    def count_batch_words(batch: pa.RecordBatch) -> pa.RecordBatch:
        tokens = _Tokens(batch["text"])
        return pa.record_batch({"word": tokens.words, "count": np.bincount(tokens.ids)})

    partial_counts = map_texts(
        texts, count_batch_words, "word binary, count long", BATCH_BYTES
    )
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


@stored_step
def _build_shards(
    texts: DataFrame, smoothing: Smoothing, buckets: int, turn: int
) -> DataFrame:
    """Count n-grams for pass ``turn``; return each bucket's ``repeated`` and ``single`` bits."""

    def count_ngrams(batch: pa.RecordBatch) -> pa.RecordBatch:
        packed = []
        for keys, is_valid in _Tokens(batch["text"]).grams(smoothing.order, buckets):
            in_pass = is_valid & ((keys >> 32) % _NUM_PASSES == turn)
            keys, counts = np.unique(keys[in_pass], return_counts=True)
            singletons = keys[counts == 1]
            repeats = keys[counts > 1]
            packed.append(_SINGLES.pack(singletons >> 32, once=singletons))
            packed.append(
                _REPEATS.pack(repeats >> 32, key=repeats, count=counts[counts > 1])
            )
        return _union_batches(*packed)

    def build_bucket_shard(
        bucket: int, chunks: Iterator[Records]
    ) -> Iterator[pa.RecordBatch]:
        keys = counts = np.zeros(0, np.int64)
        for records in chunks:
            keys, counts = _sum_counts_by_key(
                np.concatenate([keys, records["key"], records["once"]]),
                np.concatenate(
                    [counts, records["count"], np.ones_like(records["once"])]
                ),
            )
        levels = smoothing.scale.levels(counts)
        keys, tier_masks = _pack_keys(bucket, keys), (levels > 1, levels == 1)
        bits = [
            [build_shard(keys[mask], levels[mask]).tobytes()] for mask in tier_masks
        ]
        yield pa.record_batch([[bucket], *bits], ["bucket", *_TIERS])

    packed = map_texts(texts, count_ngrams, _COUNTS.schema, BATCH_BYTES)
    return reduce_buckets(
        _COUNTS,
        packed,
        build_bucket_shard,
        "bucket long, repeated binary, single binary",
    )


def _sum_counts_by_key(
    keys: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sum the counts per 32-bit key by sorting the keys packed with their original indices."""
    sorted_pairs = np.sort(
        keys.astype(np.uint64) << 32 | np.arange(len(keys), dtype=np.uint64)
    )
    keys = (sorted_pairs >> 32).astype(np.int64)
    runs = run_offsets(keys)
    return keys[runs[:-1]], np.diff(
        lengths_to_offsets(counts[sorted_pairs.astype(np.uint32)])[runs]
    )


def _collect_filter_part(shards: DataFrame, buckets: int, max_bytes: int) -> FilterPart:
    """Collect as many shards as fit in ``max_bytes``: the repeated tier, then the single tier."""
    max_sizes = (
        shards.agg(*[F.max(F.length(tier)) for tier in _TIERS])
        .fillna(len(_EMPTY_SHARD))
        .first()
    )
    tiers = []
    for tier, size in zip(_TIERS, max_sizes):
        num_shards = min(max_bytes // size, buckets)
        max_bytes = max(max_bytes - buckets * size, 0)
        tiers.append(
            _fetch_shards(
                shards.select("bucket", tier),
                num_shards,
                max(_BYTES_PER_FETCH // size, 1),
            )
        )
    return FilterPart(0, *tiers)


def _fetch_shards(
    shards: DataFrame, num_shards: int, batch_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit words of the first ``num_shards`` shards, and their offsets.

    Shards are collected ``batch_size`` at a time so the driver holds only one full copy.
    """
    data, offsets = bytearray(), [0]
    for start, end in pairwise([*range(0, num_shards, batch_size), num_shards]):
        shards_by_bucket = dict(
            shards.where(F.col("bucket").between(start, end - 1)).collect()
        )
        for bucket in range(start, end):
            data += shards_by_bucket.pop(bucket, _EMPTY_SHARD)
            offsets.append(len(data) // 8)
    return np.frombuffer(data, np.uint64), np.array(offsets)


def _pending_probes(
    keys: np.ndarray,
    levels: np.ndarray,
    offsets: np.ndarray,
    top: int,
    bucket_type: np.dtype,
) -> dict[str, np.ndarray | pa.Array]:
    """Return each pending text's index within its slice, partial levels and unresolved keys."""
    unresolved = np.flatnonzero(levels > top)
    level_offsets = offsets * levels.shape[1]
    keys = keys.take(unresolved)
    key_offsets = np.searchsorted(unresolved, level_offsets)
    return {
        "place": np.arange(len(offsets) - 1),
        "levels": _pack_values(levels.ravel(), level_offsets),
        "buckets": _pack_values((keys >> 32).astype(bucket_type), key_offsets),
        "keys": _pack_values(keys.astype("<u4"), key_offsets),
    }


@stored_step
def _ask_shards(asking: DataFrame, model: LanguageModel) -> DataFrame:
    """Look up unresolved keys, returning ``levels`` per ``block``, starting ``row`` and ``bucket``.

    Levels are returned in probe order, so neither probes nor results need a per-text ID.
    """
    top = model.top_level
    level_type = np.min_scalar_type(top + 1)
    bucket_type = np.min_scalar_type(model.buckets)

    def pack_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block_ids = batch["block"].to_numpy()
            row_ids = batch["row"].to_numpy()
            for start, end in pairwise(
                run_offsets(block_ids, row_ids - np.arange(len(row_ids))).tolist()
            ):
                buckets = _unpack_values(batch["buckets"][start:end], bucket_type)
                packed = _PROBES.pack(
                    buckets, key=_unpack_values(batch["keys"][start:end], "<u4")
                )
                packed = packed.append_column(
                    "block", pa.repeat(block_ids[start], len(packed))
                )
                yield packed.append_column(
                    "row", pa.repeat(row_ids[start], len(packed))
                )

    def lookup_levels(shard: pa.RecordBatch, probes: pa.RecordBatch) -> pa.RecordBatch:
        bloom = FilterPart(
            shard["bucket"][0].as_py(), *(_words(shard[tier]) for tier in _TIERS)
        )
        hashes, offsets = from_binary(probes["key"])
        levels = bloom.levels(_pack_keys(bloom.first, hashes.view("<u4")), top).astype(
            level_type
        )
        probe_ids = probes.select(["block", "row", "bucket"])
        return probe_ids.append_column("levels", _pack_values(levels, offsets // 4))

    pending_keys = asking.select("block", "row", "buckets", "keys")
    probes = pending_keys.mapInArrow(
        pack_probes, f"{_PROBES.schema}, block long, row long"
    )
    schema = "block long, row long, bucket long, levels binary"
    shards = model.shards.where(F.col("bucket") >= model.shared_buckets)
    # Skip repeated tiers that were broadcast: a key is only shuffled after a miss there.
    repeated_tier = F.when(
        F.col("bucket") < model.repeated_buckets, _EMPTY_SHARD
    ).otherwise(F.col("repeated"))
    return cogroup_in_batches(
        shards.withColumn("repeated", repeated_tier),
        probes,
        "bucket",
        lookup_levels,
        schema,
    )


def _words(shards: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit words of the given shards, and their offsets."""
    data, offsets = from_binary(shards)
    return np.require(data.view(np.uint64), requirements="A"), offsets // 8


def _append_columns(
    batch: pa.RecordBatch, **columns: np.ndarray | pa.Array
) -> pa.RecordBatch:
    return pa.record_batch(dict(zip(batch.column_names, batch.columns), **columns))


def _union_batches(*batches: pa.RecordBatch) -> pa.RecordBatch:
    """Union batches by column name, filling missing columns with nulls."""
    table = pa.concat_tables(map(pa.table, batches), promote_options="default")
    return pa.record_batch(
        [column.combine_chunks() for column in table], table.column_names
    )


def _pack_values(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return to_binary(values, offsets * values.itemsize)


def _unpack_values(packed: pa.Array, dtype: np.dtype | str) -> np.ndarray:
    return from_binary(packed)[0].view(dtype)
