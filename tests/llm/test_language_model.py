import math
from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from hustings.llm.bloom import LogScale, build_shard, probe_levels
from hustings.llm.language_model import Smoothing, score_texts, train_language_model
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_documents,
    generate_words,
    split_words,
    text_of,
)
from tests.support import assert_rows, collect_tuples

END = ""


def tokens(text: str | None) -> list[str]:
    return [*split_words(text, fold=True), END]


def generate_markov_words(seed: int, count: int = 80) -> list[str]:
    """Generate words from a Markov chain in which each word has three possible successors."""
    rng, words = Random(seed), [seed % 200]
    while len(words) < count:
        words.append((7 * words[-1] + rng.randrange(3)) % 200)
    return [f"w{word}" for word in words]


def compute_exact_scores(
    train_texts: list[str], texts: list[str], smoothing: Smoothing
) -> list[float]:
    def get_ngrams_per_token(text: str) -> list[list[tuple]]:
        padded = [END, *tokens(text)]
        return [
            [
                tuple(padded[end - n : end])
                for n in range(1, min(smoothing.order, end) + 1)
            ]
            for end in range(2, len(padded) + 1)
        ]

    counts = Counter(
        ngram
        for text in train_texts
        for ngrams in get_ngrams_per_token(text)
        for ngram in ngrams
    )
    levels = smoothing.scale.levels(np.array(list(counts.values())))
    quantized_counts = Counter(dict(zip(counts, smoothing.scale.counts(levels))))
    total = 1 + sum(count + 1 for ngram, count in counts.items() if len(ngram) == 1)

    def compute_log_prob(ngrams: list[tuple]) -> float:
        prob = (quantized_counts[ngrams[0]] + 1) / total
        for ngram in ngrams[1:]:
            if context_count := quantized_counts[ngram[:-1]]:
                discounted_count = context_count - smoothing.discount
                interp_weight = (
                    smoothing.weight
                    * discounted_count
                    / (context_count + smoothing.patience)
                )
                prob = (
                    interp_weight * quantized_counts[ngram] / context_count
                    + (1 - interp_weight) * prob
                )
        return math.log10(prob)

    return [sum(map(compute_log_prob, get_ngrams_per_token(text))) for text in texts]


def test_baseline_is_exact_for_edge_cases_and_words_beyond_broadcast_limit(spark):
    rows = make_edge_case_documents()
    train_rows = rows[::2]
    model = train_language_model(
        make_documents_df(spark, train_rows), max_word_bytes=1_000
    )
    counts = Counter(token for _, text in train_rows for token in tokens(text))
    assert (model.tokens, model.vocabulary) == (counts.total(), len(counts))
    total = counts.total() + len(counts) + 1
    expected = [
        (
            doc_id,
            len(tokens(text)),
            sum(token in counts for token in tokens(text)),
            sum(math.log10((counts[token] + 1) / total) for token in tokens(text)),
        )
        for doc_id, text in rows
    ]
    scored_df = score_texts(make_documents_df(spark, rows), model)
    assert_rows(scored_df.drop("score"), expected)
    assert all(
        -math.inf < score < 0 for (score,) in collect_tuples(scored_df.select("score"))
    )


@pytest.mark.parametrize("limit", [1 << 20, 2_000, 0])
def test_scores_approximate_exact_scores_for_any_broadcast_limit(spark, limit):
    train_texts = [" ".join(generate_markov_words(seed)) for seed in range(150)]
    fluent_sequences = [generate_markov_words(seed) for seed in range(1_000, 1_020)]
    texts = [
        " ".join(words)
        for words in fluent_sequences + [sorted(words) for words in fluent_sequences]
    ]
    documents_df = make_documents_df(spark, list(enumerate(train_texts)))
    model = train_language_model(documents_df, max_filter_bytes=limit)
    bloom, _ = model.shared.value
    assert bloom.repeated[0].nbytes + bloom.single[0].nbytes <= limit
    assert (model.shared_buckets == model.buckets) == (limit == 1 << 20)

    scored_rows = sorted(
        collect_tuples(
            score_texts(make_documents_df(spark, list(enumerate(texts))), model)
        )
    )
    *_, base_scores, scores = map(np.array, zip(*scored_rows))
    assert scores == pytest.approx(
        compute_exact_scores(train_texts, texts, model.smoothing), rel=0.03
    )
    assert (scores[:20] > base_scores[:20]).all()
    assert (scores[:20] > scores[20:]).all()


@pytest.mark.parametrize("limit", [1 << 20, 0])
def test_singleton_ngrams_contribute_to_score(spark, limit):
    model = train_language_model(
        make_documents_df(spark, [(0, "a b")]), max_filter_bytes=limit
    )
    scored_df = score_texts(
        make_documents_df(spark, [(1, "a b"), (2, "b a"), (3, "x y")]), model
    )
    weight, p_unigram = 0.2 * 0.25 / 6, 2 / 7
    p_bigram = weight + (1 - weight) * p_unigram
    p_trigram = weight + (1 - weight) * p_bigram
    probs = {
        1: p_bigram * p_trigram**2,
        2: ((1 - weight) * p_unigram) ** 3,
        3: (1 - weight) / 7 / 7 * p_unigram,
    }
    assert_rows(
        scored_df.select("doc_id", "score"),
        [(n, math.log10(p)) for n, p in probs.items()],
    )


def test_non_broadcast_shard_lookups_map_to_correct_tokens(spark):
    frequent_text = "the same old line"
    train_texts = [frequent_text] * 8 + [
        " ".join(generate_markov_words(seed, 20)) for seed in range(30)
    ]
    model = train_language_model(
        make_documents_df(spark, list(enumerate(train_texts))), max_filter_bytes=12_000
    )
    assert 0 < model.shared_buckets < model.buckets
    for texts in [*train_texts, None, "", "w1 unseen w7"], [frequent_text]:
        documents_df = make_documents_df(spark, list(enumerate(texts)))
        scored_rows = sorted(
            collect_tuples(score_texts(documents_df, model).select("doc_id", "score"))
        )
        expected = compute_exact_scores(train_texts, texts, model.smoothing)
        errors = np.abs(np.array([score for _, score in scored_rows]) / expected - 1)
        assert np.median(errors) < 1e-9 and errors.max() < 0.03


def test_scores_are_independent_of_broadcast_limit_and_partition_count(
    spark, configure
):
    rows = [
        (n, text_of(generate_words(n, 300, 400), generate_markov_words(n)))
        for n in range(300)
    ]

    def train_and_score(limit: int, num_partitions: int) -> list[tuple]:
        configure({"spark.sql.shuffle.partitions": num_partitions})
        documents_df = make_documents_df(spark, rows, num_partitions)
        model = train_language_model(
            documents_df.where("doc_id < 200"), max_filter_bytes=limit
        )
        return sorted(
            collect_tuples(score_texts(documents_df, model).select("doc_id", "score"))
        )

    assert (
        train_and_score(1 << 20, 2)
        == train_and_score(150_000, 5)
        == train_and_score(20_000, 3)
    )


def test_flagging_training_rows_does_not_change_scores(spark):
    rows = [
        (n, text_of(generate_words(n, 300, 400), generate_markov_words(n)))
        for n in range(300)
    ]
    rows += [(None, "w1 w7"), (300, None), (301, None), (302, ""), rows[1], rows[3]]
    documents_df = make_documents_df(spark, rows)
    is_train_row = F.col("doc_id") % 3 > 0
    full_broadcast_model, repeated_broadcast_model, small_broadcast_model = (
        train_language_model(documents_df.where(is_train_row), max_filter_bytes=limit)
        for limit in (1 << 20, 150_000, 20_000)
    )
    assert full_broadcast_model.shared_buckets == full_broadcast_model.buckets
    assert (
        repeated_broadcast_model.shared_buckets
        < repeated_broadcast_model.repeated_buckets
        == full_broadcast_model.buckets
    )
    assert 0 < small_broadcast_model.repeated_buckets < full_broadcast_model.buckets
    expected_df = score_texts(documents_df, full_broadcast_model)
    for model in repeated_broadcast_model, small_broadcast_model:
        scored_df = score_texts(documents_df, model, is_train_row)
        assert_rows(scored_df, collect_tuples(expected_df))
        assert (
            scored_df.drop("base_score")
            .exceptAll(expected_df.drop("base_score"))
            .isEmpty()
        )


def test_empty_input(spark):
    model = train_language_model(make_documents_df(spark, []))
    assert_rows(score_texts(make_documents_df(spark, []), model), [])
    assert_rows(
        score_texts(make_documents_df(spark, [(1, "a b")]), model),
        [(1, 3, 0, 0.0, 0.0)],
    )


def test_bloom_filter_never_underestimates_and_rarely_overestimates():
    keys = np.arange(40_000, dtype=np.uint64)
    levels = np.tile([0, 1, 1, 2, 9], 8_000)
    shard = build_shard(keys, levels)
    estimated_levels = probe_levels(shard, np.array([0, len(shard)]), keys)
    assert (estimated_levels >= levels).all()
    assert (estimated_levels > levels).mean() < 0.015


def test_levels_are_logarithmic():
    assert LogScale().levels(np.array([1, 2, 3, 4, 7, 8, 2**30])).tolist() == [
        1,
        2,
        2,
        3,
        3,
        4,
        31,
    ]
    assert LogScale().counts(np.array([0, 1, 2, 3])).tolist() == [0, 1, 2.5, 5.5]
