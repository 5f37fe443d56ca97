"""Tests comparing grammar-based periodic run detection with a brute-force search."""

from collections import Counter
from itertools import pairwise
from random import Random

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hustings.llm.grammars import re_pair
from hustings.llm.periodic_runs import collapse_periodic_runs, maximal_runs
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_documents,
    generate_words,
    split_words,
    text_of,
)
from tests.support import collect_tuples

REPEAT_SPECS = st.tuples(
    st.lists(st.integers(0, 3), min_size=1, max_size=9), st.integers(1, 5)
)
REPETITIVE_SEQUENCES = st.lists(REPEAT_SPECS, max_size=6).map(
    lambda specs: [word for pattern, repeats in specs for word in pattern * repeats]
)


def brute_force_runs(words: list, min_words: int = 12) -> list[tuple[int, int, int]]:
    """Return the start, length and smallest period of every run, sorted by start and period."""
    ids = pd.factorize(np.array(words, object))[0].astype(np.int32)
    min_periods = {}
    for period in range(1, len(ids) // 2 + 1):
        is_match = np.concatenate([[False], ids[period:] == ids[:-period], [False]])
        starts, ends = np.flatnonzero(np.diff(is_match)).reshape(-1, 2).T
        lengths = ends - starts + period
        is_long_enough = lengths >= max(min_words, 2 * period)
        for span in zip(
            starts[is_long_enough].tolist(), lengths[is_long_enough].tolist()
        ):
            min_periods.setdefault(span, period)
    runs = [(start, length, period) for (start, length), period in min_periods.items()]
    return sorted(runs, key=lambda run: (run[0], run[2]))


def drop_repeated_periods(
    words: list[str], runs: list[tuple[int, int, int]]
) -> list[str]:
    """Drop the words in each run that follow its first period."""
    dropped_positions = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    return [word for pos, word in enumerate(words) if pos not in dropped_positions]


def assert_matches_brute_force(spark, rows: list[tuple]) -> None:
    def build_expected_row(doc_id, text) -> tuple:
        words = split_words(text)
        runs = brute_force_runs(words)
        remaining_words = drop_repeated_periods(words, runs)
        return (
            doc_id,
            len(words),
            len(words) - len(remaining_words),
            tuple(runs),
            " ".join(remaining_words),
        )

    actual = [
        (*counts, tuple(tuple(run.values()) for run in runs), text)
        for *counts, runs, text in collect_tuples(
            collapse_periodic_runs(make_documents_df(spark, rows))
        )
    ]
    assert Counter(actual) == Counter(build_expected_row(*row) for row in rows)


def to_token_arrays(words: list[int]) -> tuple[np.ndarray, np.ndarray]:
    return pd.factorize(np.array(words, np.int64))[0], np.array([0, len(words)])


def test_detects_and_collapses_nested_runs(spark):
    text = "intro " + ("ha " * 12 + "stop\n") * 2 + "end"
    ((_, n_words, n_dropped, runs, collapsed_text),) = collapse_periodic_runs(
        make_documents_df(spark, [(1, text)])
    ).collect()
    assert runs == [(1, 12, 1), (1, 26, 13), (14, 12, 1)]
    assert (n_words, n_dropped, collapsed_text) == (28, 24, "intro ha stop end")


def test_edge_case_rows(spark):
    assert_matches_brute_force(spark, make_edge_case_documents())


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_empty_input_or_null_text(spark, rows):
    assert_matches_brute_force(spark, rows)


def test_runs_do_not_cross_document_boundaries(spark):
    rows = [(n, "a b " * 4) for n in range(9)] + [(n, "a b " * 6) for n in range(9, 18)]
    assert_matches_brute_force(spark, rows)


def test_highly_repetitive_and_hash_collision_prone_texts(spark):
    fibonacci, previous = ["a", "b"], ["a"]
    while len(fibonacci) < 2_000:
        fibonacci, previous = fibonacci + previous, fibonacci
    thue_morse = ["ab"[n.bit_count() % 2] for n in range(4_096)]
    long_period = generate_words(1, 7_000) * 2 + generate_words(1, 123)
    incomplete_repeat = generate_words(2, 500) + generate_words(2, 499)
    texts = [
        fibonacci,
        thue_morse,
        long_period,
        incomplete_repeat,
        generate_words(3, 5_000, vocabulary=2),
    ]
    assert_matches_brute_force(
        spark, [(n, text_of(words)) for n, words in enumerate(texts)]
    )


def test_rejects_min_words_below_two(spark):
    with pytest.raises(ValueError, match="two words"):
        collapse_periodic_runs(make_documents_df(spark, []), min_words=1)


@settings(max_examples=300, deadline=None, database=None)
@given(REPETITIVE_SEQUENCES, st.sampled_from([2, 3, 5, 12, 13, 30]))
def test_maximal_runs_match_brute_force(words, min_words):
    start, end, period = maximal_runs(*to_token_arrays(words), min_words)
    assert list(zip(start, end - start, period)) == brute_force_runs(words, min_words)


@settings(deadline=None, database=None)
@given(REPETITIVE_SEQUENCES)
def test_rules_expand_consistently_and_each_word_boundary_has_one_node(words):
    nodes = re_pair(*to_token_arrays(words))
    expansions = {}
    for rule, start, middle, end in zip(*nodes):
        expansion = words[start:middle], words[middle:end]
        assert expansions.setdefault(rule, expansion) == expansion
    assert sorted(nodes.middle) == list(range(1, len(words)))


@pytest.mark.parametrize("seed", range(20))
def test_grammar_matches_sequential_most_frequent_pair_replacement(seed):
    words = Random(seed).choices(range(2 + seed), k=150)
    pending_rules = {}
    for rule, start, middle, end in zip(*re_pair(*to_token_arrays(words))):
        pending_rules.setdefault(f"rule {rule}", set()).add((start, middle, end))
    symbols = dict(enumerate(words))
    while True:
        occurrences, boundaries = {}, [*sorted(symbols), len(words)]
        for (start, middle), (_, end) in pairwise(pairwise(boundaries)):
            pair_spans = occurrences.setdefault((symbols[start], symbols[middle]), [])
            if not pair_spans or pair_spans[-1][2] <= start:
                pair_spans.append((start, middle, end))
        max_count = max(map(len, occurrences.values()))
        if max_count == 1:
            break
        most_frequent = [
            set(nodes) for nodes in occurrences.values() if len(nodes) == max_count
        ]
        rule = next(
            rule for rule, nodes in pending_rules.items() if nodes in most_frequent
        )
        for start, middle, _ in pending_rules.pop(rule):
            symbols[start] = rule
            del symbols[middle]
    assert all(len(nodes) == 1 for nodes in pending_rules.values())


def test_long_periodic_sequence_compresses_to_few_rules():
    words, offsets = to_token_arrays([0, 1, 2] * 2**18)
    assert re_pair(words, offsets).rule.max() < 60
    assert list(zip(*maximal_runs(words, offsets, 12))) == [(0, len(words), 3)]
