from random import Random

import numpy as np
import pytest

from hustings.llm import postings, substring_dedup
from hustings.llm.substring_dedup import greedy_factors, remove_repeated_passages
from tests.llm.corpora import (
    make_documents_df,
    apply_random_edits,
    make_edge_case_documents,
    generate_words,
    split_words,
    text_of,
)
from tests.support import assert_rows, collect_tuples


def brute_force_dedup(rows: list[tuple], width: int) -> list[tuple]:
    min_id_by_window = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        words = split_words(text)
        for start in range(len(words) - width + 1):
            min_id_by_window.setdefault(tuple(words[start : start + width]), doc_id)
    results = []
    for doc_id, text in rows:
        words, removed_positions = split_words(text), set()
        for start in range(len(words) - width + 1):
            if (
                doc_id is not None
                and min_id_by_window[tuple(words[start : start + width])] < doc_id
            ):
                removed_positions.update(range(start, start + width))
        deduped_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        results.append((doc_id, len(words), len(removed_positions), deduped_text))
    return results


def assert_matches_brute_force(spark, rows: list[tuple], width: int = 13) -> None:
    result_df = remove_repeated_passages(make_documents_df(spark, rows), width).drop(
        "removed"
    )
    assert_rows(result_df, brute_force_dedup(rows, width))


def test_edge_case_documents(spark):
    assert_matches_brute_force(spark, make_edge_case_documents())


def test_empty_input(spark):
    assert_matches_brute_force(spark, [])


def test_overlapping_factors_with_small_vocabulary(spark):
    rng = Random(0)
    rows = [
        (n * 7 % 60, text_of(generate_words(n, rng.randrange(200), 3)))
        for n in range(60)
    ]
    assert_matches_brute_force(spark, rows, width=7)


def test_heavily_copied_source_is_split_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "_PIECES_PER_VISIT", 20)
    monkeypatch.setattr(postings, "_PORTION_BYTES", 2_000)
    source_words = generate_words(0, 150)
    texts = (
        text_of(generate_words(n + 1, n % 70), apply_random_edits(source_words, 4, n))
        for n in range(300)
    )
    assert_matches_brute_force(spark, list(enumerate(texts)))


def test_spans_require_minimum_length_and_do_not_cross_documents(spark):
    words = generate_words(0, 60)
    rows = [
        (1, text_of(words[:30])),
        (2, text_of(words[30:])),
        (3, text_of(words[18:42])),
        (4, text_of(["a"], words[:13], ["b"], words[30:45], ["c"], words[:12])),
    ]
    result_df = remove_repeated_passages(make_documents_df(spark, rows)).select(
        "doc_id", "removed"
    )
    expected_spans = [{"start": 1, "end": 14}, {"start": 15, "end": 30}]
    assert dict(collect_tuples(result_df)) == {1: [], 2: [], 3: [], 4: expected_spans}


@pytest.mark.parametrize(
    ("sources", "expected"),
    [([0, 1, 4], [(7, 11), (9, 12)]), ([4, 4, 4], [(9, 12)])],
    ids=["a window straddles the factor's end", "false proposals are rejected"],
)
def test_greedy_factors(sources, expected):
    ids = np.array([1, 2, 3, 4, 3, 4, 5, 1, 2, 3, 4, 5])
    factors = greedy_factors(
        ids, np.array([7, 8, 9]), np.array(sources), np.array([4, 3, 3]), 3
    )
    assert list(factors) == expected
