from bisect import bisect_right
from itertools import pairwise, product

import numpy as np
import pytest

from hustings.llm import quality
from hustings.llm.quality import score_quality, train_quality
from hustings.llm.random_fields import RandomField
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_documents,
    generate_words,
    split_words,
)
from tests.support import assert_rows, make_df, collect_tuples

LABEL_SCHEMA = "doc_id long, label int"


def lines(seed: int, count: int, good: bool) -> list[str]:
    """Generate synthetic sentences, or the same words with noisy separators if `good` is false."""
    separator, suffix = (" ", ".") if good else ([" | ", "!! ", "### "][seed % 3], "")
    return [
        separator.join(generate_words(seed + n, 6 + (seed + n) % 20)) + suffix
        for n in range(count)
    ]


def make_corpus(ids: range) -> list[tuple]:
    return [(n, "\n".join(lines(n, 1 + n % 7, good=n % 4 > 0))) for n in ids]


def compute_reference_bins(line: str, previous_lines: list[str]) -> list[int]:
    words = split_words(line)
    bigrams = list(pairwise(words))
    char_classes = [char_class.decode() for char_class in quality._CHARACTER_CLASSES]
    ratios = [
        *(
            sum(character in char_class for character in line) / len(line)
            for char_class in char_classes
        ),
        (len(words) - len(set(words))) / len(words),
        (len(bigrams) - len(set(bigrams))) / len(words),
        sum(first == second for first, second in bigrams) / len(words),
        any(sorted(split_words(other)) == sorted(words) for other in previous_lines),
        words[-1][-1] in '.?"',
    ]
    return [
        bisect_right(quality._WORD_COUNT_EDGES, len(words)),
        bisect_right(quality._WORD_LENGTH_EDGES, len(line) / len(words)),
        *(bisect_right(quality._SHARE_EDGES, ratio) for ratio in ratios),
    ]


def brute_force_quality_score(text: str, model: RandomField) -> float:
    """Compute the expected fraction of characters in good lines by enumerating all labellings."""
    nonblank_lines = [line for line in text.split("\n") if split_words(line)]
    padding = [quality._ABSENT] * quality._NUM_LINE_FEATURES
    bins = [
        padding,
        *(
            compute_reference_bins(line, nonblank_lines[:n])
            for n, line in enumerate(nonblank_lines)
        ),
        padding,
    ]
    feature_weights = model.weights.reshape(-1, quality._BINS, 2)
    unary_scores = [
        sum(
            bin_weights[bin_index]
            for bin_weights, bin_index in zip(
                feature_weights, line_bins + prev_bins + next_bins
            )
        )
        for prev_bins, line_bins, next_bins in zip(bins, bins[1:], bins[2:])
    ]
    weights, good_fractions = [], []
    for states in product((0, 1), repeat=len(nonblank_lines)):
        unary_total = sum(
            line_scores[state] for line_scores, state in zip(unary_scores, states)
        )
        weights.append(
            np.exp(unary_total + sum(model.links[pair] for pair in pairwise(states)))
        )
        good_fractions.append(
            np.average(states, weights=list(map(len, nonblank_lines)))
        )
    return np.average(good_fractions, weights=weights)


@pytest.fixture(scope="module")
def field(spark):
    labels = [(n, int(n % 4 > 0)) for n in range(100, 400)] * 2 + [
        (None, 1),
        (1, None),
        (2, 0),
    ]
    documents_df = make_documents_df(
        spark, make_corpus(range(100, 400)) + make_edge_case_documents()
    )
    return train_quality(documents_df, make_df(spark, LABEL_SCHEMA, labels))


def test_classifies_held_out_documents(spark, field):
    scored_df = score_quality(
        make_documents_df(spark, make_corpus(range(1000, 1200))), field
    )
    assert_rows(
        scored_df.select("doc_id", "predicted"),
        [(n, n % 4 > 0) for n in range(1000, 1200)],
    )


def test_scores_match_brute_force(spark, field):
    texts = [text for _, text in make_corpus(range(1000, 1014))]
    texts += [
        "Déjà vu, déjà vu?\n\n \t\nGO GO GO GO 42!\nsame line\nsame line\r\nline same",
        "x",
    ]
    rng = np.random.default_rng(0)
    random_model = RandomField(
        rng.normal(0, 0.2, field.weights.shape), rng.normal(size=(2, 2))
    )
    for model in field, random_model:
        scored_df = score_quality(
            make_documents_df(spark, list(enumerate(texts))), model
        )
        expected = [
            (n, float(brute_force_quality_score(text, model)))
            for n, text in enumerate(texts)
        ]
        assert_rows(scored_df.select("doc_id", "score"), expected)


def test_score_is_length_weighted_mean_of_line_scores(spark, field):
    doc_lines = [
        *lines(1, 3, good=True),
        "",
        *lines(2, 2, good=False),
        *lines(3, 2, good=True),
    ]
    scored_df = score_quality(
        make_documents_df(spark, [(1, "\n".join(doc_lines))]), field
    )
    ((score, scored_lines),) = collect_tuples(scored_df.select("score", "lines"))
    predictions = {line["line"]: line["good"] > 0.5 for line in scored_lines}
    assert predictions == {
        0: True,
        1: True,
        2: True,
        4: False,
        5: False,
        6: True,
        7: True,
    }
    weighted_sum = sum(
        line["good"] * len(doc_lines[line["line"]]) for line in scored_lines
    )
    assert score == pytest.approx(weighted_sum / sum(map(len, doc_lines)))


def test_training_uses_head_and_tail_of_long_document(spark):
    # The low-quality lines are synthetic test data.
    head = [f"{n} | {n + 1} | {n + 2} | ###" for n in range(40)]
    tail = [" ".join(generate_words(n, 40)).upper() + "!!!" for n in range(40)]
    body = lines(1, 100, good=True)
    train_df = make_documents_df(
        spark, [(0, "\n".join(head + body + tail)), (1, "\n".join(body))]
    )
    model = train_quality(train_df, make_df(spark, LABEL_SCHEMA, [(0, 0), (1, 1)]))
    excerpts_df = make_documents_df(spark, [(2, "\n".join(head)), (3, "\n".join(tail))])
    assert (
        max(
            score
            for (score,) in collect_tuples(
                score_quality(excerpts_df, model).select("score")
            )
        )
        < 0.1
    )


def test_edge_case_rows(spark, field):
    rows = [*make_edge_case_documents(), (30, "One more line.\n" * 5_000)]
    scored_rows = collect_tuples(
        score_quality(make_documents_df(spark, rows), field).select("text", "score")
    )
    assert len(scored_rows) == len(rows) and all(
        0 <= score <= 1 for _, score in scored_rows
    )
    assert {score for text, score in scored_rows if not (text or "").strip()} == {0}


def test_empty_input_and_no_labels(spark):
    model = train_quality(
        make_documents_df(spark, []), make_df(spark, LABEL_SCHEMA, [])
    )
    assert_rows(score_quality(make_documents_df(spark, []), model), [])
    scored_df = score_quality(
        make_documents_df(spark, [(1, "a\nb"), (2, None)], partitions=50), model
    )
    assert_rows(scored_df.select("score"), [(0.5,), (0.0,)])
