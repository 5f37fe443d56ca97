"""Tests for the toxicity classifier, using made-up words as insults."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from hustings.llm import toxicity
from hustings.llm.fitting import minimise_with_adam
from hustings.llm.toxicity import (
    drop_toxic,
    risk_gradient,
    score_toxicity,
    train_toxicity,
)
from hustings.llm.words import WordSpans
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_documents,
    generate_words,
    text_of,
)
from tests.support import assert_rows, make_df, collect_tuples

INSULTS = ["Zorp!", "blargh,", "ÜBELWICHT", "snerk", "“glub”"]


def make_corpus(doc_ids: range) -> list[tuple]:
    """Generate document rows, adding three insults to every fifth document."""
    return [
        (
            n,
            text_of(
                generate_words(n, 20 + n % 90, 800),
                Random(n).sample(INSULTS, 3 * (n % 5 == 0)),
            ),
        )
        for n in doc_ids
    ]


@pytest.fixture(scope="module")
def model(spark):
    labeled_positives_df = make_df(
        spark, "doc_id long", zip([*range(0, 1500, 15), 0, None, -7])
    )
    return train_toxicity(
        make_documents_df(spark, make_corpus(range(1500))),
        labeled_positives_df,
        prior=0.2,
    )


def test_detects_unlabeled_and_unseen_toxic_documents(spark, model):
    scored_df = score_toxicity(
        make_documents_df(spark, make_corpus(range(2000))), model
    )
    assert_rows(
        scored_df.select("doc_id", "predicted"), [(n, n % 5 == 0) for n in range(2000)]
    )


def test_edge_case_documents_are_scored_and_retained(spark, model):
    documents_df = make_documents_df(spark, make_edge_case_documents())
    scores = collect_tuples(score_toxicity(documents_df, model).select("score"))
    assert len(scores) == len(make_edge_case_documents()) and all(
        0 <= score < 0.3 for (score,) in scores
    )
    assert_rows(drop_toxic(documents_df, model), collect_tuples(documents_df))


def test_detects_toxicity_at_end_of_long_document(spark, model):
    rows = [
        (1, text_of(generate_words(0, 20_000), INSULTS * 40)),
        (2, text_of(generate_words(0, 20_000), ["snerk"])),
    ]
    assert_rows(
        drop_toxic(make_documents_df(spark, rows), model).select("doc_id"), [(2,)]
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "zorp")]])
@pytest.mark.parametrize("confirmed", [[], [(1,)]])
def test_drops_nothing_without_usable_positive_examples(spark, rows, confirmed):
    documents_df = make_documents_df(spark, rows)
    model = train_toxicity(
        documents_df, make_df(spark, "doc_id long", confirmed), prior=0.1
    )
    assert drop_toxic(documents_df, model).count() == len(rows)


def test_gradient_reverses_when_estimated_clean_loss_is_negative():
    is_positive = np.array([True, False])
    initial_gradient = risk_gradient(np.array([0.0, 0.0]), is_positive, prior=0.3)
    overfit_gradient = risk_gradient(np.array([5.0, -5.0]), is_positive, prior=0.3)
    assert np.sign([initial_gradient, overfit_gradient]).tolist() == [[-1, 1], [1, -1]]


def test_model_retains_all_predictive_terms_in_large_vocabulary(spark):
    insults = [[f"z{group:03}{word:02}" for word in range(40)] for group in range(150)]
    toxic = [
        (n, text_of(insults[n % 150], generate_words(n, 5, 50))) for n in range(2_400)
    ]
    clean = [(n, text_of(generate_words(n, 5, 50))) for n in range(2_400, 20_000)]
    documents_df = make_documents_df(spark, toxic + clean)
    labeled_positives_df = spark.range(2_400).toDF("doc_id")
    model = train_toxicity(documents_df, labeled_positives_df, prior=0.12)
    toxic_words = pa.array([word for group in insults for word in group])
    word_hashes = WordSpans(toxic_words).hashes().view(np.int64)
    assert (
        len(word_hashes) == 6_000
        and np.isin(word_hashes, model.terms[model.weights > 0]).all()
    )
    assert_rows(drop_toxic(documents_df, model).select("doc_id", "text"), clean)


def test_fit_matches_finite_difference_reference():
    rng = np.random.default_rng(0)
    prior = 0.3
    decay = 1e-4
    is_toxic = np.arange(300) < 125
    is_labeled = np.arange(300) < 50
    features = rng.poisson(0.3 + 0.5 * is_toxic[:, None], (300, 4)).astype(float)

    def compute_losses(params: np.ndarray) -> tuple[float, float]:
        probs = 1 / (1 + np.exp(-(features @ params[:-1] + params[-1])))
        clean_loss = probs[~is_labeled].mean() - prior * probs[is_labeled].mean()
        return prior * (1 - probs[is_labeled]).mean(), clean_loss

    def estimate_gradient(params: np.ndarray) -> np.ndarray:
        signs = (1, 1) if compute_losses(params)[1] >= 0 else (0, -1)
        deltas = [
            np.subtract(compute_losses(params + h), compute_losses(params - h))
            for h in 1e-6 * np.eye(5)
        ]
        return np.dot(deltas, signs) / 2e-6 + decay * params

    initial_params = np.array([1, 1, 1, 1, -2.0])
    sparse_vectors = [
        [{"term": n, "value": x} for n, x in enumerate(row) if x] for row in features
    ]
    fitted_params = toxicity._minimise_risk(
        pa.array(sparse_vectors), is_labeled, 4, prior, decay
    )
    assert fitted_params == pytest.approx(
        minimise_with_adam(estimate_gradient, initial_params, steps=300, rate=0.1),
        abs=1e-3,
    )
    assert (
        sum(compute_losses(fitted_params)) < sum(compute_losses(initial_params)) - 0.02
    )
