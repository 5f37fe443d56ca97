"""Check topic model iterations against a pure-Python reference and verify shuffle row counts."""

import math
import random
from collections import Counter

import pytest

from hustings import schemas
from hustings.plans.posts import topics
from hustings.sources.scratch import LoopState
from tests.support import assert_rows, parse_utc, make_df, collect_tuples
from tests.test_sifting import shuffles


@pytest.fixture
def fit(spark, monkeypatch):
    """Provide a two-topic fit that returns probabilities and shuffle row counts for each step."""
    prob_history, shuffle_row_counts = [], []

    class RecordingLoopState(LoopState):
        def advance(self, df, aggregate):
            shuffle_row_counts.append(sum(count for _, count in shuffles(df)))
            state_df, totals = super().advance(df, aggregate)
            prob_history.append(
                collect_tuples(state_df.select("tweet_id", "theme_0", "theme_1"))
            )
            return state_df, totals

    def fit_topics(terms_by_post: dict, **options) -> tuple[list, list]:
        rows = [
            (post_id, parse_utc("2023-01-01"), " ".join(["pump", *terms]), "ann")
            for post_id, terms in terms_by_post.items()
        ]
        posts_df = make_df(spark, schemas.POSTS, rows)
        topics.discover_topics(posts_df, "pump", topics=2, iterations=2, **options)
        return prob_history, shuffle_row_counts

    monkeypatch.setattr(topics, "LoopState", RecordingLoopState)
    return fit_topics


def run_reference_iteration(
    terms_by_post: dict, rows: list[tuple]
) -> tuple[dict, list[tuple]]:
    """Run one iteration in pure Python; return the remaining terms and new topic probabilities."""
    term_counts = Counter(term for terms in terms_by_post.values() for term in terms)
    shared_terms = {
        post_id: [term for term in terms if term_counts[term] > 1]
        for post_id, terms in terms_by_post.items()
    }
    remaining_terms = {
        post_id: terms for post_id, terms in shared_terms.items() if terms
    }

    def compute_likelihood(post_id: int | None, topic: int) -> float:
        other_posts = [
            (terms_by_post[other_id], probs[topic])
            for other_id, *probs in rows
            if other_id != post_id
        ]
        topic_term_count = sum(len(terms) * prob for terms, prob in other_posts)
        topic_rate = (topic_term_count + 1) / (
            sum(len(terms) for terms, _ in other_posts) + 2
        )
        weighted_counts = [
            sum(prob for terms, prob in other_posts if term in terms)
            for term in shared_terms[post_id]
        ]
        topic_weight = sum(probs[topic] for _, *probs in rows)
        return (topic_weight + 1) * math.prod(
            count / topic_rate + 2 for count in weighted_counts
        )

    likelihoods = {
        post_id: (compute_likelihood(post_id, 0), compute_likelihood(post_id, 1))
        for post_id in remaining_terms
    }
    return remaining_terms, [
        (post_id, a / (a + b), b / (a + b)) for post_id, (a, b) in likelihoods.items()
    ]


@pytest.mark.parametrize("limit", [0, 10, 1000])
def test_iterations_match_reference_regardless_of_broadcast_limit(fit, limit):
    rng = random.Random(1)
    vocabulary = [f"w{i}" for i in range(30)]
    terms_by_post = {
        post_id: rng.sample(vocabulary, rng.randint(1, 6)) for post_id in range(40)
    }
    terms_by_post |= {
        40: [],
        41: ["unheard"],
        42: ["unseen", *vocabulary],
        None: vocabulary,
    }
    (expected, *iterations), _ = fit(terms_by_post, max_broadcast_terms=limit)
    assert len(expected) == len(terms_by_post) and len(iterations) == 2
    for actual in iterations:
        terms_by_post, expected = run_reference_iteration(terms_by_post, expected)
        assert_rows(actual, expected)


def test_iteration_avoids_shuffle_when_all_terms_are_broadcast(fit, many_partitions):
    _, shuffle_row_counts = fit(
        {
            post_id: [f"w{(post_id + n) % 30}" for n in range(10)]
            for post_id in range(500)
        }
    )
    assert shuffle_row_counts[1:] == [0, 0]


def test_iteration_shuffles_only_posts_with_rare_terms(fit, many_partitions):
    terms_by_post = dict.fromkeys(range(500), ["bill", "cost"]) | dict.fromkeys(
        [7, 8], ["bill", "rare"]
    )
    _, shuffle_row_counts = fit(terms_by_post, max_broadcast_terms=2)
    assert 0 < min(shuffle_row_counts[1:]) <= max(shuffle_row_counts[1:]) < 20
