"""Tests that compare sketch estimates with exact counts and evaluate models on held-out data."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from hustings import schemas
from hustings.plain_sql import expand_references
from hustings.plans.capacity.queries import approx_usage_percentiles
from hustings.plans.posts import parties, queries, relevance, topics
from tests.support import (
    assert_rows,
    parse_utc,
    data_dir,
    make_df,
    fetch_sql_rows,
    collect_tuples,
)

DATASETS = ["sf0.1", "odd"]


@pytest.fixture(params=DATASETS)
def folder(request, folders) -> str:
    return folders[request.param]


@pytest.fixture(scope="module")
def rows_of(start_queries):
    estimators = [
        queries.approx_phrase_authors,
        approx_usage_percentiles,
        queries.post_relevance_model,
        queries.mp_party_classifier,
        queries.keyword_post_topics,
    ]
    return start_queries(estimators, DATASETS)


def is_generated(dataset_dir: str) -> bool:
    """Return whether this is the generated dataset, which is large enough to evaluate a model."""
    return dataset_dir == data_dir(DATASETS[0])


def make_posts_df(spark, texts):
    rows = [(n, parse_utc("2023-01-01"), text, "ann") for n, text in enumerate(texts)]
    return make_df(spark, schemas.POSTS, rows)


def test_top_terms_are_within_error_bounds(spark, folder, many_partitions):
    sql = "SELECT term, count(*) FROM posts JOIN $text_terms AS word USING (text) GROUP BY ALL"
    exact = Counter(dict(fetch_sql_rows(folder, expand_references(sql))))
    estimates = collect_tuples(queries.approx_top_terms(spark, folder))
    total = exact.total()
    assert {term for term, *_ in estimates} >= {
        t for t, n in exact.items() if n >= 0.002 * total
    }
    for term, estimate, total_terms in estimates:
        assert total_terms == total
        assert exact[term] >= 0.001 * total
        assert abs(estimate - exact[term]) <= max(0.0005 * total, 1)


def test_author_estimates_are_within_error_bounds(rows_of, folder):
    sql = """
        SELECT unnest(phrases), date_trunc('month', post_day)::DATE, handle FROM $annotated_posts
    """
    authors = defaultdict(set)
    cumulative_authors = defaultdict(set)
    for phrase, month, handle in fetch_sql_rows(folder, expand_references(sql)):
        authors[phrase, month].add(handle)
    estimates = sorted(rows_of(queries.approx_phrase_authors, folder))
    assert [row[:2] for row in estimates] == sorted(authors)
    for phrase, month, *counts in estimates:
        cumulative_authors[phrase] |= authors[phrase, month]
        for estimate, exact in zip(
            counts, map(len, (authors[phrase, month], cumulative_authors[phrase]))
        ):
            assert abs(estimate - exact) <= max(0.05 * exact, 2)


def test_percentiles_are_within_error_bounds(rows_of, folder):
    sql = """
        SELECT make_timestamp(epoch_us(reported_at))::DATE, mount, list(used_pct ORDER BY used_pct)
        FROM $usage_band GROUP BY ALL
    """
    groups = {
        (day, mount): values
        for day, mount, values in fetch_sql_rows(folder, expand_references(sql))
    }
    estimates = rows_of(approx_usage_percentiles, folder)
    assert_rows(
        [row[:3] for row in estimates], [(*key, len(v)) for key, v in groups.items()]
    )
    for day, mount, n, *percentiles in estimates:
        assert percentiles == sorted(percentiles)
        for quantile, value in zip((0.5, 0.9, 0.99), percentiles):
            min_rank = math.floor((quantile - 0.01) * n)
            max_rank = math.ceil((quantile + 0.01) * n)
            assert value in groups[day, mount][max(min_rank - 1, 0) : max_rank]


def test_relevance_model_meets_minimum_auc_on_held_out_posts(rows_of, folder):
    sql = """
        SELECT tweet_id, arg_min(matches, text), tweet_id % 5 = 0
        FROM $annotated_posts WHERE text IS NOT NULL GROUP BY tweet_id
    """
    scored = rows_of(queries.post_relevance_model, folder)
    assert_rows(
        [row[:3] for row in scored], fetch_sql_rows(folder, expand_references(sql))
    )
    assert all(0 <= score <= 1 for *_, score in scored)
    test_set = [
        (has_phrase, score) for _, has_phrase, held_out, score in scored if held_out
    ]
    positives = [score for has_phrase, score in test_set if has_phrase]
    negatives = sorted(score for has_phrase, score in test_set if not has_phrase)
    if is_generated(folder):
        assert min(len(positives), len(negatives)) >= 200
        u_statistic = (
            sum(
                bisect_left(negatives, x) + bisect_right(negatives, x)
                for x in positives
            )
            / 2
        )
        assert u_statistic / (len(positives) * len(negatives)) >= 0.65


def test_relevance_training_excludes_phrase_words_and_held_out_posts(spark):
    texts = [
        "heat pump' secret",
        "heat pump's cosy",
        "Heat pump cosy",
        "cold",
        "cold",
        "unheard",
    ]
    scores_df, auc = relevance.score_relevance(make_posts_df(spark, texts), "heat pump")
    score_by_id = dict(collect_tuples(scores_df.select("tweet_id", "score")))
    assert score_by_id[0] == pytest.approx(score_by_id[5], abs=1e-4)
    assert score_by_id[3] < score_by_id[5] < score_by_id[1] == score_by_id[2]
    assert auc == 0.5


@pytest.mark.parametrize(("text", "score"), [("heat pump", 1.0), ("cold", 0.0)])
def test_relevance_score_is_constant_for_single_class_input(spark, text, score):
    scores_df, auc = relevance.score_relevance(
        make_posts_df(spark, [text] * 3), "heat pump"
    )
    assert_rows(scores_df.select("score"), [(score,)] * 3)
    assert auc is None


def test_party_classifier_beats_majority_class_baseline(rows_of, folder):
    sql = """
        SELECT entity_id, party.id, count(DISTINCT tweet_id), mp_id % 4 = 0
        FROM (SELECT entity_id, min(member_number) AS mp_id FROM $active_roster GROUP BY ALL)
        JOIN $member_parties AS party USING (mp_id)
        JOIN $credited_posts AS post USING (entity_id)
        WHERE party.id IS NOT NULL AND text IS NOT NULL
        GROUP BY ALL
    """
    mps = rows_of(queries.mp_party_classifier, folder)
    assert_rows([mp[:4] for mp in mps], fetch_sql_rows(folder, expand_references(sql)))
    assert {mp[4] for mp in mps} <= {
        party for _, party, _, held_out, _ in mps if not held_out
    }
    test_set = [
        (party, predicted)
        for _, party, n_posts, held_out, predicted in mps
        if held_out and n_posts >= 5
    ]
    if is_generated(folder):
        assert len(test_set) >= 100
        majority_count = max(Counter(party for party, _ in test_set).values())
        assert sum(
            party == predicted for party, predicted in test_set
        ) - majority_count >= 0.1 * len(test_set)


def test_party_classifier_training_excludes_held_out_mps(spark):
    text_by_handle = {
        "a": "rail rail tax",
        "b": "road road tax",
        "c": "road canal canal canal",
    }
    posts_df = make_df(
        spark,
        schemas.POSTS,
        [
            (1, parse_utc("2023-01-01"), text, handle)
            for handle, text in text_by_handle.items()
        ],
    )
    handles_df = make_df(spark, schemas.SOCIAL_HANDLES, list(enumerate(text_by_handle)))
    mps_df = make_df(
        spark,
        "entity_id bigint, party_id bigint, held_out boolean",
        [(0, 100, False), (1, 200, False), (2, 300, True)],
    )
    predictions_df, accuracy = parties.classify_parties(posts_df, handles_df, mps_df)
    assert_rows(
        predictions_df.select("entity_id", "predicted_party_id"),
        [(0, 100), (1, 200), (2, 200)],
    )
    assert accuracy == 0


def test_topic_model_recovers_synthetic_topics(spark):
    rng = random.Random(1)
    words_by_share = {
        0.75: ["bill", "cost", "price", "tariff"],
        0.25: ["cable", "plug", "socket", "wire"],
    }
    texts = [
        "the heat pump " + " ".join(rng.choices(words, k=8))
        for share, words in words_by_share.items()
        for _ in range(int(400 * share))
    ]
    posts_df = make_posts_df(spark, [*texts, "off topic", None])
    topics_df = topics.discover_topics(
        posts_df.union(posts_df), "heat pump", topics=2, leading_words=4
    )
    topic_rows = collect_tuples(topics_df.select("share", "leading_words"))
    assert {
        share: sorted(words.split()) for share, words in topic_rows
    } == words_by_share


def test_posts_without_shared_terms_do_not_inflate_topic_counts(spark):
    texts = ["heat pump bill cost"] * 30 + ["heat pump cable plug"] * 30
    texts += ["heat pump"] * 139 + ["heat pump unheard"]
    topics_df = topics.discover_topics(
        make_posts_df(spark, texts), "heat pump", topics=2, leading_words=2
    )
    expected = [("bill cost", 30, 0.15), ("cable plug", 30, 0.15), (None, 140, 0.7)]
    assert_rows(topics_df.drop("topic"), expected)


def test_topic_model_finds_rare_topic_in_large_vocabulary(spark):
    long_text = "heat pump " + " ".join(f"w{n}" for n in range(21_000))
    posts_df = make_posts_df(
        spark, [long_text] * 5 + ["heat pump cable plug socket wire"] * 4
    )
    topics_df = topics.discover_topics(posts_df, "heat pump", topics=2, leading_words=4)
    assert_rows(topics_df.where("topic = 2"), [(2, "cable plug socket wire", 4, 4 / 9)])


def test_every_matching_post_is_counted_once(rows_of, folder):
    *_, post_counts, shares = zip(*rows_of(queries.keyword_post_topics, folder))
    ((matching_count,),) = fetch_sql_rows(
        folder, expand_references("SELECT count(DISTINCT tweet_id) FROM $phrase_filter")
    )
    assert sum(post_counts) == matching_count and sum(shares) == pytest.approx(1)
    if is_generated(folder):
        assert max(shares) < 0.6
