"""Topic modelling for posts.

Posts are too short to cover several topics, so the model is a mixture of multinomials with one
topic per post (Nigam, McCallum, Thrun and Mitchell, "Text classification from labeled and
unlabeled documents using EM", 2000). It is stored as a table with one row per term. Each iteration
broadcasts the rows for the most frequent terms to avoid shuffling the posts. The remaining rows
are joined only to the posts that contain those terms, so the vocabulary is never truncated.

In this module, ``themes`` lists the per-topic column names, ``shares`` holds each post's topic
probabilities (the EM responsibilities), and ``common`` is the number of broadcast terms. A shared
term is one that occurs in more than one post.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from hustings.functions.phrases import Phrases, phrase_words
from hustings.functions.words import tokenize
from hustings.operators.joins import skew_join
from hustings.operators.ranking import top_per_group
from hustings.operators.sequences import number_rows
from hustings.plans.posts.search import matching
from hustings.settings import STOPWORDS
from hustings.sources.files import create_local_dataframe
from hustings.sources.scratch import LoopState, materialize, materialize_with

# With eight topics, the counts for this many terms take 16 MB.
MAX_BROADCAST_TERMS = 250_000

_TOPIC_SCHEMA = "topic int, leading_words string, posts bigint"
_URL_MENTION_OR_ENTITY_PATTERN = r"https?://\S+|@\w+|&\w+;"


def discover_topics(
    posts: DataFrame,
    phrases: Phrases,
    topics: int = 8,
    leading_words: int = 10,
    iterations: int = 12,
    seed: int = 1,
    max_broadcast_terms: int = MAX_BROADCAST_TERMS,
) -> DataFrame:
    """Return the topics of the matching posts, ranked by size, with top terms and share of posts.

    URLs, mentions and the words in ``phrases`` are excluded because they would dominate every
    topic. A topic's top terms are its most distinctive ones, rather than its most frequent.
    Posts that share no term with any other post are counted in a row with a null ``topic``.
    ``max_broadcast_terms`` trades memory against shuffle volume and does not affect the model.
    """
    themes = [f"theme_{i}" for i in range(topics)]
    cleaned_text = F.regexp_replace("text", _URL_MENTION_OR_ENTITY_PATTERN, " ")
    terms = F.array_distinct(
        tokenize(cleaned_text, [*STOPWORDS, *phrase_words(phrases)])
    )
    initial_scores = {
        theme: F.xxhash64("tweet_id", F.lit(f"{seed} {theme}")) / 2.0**61
        for theme in themes
    }
    documents = materialize(
        matching(posts, phrases)
        .groupBy("tweet_id")
        .agg(F.min("text").alias("text"))
        .select("tweet_id", terms.alias("terms"))
    )
    vocabulary, num_shared = _vocabulary(documents)
    common = min(num_shared, max_broadcast_terms)
    scores = _encode_terms(documents, vocabulary, common).withColumns(initial_scores)
    state = LoopState(posts.sparkSession)
    shares, totals = state.advance(
        _normalize_log_likelihoods(scores, themes), _aggregate_topic_totals(themes)
    )
    total_posts = totals.posts
    for _ in range(iterations):
        enriched_shares = _with_rare_counts(shares, themes, common, num_shared)
        with _broadcast_common_counts(shares, themes, common) as common_counts:
            scores = _score_topics(
                enriched_shares, common_counts, totals, themes, num_shared
            )
            shares, totals = state.advance(
                _normalize_log_likelihoods(scores, themes),
                _aggregate_topic_totals(themes),
            )

    unassigned_rows = [(None, None, total_posts - totals.posts)]
    summary = _summarize_topics(
        shares, vocabulary, totals, themes, leading_words
    ).union(create_local_dataframe(posts.sparkSession, _TOPIC_SCHEMA, unassigned_rows))
    return summary.where("posts > 0").withColumn(
        "share", F.try_divide("posts", F.lit(total_posts))
    )


def _vocabulary(documents: DataFrame) -> tuple[DataFrame, int]:
    """Assign term ids (``number``) from 0 by descending frequency, and count the shared terms."""
    doc_frequencies = (
        documents.select(F.explode("terms").alias("term")).groupBy("term").count()
    )
    materialized, num_shared = materialize_with(
        doc_frequencies, F.count_if(F.col("count") > 1)
    )
    return (
        number_rows(materialized, [F.desc("count"), "term"], "number", 0).drop("count"),
        num_shared,
    )


def _encode_terms(
    documents: DataFrame, vocabulary: DataFrame, common: int
) -> DataFrame:
    """Encode each post's ``terms`` as an array of term ids in ascending order."""
    is_common = F.col("number") < common
    post_terms = documents.select(
        "tweet_id", F.explode_outer("terms").alias("term")
    ).join(F.broadcast(vocabulary.where(is_common)), "term", "left")
    is_rare = F.col("term").isNotNull() & F.col("number").isNull()
    rare_terms = skew_join(
        post_terms.where(is_rare).drop("number"), vocabulary.where(~is_common), "term"
    )
    return (
        post_terms.where(~is_rare)
        .unionByName(rare_terms)
        .groupBy("tweet_id")
        .agg(F.sort_array(F.collect_list("number")).alias("terms"))
    )


def _aggregate_topic_totals(themes: list[str]) -> Column:
    """Aggregate the post count and each topic's expected post (``weights``) and term counts."""

    def weighted_sums(factor: Column) -> Column:
        return F.array(
            *[F.coalesce(F.sum(factor * F.col(theme)), F.lit(0.0)) for theme in themes]
        )

    return F.struct(
        F.count("*").alias("posts"),
        weighted_sums(F.lit(1)).alias("weights"),
        weighted_sums(F.size("terms")).alias("terms"),
    )


def _count_terms_by_topic(shares: DataFrame, themes: list[str]) -> DataFrame:
    """Return each term's total count (``uses``) and expected count per topic (``in_theme_<n>``)."""
    topic_counts = [F.sum(theme).alias(f"in_{theme}") for theme in themes]
    post_terms = shares.select(F.explode("terms").alias("number"), *themes)
    return post_terms.groupBy("number").agg(F.count("*").alias("uses"), *topic_counts)


def _get_topic_count_arrays(
    shares: DataFrame, themes: list[str], term_filter: Column
) -> DataFrame:
    """Return a per-topic ``counts`` array for each term matching ``term_filter``."""
    counts = F.array(*[f"in_{theme}" for theme in themes])
    return (
        _count_terms_by_topic(shares, themes)
        .where(term_filter)
        .select("number", counts.alias("counts"))
    )


@contextmanager
def _broadcast_common_counts(
    shares: DataFrame, themes: list[str], common: int
) -> Iterator[Broadcast]:
    """Broadcast the topic-by-term count matrix of the top ``common`` terms; destroy it on exit."""
    arrow_table = (
        _get_topic_count_arrays(shares, themes, F.col("number") < common)
        .toArrow()
        .sort_by("number")
    )
    counts = (
        arrow_table["counts"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(common, len(themes))
    )
    broadcast_counts = shares.sparkSession.sparkContext.broadcast(
        np.ascontiguousarray(counts.T)
    )
    try:
        yield broadcast_counts
    finally:
        broadcast_counts.destroy()


def _with_rare_counts(
    shares: DataFrame, themes: list[str], common: int, num_shared: int
) -> DataFrame:
    """Add ``rare_counts``: per-topic counts for each post's shared terms that are not broadcast."""
    with_empty_counts = shares.withColumn(
        "rare_counts", F.array().cast("array<array<double>>")
    )
    if common == num_shared:
        return with_empty_counts

    def is_rare(term_id: Column) -> Column:
        return term_id.between(common, num_shared - 1)

    has_rare = F.exists("terms", is_rare)
    term_filter = is_rare(F.col("number"))
    rare_terms = shares.selectExpr(
        "tweet_id AS post", "explode(terms) AS number"
    ).where(term_filter)
    counts_by_post = (
        skew_join(
            rare_terms, _get_topic_count_arrays(shares, themes, term_filter), "number"
        )
        .groupBy("post")
        .agg(F.collect_list("counts").alias("rare_counts"))
    )
    joined = (
        shares.where(has_rare)
        .join(counts_by_post, F.expr("tweet_id <=> post"))
        .drop("post")
    )
    return with_empty_counts.where(~has_rare).unionByName(joined)


def _score_topics(
    shares: DataFrame,
    common_counts: Broadcast,
    totals: Row,
    themes: list[str],
    num_shared: int,
) -> DataFrame:
    """Score each topic for each post from its log prior and the log-likelihood of the post's terms.

    Counts are leave-one-out; otherwise a post's rare terms would lock it into its current topic.
    Only the first ``num_shared`` terms are kept, and posts with none of them are dropped.
    """

    def score_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        terms = batch["terms"]
        rare_counts = batch["rare_counts"]
        common_matrix = common_counts.value
        row_indices = np.arange(len(batch))
        doc_lengths = terms.value_lengths().to_numpy()
        term_ids = terms.flatten().to_numpy()
        term_rows = row_indices.repeat(doc_lengths)
        is_common = term_ids < common_matrix.shape[1]
        is_shared = term_ids < num_shared
        common_term_ids = term_ids[is_common]
        rare_matrix = (
            rare_counts.flatten().flatten().to_numpy().reshape(-1, len(themes)).T
        )
        post_indices = np.append(
            term_rows[is_common],
            row_indices.repeat(rare_counts.value_lengths().to_numpy()),
        )

        shared_lengths = np.bincount(post_indices, minlength=len(batch))
        shared_terms = pa.ListArray.from_arrays(
            np.append(0, shared_lengths.cumsum()), term_ids[is_shared]
        )
        columns = {"tweet_id": batch["tweet_id"], "terms": shared_terms}
        for i, theme in enumerate(themes):
            topic_probs = batch[theme].to_numpy()
            rate = (totals.terms[i] - topic_probs * doc_lengths + 1) / (
                sum(totals.terms) - doc_lengths + len(themes)
            )
            counts = np.append(common_matrix[i][common_term_ids], rare_matrix[i])
            lift = (counts - topic_probs[post_indices]) / rate[post_indices] + len(
                themes
            )
            log_prior = np.log(totals.weights[i] + 1)
            columns[theme] = (
                np.bincount(post_indices, np.log(lift), len(batch)) + log_prior
            )
        return pa.record_batch(columns).filter(shared_lengths > 0)

    schema = shares.select("tweet_id", "terms", *themes).schema
    return shares.mapInArrow(lambda batches: map(score_batch, batches), schema)


def _normalize_log_likelihoods(scores: DataFrame, themes: list[str]) -> DataFrame:
    """Apply softmax to convert each post's topic log-likelihoods into probabilities."""
    max_score = F.array_max(F.array(*themes))
    total = reduce(add, map(F.col, themes))
    unnormalized = scores.withColumns(
        {theme: F.exp(F.col(theme) - max_score) for theme in themes}
    )
    return unnormalized.withColumns({theme: F.col(theme) / total for theme in themes})


def _summarize_topics(
    shares: DataFrame,
    vocabulary: DataFrame,
    totals: Row,
    themes: list[str],
    num_top_terms: int,
) -> DataFrame:
    """Assign each post to its most likely topic, then rank topics by size with their top terms."""
    rates = [term_count / max(sum(totals.terms), 1) for term_count in totals.terms]
    prominence_scores = [
        F.expr(f"in_{theme} * ln((in_{theme} + 1) / (uses * {rate!r}D + 1))")
        for theme, rate in zip(themes, rates)
    ]
    term_counts = _count_terms_by_topic(shares, themes).join(vocabulary, "number")
    candidates = term_counts.select(
        "term", F.posexplode(F.array(*prominence_scores)).alias("theme", "prominence")
    )
    top_terms = (
        top_per_group(
            candidates, ["theme"], [F.desc("prominence"), "term"], num_top_terms
        )
        .groupBy("theme")
        .agg(F.expr("listagg(term, ' ') WITHIN GROUP (ORDER BY rank) AS leading_words"))
    )
    assigned_topic = (
        F.array_position(F.array(*themes), F.array_max(F.array(*themes))) - 1
    )
    topic_sizes = shares.groupBy(assigned_topic.alias("theme")).agg(
        F.count("*").alias("posts")
    )
    topic_rank = F.row_number().over(Window.orderBy(F.desc("posts"), "theme"))
    return topic_sizes.join(top_terms, "theme").select(
        topic_rank.alias("topic"), "leading_words", "posts"
    )
