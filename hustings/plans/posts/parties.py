"""Predict MPs' parties from their posts using a DataFrame-based naive Bayes model."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hustings.operators.counting import count_ids_by_bucket, sum_bucket_counts
from hustings.operators.joins import skew_join
from hustings.plans.members.directory import with_party
from hustings.plans.members.roster import get_lowest_member_numbers
from hustings.plans.posts.authors import get_handle_owners, filter_posts_by_handles
from hustings.plans.posts.terms import explode_terms
from hustings.sources.scratch import materialize, materialize_with

log = logging.getLogger(__name__)


def label_mps(
    members: DataFrame, responses: DataFrame, hold_out_every: int
) -> DataFrame:
    """Label each contact with its lowest member number's ``party_id`` and a ``held_out`` flag."""
    mps = with_party(get_lowest_member_numbers(members), responses).where(
        "party.id IS NOT NULL"
    )
    held_out = F.col("member_number") % hold_out_every == 0
    return mps.select(
        "entity_id", F.col("party.id").alias("party_id"), held_out.alias("held_out")
    )


def classify_parties(
    posts: DataFrame, social_handles: DataFrame, mps: DataFrame, smoothing: float = 1000
) -> tuple[DataFrame, float | None]:
    """Predict the party of each MP from ``label_mps`` who has at least one post.

    Each party's term frequencies are estimated from the training MPs and smoothed with
    ``smoothing`` pseudo-counts from the all-party distribution. Returns the predictions and their
    accuracy on the held-out MPs, which is ``None`` if there are no such MPs.
    """
    owners = materialize(skew_join(get_handle_owners(social_handles), mps, "entity_id"))
    mp_posts = filter_posts_by_handles(posts.where("text IS NOT NULL"), owners)
    mp_posts = materialize(mp_posts.select("handle", "tweet_id", "text").distinct())

    bucket_counts = count_ids_by_bucket(
        mp_posts, "tweet_id", ["handle"], post_count=F.lit(True)
    )
    posting_mps = sum_bucket_counts(
        skew_join(owners, bucket_counts, "handle"), mps.columns, "post_count"
    )

    term_counts = materialize(explode_terms(mp_posts).groupBy("handle", "term").count())
    train_labels = owners.where("NOT held_out").select("handle", "party_id").distinct()
    log_likelihoods = _compute_party_log_likelihoods(
        term_counts, train_labels, smoothing
    )
    most_likely_parties = (
        skew_join(owners.select("handle", "entity_id"), log_likelihoods, "handle")
        .groupBy("entity_id", "party_id")
        .agg(F.sum("evidence").alias("evidence"))
        .groupBy("entity_id")
        .agg(F.expr("max(struct(evidence, party_id)).party_id AS likeliest"))
    )
    classified_mps, most_common_party = materialize_with(
        posting_mps.join(most_likely_parties, "entity_id", "left"),
        F.mode(F.when(~F.col("held_out"), F.col("party_id")), deterministic=True),
    )
    predicted_party = F.coalesce("likeliest", F.lit(most_common_party)).alias(
        "predicted_party_id"
    )
    predictions = classified_mps.select(
        "entity_id", "party_id", "post_count", "held_out", predicted_party
    )

    accuracy_expr = "avg(int(party_id <=> predicted_party_id))"
    (accuracy,) = predictions.where("held_out").selectExpr(accuracy_expr).first()
    log.info("accuracy on held-out MPs: %s", accuracy)
    return predictions, accuracy


def _compute_party_log_likelihoods(
    term_counts: DataFrame, train_labels: DataFrame, smoothing: float
) -> DataFrame:
    """Compute each handle's log-likelihood per party, relative to the all-party distribution.

    All terms that a party never used incur the same penalty, so the join only needs rows for
    the terms it did use.
    """
    terms_by_party = skew_join(term_counts, train_labels, "handle").groupBy(
        "party_id", "term"
    )
    party_term_counts, total = materialize_with(
        terms_by_party.agg(F.sum("count").alias("n")), F.sum("n")
    )
    pseudo_counts = party_term_counts.groupBy("term").agg(
        (F.sum("n") / (total or 1) * smoothing).alias("expected")
    )
    weights = party_term_counts.join(pseudo_counts, "term").selectExpr(
        "term", "party_id", "log1p(n / expected) AS weight"
    )
    token_penalties = party_term_counts.groupBy("party_id").agg(
        F.log1p(F.sum("n") / smoothing).alias("cost")
    )
    token_totals = (
        skew_join(term_counts, pseudo_counts, "term", "left_semi")
        .groupBy("handle")
        .agg(F.sum("count").alias("words"))
    )
    weighted_sums = (
        skew_join(term_counts, weights, "term")
        .groupBy("handle", "party_id")
        .agg(F.expr("sum(count * weight) AS gain"))
    )
    return skew_join(
        weighted_sums.join(token_totals, "handle"), token_penalties, "party_id"
    ).selectExpr("handle", "party_id", "gain - words * cost AS evidence")
