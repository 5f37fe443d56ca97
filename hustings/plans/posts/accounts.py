"""Identify candidate accounts to track and report on the activity of tracked accounts."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hustings.functions.dates import utc_day_number, utc_midnight
from hustings.functions.phrases import Phrases
from hustings.functions.text import bare_handle
from hustings.operators.graphs import page_rank
from hustings.plans.posts.authors import (
    get_handle_owners,
    filter_posts_by_handles,
    with_handle,
)
from hustings.plans.posts.search import matching

_MENTION_PATTERN = r"@(?<![A-Za-z0-9_]@)([A-Za-z0-9_]+)"


def summarize_handle_activity(
    social_handles: DataFrame, posts: DataFrame, quiet_before: date
) -> DataFrame:
    """Aggregate posts per tracked handle and classify it as ``active``, ``quiet`` or ``never``."""
    tracked = (
        get_handle_owners(social_handles)
        .groupBy("handle")
        .agg(F.count("*").alias("holders"))
    )
    post_stats = (
        filter_posts_by_handles(posts, tracked)
        .groupBy("handle")
        .agg(
            F.count_distinct("tweet_id").alias("post_count"),
            F.count_distinct(utc_day_number("posted_at")).alias("active_days"),
            F.min("posted_at").alias("first_post_at"),
            F.max("posted_at").alias("last_post_at"),
        )
    )
    activity = (
        F.when(F.isnull("last_post_at"), "never")
        .when(F.col("last_post_at") < utc_midnight(quiet_before), "quiet")
        .otherwise("active")
    )
    return (
        tracked.join(post_stats, "handle", "left")
        .fillna(0)
        .withColumn("activity", activity)
    )


def rank_untracked_authors(
    posts: DataFrame, social_handles: DataFrame, phrases: Phrases, limit: int = 100
) -> DataFrame:
    """Rank untracked authors by number of matching posts.

    ``likely_contact_id`` is a contact whose stored handle matches the author's apart from an ``@``.
    """
    handle_owners = get_handle_owners(social_handles)
    author_stats = (
        with_handle(matching(posts, phrases))
        .groupBy("handle")
        .agg(
            F.count_distinct("tweet_id").alias("matching_posts"),
            F.max("posted_at").alias("last_match_at"),
        )
    )
    likely_contacts = (
        handle_owners.where(
            F.col("handle").contains("@") & (bare_handle("handle") != "")
        )
        .groupBy(bare_handle("handle").alias("handle"))
        .agg(F.min("entity_id").alias("likely_contact_id"))
    )
    return (
        author_stats.join(
            handle_owners.select("handle").distinct(), "handle", "left_anti"
        )
        .join(likely_contacts, "handle", "left")
        .withColumnRenamed("handle", "author")
        .orderBy(F.desc("matching_posts"), "author")
        .limit(limit)
    )


def build_mention_edges(posts: DataFrame) -> DataFrame:
    """Return distinct author (``source``) to mention (``target``) edges, excluding self-loops."""
    mentioned = F.explode(F.regexp_extract_all("text", F.lit(_MENTION_PATTERN))).alias(
        "mentioned"
    )
    return (
        posts.select("user_name", mentioned)
        .selectExpr("lower(user_name) AS source", "lower(mentioned) AS target")
        .where("source != target")
        .distinct()
    )


def score_influence(posts: DataFrame, social_handles: DataFrame) -> DataFrame:
    """Compute PageRank for each account in the mention graph and flag tracked accounts."""
    tracked = (
        get_handle_owners(social_handles)
        .selectExpr("handle", "true AS is_tracked")
        .distinct()
    )
    return (
        page_rank(build_mention_edges(posts))
        .selectExpr("node AS handle", "score", "in_degree AS mentioned_by")
        .join(tracked, "handle", "left")
        .fillna({"is_tracked": False})
    )
