"""Searching posts for phrases."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hustings.functions.dates import utc_midnight
from hustings.functions.phrases import (
    Phrases,
    contains_phrase,
    find_phrase_matches,
    phrases_for_match,
)
from hustings.functions.text import unescape_ampersand
from hustings.operators.ranking import top_per_group
from hustings.plans.posts.authors import (
    get_handle_owners,
    filter_posts_by_handles,
    with_handle,
)
from hustings.settings import POSTS_PER_AUTHOR


def matching(posts: DataFrame, phrases: Phrases) -> DataFrame:
    """Keep the posts that hold any of the phrases."""
    return posts.where(contains_phrase("text", phrases))


def filter_posted_since(posts: DataFrame, since: date | None) -> DataFrame:
    """Keep the posts from the start of a UTC day on, or all if no day is given."""
    return posts.where(F.col("posted_at") >= utc_midnight(since)) if since else posts


def unescape_ampersands(posts: DataFrame) -> DataFrame:
    """Turn the ``&amp;`` in freshly collected texts into ``&``."""
    return posts.withColumn("text", unescape_ampersand("text"))


def find_phrase_occurrences(posts: DataFrame, phrases: Phrases) -> DataFrame:
    """Give a row per occurrence of a ``phrase`` in a post, without the text."""
    return (
        posts.withColumn("hit", F.explode(find_phrase_matches("text", phrases)))
        .withColumn("phrase", F.explode(phrases_for_match(F.col("hit"), phrases)))
        .where("phrase IS NOT NULL")
        .drop("text", "hit")
    )


def find_tracked_matches(
    posts: DataFrame,
    social_handles: DataFrame,
    phrases: Phrases,
    since: date | None = None,
) -> DataFrame:
    """Give each different post in which a tracked author uses a phrase, with its text unescaped."""
    hits = filter_posts_by_handles(
        matching(filter_posted_since(posts, since), phrases),
        get_handle_owners(social_handles),
    )
    return unescape_ampersands(hits.drop("handle")).distinct()


def latest_first_order() -> list[Column]:
    """Order posts from the newest down, in a way that only identical rows tie."""
    return [
        F.desc("posted_at"),
        F.desc("tweet_id"),
        F.asc_nulls_last("text"),
        F.asc("user_name"),
    ]


def get_latest_posts(posts: DataFrame, limit: int) -> DataFrame:
    """Keep the newest posts.

    A plain top-k gathers ``limit`` candidates from every input file in one place. Hourly counts
    show beforehand how far back to go, so older files are skipped altogether.
    """
    hours = posts.groupBy(
        F.expr("floor(unix_seconds(posted_at) / 3600) * 3600 AS hour")
    ).count()
    covered = 0
    for hour, count in hours.orderBy(F.desc("hour")).take(limit):
        covered += count
        if covered >= limit:
            posts = posts.where(F.col("posted_at") >= F.timestamp_seconds(F.lit(hour)))
            break
    return posts.hint("rebalance").orderBy(*latest_first_order()).limit(limit)


def get_latest_posts_per_author(
    posts: DataFrame, limit: int = POSTS_PER_AUTHOR
) -> DataFrame:
    """Keep each author's newest posts, however the author's name is capitalised."""
    ranked = top_per_group(with_handle(posts), ["handle"], latest_first_order(), limit)
    return ranked.select(*posts.columns)
