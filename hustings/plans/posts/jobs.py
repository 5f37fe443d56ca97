"""Jobs that load matching posts into the warehouse and query the stored results."""

from datetime import date

from pyspark.sql import DataFrame

from hustings.functions.phrases import Phrases
from hustings.plans.contacts.jobs import HANDLE_TABLE, publish_handles
from hustings.plans.posts.search import (
    get_latest_posts,
    get_latest_posts_per_author,
    find_tracked_matches,
)
from hustings.plans.posts.terms import word_cloud
from hustings.settings import POSTS_PER_AUTHOR
from hustings.sources.warehouse import Warehouse

MATCH_TABLE = "keyword_posts"


def collect_matches(
    warehouse: Warehouse,
    posts: DataFrame,
    phrases: Phrases,
    since: date | None = None,
    table: str = MATCH_TABLE,
    posts_per_author: int = POSTS_PER_AUTHOR,
) -> DataFrame:
    """Overwrite ``table`` with the latest matching posts per published handle and return them."""
    matches = find_tracked_matches(posts, warehouse.read(HANDLE_TABLE), phrases, since)
    return warehouse.replace(
        table, get_latest_posts_per_author(matches, posts_per_author)
    )


def read_latest_posts(
    warehouse: Warehouse, table: str = MATCH_TABLE, limit: int = 10_000
) -> DataFrame:
    """Read the latest posts from a warehouse table."""
    return get_latest_posts(warehouse.read(table), limit)


def monitor_posts(
    warehouse: Warehouse,
    posts: DataFrame,
    social_handles: DataFrame,
    phrases: Phrases,
    since: date | None = None,
    table: str = MATCH_TABLE,
) -> DataFrame:
    """Publish the handles, store their matching posts and return a word cloud of those posts."""
    publish_handles(warehouse, social_handles)
    return word_cloud(collect_matches(warehouse, posts, phrases, since, table))
