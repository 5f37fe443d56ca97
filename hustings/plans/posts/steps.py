"""Individual post monitoring steps, for debugging why a post or term was included or excluded."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hustings.functions import words
from hustings.operators import columns, rows, sequences
from hustings.plans.posts import authors, search, terms
from hustings.settings import SEARCH_PHRASES, SEARCH_SINCE
from hustings.sources.tables import Tables

# Column headers used in spreadsheet exports of collected posts.
EXPORT_COLUMN_NAMES = {
    "posted_at": "datetime",
    "tweet_id": "tweetID",
    "text": "text",
    "user_name": "userName",
}


def phrase_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the posts that contain a search phrase, regardless of author."""
    return search.matching(Tables(spark, data_dir).posts, SEARCH_PHRASES)


def since_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the posts made on or after the search start date."""
    return search.filter_posted_since(Tables(spark, data_dir).posts, SEARCH_SINCE)


def posts_by_handles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the posts by tracked authors, regardless of content."""
    tables = Tables(spark, data_dir)
    tracked_handles = authors.get_handle_owners(tables.social_handles)
    return authors.filter_posts_by_handles(tables.posts, tracked_handles).drop("handle")


def union_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct posts that contain a search phrase or are by a tracked author."""
    return rows.union_distinct(
        phrase_filter(spark, data_dir), posts_by_handles(spark, data_dir)
    )


def unescape_ampersand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all posts with ampersands unescaped, as they are stored after collection."""
    return search.unescape_ampersands(Tables(spark, data_dir).posts)


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated post rows used as input to the term counts."""
    return Tables(spark, data_dir).posts.distinct()


def duplicate_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shape of the posts table before and after deduplication."""
    return rows.summarize_duplicates(Tables(spark, data_dir).posts)


def cap_per_author(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each author's latest posts, up to the per-author search limit."""
    return search.get_latest_posts_per_author(distinct_rows(spark, data_dir))


def surrogate_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign sequential IDs to the distinct posts, latest first."""
    return sequences.number_rows(
        distinct_rows(spark, data_dir), search.latest_first_order()
    )


def limit_rows(spark: SparkSession, data_dir: str, limit: int = 30) -> DataFrame:
    """Preview the latest rows of the posts table."""
    return (
        Tables(spark, data_dir).posts.orderBy(*search.latest_first_order()).limit(limit)
    )


def project_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all posts with their columns renamed for spreadsheet export."""
    return columns.project_rename(Tables(spark, data_dir).posts, EXPORT_COLUMN_NAMES)


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's terms in order as a space-separated string."""
    joined_terms = F.array_join(words.tokenize("text"), " ").alias("terms")
    return Tables(spark, data_dir).posts.select("tweet_id", joined_terms)


def top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weights for the most frequent terms in distinct posts containing a search phrase."""
    return terms.get_top_weighted_terms(
        terms.count_terms(phrase_filter(spark, data_dir).distinct())
    )
