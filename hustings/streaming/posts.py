"""Streaming jobs for collected posts. Late-arriving posts are still deduplicated and counted."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, LongType, StringType, TimestampType

from hustings.functions.dates import utc_day
from hustings.functions.phrases import Phrases
from hustings.operators.rows import union_all
from hustings.plans.posts.archive import append_missing_posts
from hustings.plans.posts.search import (
    matching,
    find_phrase_occurrences,
    find_tracked_matches,
)
from hustings.plans.posts.terms import explode_terms
from hustings.schemas import build_struct
from hustings.settings import STOPWORDS
from hustings.sources.stored import StoredTable
from hustings.streaming.runner import StreamConfig, deduplicate_stream

PHRASE_COUNT_KEY = ["post_day", "phrase"]
PHRASE_COUNT_SCHEMA = build_struct(
    post_day=DateType(),
    phrase=StringType(),
    matching_posts=LongType(),
    last_post_at=TimestampType(),
)
TERM_COUNT_KEY = ["term"]
TERM_COUNT_SCHEMA = build_struct(term=StringType(), n=LongType())


def collect_matches(
    posts: DataFrame,
    social_handles: DataFrame,
    archive: StoredTable,
    config: StreamConfig,
    phrases: Phrases,
    since: date | None = None,
) -> StreamingQuery:
    """Append each matching post by a tracked author to ``archive`` exactly once.

    Posts are deduplicated against the archive, so the stream itself is stateless.
    """

    def append_batch(batch_df: DataFrame) -> None:
        append_missing_posts(
            archive, find_tracked_matches(batch_df, social_handles, phrases, since)
        )

    return config.for_each_batch(posts, append_batch)


def maintain_phrase_counts(
    posts: DataFrame, counts: StoredTable, config: StreamConfig, phrases: Phrases
) -> StreamingQuery:
    """Upsert the post count and latest post timestamp per UTC day and phrase."""
    matches = find_phrase_occurrences(posts, phrases).withColumn(
        "post_day", utc_day("posted_at")
    )
    # A duplicate id with a later timestamp is not recounted, but can still advance last_post_at.
    distinct_ids = deduplicate_stream(matches.select(*PHRASE_COUNT_KEY, "tweet_id"))
    totals = (
        union_all(distinct_ids, matches.select(*PHRASE_COUNT_KEY, "posted_at"))
        .groupBy(*PHRASE_COUNT_KEY)
        .agg(
            F.count("tweet_id").alias("matching_posts"),
            F.max("posted_at").alias("last_post_at"),
        )
    )
    return config.for_each_batch(totals, counts.merge)


def maintain_term_counts(
    posts: DataFrame,
    counts: StoredTable,
    config: StreamConfig,
    phrases: Phrases,
    stopwords: Sequence[str] = STOPWORDS,
) -> StreamingQuery:
    """Upsert term counts across the distinct posts that match a phrase."""
    distinct_posts = deduplicate_stream(matching(posts, phrases), by_digest=True)
    occurrences = explode_terms(distinct_posts, stopwords)
    totals = occurrences.groupBy(*TERM_COUNT_KEY).agg(F.count("*").alias("n"))
    return config.for_each_batch(totals, counts.merge)
