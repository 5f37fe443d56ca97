"""A persistent positional inverted index for searching posts without a full scan.

Each posting records a word's file, row and position. A search reads only the postings for its own
words and selects candidate posts where they appear in the right order. Candidates are then fetched
and filtered with the same predicates as a full scan, so both return the same rows.
"""

import operator
from collections.abc import Sequence
from datetime import date
from functools import reduce
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, LongType, StringType

from hustings.functions.dates import utc_day, utc_midnight
from hustings.functions.phrases import (
    Phrases,
    case_folded_words,
    contains_phrase,
    distinct_phrases,
)
from hustings.operators.fetching import (
    ROW_ADDRESS_COLUMNS,
    fetch_by_address,
    with_row_address,
)
from hustings.operators.partitions import (
    get_max_partition_bytes,
    clone_session_with_smaller_tasks,
)
from hustings.operators.rows import union_all
from hustings.plans.posts.search_strings import (
    AuthorFilter,
    BooleanGroup,
    Phrase,
    Search,
    SinceFilter,
    Term,
    evaluate,
    parse_search,
    extract_search_terms,
)
from hustings.schemas import POSTS, build_struct
from hustings.session import temporary_settings
from hustings.sources.files import create_local_dataframe, write_parquet
from hustings.sources.filesystem import list_committed_directories
from hustings.sources.stored import ParquetTable

_POSTING_SCHEMA = build_struct(
    word=StringType(),
    day=DateType(),
    _file=LongType(),
    _row=LongType(),
    position=IntegerType(),
)
_RESULT_SCHEMA = "search_id int, tweet_id bigint, posted_at timestamp, author string"
# Each post is also indexed under an author token and a match-all token; neither can be a real word.
_AUTHOR_PREFIX = "@"
_MATCH_ALL_TOKEN = "*"
_SEARCHES_PER_PASS = 50
# A posting takes about 80 bytes during a sort, many times its size in a file or a shuffle.
_TASK_DIVISORS = {"scans": 16, "shuffles": 4}
# Lets Spark aggregate pre-sorted rows in a single pass instead of buffering and re-sorting them.
_SORT_AGGREGATE_SETTING = "spark.sql.execution.replaceHashWithSortAgg"


class PostIndex:
    """Posts and their inverted index under ``path``, with the postings bucketed by word."""

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        self.spark = spark
        self.path = path
        self._small_tasks = clone_session_with_smaller_tasks(spark, **_TASK_DIVISORS)
        self._small_tasks.conf.set(_SORT_AGGREGATE_SETTING, "true")
        layout = {
            "bucket_by": "word",
            "buckets": buckets,
            "order": ["day", *ROW_ADDRESS_COLUMNS],
        }
        self._postings = ParquetTable.with_schema(
            self._small_tasks, f"{path}/postings", _POSTING_SCHEMA, **layout
        )

    def add(self, posts: DataFrame) -> None:
        """Append posts to the index without deduplicating them or reading existing posts.

        Postings are written last and atomically, so a failed call adds nothing to the index.
        """
        folder = f"{self.path}/posts/{uuid4().hex}"
        partitioned_posts = posts.select(*POSTS.names).repartitionByRange(
            "posted_at", "tweet_id"
        )
        # Tasks read whole row groups, and a skewed bucket can only be split across those tasks.
        row_group_conf = {
            "parquet.block.size": get_max_partition_bytes(self._small_tasks)
        }
        with temporary_settings(posts.sparkSession, row_group_conf):
            write_parquet(partitioned_posts.sortWithinPartitions("posted_at"), folder)
        tokens = F.concat(
            F.array(F.lit(_MATCH_ALL_TOKEN), _author_token("user_name")),
            F.coalesce(case_folded_words("text"), F.array()),
        )
        stored_posts = _read_posts(self._small_tasks, [folder]).withColumn(
            "day", utc_day("posted_at")
        )
        self._postings.merge(
            stored_posts.select("*", F.posexplode(tokens).alias("position", "word"))
        )

    def matching(self, phrases: Phrases, since: date | None = None) -> DataFrame:
        """Return posts containing any of the phrases, optionally on or after a UTC date."""
        search = BooleanGroup(
            operator.or_, tuple(map(Phrase, distinct_phrases(phrases)))
        )
        search = (
            BooleanGroup(operator.and_, (search, SinceFilter(since)))
            if since
            else search
        )
        return self._matches({0: search}).select(*POSTS.names)

    def answer(self, search_strings: str | Sequence[str]) -> DataFrame:
        """Return one row per search and matching ``tweet_id``, numbering the searches from 1.

        ``posted_at`` is the earliest timestamp and ``author`` the minimum lowercased name among
        the matching rows for that ID. A malformed search string raises before any data is read.
        """
        queries = (
            [search_strings] if isinstance(search_strings, str) else search_strings
        )
        searches = list(enumerate(map(parse_search, queries), 1))
        if not searches:
            return create_local_dataframe(self.spark, _RESULT_SCHEMA)
        batch_starts = range(0, len(searches), _SEARCHES_PER_PASS)
        batch_results = [
            self._matches(dict(searches[start:][:_SEARCHES_PER_PASS]))
            for start in batch_starts
        ]
        grouped_posts = union_all(*batch_results).groupBy("search_id", "tweet_id")
        author = F.min(F.lower("user_name")).alias("author")
        return grouped_posts.agg(F.min("posted_at").alias("posted_at"), author)

    def _matches(self, searches: dict[int, Search]) -> DataFrame:
        """Return each stored row once per search it matches, labelled with the ``search_id``."""
        matched_search_ids = [
            F.when(evaluate(search, _term_predicate), search_id)
            for search_id, search in searches.items()
        ]

        def label_matches(posts: DataFrame) -> DataFrame:
            exploded = posts.withColumn(
                "search_id", F.explode(F.array(*matched_search_ids))
            )
            return exploded.where("search_id IS NOT NULL")

        candidates = self._candidates(list(searches.values()))
        stored_posts = _read_posts(
            self.spark, list_committed_directories(self.spark, f"{self.path}/posts/*")
        )
        return fetch_by_address(stored_posts, candidates, label_matches)

    def _candidates(self, searches: list[Search]) -> DataFrame:
        """Return the row addresses of posts that may match a search, using only the postings."""
        combined_search = BooleanGroup(operator.or_, tuple(searches))
        tokens_by_term = self._words_of(
            [
                term
                for term in extract_search_terms(combined_search)
                if type(term) is not SinceFilter
            ]
        )

        def matches_date(term: Term) -> Column:
            return (
                F.col("day") >= term.day if type(term) is SinceFilter else F.lit(True)
            )

        def matches_postings(term: Term) -> Column:
            if not tokens_by_term.get(term):
                return matches_date(term)
            start_positions = [
                _positions(token, -offset)
                for offset, token in enumerate(tokens_by_term[term])
            ]
            return F.size(reduce(F.array_intersect, start_positions)) > 0

        lookup_tokens = {
            token for tokens in tokens_by_term.values() for token in tokens
        }
        if evaluate(combined_search, lambda term: not tokens_by_term.get(term)):
            # Some searches, such as one for an emoji, can match posts with none of these tokens.
            lookup_tokens.add(_MATCH_ALL_TOKEN)
        return (
            self._postings.rows_for(
                create_local_dataframe(
                    self.spark, "word string", list(zip(lookup_tokens))
                )
            )
            .where(
                F.col("word").isin(sorted(lookup_tokens))
                & evaluate(combined_search, matches_date)
            )
            # A post's words are spread across files, so map-side aggregation would gain little.
            .repartition(*ROW_ADDRESS_COLUMNS)
            .sortWithinPartitions(*ROW_ADDRESS_COLUMNS, "day")
            .groupBy(*ROW_ADDRESS_COLUMNS, "day")
            .agg(F.collect_list(F.struct("word", "position")).alias("found"))
            .where(evaluate(combined_search, matches_postings))
        )

    def _words_of(self, terms: list[Phrase | AuthorFilter]) -> dict[Term, list[str]]:
        """Tokenize the terms in Spark, since Python's letter and case-folding rules may differ."""
        rows = [(term.text, type(term) is AuthorFilter) for term in terms]
        author_tokens = F.when(F.col("is_author"), F.array(_author_token("text")))
        tokenized = create_local_dataframe(
            self.spark, "text string, is_author boolean", rows
        ).select(author_tokens.otherwise(case_folded_words("text")))
        return {term: tokens for term, (tokens,) in zip(terms, tokenized.collect())}


def _read_posts(spark: SparkSession, folders: list[str]) -> DataFrame:
    # Spark's file names are unique, so addressing by name keeps the index valid if it is moved.
    return with_row_address(spark.read.schema(POSTS).parquet(*folders), "file_name")


def _author_token(name: str) -> Column:
    return F.concat(F.lit(_AUTHOR_PREFIX), F.lower(name))


def _positions(word: str, offset: int) -> Column:
    postings = F.filter("found", lambda posting: posting["word"] == word)
    return F.transform(postings, lambda posting: posting["position"] + offset)


def _term_predicate(term: Term) -> Column:
    match term:
        case Phrase(text):
            return contains_phrase("text", text)
        case AuthorFilter(name):
            return F.lower("user_name") == F.lower(F.lit(name))
        case SinceFilter(day):
            return F.col("posted_at") >= utc_midnight(day)
