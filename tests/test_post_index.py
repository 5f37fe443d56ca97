"""Tests for the inverted index against a full scan of the posts. All posts are synthetic."""

import shutil
from datetime import date

import pyarrow.parquet as pq
import pytest

from hustings import plain_sql, schemas
from hustings.cli import main
from hustings.plans.posts import index as indexes
from hustings.plans.posts.index import PostIndex
from hustings.plans.posts.search import matching, filter_posted_since
from hustings.plans.posts.search_strings import parse_search
from hustings.settings import SEARCH_PHRASES, SEARCH_SINCE
from hustings.sources.tables import Tables
from tests.support import (
    assert_matches_sql,
    assert_rows,
    parse_utc,
    failing,
    make_df,
    collect_tuples,
)

EDGE_CASE_TEXTS = [
    "İstanbul ISTANBUL",
    "ıstanbul",
    "STRAẞE",
    "strasse",
    "ΟΔΟΣ",
    "ᾳ ǰoy",
    "a b a b c",
]


def make_posts_df(spark, *texts: str | None):
    rows = [
        (n, parse_utc(f"{2020 + n}-01-01"), text, "Ann") for n, text in enumerate(texts)
    ]
    return make_df(spark, schemas.POSTS, rows)


@pytest.fixture(scope="module")
def indexed(spark, odd_dir, tmp_path_factory):
    """Return an index and its posts, added in two batches with a failed write in between."""
    first_batch = Tables(spark, odd_dir).posts
    second_batch = make_posts_df(spark, *EDGE_CASE_TEXTS)
    index = PostIndex(spark, str(tmp_path_factory.mktemp("index")))
    index.add(first_batch)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="planned failure"
    ):
        original_merge = index._postings.merge
        patch.setattr(index._postings, "merge", lambda df: original_merge(failing(df)))
        index.add(first_batch)
    PostIndex(spark, index.path, buckets=3).add(second_batch)
    return index, first_batch.union(second_batch)


@pytest.mark.parametrize(
    ("phrases", "since"),
    [
        (SEARCH_PHRASES, SEARCH_SINCE),
        (
            ["van's", "charge  point", "@bo", "4X4", "жук", "grid lock grid", "a b c"],
            None,
        ),
        (["istanbul", "straße", "οδοσ", "α", "ǰOY"], None),
        (["🚗", "&"], date(2023, 1, 1)),
    ],
    ids=["standing search", "punctuation", "case", "no words"],
)
def test_index_search_matches_full_scan(indexed, phrases, since):
    index, posts = indexed
    expected = collect_tuples(matching(filter_posted_since(posts, since), phrases))
    assert expected
    assert_rows(index.matching(phrases, since), expected)


def test_phrase_search_reads_only_relevant_postings_and_posts(
    spark, tmp_path, many_partitions
):
    index = PostIndex(spark, f"{tmp_path}/built", buckets=16)
    index.add(make_posts_df(spark, "a heat pump", *[f"filler{n}" for n in range(60)]))
    index.add(make_posts_df(spark, "pump heat", "heat the pump"))
    copy_dir = shutil.copytree(tmp_path / "built", tmp_path / "moved")
    num_corrupted = 0
    # Corrupt every file the search should skip, so that reading one would fail.
    for file in copy_dir.rglob("*.parquet"):
        values = {
            value
            for row in collect_tuples(pq.ParquetFile(file).read())
            for value in row
        }
        if not values & {"HEAT", "PUMP", "a heat pump"}:
            num_corrupted += bool(file.write_bytes(b"spoilt"))
    matches = PostIndex(spark, str(copy_dir)).matching("Heat Pump")
    assert num_corrupted > 15 and [post.text for post in matches.collect()] == [
        "a heat pump"
    ]


def test_hot_bucket_is_sorted_in_small_tasks_without_changing_session_config(
    spark, tmp_path, configure
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "512k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1m",
        }
    )
    day = parse_utc("2023-01-01")
    original_conf = spark.conf.getAll
    rows = [
        (n, day, " ".join(f"hot w{n * k}" for k in range(1, 6)), "Ann")
        for n in range(30_000)
    ]
    edge_cases = [
        (1, day, None, "Ann"),
        (1, day, "", None),
        *[(None, None, "hot w7", None)] * 2,
    ]
    posts = make_df(spark, schemas.POSTS, rows + edge_cases)
    index = PostIndex(spark, str(tmp_path), buckets=1)
    index.add(posts)
    # Each file contains the sorted output of one task.
    sizes = [
        pq.read_metadata(file).num_rows
        for file in tmp_path.glob("postings/*/*/*.parquet")
    ]
    assert max(sizes) < sum(sizes) / 8
    assert_rows(index.matching("hot w7"), collect_tuples(matching(posts, "hot w7")))
    assert spark.conf.getAll == original_conf


def test_search_sorts_postings_once_without_partial_aggregation(indexed, capsys):
    index, _ = indexed
    index._candidates([parse_search('"a b" OR from:ann')]).explain()
    plan = capsys.readouterr().out
    assert "partial_collect_list" not in plan and "ObjectHashAggregate" not in plan
    assert plan.count("Sort [") == 1


def test_search_query_syntax(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(indexes, "_SEARCHES_PER_PASS", 6)
    index = PostIndex(spark, str(tmp_path))
    assert index.answer("a").isEmpty() and index.answer([]).isEmpty()
    duplicate_id_rows = [
        (0, parse_utc("2019-01-01"), "b", "Zed"),
        (0, parse_utc("2020-06-01"), "b a", "ABE"),
    ]
    posts = make_posts_df(spark, "a b", "a c", "c or d", None)
    index.add(posts.union(make_df(spark, schemas.POSTS, duplicate_id_rows)))
    expected = {
        "a b": [0],
        "a b OR c": [0, 1],
        "(a b) OR c": [0, 1, 2],
        "c or": [2],
        '"OR" OR "b  a"': [2],
        "since:2022-01-01": [2, 3],
        "from:aNN since:2023-01-01": [3],
        "since:2023-01-01 OR (from:zed b)": [0, 3],
        "from:zed a": [],
    }
    results = index.answer(list(expected))
    pairs = [
        (search_id, tweet_id)
        for search_id, ids in enumerate(expected.values(), 1)
        for tweet_id in ids
    ]
    assert_rows(results.select("search_id", "tweet_id"), pairs)
    assert_rows(
        results.where("search_id = 1"), [(1, 0, parse_utc("2020-01-01"), "abe")]
    )


@pytest.mark.parametrize(
    "text",
    [
        "",
        " ",
        "(a",
        "a)",
        "()",
        "OR a",
        "a OR",
        "a OR OR b",
        '"a',
        '""',
        'a"b"',
        '"a"b',
        "from:",
    ]
    + ["since:2023-02-30", "since:20230101", "since:yesterday"],
)
def test_malformed_search_raises(text):
    with pytest.raises(ValueError, match="malformed search"):
        parse_search(text)


def test_cli_indexes_searches_and_monitors_posts(spark, odd_dir, tmp_path):
    data_args = ["--data", odd_dir]
    index_args = ["--index", f"{tmp_path}/index"]
    main(["index-posts", *data_args, *index_args])
    main(["search-posts", "from:GUS", *index_args, "--output", f"{tmp_path}/found"])
    assert_rows(
        spark.read.parquet(f"{tmp_path}/found").select("author").distinct(), [("gus",)]
    )
    main(["monitor-posts", *data_args, *index_args, "--warehouse", "indexed"])
    stored_df = spark.table("indexed.keyword_posts")
    assert_matches_sql(stored_df, odd_dir, plain_sql.load_statement("keyword_posts"))
