"""Tests for keeping wide rows out of shuffles with row-address lookups and Bloom filters."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hustings import plain_sql, schemas
from hustings.operators.bloom import BloomFilter
from hustings.operators.fetching import fetch_by_address, with_row_address
from hustings.operators.joins import bloom_semi_join, bloom_anti_join
from hustings.plans.members import queries
from hustings.plans.members.responses import get_latest_responses
from hustings.plans.posts.authors import filter_posts_by_handles
from hustings.sources.scratch import materialize
from hustings.sources.tables import Tables
from tests import legislature
from tests.support import assert_matches_sql, assert_rows, make_df


def shuffles(df: DataFrame) -> list[tuple[list[str], int]]:
    """Execute a DataFrame and return the string columns and row count of each shuffle."""
    df.collect()
    exchanges = []
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName() == "Exchange":
            row_count = node.metrics().apply("shuffleRecordsWritten").value()
            exchanges.append(
                (re.findall(r"(\w+):string", node.schema().catalogString()), row_count)
            )
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        stack += [node.children().apply(n) for n in range(node.children().size())]
    return exchanges


@pytest.mark.parametrize("broadcast", ["10m", "-1"])
def test_parses_only_latest_requested_bodies_without_shuffling_them(
    spark, tables_of, configure, broadcast
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast})
    fetches = [("member", 1, "outdated")] * 50 + [
        ("member", 1, "one"),
        ("member", 2, "two"),
    ]
    fetches += [
        ("member", 2, "failed", 503),
        ("member", 3, "unwanted"),
        ("contact", 1, "other"),
    ]
    response_log = legislature.make_response_log(
        *(legislature.make_response(*args) for args in fetches)
    )
    request_keys = make_df(
        spark, "request_key string", [("1",), ("2",), ("2",), ("4",), (None,)]
    )
    parse_expr = F.expr(
        "if(body IN ('one', 'two'), upper(body), raise_error('parsed ' || body))"
    )
    stored_df = Tables(spark, tables_of(responses=response_log)).responses
    for responses in (stored_df, make_df(spark, schemas.RESPONSES, response_log)):
        latest_df = get_latest_responses(
            responses, "member", parse_expr, request_keys
        ).where("value != ''")
        assert_rows(latest_df, [("1", "ONE"), ("2", "TWO")])
        shuffled_columns = {
            column for columns, _ in shuffles(latest_df) for column in columns
        }
        assert shuffled_columns == (set() if broadcast == "-1" else {"request_key"})


@pytest.mark.parametrize(
    "name", ["member_contacts", "member_job_requests", "mp_overview"]
)
def test_queries_match_sql_with_bitmap_encoded_row_addresses(
    spark, odd_dir, configure, name
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert_matches_sql(
        getattr(queries, name)(spark, odd_dir), odd_dir, plain_sql.load_statement(name)
    )


@pytest.mark.parametrize("max_blocks", [2, 100])
def test_batched_fetch_returns_requested_rows_and_prunes_files(
    spark, tmp_path, configure, max_blocks
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    spark.range(0, 210_000, 1, 3).write.parquet(f"{tmp_path}/numbers")
    source_df = with_row_address(spark.read.parquet(f"{tmp_path}/numbers"))
    ids = [0, 7, 8, 32_767, 32_768, 69_999, 70_000, 139_999]
    requested_df = materialize(source_df.where(F.col("id").isin(ids)))
    # Corrupt the last file so that opening it would fail.
    max(tmp_path.glob("numbers/*.parquet")).write_bytes(b"spoilt")
    result = fetch_by_address(
        source_df,
        requested_df.union(requested_df),
        lambda df: df.select("id"),
        max_blocks,
    )
    assert_rows(result, zip(ids))
    assert_rows(fetch_by_address(source_df, requested_df.limit(0), lambda df: df), [])


def test_posts_by_untracked_authors_are_filtered_before_shuffle(spark, many_partitions):
    posts = spark.range(60_000).selectExpr(
        "'A' || id % 30000 AS user_name", "string(id) AS text"
    )
    handles = spark.range(0, 30_000, 10).selectExpr("'a' || id AS handle")
    tracked_posts = filter_posts_by_handles(posts, handles)
    assert tracked_posts.count() == 6_000
    (shuffled_count,) = [
        count for columns, count in shuffles(tracked_posts) if "text" in columns
    ]
    assert 6_000 <= shuffled_count < 6_000 + 54_000 / 200


def test_bloom_joins_are_exact_for_null_duplicate_and_mixed_type_keys(
    spark, many_partitions
):
    df = make_df(
        spark, "a int, b string", [(1, "x"), (1, "x"), (1, "y"), (2, None), (None, "x")]
    )
    keys = make_df(
        spark, "a bigint, b string", [(1, "x"), (1, "x"), (2, None), (None, "x")]
    )
    assert_rows(bloom_semi_join(df, keys, "a", "b"), [(1, "x"), (1, "x")])
    assert_rows(bloom_anti_join(df, keys, "a", "b"), [(1, "y"), (2, None), (None, "x")])


def test_undersized_bloom_filter_has_false_positives_but_no_false_negatives(spark):
    df = spark.range(20_000)
    keys = spark.range(0, 20_000, 10)
    bloom_filter = BloomFilter(keys, 2_000, max_bytes=1_024)
    candidates = bloom_filter.passing(df)
    assert candidates.where("id % 10 = 0").count() == 2_000 < candidates.count() / 2
    assert candidates.count() + bloom_filter.failing(df).count() == 20_000
