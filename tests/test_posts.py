"""Tests for post search, archiving and term counts, using handwritten cases."""

from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest

from hustings import schemas
from hustings.plans.contacts.jobs import publish_handles
from hustings.plans.posts import archive, jobs, terms
from hustings.sources.stored import ParquetTable
from hustings.sources.warehouse import Warehouse
from tests.support import assert_rows, parse_utc, failing, make_df, write_table

NOON = parse_utc("2023-05-01 12:00")


def texts(spark, *post_texts: str):
    return make_df(
        spark,
        schemas.POSTS,
        [(n, NOON, text, "ann") for n, text in enumerate(post_texts)],
    )


def test_stores_latest_301_distinct_matches_per_author(spark):
    rows = [
        (
            n,
            NOON + timedelta(seconds=n // 2),
            "heat pump &amp; more",
            ["ann", "ANN"][n % 2],
        )
        for n in range(305)
    ]
    other_rows = [
        (900, NOON, "heat pump", "cy"),
        (901, parse_utc("2023-04-30 23:59"), "heat pump", "bo"),
    ]
    posts = make_df(spark, schemas.POSTS, rows * 2 + other_rows)
    warehouse = Warehouse.temporary(spark)
    publish_handles(
        warehouse,
        make_df(spark, schemas.SOCIAL_HANDLES, [(1, " A nn"), (2, "ann"), (3, "bo")]),
    )

    jobs.collect_matches(
        warehouse, posts, "Heat Pump", since=date(2023, 5, 1), table="pumps"
    )
    stored_df = warehouse.read("pumps").select("tweet_id", "text")
    assert_rows(stored_df, [(n, "heat pump & more") for n in range(4, 305)])
    assert_rows(
        jobs.read_latest_posts(warehouse, "pumps", limit=2).select("tweet_id"),
        [(304,), (303,)],
    )
    assert (
        jobs.collect_matches(warehouse, posts, "heat pump", table="pumps").count()
        == 302
    )


def test_merge_harvest_is_idempotent_and_resolves_columns_by_name(spark, tmp_path):
    table = ParquetTable.with_schema(
        spark, str(tmp_path), archive.HARVEST_ARCHIVE_SCHEMA
    )
    first_df = texts(spark, "a &amp;amp; b", None)
    second_df = texts(spark, "a &amp;amp; b", None, "").select(
        *reversed(schemas.POSTS.names)
    )
    archive.merge_harvest(table, first_df.union(first_df), 1)
    with pytest.raises(Exception, match="planned failure"):
        archive.merge_harvest(table, failing(second_df), 2)
    for batch_df in (second_df, second_df, texts(spark)):
        archive.merge_harvest(table, batch_df, 2)
    assert_rows(
        table.read().select("text", "first_harvest"),
        [("a &amp; b", 1), (None, 1), ("", 2)],
    )


def test_initial_load_skips_materialization(spark, tmp_path, monkeypatch):
    for name in ("materialize_with", "materialize_counted"):
        monkeypatch.setattr(
            archive, name, lambda *_: pytest.fail("the harvest was copied")
        )
    table = archive.open_archive(spark, str(tmp_path), archive.HARVEST_ARCHIVE_SCHEMA)
    archive.merge_harvest(table, texts(spark, "a &amp; b", None), 1)
    assert_rows(table.read().select("text", "first_harvest"), [("a & b", 1), (None, 1)])


def test_archive_merge_scans_input_once(spark, tmp_path):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    posts = texts(spark, *"abcde").mapInArrow(count_rows, schemas.POSTS)
    archive.open_archive(spark, str(tmp_path)).merge(posts)
    assert rows_read.value == 5


def test_large_month_partition_is_split_into_sorted_files(spark, tmp_path, configure):
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k"})
    for part in range(8):
        rows = [
            (n, NOON - timedelta(seconds=n), "a", "ann") for n in range(part, 40_000, 8)
        ]
        write_table(tmp_path / f"harvest/{part}.parquet", schemas.POSTS, rows)
    configure({"spark.sql.files.minPartitionNum": "8"})
    table = archive.open_archive(spark, f"{tmp_path}/archive")
    table.merge(spark.read.parquet(f"{tmp_path}/harvest"))
    files = tmp_path.glob("archive/*/_period=2023-05-01/*.parquet")
    times_by_file = [
        pq.ParquetFile(file).read()["posted_at"].to_pylist() for file in files
    ]
    assert (
        sum(map(len, times_by_file)) == 40_000
        and max(map(len, times_by_file)) <= 10_000
    )
    assert all(times == sorted(times) for times in times_by_file)


def test_archive_is_sorted_with_half_the_advisory_partition_size(
    spark, tmp_path, configure
):
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "512k"})
    posts = spark.range(40_000, numPartitions=40).selectExpr(
        "id AS tweet_id",
        "timestamp_seconds(id) AS posted_at",
        "sha2(string(id), 256) AS text",
        "'ann' AS user_name",
    )
    baseline_rdd = posts.hint("rebalance", "user_name").rdd
    original_conf = spark.conf.getAll
    archive.open_archive(spark, str(tmp_path)).merge(posts)
    assert (
        len(list(tmp_path.rglob("*.parquet"))) > 1.5 * baseline_rdd.getNumPartitions()
    )
    assert spark.conf.getAll == original_conf


def test_merge_harvest_deduplicates_edge_case_rows(spark, tmp_path):
    table = archive.open_archive(spark, str(tmp_path), archive.HARVEST_ARCHIVE_SCHEMA)
    # Synthetic edge cases: a duplicate ID; null IDs, texts and names; pre-1970 and null timestamps.
    first_rows = [
        (1, NOON, "a", "ann"),
        (1, NOON, "", "ann"),
        (None, parse_utc("1969-12-31"), None, None),
    ]
    undated_row = (2, None, "b", "bo")
    new_row = (1, NOON, None, "ann")
    for rows in ([], [undated_row]):
        archive.merge_harvest(table, make_df(spark, schemas.POSTS, rows), 0)
    assert not list(tmp_path.iterdir())
    for batch_id, rows in enumerate(
        [first_rows * 2 + [undated_row], first_rows + [new_row] * 2, [new_row]], 1
    ):
        archive.merge_harvest(table, make_df(spark, schemas.POSTS, rows), batch_id)
    assert_rows(
        table.read(),
        [(*row, 1) for row in (*first_rows, undated_row)] + [(*new_row, 2)],
    )
    assert len(list(tmp_path.iterdir())) == 2


def test_plurals_are_merged_only_when_singular_exists(spark):
    counts = [("van", 1), ("vans", 2), ("vanss", 4), ("bus", 8)]
    counts += [("glas", 16), ("glass", 32), ("s", 64)]
    assert_rows(
        terms.merge_plurals(make_df(spark, "term string, n bigint", counts)),
        [("van", 3, 2), *[(term, n, 0) for term, n in counts[2:]]],
    )


def test_word_cloud_reassigns_word_counts_to_collocations(spark):
    filler = [f"w{n}" for n in range(200)]
    posts = texts(spark, *["Grid, lock"] * 10, "grid of lock", "grids", *filler)
    assert_rows(
        terms.word_cloud(posts, size=3),
        [("grid lock", 10, 1.0), ("grid", 2, 0.2), ("lock", 1, 0.1)],
    )


def test_single_repeated_word_is_not_a_collocation(spark):
    counts, collocations = terms.count_terms_and_collocations(texts(spark, "go " * 50))
    assert_rows(counts, [("go", 50)])
    assert collocations.isEmpty()


def test_term_counts_do_not_truncate_long_text(spark):
    counts = terms.count_terms_and_posts(
        texts(spark, "go on " * 100_000 + "end", "end")
    )
    assert_rows(counts, [("go", 100_000, 1), ("end", 2, 2)])
