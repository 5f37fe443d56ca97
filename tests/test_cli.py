"""Tests for the CLI, run in the test Spark session."""

import pytest

from hustings import plain_sql
from hustings.cli import main
from hustings.sources.stored import ParquetTable
from hustings.sources.tables import Tables
from hustings.streaming import capacity
from tests import legislature
from tests.support import assert_matches_sql, assert_rows, parse_utc, make_df

pytestmark = pytest.mark.usefixtures("spark")


def test_query_accepts_parameters_as_options(spark, tables_of, tmp_path):
    input_dir = tables_of(
        social_handles=[(1, "ann")],
        posts=[(n, parse_utc(f"{2018 + n}-01-01"), "heat pump", "ann") for n in (1, 2)],
    )
    options = ["--phrases", "solar", "heat pump", "--since", "2020-01-01"]
    main(
        [
            "query",
            "keyword_posts",
            "--data",
            input_dir,
            "--output",
            f"{tmp_path}/out",
            *options,
        ]
    )
    assert_rows(spark.read.parquet(f"{tmp_path}/out").select("tweet_id"), [(2,)])


@pytest.mark.parametrize(
    ("command", "table", "result"),
    [
        ("sync-warehouse", "tag_info", "tag_extract"),
        ("monitor-posts", "word_cloud", "keyword_word_cloud"),
        ("publish-members", "job_history", "job_history"),
    ],
)
def test_command_publishes_to_warehouse(
    spark, odd_dir, tmp_path, command, table, result
):
    options = ["--output", f"{tmp_path}/files"] if command == "publish-members" else []
    main(
        [
            command,
            "--data",
            odd_dir,
            "--warehouse",
            "shared",
            "--location",
            str(tmp_path),
            *options,
        ]
    )
    assert_matches_sql(
        spark.table(f"shared.{table}"), odd_dir, plain_sql.load_statement(result)
    )


def test_sync_warehouse_preserves_extra_handle_columns(spark, tables_of, tmp_path):
    input_dir = tables_of()
    handles_df = make_df(
        spark, "id int, twitter_handle_9 string, entity_id int", [(5, "a nn", 7)]
    )
    Tables(spark, input_dir).write("social_handles", handles_df, "overwrite")
    main(["sync-warehouse", "--data", input_dir, "--warehouse", "wide"])
    assert_rows(spark.table("wide.twitter_handles"), [(7, "ann", None, 5)])


def test_mirror_copies_contacts_and_merge_soft_deletes_duplicates(spark, tables_of):
    input_dir = tables_of(
        contacts=[{"id": n, "is_deleted": 0} for n in (1, 2)],
        social_handles=[(1, "ann"), (2, "ann")],
    )
    main(
        ["mirror", "--data", input_dir, "--warehouse", "copies", "--tables", "contacts"]
    )
    main(["merge-duplicates", "--data", input_dir, "--warehouse", "merged"])
    assert_rows(spark.table("copies.contacts")["id", "is_deleted"], [(1, 0), (2, 0)])
    assert_rows(spark.table("merged.contacts")["id", "is_deleted"], [(1, 0), (2, 1)])


def test_publish_lookup_ignores_extra_postcode_columns(spark, tables_of, tmp_path):
    (tmp_path / "national.csv").write_text("pcon,pcd2,pcd\nA,x,N1 1AA\nB,y,N2 2BB\n")
    input_args = [
        f"{tmp_path}/national.csv",
        "--data",
        tables_of(area_codes=[(70, "A")]),
    ]
    main(["publish-lookup", *input_args, "--output", f"{tmp_path}/lookup"])
    assert_rows(spark.read.csv(f"{tmp_path}/lookup", header=True), [("n11aa", "70")])


def test_rebuild_deletes_links_without_matching_postcode(spark, tables_of, tmp_path):
    input_dir = tables_of(
        area_codes=[(70, "A")],
        addresses=[
            (1, 1, "N1 1AA", parse_utc("2023-01-01")),
            (2, 2, "N2 2BB", parse_utc("2023-01-01")),
        ],
        links=[
            (n, contact_id, 70, 16, None, None, 1, str(n))
            for n, contact_id in enumerate([1, 1, 2, 3])
        ],
    )
    path_args = [
        "--data",
        input_dir,
        "--store",
        str(tmp_path),
        "--output",
        f"{tmp_path}/lookup",
    ]
    command = ["rebuild-constituencies", f"{tmp_path}/national.csv", *path_args]
    (tmp_path / "national.csv").write_text("pcon,region,pcd\nA,x,N1 1AA\n")
    for _ in range(2):
        main(command)
    (tmp_path / "national.csv").write_text("region,pcd\nx,N1 1AA\n")
    with pytest.raises(ValueError, match="lacks pcon"):
        main(command)
    links_df = ParquetTable(
        f"{tmp_path}/links", Tables(spark, input_dir).links, ["id"]
    ).read()
    assert_rows(links_df.select("contact_id_a", "description"), [(1, "0"), (3, "3")])


def test_refresh_is_idempotent(odd_dir, caplog):
    for _ in range(2):
        main(
            [
                "refresh",
                "--data",
                odd_dir,
                "--warehouse",
                "upkeep",
                "--run-date",
                "2024-02-01",
            ]
        )
    reports = [message for message in caplog.messages if "rows before" in message]
    unchanged = [report.endswith(" 0 added, 0 removed") for report in reports]
    assert unchanged == [False] * 10 + [True] * 10


@pytest.mark.parametrize("numbering", ["--numbered", "--no-numbered"])
def test_member_jobs_reports_request_outcomes(spark, tables_of, tmp_path, numbering):
    path_args = [
        "--data",
        tables_of(**legislature.TABLES),
        "--output",
        f"{tmp_path}/jobs",
    ]
    main(["member-jobs", "11", "11", "14", "99", numbering, *path_args])
    result_df = spark.read.parquet(f"{tmp_path}/jobs")
    expected = [("11", "found")] * 4 + [("14", "not_sitting"), ("99", "no_biography")]
    assert_rows(result_df.select("request_key", "outcome"), expected)
    assert ("id" in result_df.columns) == (numbering == "--numbered")


def test_stream_resumes_from_stored_state(spark, odd_dir, tmp_path):
    for _ in range(2):
        main(["stream", "capacity", "--data", odd_dir, "--store", str(tmp_path)])
    state_table = ParquetTable.with_schema(
        spark, f"{tmp_path}/table", capacity.STATE_SCHEMA, capacity.STATE_KEY
    )
    assert_matches_sql(
        state_table.read(), odd_dir, plain_sql.load_statement("capacity_alert_stream")
    )
