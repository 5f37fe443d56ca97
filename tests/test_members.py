"""Tests for the outputs and reports of the legislator jobs. All documents are synthetic."""

import json
from datetime import date

import pytest
from pyspark.sql.types import StructType

from hustings import schemas
from hustings.plans.members import careers, jobs
from hustings.plans.members.roster import get_sitting_members
from tests.odd_tables import MP
from tests.support import assert_rows, parse_utc, make_df


def make_responses_df(spark, *responses):
    """Build a responses DataFrame from (endpoint, key, status, raw body or document) tuples."""
    rows = [
        (n, endpoint, key, parse_utc("2024-01-01"), status, _serialize_body(content))
        for n, (endpoint, key, status, content) in enumerate(responses)
    ]
    return make_df(spark, schemas.RESPONSES, rows)


def _serialize_body(content) -> str:
    return content if isinstance(content, str) else json.dumps({"value": content})


def member(member_number: int, end: str | None = None) -> tuple:
    document = {
        "id": member_number,
        "latestHouseMembership": {"house": 1, "membershipEndDate": end},
    }
    return "member", str(member_number), 200, document


def biography(member_number: int, *memberships: tuple) -> tuple:
    fields = ("id", "name", "startDate", "endDate", "additionalInfo")
    entries = [dict(zip(fields, membership)) for membership in memberships]
    return "biography", str(member_number), 200, {"committeeMemberships": entries}


def test_malformed_member_numbers_are_quarantined(spark, tmp_path):
    member_numbers = ["0172.0", None, " ", "n/a", "17.5"]
    rows = [(n, 1, number, "active ") for n, number in enumerate(member_numbers)]
    roster_df = make_df(spark, schemas.ROSTER, [*rows, (9, 1, "n/a", "Former")])
    contacts_df = make_df(
        spark, schemas.CONTACTS, [{"id": 1, "contact_sub_type": MP, "is_deleted": 0}]
    )
    assert jobs.quarantine_malformed_numbers(roster_df, contacts_df, str(tmp_path)) == 2
    assert_rows(spark.read.parquet(str(tmp_path)), rows[3:])
    assert_rows(
        get_sitting_members(roster_df, contacts_df),
        [(0, 1, 172), (1, 1, None), (2, 1, None)],
    )


def test_invalid_responses_are_quarantined_with_their_bodies(spark, tmp_path):
    responses_df = make_responses_df(
        spark,
        member(1),
        ("member", "1", 200, '{"value":'),
        ("member", "1", 503, "busy"),
    )
    validation_df, counts_df = jobs.validate_responses(responses_df, str(tmp_path))
    assert_rows(
        validation_df.select("verdict", "is_current"),
        [("ok", False), ("invalid_json", True), ("http_error", False)],
    )
    assert_rows(
        counts_df,
        [("member", verdict, 1) for verdict in ("ok", "invalid_json", "http_error")],
    )
    quarantined_df = spark.read.parquet(str(tmp_path)).select("verdict", "body")
    assert_rows(quarantined_df, [("invalid_json", '{"value":'), ("http_error", "busy")])


def test_malformed_response_supersedes_older_document_but_http_error_does_not(
    spark, tmp_path
):
    responses_df = make_responses_df(
        spark, member(1), member(2), ("member", "1", 200, "{"), ("member", "2", 500, "")
    )
    assert_rows(
        jobs.publish_directory(responses_df, str(tmp_path)).select("id"), [(2,)]
    )


def test_republishing_directory_overwrites_both_status_partitions(spark, tmp_path):
    jobs.publish_directory(
        make_responses_df(spark, member(1), member(2, end="")), str(tmp_path)
    )
    former_df = spark.read.csv(f"{tmp_path}/member_status=former", header=True)
    assert_rows(former_df.select("id"), [("2",)])
    published_df = jobs.publish_directory(
        make_responses_df(spark, member(3)), str(tmp_path)
    )
    assert_rows(published_df.select("id", "member_status"), [(3, "active")])


def test_rejects_extended_schema_with_column_name_collision(spark, tmp_path):
    extended_schema = StructType(list(schemas.MEMBER_DOCUMENT)).add(
        "latestPartyName", "string"
    )
    with pytest.raises(ValueError, match="latestpartyname"):
        jobs.publish_directory(
            make_responses_df(spark, member(1)), str(tmp_path), extended_schema
        )


def test_rearchiving_overwrites_all_partitions_even_in_dynamic_mode(
    spark, tmp_path, configure
):
    configure({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    jobs.archive_members(make_responses_df(spark, member(1, end="2020")), str(tmp_path))
    jobs.archive_members(make_responses_df(spark, member(2)), str(tmp_path))
    archive_df = jobs.load_archive(spark, str(tmp_path))
    assert_rows(
        archive_df.select("member_status", "id", "latestHouseMembership.house"),
        [("active", 2, 1)],
    )


def test_archive_preserves_full_documents(spark, tmp_path):
    documents = [
        {
            "id": 1,
            "photo": "a\nb é",
            "latestHouseMembership": {"status": {"id": [1.5, None]}},
        },
        {
            "id": "two",
            "latestParty": [],
            "latestHouseMembership": {"membershipEndDate": ""},
        },
    ]
    bodies = [
        json.dumps({"value": value}, indent=1)
        for value in [*documents, '{"id": 3}', [{}]]
    ]
    responses_df = make_responses_df(
        spark, *(("member", str(n), 200, body) for n, body in enumerate(bodies))
    )
    jobs.archive_members(responses_df, f"{tmp_path}/lines")
    jobs.bundle_archive(spark, f"{tmp_path}/lines", f"{tmp_path}/arrays")
    for status, document in zip(["active", "former"], documents):
        for archive_format, expected in (("lines", document), ("arrays", [document])):
            files = tmp_path.glob(f"{archive_format}/member_status={status}/part-*")
            lines = [
                line for file in files for line in file.read_text("utf-8").splitlines()
            ]
            assert list(map(json.loads, lines)) == [expected]


def test_export_excludes_output_from_previous_run(spark, tmp_path):
    members_df = make_df(
        spark, "entity_id bigint, member_number bigint", [(10, 1), (11, 1), (20, 2)]
    )
    jobs.export_job_lists(
        members_df, make_responses_df(spark, biography(2, (5, "Old"))), str(tmp_path)
    )
    new_responses_df = make_responses_df(
        spark, biography(1, (5, "Roads Committee", "2020-01-02T00:00", "", "Chaired"))
    )
    job = ("Chair of Roads Committee", date(2020, 1, 2), None, "Chaired")
    assert_rows(
        jobs.export_job_lists(members_df, new_responses_df, str(tmp_path)),
        [(1, 1, 10, *job), (1, 2, 11, *job)],
    )


def test_adjacent_membership_intervals_merge_but_do_not_count_as_overlap(spark):
    responses_df = make_responses_df(
        spark,
        biography(
            1, (5, "", "2024-01-01", "2024-01-11"), (5, "", "2024-01-11", "2024-01-21")
        ),
        biography(2, (5, "", "2024-01-21", "2030-01-01")),
        biography(10, (5, "", "2024-01-20", "2024-01-22"), (6, "", None, "2024-01-22")),
    )
    as_of_date = date(2024, 2, 1)
    assert_rows(
        careers.service_days(responses_df, as_of_date).drop("job_kind"),
        [("1", 20, 1, 20), ("2", 11, 1, 11), ("10", 2, 1, 2)],
    )
    assert_rows(
        careers.find_committee_colleagues(responses_df, as_of_date),
        [
            ("1", "10", 1, *[date(2024, 1, 20)] * 2),
            ("10", "2", 1, *[date(2024, 1, 21)] * 2),
        ],
    )
