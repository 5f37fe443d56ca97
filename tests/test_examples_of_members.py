"""Tests for legislator and handle queries on synthetic rows with hand-computed results."""

from datetime import date

from hustings.plans.handles.queries import handle_changes
from hustings.plans.members import queries
from tests.legislature import (
    BLUE,
    RECENT_TIMESTAMP,
    RED,
    TABLES,
    make_response,
    job,
    make_response_log,
    member,
)
from tests.support import assert_rows

MEMBERS_API_URL = "https://members.example/api/Members/"
JOBS = [
    (1, 1, "Chair of Roads Committee", date(2024, 2, 1), None, "Chaired"),
    (2, 1, "Member of Roads Committee", date(2024, 2, 1), None, "chaired"),
    (3, 1, "Minister", date(2020, 1, 1), date(2024, 2, 1), None),
    (4, 1, None, None, None, None),
]


def test_job_history(run_on):
    assert_rows(
        run_on(queries.job_history, **TABLES), [(*row, None, None) for row in JOBS]
    )


def test_job_flags(run_on):
    flags = [(1, 0), (1, 0), (0, 1), (0, 0)]
    assert_rows(
        run_on(queries.job_flags, **TABLES),
        [row + pair for row, pair in zip(JOBS, flags)],
    )


def test_member_job_requests(run_on):
    no_jobs_response = 99, *make_response(
        "biography", 15, {"governmentPosts": [None], "oppositionPosts": "none"}
    )
    outcomes = {"12": "no_biography", "14": "not_sitting", "15": "no_jobs"}
    expected = [("11", "found", *row) for row in JOBS]
    expected += [(key, outcome, 0, *[None] * 5) for key, outcome in outcomes.items()]
    tables = TABLES | {"responses": [*TABLES["responses"], no_jobs_response]}
    assert_rows(run_on(queries.member_job_requests, **tables), expected)


def test_contact_representatives(run_on):
    def make_member_response(
        key: int,
        member_id: int,
        constituency: str,
        start_date: str | None,
        house: int = 1,
    ) -> tuple:
        membership = {
            "house": house,
            "membershipFrom": constituency,
            "membershipStartDate": start_date,
        }
        member_fields = {
            "id": member_id,
            "nameDisplayAs": f"MP {key}",
            "latestParty": RED,
        }
        return make_response(
            "member", key, member_fields | {"latestHouseMembership": membership}
        )

    names = {1: "Ann", 2: "Bo", 70: "Vale ", 80: ""}
    contact_area_pairs = [(1, 70), (1, 70), (1, 80), (1, 90), (2, 70)]
    result_df = run_on(
        queries.contact_representatives,
        contacts=[
            {"id": n, "display_name": names[n], "is_deleted": int(n > 1)} for n in names
        ],
        links=[
            (n, *pair, 16, None, None, 1) for n, pair in enumerate(contact_area_pairs)
        ],
        responses=make_response_log(
            make_member_response(1, 1, "Vale", None),
            make_member_response(9, 1, " vale", "2020"),
            make_member_response(10, 10, "VALE", "2020"),
            make_member_response(11, 11, "Vale", "2023", house=2),
            make_member_response(12, 12, "", "2020"),
            make_response("contact", 10, [{"email": ""}, {"email": "mp@mail.example"}]),
        ),
    )
    expected = [
        (1, 70, "Vale ", 2, 10, "MP 10", "Red", "mp@mail.example"),
        (1, 80, "", 0, None, None, None, None),
        (1, 90, None, 0, None, None, None, None),
    ]
    assert_rows(result_df, expected)


def test_member_parties(run_on):
    expected = [(1, "Red", "R", 11), (2, None, None, 12), (2, None, None, 12)]
    assert_rows(run_on(queries.member_parties, **TABLES), expected)


def test_member_contacts(run_on):
    office_row = (11, "Office", None, None, "b@mail.example")
    other_rows = [(11, None, None, None, ""), (11, None, None, None, "C@mail.example")]
    assert_rows(
        run_on(queries.member_contacts, **TABLES), [office_row, office_row, *other_rows]
    )


def test_mp_overview(run_on):
    handles = [(1, "old"), (2, " z"), (2, "b o"), (2, " ")]
    expected = [
        (1, "MP 1", 11, "Red", "C@mail.example", "ann", 4, "Chair of Roads Committee"),
        (2, "MP 2", 12, None, None, "bo", 0, None),
        (3, "MP 3", None, None, None, "cy", 0, None),
    ]
    assert_rows(run_on(queries.mp_overview, **TABLES, social_handles=handles), expected)


def test_roster_reconciliation(run_on):
    tables = TABLES | {
        "roster": [*TABLES["roster"], (6, 99, "16", None), (7, 99, "1.5", "Active")]
    }
    expected = [
        *[
            (2, 2, "12", "now_former"),
            (3, 2, "12", "now_former"),
            (4, 3, None, "bad_number"),
        ],
        *[
            (5, 4, "14", "now_active"),
            (6, 99, "16", "not_fetched"),
            (7, 99, None, "bad_number"),
        ],
        (None, None, "15", "missing_from_roster"),
    ]
    assert_rows(run_on(queries.roster_reconciliation, **tables), expected)


def test_party_composition(run_on):
    responses = make_response_log(
        member(1, RED),
        member(2, RED | {"name": "Crimson"}),
        member(3, RED),
        member(4, None),
        member(5, BLUE, end="2020"),
        member(6, BLUE, end="", house=None),
    )
    expected = [
        ("Commons", 1, "Crimson", 3, 0, 0.75),
        ("Commons", None, None, 1, 0, 0.25),
        ("Commons", 2, None, 0, 1, 0.0),
        ("Lords", 2, None, 0, 1, None),
    ]
    assert_rows(run_on(queries.party_composition, responses=responses), expected)


def test_member_party_changes(run_on):
    parties = [RED, RED | {"name": "Crimson"}, None, BLUE, RED]
    responses = make_response_log(
        *(member(1, party) for party in parties), member(2, BLUE)
    )
    expected = [
        (3, "1", RECENT_TIMESTAMP, 1, "Crimson", 2, None),
        (4, "1", RECENT_TIMESTAMP, 2, None, 1, "Red"),
    ]
    assert_rows(run_on(queries.member_party_changes, responses=responses), expected)


def test_committee_ids_are_compared_without_type_coercion(run_on):
    memberships = [
        job("", "2020-01-01") | {"id": committee_id}
        for committee_id in (1, 1.9, True, "abc", "abc")
    ]
    biographies = [
        {"committeeMemberships": [membership, "no object"]}
        for membership in memberships
    ]
    responses = make_response_log(
        *(make_response("biography", n, value) for n, value in enumerate(biographies))
    )
    expected = [("3", "4", 1, date(2020, 1, 1), date(2024, 1, 31))]
    assert_rows(run_on(queries.committee_colleagues, responses=responses), expected)


def test_request_manifest(run_on):
    tables = TABLES | {"roster": [*TABLES["roster"], (6, 3, "5001", "Active")]}
    expected = [
        *(("member", str(n), f"{MEMBERS_API_URL}{n}") for n in range(1, 5002)),
        *(
            ("biography", str(n), f"{MEMBERS_API_URL}{n}/Biography")
            for n in (11, 12, 5001)
        ),
        *(("contact", str(n), f"{MEMBERS_API_URL}{n}/Contact") for n in (11, 14, 15)),
        *(
            ("profile", f"Mp-{n}", f"https://profiles.example/mp/Mp-{n}")
            for n in (1, 2, 3, 4)
        ),
    ]
    assert_rows(run_on(queries.request_manifest, **tables), expected)


def test_crawl_retry_list(run_on):
    unfetched_ids = (n for n in range(1, 5001) if n not in (11, 12, 14, 15))
    expected = [
        *(("member", str(n), "never", 0, None) for n in unfetched_ids),
        ("member", "11", "failed", 3, 503),
        ("contact", "14", "unusable", 2, 200),
        ("contact", "15", "stale", 1, 200),
        ("profile", "Mp-2", "never", 0, None),
        ("profile", "Mp-4", "never", 0, None),
    ]
    assert_rows(run_on(queries.crawl_retry_list, **TABLES).drop("url"), expected)


def test_handle_changes(run_on):
    handles = [(1, "ann"), (1, "Ann"), (1, None), (2, "bo"), (2, "bo")]
    expected = [
        (1, "ann", "ann", "both", "same"),
        (1, "Ann", "ann", "both", "update"),
        (1, None, "ann", "both", "update"),
        *[(2, "bo", None, "stored_only", "keep")] * 2,
        (3, None, "cy", "found_only", "insert"),
    ]
    assert_rows(run_on(handle_changes, **TABLES, social_handles=handles), expected)
