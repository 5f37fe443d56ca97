"""Tests for post queries on synthetic rows with hand-computed results."""

from datetime import date, timedelta

from hustings.plans.posts import queries
from tests import legislature
from tests.support import assert_rows, parse_utc

POSTS = [
    (1, parse_utc("2023-12-31 23:59"), "Electric car prices", "Ann"),
    (1, parse_utc("2023-12-31 23:59"), "Electric car prices", "Ann"),
    (1, parse_utc("2023-12-31 23:59"), "electric car", "ann2"),
    (2, parse_utc("2024-02-01 00:00"), "The charge point's queue", "ANN"),
    (3, parse_utc("2023-11-01 00:00"), "electric cars prices prices", "ann"),
    (4, parse_utc("2023-10-31 23:59"), None, "bo"),
    (4, parse_utc("2023-10-31 23:59"), "", "bo"),
    (5, parse_utc("2023-01-01 12:00"), "prices 2023", "bo"),
    (6, parse_utc("2023-06-01 12:00"), "range anxiety", "Dee"),
    (7, parse_utc("2023-06-02 12:00"), "ev charging", ""),
]
HANDLES = [
    (1, "a nn"),
    (1, "Ann"),
    (1, "ann2"),
    (2, "bo"),
    (4, "ANN"),
    (3, "@dee"),
    (3, " "),
]
TABLES = legislature.TABLES | {"posts": POSTS, "social_handles": HANDLES}


def test_keyword_posts_by_party(run_on):
    expected = [(1, "Red", 1, 1, 3, 2), (2, None, 1, 0, 2, 0)]
    assert_rows(run_on(queries.keyword_posts_by_party, **TABLES), expected)


def test_keyword_posts_by_contact_type(run_on):
    contacts = [(1, "Individual", " M P", *[None] * 4, 1), (4, *[None] * 6, 0)]
    expected = [
        (month, *type_and_subtype, 1, 1)
        for month in (date(2023, 12, 1), date(2024, 2, 1))
        for type_and_subtype in (("Individual", "MP"), ("", ""))
    ]
    result_df = run_on(
        queries.keyword_posts_by_contact_type, **TABLES | {"contacts": contacts}
    )
    assert_rows(result_df, expected)


def test_keyword_posts_by_constituency(run_on):
    links = [
        (1, 1, 70, 16, None, date(2024, 2, 1), 0),
        (2, 1, 70, 16, date(2023, 1, 1), date(2024, 1, 1), 0),
        (3, 1, 80, 16, date(2024, 2, 1), None, 1),
        (4, 4, 70, 16, date(2023, 12, 31), date(2024, 1, 1), 1),
        (5, 4, 90, 16, None, None, 0),
    ]
    result_df = run_on(queries.keyword_posts_by_constituency, **TABLES, links=links)
    assert_rows(result_df, [(70, 2023, 1, 2), (80, 2024, 1, 1)])


def test_keyword_posts_in_office(run_on):
    committee_rows = [
        (1, f"{role} of Roads Committee", 1, 1) for role in ("Chair", "Member")
    ]
    result_df = run_on(queries.keyword_posts_in_office, **TABLES)
    assert_rows(result_df, [(1, "Minister", 2, 1), *committee_rows])


def test_keyword_reach_by_tag(run_on):
    result_df = run_on(
        queries.keyword_reach_by_tag,
        **TABLES,
        tag_definitions=[(1, "Donor"), (2, "Quiet"), (3, "Unused")],
        tag_assignments=[(1, 1), (1, 1), (1, 2), (1, 4), (1, 99), (2, 2), (9, 1)],
    )
    expected = [
        (1, "Donor", 4, 2, 2, 0.5),
        (2, "Quiet", 1, 0, 0, 0.0),
        (3, "Unused", 0, 0, 0, None),
    ]
    assert_rows(result_df, expected)


def test_post_duplicate_profile(run_on):
    assert_rows(run_on(queries.post_duplicate_profile, posts=POSTS), [(10, 9, 1, 7, 2)])


def test_search_term_suggestions(run_on):
    expected = [("prices", 3, 1, 1 / 23), ("queue", 1, 1, 1 / 21)]
    assert_rows(run_on(queries.search_term_suggestions, posts=POSTS), expected)


def test_party_distinctive_terms(run_on):
    single_occurrence_terms = enumerate(["cars", "charge", "point", "queue"], 4)
    expected = [
        (1, 1, "electric", 3, 3, 3 / 23),
        (1, 2, "prices", 3, 4, 3 / 24),
        (1, 3, "car", 2, 2, 2 / 22),
        *((1, rank, term, 1, 1, 1 / 21) for rank, term in single_occurrence_terms),
        (2, 1, "prices", 1, 4, 1 / 24),
    ]
    assert_rows(run_on(queries.party_distinctive_terms, **TABLES), expected)


def test_phrase_weekly_trend(run_on):
    monday = parse_utc("2023-01-02")
    timestamps = [monday - timedelta(seconds=1)] * 20 + [
        monday + timedelta(weeks=7)
    ] * 5
    timestamps += [monday + timedelta(weeks=8)] * 5 + [monday + timedelta(weeks=9)] * 4
    posts = [
        (n, timestamp, "ev charging", "ann") for n, timestamp in enumerate(timestamps)
    ]
    result_df = run_on(queries.phrase_weekly_trend, posts=posts * 2)
    assert result_df.count() == 6 * 11
    expected = [
        ("ev charging", date(2022, 12, 26), 20, None, False),
        ("ev charging", date(2023, 2, 20), 5, 2.5, False),
        ("ev charging", date(2023, 2, 27), 5, 0.625, True),
        ("ev charging", date(2023, 3, 6), 4, 1.25, False),
    ]
    assert_rows(result_df.where("matching_posts > 0"), expected)


def test_tracked_handle_activity(run_on):
    expected = [
        ("ann", 2, 3, 3, parse_utc("2023-11-01"), parse_utc("2024-02-01"), "active"),
        (
            "ann2",
            1,
            1,
            1,
            parse_utc("2023-12-31 23:59"),
            parse_utc("2023-12-31 23:59"),
            "active",
        ),
        (
            "bo",
            1,
            2,
            2,
            parse_utc("2023-01-01 12:00"),
            parse_utc("2023-10-31 23:59"),
            "quiet",
        ),
        ("@dee", 1, 0, 0, None, None, "never"),
    ]
    assert_rows(run_on(queries.tracked_handle_activity, **TABLES), expected)


def test_untracked_author_leads(run_on):
    expected = [
        ("dee", 1, parse_utc("2023-06-01 12:00"), 3),
        ("", 1, parse_utc("2023-06-02 12:00"), None),
    ]
    assert_rows(run_on(queries.untracked_author_leads, **TABLES), expected)
