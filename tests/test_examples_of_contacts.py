"""Tests for geography, contact and capacity queries on synthetic rows with hand-computed results."""

from datetime import date

from hustings.plans.capacity import queries as capacity
from hustings.plans.contacts import queries as contacts
from hustings.plans.contacts.merging import MERGED_TABLES, merge_duplicates
from hustings.plans.geography import queries as geography
from hustings.sources.tables import Tables
from hustings.sources.warehouse import Warehouse
from tests.support import assert_rows, parse_utc, make_df, collect_tuples

day = date.fromisoformat
AREAS = [(70, "A"), (80, "B"), (90, None)]


def person(contact_id: int, is_deleted: int = 0) -> dict:
    return {
        "id": contact_id,
        "display_name": f"P{contact_id}",
        "is_deleted": is_deleted,
    }


def home(
    link_id, contact_id, area_id, start=None, end=None, is_active=1, kind=16
) -> tuple:
    return (
        link_id,
        contact_id,
        area_id,
        kind,
        start and day(start),
        end and day(end),
        is_active,
    )


def addresses(*contact_postcodes: tuple) -> list[tuple]:
    return [
        (n, contact_id, postcode, parse_utc("2023-01-01"))
        for n, (contact_id, postcode) in enumerate(contact_postcodes)
    ]


def report(host: str, reported_at: str, *used_pcts: int) -> tuple:
    return (
        host,
        parse_utc(reported_at),
        "\n".join(f"/dev/sda 9G 1G 8G {pct}% /" for pct in used_pcts),
    )


def test_address_resolution(run_on):
    raw_postcodes = [
        None,
        "sw19 1aa",
        " SW19 1AA",
        "\tN1 1AA\xa0",
        "N2 2BB",
        "N3 3CC",
        "N4 4DD",
        "",
    ]
    result_df = run_on(
        geography.address_resolution,
        addresses=addresses(
            *((1, postcode) for postcode in raw_postcodes), (None, "N1 1AA")
        ),
        postcode_directory=[
            *[("SW19 1AA", "B"), ("N1 1AA", "A"), ("n11aa", "A")],
            *[("N2 2BB", "A"), ("N2 2BB", "B"), ("N3 3CC", "a"), ("N3 3CC", None)],
        ],
        area_codes=AREAS,
    )
    expected = [
        (0, 1, None, "no_postcode", None),
        (1, 1, "sw191aa", "excluded", None),
        (2, 1, "sw191aa", "resolved", 80),
        (3, 1, "n11aa", "resolved", 70),
        (4, 1, "n22bb", "ambiguous", None),
        (5, 1, "n33cc", "unknown_area", None),
        (6, 1, "n44dd", "unknown_postcode", None),
        (7, 1, "", "unknown_postcode", None),
        (8, None, "n11aa", "no_contact", None),
    ]
    assert_rows(result_df, expected)


def test_postcode_typo_suggestions(run_on):
    raw_postcodes = ["AB1", "ab", "A B", "XY", "xy12z", "BA1", "C1", None, " "]
    result_df = run_on(
        geography.postcode_typo_suggestions,
        addresses=addresses(*((1, postcode) for postcode in raw_postcodes)),
        postcode_directory=[
            *[("AB1", "A"), ("AB2", "A"), ("XY12", "B")],
            *[("C2", "A"), ("C3", "B"), ("XY1", "none")],
        ],
        area_codes=AREAS,
    )
    expected = [
        ("ab", 2, 2, None, 70),
        ("xy", 1, 0, None, None),
        ("xy12z", 1, 1, "xy12", 80),
        ("ba1", 1, 0, None, None),
        ("c1", 1, 2, None, None),
    ]
    assert_rows(result_df, expected)


def test_constituency_contact_counts(run_on):
    result_df = run_on(
        geography.constituency_contact_counts,
        area_codes=[*AREAS, (70, "Z")],
        contacts=[person(1), person(2), person(3, is_deleted=1), person(70)],
        links=[
            *(home(n, contact_id, 70) for n, contact_id in enumerate([1, 1, 2, 3, 4])),
            home(5, 1, 80, end="2001-01-01"),
            home(6, 2, 80, is_active=0),
            home(7, 2, 90, kind=5),
        ],
        social_handles=[(1, "a"), (1, "b"), (2, "  "), (2, None)],
        tag_assignments=[(5, 2), (5, 2), (6, 1)],
        tag_definitions=[(5, "Donor")],
    )
    assert_rows(
        result_df, [(70, "P70", 2, 1, 1), (80, None, 1, 1, 0), (90, None, 0, 0, 0)]
    )


def test_constituency_move_flows(run_on):
    links = [
        home(1, 1, 70, "2020-12-01"),
        home(2, 1, 70, "2020-12-22"),
        home(3, 1, 80, "2021-01-01", is_active=0),
        home(4, 1, 90),
        home(7, 2, 80, "2021-05-05"),
        home(6, 2, 70, "2021-05-05"),
        home(8, 2, 70, "2021-05-06"),
        home(9, 2, 80, "2021-05-08"),
    ]
    result_df = run_on(geography.constituency_move_flows, links=links)
    assert_rows(result_df, [(2021, 70, 80, 3, 2, 4.0), (2021, 80, 70, 1, 1, 1.0)])


def test_constituency_monthly_headcount(run_on):
    links = [
        home(1, 1, 70, None, "2021-03-01", is_active=0),
        home(2, 2, 70, "2021-02-01"),
        home(3, 2, 70, "2021-02-02"),
        home(4, 3, 80, "2020-01-01", is_active=0),
    ]
    result_df = run_on(geography.constituency_monthly_headcount, links=links)
    assert result_df.count() == 2 * 38
    expected = [
        (day("2021-01-01"), 70, 1, None),
        (day("2021-02-01"), 70, 2, 1),
        (day("2021-03-01"), 70, 1, -1),
        (day("2021-01-01"), 80, 0, None),
    ]
    assert_rows(result_df.where("net_change IS DISTINCT FROM 0"), expected)


def test_link_history_audit(run_on):
    links = [
        home(1, 1, 70, "2022-01-02", "2022-01-01"),
        home(2, 2, 70, "2020-01-01", "2024-02-01"),
        home(3, 2, 80, "2024-02-01"),
        home(4, 3, 70, "2020-01-01", is_active=0),
        home(5, 3, 80, "2020-01-01", is_active=None),
        home(6, 4, 70, "2020-01-01"),
        home(7, 4, 70),
        home(8, 4, 80, "2019-01-01", "2020-01-02", is_active=0),
    ]
    expected = [
        *[
            (1, "ends_before_start", 1),
            (1, "active_but_ended", 1),
            (4, "closed_without_end", 3),
        ],
        *[(5, "bad_flag", 3), (7, "doubled", 4), (6, "overlap", 4), (8, "overlap", 4)],
    ]
    assert_rows(run_on(geography.link_history_audit, links=links), expected)


def test_orphan_references(run_on):
    result_df = run_on(
        contacts.orphan_references,
        contacts=[person(1), person(2, is_deleted=1)],
        addresses=addresses((1, "a"), (None, "a"), (9, "a"), (9, "a")),
        links=[home(1, 2, 9)],
        area_codes=[(1, "A")],
        social_handles=[(2, "a"), (2, "a")],
        tag_assignments=[(1, 1), (5, 5)],
        tag_definitions=[(5, "Donor")],
        roster=[(1, 8)],
    )
    expected = [
        ("addresses.contact_id", 9, "missing", 2),
        ("links.contact_id_a", 2, "deleted", 1),
        ("links.contact_id_b", 9, "missing", 1),
        ("social_handles.entity_id", 2, "deleted", 2),
        ("tag_assignments.tag_id", 1, "missing", 1),
        ("tag_assignments.entity_id", 5, "missing", 1),
        ("roster.entity_id", 8, "missing", 1),
    ]
    assert_rows(result_df, expected)


def test_shared_handles(run_on):
    result_df = run_on(
        contacts.shared_handles,
        contacts=[person(1), person(2), person(3, is_deleted=1)],
        social_handles=[
            *[(1, "@An n"), (1, "ann"), (2, "ANN"), (3, "ann"), (4, "ann")],
            *[
                (1, "bo"),
                (1, "Bo"),
                (3, "bo"),
                (1, "@"),
                (2, " "),
                (1, None),
                (2, None),
            ],
        ],
    )
    assert_rows(result_df, [("ann", 1, "P1", 2), ("ann", 2, "P2", 2)])


def test_tag_cooccurrence(run_on):
    result_df = run_on(
        contacts.tag_cooccurrence,
        contacts=[person(1), person(2), person(3), person(4, is_deleted=1), person(5)],
        tag_definitions=[(1, "a"), (2, "b"), (3, "c")],
        tag_assignments=[
            (1, 1),
            (2, 1),
            (2, 1),
            (1, 2),
            (3, 3),
            (1, 4),
            (3, 4),
            (9, 1),
            (9, 5),
        ],
    )
    assert_rows(result_df, [(1, 2, "a", "b", 2, 1, 1, 1.5)])


def test_csv_load_inferred(run_on):
    links = [(*home(2**40, 1, 70, "2020-01-01"), 'a,"b"\nc'), (*home(2, 1, 70), "")]
    result_df = run_on(contacts.csv_load_inferred, links=links).where(
        "ordinal IN (1, 5, 6, 8)"
    )
    expected = [
        ("id", 1, "integer", 2, 2),
        ("start_date", 5, "date", 1, 2),
        ("end_date", 6, "text", 0, 2),
        ("description", 8, "text", 1, 2),
    ]
    assert_rows(result_df, expected)


def test_database_mirror(spark, tables_of):
    input_dir = tables_of()
    handles = [(1, "a", 5), (1, "A", None), (2, " a", 5), (3, "", 5), (4, None, 6)]
    handles_df = make_df(
        spark, "entity_id long, twitter_handle_9 string, `added.later` int", handles
    )
    Tables(spark, input_dir).write("social_handles", handles_df, "overwrite")
    profiles = collect_tuples(contacts.database_mirror(spark, input_dir))
    assert len(profiles) == 8 + 4 + 11 + 2 + 4 + 3 + 2 + 4 + 4
    assert set(profiles) >= {
        ("social_handles", "twitter_handle_9", 2, 5, 1, 4),
        ("social_handles", "added.later", 4, 5, 1, 2),
        ("twitter_handles", "twitter_handle_9", 2, 3, 0, 2),
        ("twitter_handles", "added.later", 4, 3, 1, 1),
        ("roster", "id", 1, 0, 0, 0),
    }


def test_duplicate_contact_merge(spark, tables_of):
    input_dir = tables_of(
        contacts=[person(n) for n in (1, 2, 3, 4)],
        social_handles=[
            (1, "ann"),
            (2, "ann"),
            (2, "bo"),
            (3, "@Bo"),
            (4, "cy"),
            (4, "cy"),
        ],
        addresses=addresses((3, "a"), (3, "a"), (None, "b")),
        links=[
            home(1, 2, 3),
            home(2, 4, 4),
            home(3, 4, 2),
            home(4, 3, 70),
            home(5, 1, 1),
        ],
        tag_assignments=[(9, 1), (9, 3), (8, 3), (9, 4), (9, 4)],
        area_codes=[(2, "A")],
    )
    tables = Tables(spark, input_dir)
    warehouse = Warehouse.temporary(spark)
    merge_report = merge_duplicates(
        {name: tables.whole(name) for name in MERGED_TABLES}, warehouse
    )
    assert_rows(merge_report, [(1, 2, 2, 2, 3, 2, 0)])
    assert_rows(
        warehouse.read("contacts")["id", "is_deleted"], [(1, 0), (2, 1), (3, 1), (4, 0)]
    )
    assert_rows(
        warehouse.read("links")["contact_id_a", "contact_id_b"],
        [(4, 4), (4, 1), (1, 70)],
    )
    assert_rows(warehouse.read("tag_assignments"), [(9, 1), (8, 1), (9, 4), (9, 4)])
    assert_rows(warehouse.read("addresses").select("contact_id"), [(1,), (1,), (None,)])
    assert_rows(warehouse.read("area_codes"), [(1, "A")])


def test_capacity_band_episodes(run_on):
    reports = [
        report("a", "2024-01-01", 59),
        report("a", "2024-01-02", 10, 60),
        report("a", "2024-01-09", 79),
        report("a", "2024-01-09", 79),
        report("a", "2024-01-10", 80),
    ]
    expected = [
        (
            "a",
            "/",
            parse_utc("2024-01-01"),
            parse_utc("2024-01-01"),
            "ok",
            1,
            59,
            "recommended",
        ),
        (
            "a",
            "/",
            parse_utc("2024-01-02"),
            parse_utc("2024-01-09"),
            "recommended",
            2,
            79,
            "required",
        ),
        (
            "a",
            "/",
            parse_utc("2024-01-10"),
            parse_utc("2024-01-10"),
            "required",
            1,
            80,
            None,
        ),
    ]
    assert_rows(run_on(capacity.capacity_band_episodes, disk_reports=reports), expected)


def test_capacity_daily_fleet(run_on):
    reports = [
        report("a", "2024-01-01 00:00", 59),
        report("a", "2024-01-01 23:59", 60),
        report("A", "2024-01-01 12:00"),
        report("b", "2024-01-03 00:00", 80),
        report("a", "2024-01-03 00:00", 0),
    ]
    expected = [
        (day("2024-01-01"), 0, 1, 0, 1),
        (day("2024-01-02"), 0, 0, 0, 2),
        (day("2024-01-03"), 1, 0, 1, 1),
    ]
    assert_rows(run_on(capacity.capacity_daily_fleet, disk_reports=reports), expected)
