"""Test scheduled maintenance across multiple runs, with failures and staff edits in between."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from hustings import schemas
from hustings.plans.upkeep.edits import (
    AS_ENTERED_COLUMN,
    get_local_changes,
    replayed_handles,
    replayed_links,
)
from tests import legislature
from tests.support import assert_rows, parse_utc, failing, make_df

FIRST, SECOND = date(2024, 1, 1), date(2024, 2, 1)
DATABASE = legislature.TABLES | {
    "postcode_directory": [("N1 1AA", "A")],
    "area_codes": [(70, "A")],
    "addresses": [(1, 1, "N1 1AA", parse_utc("2023-01-01"))],
    "links": [(5, 1, 80, 16, None, None, 1)],
    "social_handles": [(1, "old"), (2, "bo")],
    "tag_definitions": [(1, "Donor")],
    "tag_assignments": [(1, 1)],
    "posts": [
        (n, parse_utc("2023-01-01"), "heat pump", author)
        for n, author in enumerate(["ann", "bo", "di"])
    ],
}


def test_handle_update_replays_only_on_remaining_original_duplicates(spark):
    def make_handles_df(*rows: tuple):
        return make_df(spark, schemas.SOCIAL_HANDLES, rows)

    initial_df = replayed_handles(
        make_handles_df(*[(n, None) for n in (1, 1, 2, 2, 3, 4)]), None
    )
    changes_df = get_local_changes(
        initial_df.withColumn("twitter_handle_9", F.lit("found"))
    )
    edited_df = make_handles_df(
        *[(n, None) for n in (1, 2, 2, 2)], (3, "typed")
    ).withColumn("new", F.lit(0))
    assert_rows(
        replayed_handles(edited_df, changes_df).select("entity_id", "twitter_handle_9"),
        [(1, "found"), (2, "found"), (2, "found"), (2, None), (3, "typed")],
    )


def test_staff_edits_override_link_closure_only_when_relationship_fields_change(spark):
    def make_link(
        link_id: int,
        target_id: int = 70,
        end: date | None = None,
        note: str | None = None,
    ) -> tuple:
        return link_id, 1, target_id, 16, None, end, 1, note

    initial_df = replayed_links(
        make_df(spark, schemas.LINKS, map(make_link, range(5))), None
    )
    closed_df = initial_df.withColumns(
        {"is_active": F.lit(0), "end_date": F.lit(FIRST)}
    )
    changes_df = get_local_changes(
        closed_df.unionByName(make_df(spark, schemas.LINKS, [make_link(5)]), True)
    )
    edited_rows = [
        make_link(0),
        make_link(1, note="checked"),
        make_link(2, target_id=80),
        make_link(3, end=SECOND),
        make_link(5),
    ]
    replayed_df = replayed_links(
        make_df(spark, schemas.LINKS, edited_rows), changes_df
    ).drop(AS_ENTERED_COLUMN)
    assert_rows(
        replayed_df.select("id", "is_active", "description"),
        [(0, 0, None), (1, 0, "checked"), (2, 1, None), (3, 1, None), (5, 1, None)],
    )


def test_replayed_links_are_materialized_to_avoid_recomputation(spark, capsys):
    def make_links_df(*rows: tuple):
        return make_df(
            spark,
            schemas.LINKS,
            [(link_id, 1, target_id, 16, None, None, 1) for link_id, target_id in rows],
        )

    initial_df = replayed_links(make_links_df((1, 70), (1, 70), (None, 71)), None)
    closed_df = initial_df.withColumn("is_active", F.lit(0))
    changes_df = get_local_changes(
        closed_df.unionByName(make_links_df((2, 72), (3, 73), (4, 74)), True)
    )
    edited_df = make_links_df(*[(1, 70)] * 3, (None, 71), (2, 72), (3, 80), (3, 81))
    replayed_df = replayed_links(edited_df, changes_df)
    assert_rows(
        replayed_df.select("id", "contact_id_b", "is_active"),
        [(1, 70, 0), (1, 70, 0), (1, 70, 1), (None, 71, 0), (2, 72, 1)]
        + [(3, 80, 1), (3, 81, 1), (4, 74, 1), (5, 73, 1)],
    )
    assert replayed_links(make_links_df(), changes_df.limit(0)).isEmpty()
    replayed_df.explain()
    plan = capsys.readouterr().out
    assert "Join" not in plan and "Subquery" not in plan
