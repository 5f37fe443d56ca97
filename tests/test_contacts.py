"""Tests for the warehouse extracts and the jobs that update the handle table."""

import pytest

from hustings import schemas
from hustings.plans.contacts import extracts
from hustings.plans.contacts.jobs import sync_warehouse
from hustings.sources.warehouse import Warehouse
from tests.odd_tables import MP
from tests.support import assert_rows, parse_utc, failing, make_df


@pytest.fixture
def contacts(spark):
    names = {1: "Ann", 2: "Bo", 3: "Cy", 4: "Di", 5: "Cy", 6: None}
    rows = [
        (n, "Individual", f"{MP} ", name, name, "Lee", 9, 0)
        for n, name in names.items()
    ]
    return make_df(spark, schemas.CONTACTS, rows)


@pytest.fixture
def handles(spark):
    rows = [(1, "old", "a"), (1, " old", "b"), (1, "old", "a"), (2, "@keep", None)]
    rows += [(4, "good", "c"), (7, " ", "d"), (7, None, "e")]
    return make_df(spark, schemas.SOCIAL_HANDLES, rows)


def test_handles_differing_only_in_spaces_are_not_deduplicated(contacts, handles):
    result_df = extracts.build_contact_handles(contacts, handles).where("id = 1")
    assert_rows(result_df, [(1, "Individual", MP, "Ann", "old")] * 2)


def test_contact_extract_is_empty_when_tag_assignments_are_empty(
    spark, contacts, handles
):
    empty_assignments_df = make_df(spark, schemas.TAG_ASSIGNMENTS, [])
    assert extracts.build_contact_handles(
        contacts, handles, empty_assignments_df
    ).isEmpty()


def test_sync_raises_on_partial_failure_and_can_be_retried(spark, contacts, handles):
    warehouse = Warehouse.temporary(spark)
    assignments_df = make_df(spark, schemas.TAG_ASSIGNMENTS, [(1, 9), (1, 9), (2, 9)])
    tags_df = make_df(spark, schemas.TAG_DEFINITIONS, [(1, "Donor", "")])
    with pytest.raises(Exception, match="planned failure"):
        sync_warehouse(warehouse, contacts, handles, assignments_df, failing(tags_df))
    assert sync_warehouse(warehouse, contacts, handles, assignments_df, tags_df) == [
        ("twitter_handles", 7, 5),
        ("contact_info_twitter", 7, 4),
        ("tag_info", 3, 2),
    ]
    assert_rows(warehouse.read("tag_info"), [(1, "Donor", "")] * 2)
