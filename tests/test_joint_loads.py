"""Tests for jobs that update multiple warehouse tables atomically, including failure recovery."""

import shutil
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from hustings.cli import main
from hustings.plans.contacts.erasure import (
    ERASED_TABLES,
    IncompleteErasureError,
    erase_deleted,
)
from hustings.plans.contacts.merging import MERGED_TABLES, merge_duplicates
from hustings.plans.members.autofill import FILLED_TABLES, autofill_roster
from hustings.sources import warehouse as warehouses
from hustings.sources.tables import Tables
from hustings.sources.warehouse import Warehouse
from tests.legislature import make_response, make_response_log
from tests.odd_tables import MP
from tests.support import assert_rows, parse_utc, failing, collect_tuples

TABLE_NAMES = ("first", "second", "third")
DAY = parse_utc("2023-01-01")
# Contacts 1 and 2 are soft-deleted. Contact 3 shares a handle with 2, and there is no contact 9.
TABLES_WITH_DELETED_CONTACTS = {
    "contacts": [
        {"id": n, "display_name": f"person {n}", "is_deleted": int(n < 3)}
        for n in (1, 2, 3)
    ],
    "addresses": [
        (1, 1, "N1 1AA", DAY),
        (2, None, "N2 2BB", DAY),
        (3, 9, "N3 3CC", DAY),
    ],
    "links": [(1, 1, 2, 5), (2, 3, 1, 5), (3, 3, 9, 5)],
    "social_handles": [(1, "@A nn"), (9, "ann"), (2, "bo"), (3, "BO"), (2, "@")],
    "tag_assignments": [(7, 2), (7, 2), (7, 3)],
    "roster": [(1, 3)],
    "posts": [
        (n, DAY, f"post {n}", name) for n, name in enumerate(["ANN", "ann", "bo", ""])
    ],
}


def contents(warehouse: Warehouse, table_names) -> dict[str, list]:
    tables = warehouse.read_together(table_names)
    return {name: sorted(collect_tuples(df), key=str) for name, df in tables.items()}


def inject_write_failure(monkeypatch, failing_table: str) -> None:
    """Make the write to ``failing_table`` fail in every subsequent load."""
    original_replace = Warehouse.replace_together
    monkeypatch.setattr(
        Warehouse,
        "replace_together",
        lambda self, tables: original_replace(
            self, {**tables, failing_table: failing(self.spark.range(1))}
        ),
    )


def read_all_parquet_as_text(folder: Path) -> str:
    return str([pq.read_table(file).to_pylist() for file in folder.rglob("*.parquet")])


def test_any_write_failure_rolls_back_all_tables_and_removes_staged_files(spark):
    warehouse = Warehouse.temporary(spark)
    warehouse.replace_together(dict.fromkeys(TABLE_NAMES[:2], spark.range(1)))
    for failing_table in TABLE_NAMES:
        new_tables = dict.fromkeys(TABLE_NAMES, spark.range(5)) | {
            failing_table: failing(spark.range(5))
        }
        with pytest.raises(Exception, match="planned failure"):
            warehouse.replace_together(new_tables)
        assert [
            spark.table(f"{warehouse.database}.{name}").count()
            for name in TABLE_NAMES[:2]
        ] == [1, 1]
    assert contents(warehouse, TABLE_NAMES[:2]) == dict.fromkeys(
        TABLE_NAMES[:2], [(0,)]
    )
    assert not warehouse.has_table("third")
    assert len(list(Path(urlparse(warehouse.location).path).glob("*/*/_SUCCESS"))) == 2


@pytest.mark.parametrize(
    ("owner", "step", "rows"),
    [(warehouses, "write_note", 1), (Warehouse, "_register", 5)],
)
def test_commit_marker_determines_outcome_of_interrupted_load(
    spark, monkeypatch, owner, step, rows
):
    def simulate_crash(*_):
        raise SystemExit

    warehouse = Warehouse.temporary(spark)
    warehouse.replace_together(dict.fromkeys(TABLE_NAMES, spark.range(1)))
    with monkeypatch.context() as patch, pytest.raises(SystemExit):
        patch.setattr(owner, step, simulate_crash)
        warehouse.replace_together(dict.fromkeys(TABLE_NAMES, spark.range(5)))
    restarted = Warehouse(spark, warehouse.database, warehouse.location)
    assert [restarted.read(name).count() for name in TABLE_NAMES] == [rows] * 3
    assert spark.table(f"{warehouse.database}.first").count() == rows
    restarted.replace("first", spark.range(7))
    assert restarted.read("first").count() == 7


@pytest.mark.parametrize("failed", ["roster", "contacts"])
def test_failed_merge_leaves_all_tables_unchanged(
    spark, tables_of, monkeypatch, failed
):
    duplicate_contacts = [{"id": n, "is_deleted": 0} for n in (2, 3)]
    tables = Tables(
        spark,
        tables_of(**TABLES_WITH_DELETED_CONTACTS | {"contacts": duplicate_contacts}),
    )
    warehouse = Warehouse.temporary(spark)
    stored_tables = warehouse.replace_together(
        {name: getattr(tables, name) for name in MERGED_TABLES}
    )
    snapshot = contents(warehouse, MERGED_TABLES)
    inject_write_failure(monkeypatch, failed)
    with pytest.raises(Exception, match="planned failure"):
        merge_duplicates(stored_tables, warehouse)
    assert contents(warehouse, MERGED_TABLES) == snapshot


def test_erasure_is_atomic_and_purges_deleted_data_from_disk(
    spark, tables_of, tmp_path, monkeypatch
):
    tables = Tables(spark, tables_of(**TABLES_WITH_DELETED_CONTACTS))
    warehouse = Warehouse(spark, "erased_in_one_run", f"{tmp_path}/warehouse")
    warehouse.replace_together({name: getattr(tables, name) for name in ERASED_TABLES})
    snapshot = contents(warehouse, ERASED_TABLES)
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="planned failure"
    ):
        inject_write_failure(patch, "posts")
        erase_deleted(warehouse)
    assert contents(warehouse, ERASED_TABLES) == snapshot

    assert sorted(erase_deleted(warehouse)) == [
        ("addresses", 3, 1, 2, 1),
        ("area_codes", 0, 0, 0, 0),
        ("contacts", 3, 2, 1, 2),
        ("links", 3, 2, 1, 2),
        ("posts", 4, 2, 2, 1),
        ("roster", 1, 0, 1, 0),
        ("social_handles", 5, 3, 2, 2),
        ("tag_assignments", 3, 2, 1, 1),
    ]
    text = read_all_parquet_as_text(tmp_path / "warehouse")
    assert "post 2" in text and not any(
        erased in text for erased in ("person 1", "N1 1AA", "post 0")
    )


def test_erasure_reports_folders_from_other_runs_without_deleting_them(
    spark, tables_of, tmp_path
):
    tables = Tables(spark, tables_of(**TABLES_WITH_DELETED_CONTACTS))
    location = tmp_path / "warehouse"
    original_warehouse = Warehouse(spark, "erased_in_two_runs", str(location))
    original_warehouse.replace_together(
        {name: getattr(tables, name) for name in ERASED_TABLES}
    )
    with pytest.raises(IncompleteErasureError) as exc_info:
        main(
            [
                "erase-deleted",
                "--warehouse",
                original_warehouse.database,
                "--location",
                str(location),
            ]
        )
    assert "person 1" in read_all_parquet_as_text(location)
    for folder in exc_info.value.folders:
        shutil.rmtree(location / Path(urlparse(folder).path).relative_to(location))
    assert "person 1" not in read_all_parquet_as_text(location)
    assert {stats.rows_removed for stats in erase_deleted(original_warehouse)} == {0}


def test_autofill_roster(spark, tables_of, monkeypatch, caplog):
    def make_member_response(
        key, name: str | None, end: str | None = None, house: int = 1
    ) -> tuple:
        membership = {"house": house, "membershipEndDate": end}
        return make_response(
            "member", key, {"nameDisplayAs": name, "latestHouseMembership": membership}
        )

    folder = tables_of(
        contacts=[
            (n, "Individual", MP, name, None, None, 9, int(n == 4))
            for n, name in enumerate(["Ann", "Bo", "Bo", "Cy"], 1)
        ],
        roster=[(5, 1, "1", "active "), (6, 20, "2.0", None), (7, 2, "3", "ACTIVE")],
        responses=make_response_log(
            *[
                make_member_response(1, "Ann", end="2020"),
                make_member_response(2, "Di"),
                make_member_response(3, "Bo"),
            ],
            *[
                make_member_response(100, None),
                make_member_response(30, "Cy"),
                make_member_response(9, "Bo"),
                make_member_response(10, "Ann"),
            ],
            *[
                make_member_response("011", "Ed"),
                make_member_response(12, "Flo", house=2),
                make_member_response(13, "Gus", end="2020"),
            ],
        ),
    )
    tables = Tables(spark, folder)
    warehouse = Warehouse(spark, "filled")
    roster_df = tables.roster.selectExpr("*", "'own' AS note")
    result_df = autofill_roster(roster_df, tables.contacts, tables.responses, warehouse)
    assert_rows(
        result_df,
        [
            (5, 1, "1", "Former", "own", "Ann", "now_former"),
            (6, 20, "2.0", "Active", "own", None, "now_active"),
            (7, 2, "3", "ACTIVE", "own", "Bo", "kept"),
            (8, 21, "9", "Active", None, "Bo", "new_contact"),
            (9, 1, "10", "Active", None, "Ann", "new_row"),
            (10, 22, "30", "Active", None, "Cy", "new_contact"),
            (11, 23, "100", "Active", None, None, "new_contact"),
        ],
    )
    snapshot = contents(warehouse, FILLED_TABLES)
    assert (21, "Individual", MP, "Bo", None, None, 9, 0) in snapshot["contacts"]

    main(["autofill-roster", "--data", folder, "--warehouse", "filled", "--stored"])
    assert (
        "'now_former': 0, 'now_active': 0, 'new_row': 0, 'new_contact': 0"
        in caplog.text
    )
    inject_write_failure(monkeypatch, "contacts")
    with pytest.raises(Exception, match="planned failure"):
        autofill_roster(
            tables.roster.limit(0), tables.contacts, tables.responses, warehouse
        )
    assert contents(warehouse, FILLED_TABLES) == snapshot
