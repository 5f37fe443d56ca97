"""Tests for the strict JSON reader and the member export. All malformed files are synthetic."""

import csv
import json
from pathlib import Path

import pytest
from pyspark.sql.types import LongType, StructType

from hustings import plain_sql
from hustings.cli import main
from hustings.plans.members.directory import get_raw_member_documents
from hustings.plans.members.export import export_all_fields, read_exported_cells
from hustings.plans.members.jobs import load_archive
from hustings.schemas import build_struct
from hustings.sources.json_files import read_json
from hustings.sources.tables import Tables
from tests.support import assert_matches_sql, assert_rows, data_dir, collect_tuples

ID_SCHEMA = build_struct(id=LongType())
INCOMPLETE_JSON_ERROR = "it is no complete object or list of them"
MALFORMED_JSON_CASES = {
    b'[{"id":1},{"id":2},{"id":': INCOMPLETE_JSON_ERROR,
    b'[{"id":1},{"id":2}': INCOMPLETE_JSON_ERROR,
    b'{"id":1': INCOMPLETE_JSON_ERROR,
    b'{"id":1} and more': INCOMPLETE_JSON_ERROR,
    b'{"id":1}{"id":2}': INCOMPLETE_JSON_ERROR,
    b'{"id":1},{"id":2}': INCOMPLETE_JSON_ERROR,
    b'[{"id":1}],[{"id":2}]': INCOMPLETE_JSON_ERROR,
    b'[{"id":1},null]': INCOMPLETE_JSON_ERROR,
    b'[{"id":1},7]': INCOMPLETE_JSON_ERROR,
    b"{'id':1}": INCOMPLETE_JSON_ERROR,
    b"null": INCOMPLETE_JSON_ERROR,
    b"<html>": INCOMPLETE_JSON_ERROR,
    b'{"id":"one"}': "a field has the wrong type",
    b'[{"id":1},{"id":1.5}]': "a field has the wrong type",
    b'{"id":1,"name":"\xe9"}': "it is not UTF-8",
}


def write_files(folder: Path, *contents: bytes | str) -> str:
    folder.mkdir(parents=True)
    for index, content in enumerate(contents):
        data = content if isinstance(content, bytes) else content.encode()
        (folder / f"{index:02}.json").write_bytes(data)
    return str(folder)


@pytest.mark.parametrize("whole_files", [False, True])
def test_malformed_files_are_quarantined_and_yield_no_rows(
    spark, tmp_path, whole_files
):
    malformed = MALFORMED_JSON_CASES | (
        {b"": "it is empty", b" \n": "it is empty"} if whole_files else {}
    )
    valid = ['\N{BOM}{"id":7}\n', ' [{"id":8,"more":[1]}, {"id":null}]', "[]"]
    path = write_files(tmp_path / "in", *malformed, *valid)
    quarantine_path = f"{tmp_path}/aside"
    valid_df = read_json(
        spark, path, ID_SCHEMA, whole_files=whole_files, quarantine=quarantine_path
    )
    assert_rows(valid_df, [(7,), (8,), (None,)])
    quarantined = [
        (Path(file).name, *rest)
        for file, *rest in collect_tuples(spark.read.parquet(quarantine_path))
    ]
    assert sorted(quarantined) == [
        (f"{index:02}.json", error, content.decode(errors="replace").strip())
        for index, (content, error) in enumerate(malformed.items())
    ]


@pytest.mark.parametrize("content", ['[{"id":1},{"id":2},{"id":', '{"id":"one"}', ""])
def test_malformed_file_raises_with_filename_even_on_count(spark, tmp_path, content):
    path = write_files(tmp_path / "my files", '{"id":1}', content)
    with pytest.raises(Exception, match=r"broken JSON in .*/01\.json"):
        read_json(spark, path, ID_SCHEMA, whole_files=True).count()


def test_malformed_line_fails_read_unless_quarantined(spark, tmp_path):
    write_files(tmp_path / "in" / "house=01", '{"id":1}\n\n{"id":\n{"id":3}\n')
    schema = StructType.fromDDL("house string, id bigint")
    path = f"{tmp_path}/in"
    valid_df = read_json(spark, path, schema, quarantine=f"{tmp_path}/aside")
    assert_rows(valid_df, [("01", 1), ("01", 3)])
    with pytest.raises(Exception, match=r"broken JSON in .*/00\.json"):
        read_json(spark, path, schema).collect()


def test_truncated_member_archive_raises(spark, tmp_path):
    write_files(tmp_path / "member_status=active", '[{"id":1},{"id"')
    with pytest.raises(Exception, match=r"broken JSON in .*/00\.json"):
        load_archive(spark, str(tmp_path), pattern="*.json", arrays=True).collect()


@pytest.mark.parametrize("tables", ["sf0.001", "odd", "empty"])
def test_export_matches_reference_sql(spark, folders, tmp_path, tables):
    folder = folders.get(tables) or data_dir(tables)
    output_path = f"{tmp_path}/out"
    export_all_fields(
        get_raw_member_documents(Tables(spark, folder).responses), output_path
    )
    cells_df = read_exported_cells(spark, output_path)
    assert_matches_sql(cells_df, folder, plain_sql.load_statement("member_field_cells"))


def test_exports_arbitrary_fields_from_input_files(spark, tmp_path):
    edge_case_json = r"""{
        "id": 1, "ID": -0, "": "", "request_key": "own", "a`b": " x,\"y\"\r\né", "none": {},
        "list": [1.10, {"k": "é"}, null], "big": 123456789012345678901234567890, "yes": true,
        "p.q": 1, "p": {"q": 2, "r": {"s": {"t": null}}}, "u.v": 3, "u": {"v": {"w": 1e400}}
    }"""
    ended_membership = {"latestHouseMembership": {"membershipEndDate": ""}}
    bodies = [
        {"value": {"id": 2, **ended_membership}},
        {"request_key": "03", "value": {"x": 4, **ended_membership}},
    ]
    path = write_files(tmp_path / "in", edge_case_json, json.dumps(bodies))
    main(["export-members", path, "--output", f"{tmp_path}/out"])
    expected_active = {
        **{"id": "1", "ID": "0", "": "", "request_key": "own", "a`b": ' x,"y"\r\né'},
        **{"list": '[1.10,{"k":"é"},null]', "big": "123456789012345678901234567890"},
        **{"yes": "true", "p.q": "2", "p.r.s.t": None, "u.v": None, "u.v.w": "1e400"},
    }
    end_date_col = "latestHouseMembership.membershipEndDate"
    expected_former = {
        "2": {"id": "2", "x": None, end_date_col: ""},
        "03": {"id": None, "x": "4", end_date_col: ""},
    }
    assert_rows(
        read_exported_cells(spark, f"{tmp_path}/out"),
        [("1", "active", *cell) for cell in expected_active.items()]
        + [
            (key, "former", *cell)
            for key, cells in expected_former.items()
            for cell in cells.items()
        ],
    )
    with max((tmp_path / "out" / "former").glob("*.csv")).open() as file:
        assert next(csv.reader(file)) == ["request_key", "id", end_date_col, "x"]


def test_export_is_overwritten_only_when_all_input_files_are_valid(spark, tmp_path):
    def run_export(name: str, *contents: str) -> None:
        path = write_files(tmp_path / name, *contents)
        main(["export-members", path, "--output", f"{tmp_path}/out"])

    run_export(
        "first", '{"id": 1, "latestHouseMembership": {"membershipEndDate": "x"}}'
    )
    run_export("second", '{"id": 1, "new": 2}')
    for name, content in {"cut": '{"id": 3, "new"', "foreign": '{"value": 7}'}.items():
        with pytest.raises(Exception, match=rf"{name}/01\.json"):
            run_export(name, '{"id": 2}', content)
    cells_df = read_exported_cells(spark, f"{tmp_path}/out")
    assert_rows(cells_df, [("1", "active", "id", "1"), ("1", "active", "new", "2")])
