"""Tests for file and table round trips, and for the state left after a failed write."""

import json
import os
from datetime import date
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hustings.sources import files
from hustings.sources.filesystem import glob_paths
from hustings.sources.json_files import read_json
from hustings.sources.scratch import (
    LoopState,
    materialize,
    new_scratch_path,
    scratch_scope,
)
from hustings.sources.stored import ParquetTable
from hustings.sources.warehouse import Warehouse
from tests.support import assert_rows, parse_utc, failing, make_df

# Synthetic strings that tend to break file formats.
EDGE_CASE_TEXTS = [None, "", " ", '""', 'a,"b"', "\\", '\\"', "\n", "\r", "\r\n"]
EDGE_CASE_TEXTS += ["\\N", "null", "#x", "🚗\0"]


@pytest.fixture
def awkward(spark):
    rows = [
        (2**62 + n, text, date(2024, 2, 29), parse_utc("2023-03-12 10:30:00.000001"))
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ] + [(None, None, None, None)]
    return (
        make_df(spark, "id bigint, text string, day date, time timestamp", rows),
        rows,
    )


def make_key_value_df(spark, *rows):
    return make_df(spark, "k bigint, v string", rows)


@pytest.mark.parametrize("index", [False, True])
def test_csv_round_trip(spark, tmp_path, awkward, index):
    df, rows = awkward
    files.write_csv(df.limit(1), str(tmp_path), "append", index=index)
    files.write_csv(df, str(tmp_path), "overwrite", index=index)
    assert_rows(files.read_csv(spark, str(tmp_path), df.schema), rows)


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(*[st.none() | st.text('a ,"\\\r\n\t#\0\ufeff🚗')] * 2), min_size=100
    )
)
def test_csv_round_trip_preserves_arbitrary_text(spark, rows):
    df = make_df(spark, "a string, b string", rows)
    path = new_scratch_path(spark, "csv")
    files.write_csv(df, path)
    assert_rows(files.read_csv(spark, path, df.schema), rows)


@pytest.mark.parametrize(
    "write", [files.write_parquet, files.write_csv, files.write_json]
)
def test_write_raises_by_default_if_path_exists(spark, tmp_path, write):
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        write(spark.range(1), str(tmp_path))


def test_reads_csv_written_by_other_tools(spark, tmp_path):
    (tmp_path / "mp_1.csv").write_bytes(b',k,v\r\n0,1,"a,""b"""\r\n1,2,\r\n')
    (tmp_path / "mp_2.csv").write_bytes(b",k,v\n0,3,c")
    (tmp_path / "other.csv").write_bytes(b",k,v\n0,4,d")
    schema = StructType.fromDDL("k bigint, v string")
    df = files.read_csv(spark, str(tmp_path), schema, pattern="mp_*.csv")
    assert_rows(df, [(1, 'a,"b"'), (2, None), (3, "c")])


@pytest.mark.parametrize("line_breaks", [False, True])
def test_csv_columns_are_resolved_by_name(spark, tmp_path, line_breaks):
    (tmp_path / "wide.csv").write_text("v,other,k\na,b,1\n")
    df = files.read_csv(
        spark, str(tmp_path), make_key_value_df(spark).schema, line_breaks=line_breaks
    )
    assert_rows(df, [(1, "a")])


@pytest.mark.parametrize("line_breaks", [False, True])
@pytest.mark.parametrize(
    ("contents", "complaint"),
    [
        (["k,w\n1,a"], "lacks v"),
        (["k,v\n172.0,a"], "MALFORMED_RECORD"),
        (["k,v\n1,a,b"], "MALFORMED_RECORD"),
        (["k,v\n1,2", "v,k\n1,2"], "header does not conform"),
    ],
)
def test_read_csv_raises_on_schema_mismatch(
    spark, tmp_path, contents, complaint, line_breaks
):
    for i, content in enumerate(contents):
        (tmp_path / f"{i}.csv").write_text(content)
    with pytest.raises(Exception, match=complaint):
        files.read_csv(
            spark,
            str(tmp_path),
            make_key_value_df(spark).schema,
            line_breaks=line_breaks,
        ).collect()


def test_csv_without_multiline_values_is_splittable(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": "2k"})
    (tmp_path / "large.csv").write_text(
        "k,v\n" + "".join(f"{n},a\n" for n in range(2_000))
    )
    df = files.read_csv(
        spark, str(tmp_path), make_key_value_df(spark).schema, line_breaks=False
    )
    assert df.rdd.getNumPartitions() > 4
    assert_rows(df, [(n, "a") for n in range(2_000)])


@pytest.mark.parametrize("kind", ["parquet", "csv", "json"])
def test_failed_overwrite_preserves_existing_files(spark, tmp_path, kind):
    write = getattr(files, f"write_{kind}")
    path = str(tmp_path / "out")
    write(make_key_value_df(spark, (1, "kept")), path, "overwrite")
    with pytest.raises(Exception, match="planned failure"):
        write(failing(make_key_value_df(spark, (1, "lost"))), path, "overwrite")
    assert_rows(spark.read.load(path, kind, header=True).select("v"), [("kept",)])


def test_missing_csv_raises_unless_missing_ok(spark, tmp_path):
    schema = StructType.fromDDL("k bigint")
    path = str(tmp_path / "absent")
    assert files.read_csv(spark, path, schema, missing_ok=True).isEmpty()
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        files.read_csv(spark, path, schema)


def test_json_lines_round_trip(spark, tmp_path, awkward):
    df, rows = awkward
    files.write_json(df, str(tmp_path), "append")
    assert_rows(read_json(spark, str(tmp_path), df.schema, pattern="*.json"), rows)


def test_json_arrays_round_trip_and_respect_rows_per_file(spark, tmp_path, awkward):
    df, rows = awkward
    files.write_json_arrays(df.coalesce(1), str(tmp_path), "append", rows_per_file=4)
    sizes = [
        len(json.loads(path.read_text("utf-8"))) for path in tmp_path.glob("part-*")
    ]
    assert sorted(sizes) == [3, 4, 4, 4]
    assert_rows(read_json(spark, str(tmp_path), df.schema, whole_files=True), rows)


def test_read_json_supports_multiline_objects_and_arrays(spark, tmp_path):
    (tmp_path / "one.json").write_text(json.dumps({"k": 1}, indent=1))
    (tmp_path / "many.json").write_text(
        json.dumps([{"k": 2}, {"k": 3, "extra": []}], indent=1)
    )
    schema = StructType.fromDDL("k bigint")
    assert_rows(
        read_json(spark, str(tmp_path), schema, whole_files=True), [(1,), (2,), (3,)]
    )


def test_warehouse_replace_overwrites_data_and_schema(spark):
    warehouse = Warehouse.temporary(spark)
    warehouse.replace("things", spark.range(5))
    warehouse.replace("things", make_key_value_df(spark, (1, "a")))
    assert_rows(warehouse.read("things"), [(1, "a")])


def test_failed_replace_preserves_warehouse_table(spark):
    warehouse = Warehouse.temporary(spark)
    warehouse.replace("things", make_key_value_df(spark, (1, "old")))
    warehouse.replace("things", warehouse.read("things").withColumn("v", F.lit("kept")))
    with pytest.raises(Exception, match="planned failure"):
        warehouse.replace("things", failing(make_key_value_df(spark, (1, "lost"))))
    assert_rows(warehouse.read("things"), [(1, "kept")])
    assert len(warehouse.superseded_folders("things")) == 1


def test_warehouse_recovers_tables_dropped_from_catalog(spark):
    for version in (1, 2):
        Warehouse(spark, "forgetful").replace(
            "things", make_key_value_df(spark, (version, "a"))
        )
        spark.sql("DROP TABLE forgetful.things")
    assert_rows(Warehouse(spark, "forgetful").read("things"), [(2, "a")])


def test_relative_warehouse_location_resolves_against_working_directory(
    spark, tmp_path
):
    Warehouse(spark, "nearby", os.path.relpath(tmp_path)).replace(
        "things", spark.range(5)
    )
    assert spark.read.parquet(f"{tmp_path}/things/*").count() == 5


def test_warehouse_location_is_optional(spark):
    assert Warehouse(spark, "managed").replace("things", spark.range(5)).count() == 5


def test_load_csv_infers_schema(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        'n,day,note\n1,2024-02-01,"x\ny"\n,,\n9000000000,2020-01-31,7\n'
    )
    warehouse = Warehouse.temporary(spark)
    assert warehouse.load_csv("loaded", str(tmp_path)) == 3
    assert warehouse.read("loaded").dtypes == [
        ("n", "bigint"),
        ("day", "date"),
        ("note", "string"),
    ]


def test_scratch_files_are_written_to_checkpoint_directory(spark):
    file, *_ = materialize(spark.range(3)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert checkpoint_dir.removeprefix("file:") in file


def test_scratch_scope_deletes_only_its_own_files(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scoped_file, *_ = materialize(outer_df).inputFiles()
        assert glob_paths(spark, scoped_file)
    assert not glob_paths(spark, scoped_file)
    assert materialize(outer_df).count() == 3


def test_loop_state_retains_only_latest_iteration(spark):
    state = LoopState(spark)
    first_df, _ = state.advance(spark.range(3), F.count("*"))
    second_df, total = state.advance(first_df.selectExpr("id + 1 AS id"), F.sum("id"))
    assert not glob_paths(spark, first_df.inputFiles()[0])
    assert (second_df.count(), total) == (3, 6)


def test_directory_without_success_marker_is_ignored(spark, tmp_path):
    table = ParquetTable(str(tmp_path), make_key_value_df(spark), ["k"])
    table.replace(make_key_value_df(spark, (1, "a")))
    table.replace(make_key_value_df(spark, (2, "b")))
    max(Path(tmp_path).glob("*/_SUCCESS")).unlink()
    table.merge(make_key_value_df(spark, (3, "c")))
    assert_rows(table.read(), [(1, "a"), (3, "c")])


def test_patches_are_periodically_compacted_into_full_snapshot(spark, tmp_path):
    table = ParquetTable(str(tmp_path), make_key_value_df(spark), ["k"], max_patches=1)
    for expected_superseded in (0, 0, 3):
        table.merge(make_key_value_df(spark, (1, "a")))
        assert len(table.superseded_folders()) == expected_superseded


@pytest.mark.parametrize("key", [[], ["k"]])
def test_small_patches_are_compacted_without_rewriting_large_table(
    spark, tmp_path, key
):
    table = ParquetTable(str(tmp_path), make_key_value_df(spark), key, max_patches=2)
    table.replace(
        spark.range(10, 5_010).selectExpr("id AS k", "sha2(string(id), 256) AS v")
    )
    patches = [(i % 2, str(i)) for i in range(6)]
    for patch in patches:
        table.merge(make_key_value_df(spark, patch))
    active_dirs = {Path(file).parent.name for file in table.read().inputFiles()}
    assert len(active_dirs) <= 3 and min(active_dirs).startswith("0000000000-")
    assert_rows(table.read().where("k < 10"), patches[-2:] if key else patches)
