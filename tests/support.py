"""Test helpers for building small tables and comparing results regardless of row order."""

import math
import os
from collections import Counter
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def data_dir(scale_factor: str) -> str:
    """Return the directory of generated tables for a scale factor, such as ``sf0.01``."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def parse_utc(text: str) -> datetime:
    """Parse an ISO date or timestamp as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_arrow_table(schema: StructType, rows: Iterable[tuple | Mapping]) -> pa.Table:
    """Build an Arrow table from tuples or dicts, filling missing columns with nulls."""
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark: SparkSession, schema: StructType | str, rows: Iterable) -> DataFrame:
    """Build a DataFrame from tuples or dicts."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def failing(df: DataFrame) -> DataFrame:
    """Return a DataFrame with the same schema that raises as soon as a task evaluates a row."""
    return df.repartition(2).where("assert_true(rand() < 0, 'planned failure') IS NULL")


def write_table(path: Path, schema: StructType, rows: Iterable) -> None:
    """Write rows to a single Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(schema, rows), path)


def collect_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect a result's rows as plain tuples, with timestamps in UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_rows(result: DataFrame | Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, counting duplicates and allowing a float tolerance."""
    actual = collect_tuples(result) if isinstance(result, DataFrame) else list(result)
    actual_counts = Counter(actual)
    expected_counts = Counter(expected)
    extra, missing = (
        sorted(diff.elements(), key=_row_sort_key)
        for diff in (actual_counts - expected_counts, expected_counts - actual_counts)
    )
    if len(extra) != len(missing) or not all(map(_close, extra, missing)):
        mismatches = [pair for pair in zip(extra, missing) if not _close(*pair)]
        raise AssertionError(
            f"got {actual_counts.total()} rows, expected {expected_counts.total()}; "
            f"first differences: {mismatches[:3] or (extra[:3], missing[:3])}"
        )


def connect_duckdb(input_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in ``input_dir``."""
    connection = duckdb.connect()
    for path in Path(input_dir).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{file_pattern}'")
    return connection


def fetch_sql_rows(input_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query over the tables in ``input_dir`` and return its rows."""
    return connect_duckdb(input_dir).execute(sql).fetchall()


def assert_matches_sql(result_df: DataFrame, input_dir: str, sql: str) -> None:
    """Assert that a DataFrame has the same columns, types and rows as the reference SQL query."""
    actual = result_df.toArrow()
    expected = pa.table(connect_duckdb(input_dir).sql(sql))
    assert _get_schema_signature(actual) == _get_schema_signature(expected)
    assert_rows(collect_tuples(actual), collect_tuples(expected))


def _get_schema_signature(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _row_sort_key(row: tuple) -> tuple[str, list[float]]:
    floats = [value for value in row if isinstance(value, float)]
    return str([str(value) for value in row if not isinstance(value, float)]), floats


def _close(actual: tuple, expected: tuple) -> bool:
    return all(
        (
            math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-9)
            if type(a) is type(b) is float
            else a == b
        )
        for a, b in zip(actual, expected, strict=True)
    )
