"""Read and write Parquet, CSV and JSON on any Hadoop-compatible file system or object store.

CSV follows RFC 4180 and round-trips losslessly: null is an empty field, an empty string is ``""``,
and line breaks, quotes and surrounding whitespace are preserved. Overwrites go to a staging
directory that is renamed on success, so a failed write leaves the existing files readable.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager, nullcontext
from typing import Literal
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import (
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    Observation,
    SparkSession,
)
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructField, StructType

from hustings.operators.fetching import file_id
from hustings.operators.partitions import estimate_size_bytes
from hustings.sources.csv_splits import split_records
from hustings.sources.filesystem import (
    SUCCESS_MARKER_OPTIONS,
    TemporaryDirectory,
    glob_paths,
    rename,
    replacing,
)

SaveMode = Literal["error", "append", "overwrite"]

_INDEX_COLUMN = "row_index"
_CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    # This defaults to the NUL character, which the reader would then drop from quoted values.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
_JSON_DIALECT = {"ignoreNullFields": "false", "timestampFormat": _TIMESTAMP_FORMAT}


def create_local_dataframe(
    spark: SparkSession, schema: StructType | str, rows: Sequence[tuple] = ()
) -> DataFrame:
    """Create a small, possibly empty, DataFrame that can be read without Python workers."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def build_file_reader(spark: SparkSession, pattern: str | None) -> DataFrameReader:
    """Return a reader that filters file names by a glob pattern, if one is given."""
    return spark.read.option("pathGlobFilter", pattern) if pattern else spark.read


def write_parquet(rows: DataFrame, path: str, mode: SaveMode = "error") -> int:
    """Write Parquet files and return the number of rows written."""
    observation = Observation()
    with _open_writer(
        rows.observe(observation, F.count("*").alias("rows")), path, mode
    ) as writer:
        writer.save(format="parquet")
    return observation.get["rows"]


def write_csv(
    rows: DataFrame,
    path: str,
    mode: SaveMode = "error",
    *,
    partition_by: Sequence[str] = (),
    index: bool = False,
) -> None:
    """Write CSV files with a header, prepending a unique row ID column if ``index`` is set."""
    if index:
        rows = rows.select(F.monotonically_increasing_id().alias(_INDEX_COLUMN), "*")
    with _open_writer(rows, path, mode, partition_by) as writer:
        writer.save(
            format="csv",
            lineSep="\n",
            timestampFormat=_TIMESTAMP_FORMAT,
            **_CSV_DIALECT,
        )


def read_csv(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: StructType,
    *,
    pattern: str | None = None,
    missing_ok: bool = False,
    by_position: bool = False,
    line_breaks: bool = True,
    split_bytes: int | None = None,
) -> DataFrame:
    """Read the columns of ``schema``, by name, from CSV files that all have the same header.

    Extra columns are ignored. A missing column, a malformed value or a row with the wrong field
    count raises an error. ``pattern`` filters file names, and ``missing_ok`` skips paths that do
    not exist. With ``by_position``, ``schema`` is applied to all columns by position instead.

    Files larger than ``split_bytes`` (default: the session's maximum partition size) are read by
    multiple tasks. This requires a second pass unless ``line_breaks`` is false, which declares
    that no value spans multiple lines.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    if missing_ok:
        paths = [path for path in paths if glob_paths(spark, path)]
    lines = build_file_reader(spark, pattern).schema("_text string").text(paths)
    if not lines.inputFiles():
        return create_local_dataframe(spark, schema)
    # A null marker that appears in no file stops Spark from reading quoted empty strings as null.
    dialect = _CSV_DIALECT | {"multiLine": str(line_breaks), "nullValue": uuid4().hex}
    reader = build_file_reader(spark, pattern).options(**dialect)
    read_schema = (
        schema
        if by_position
        else _resolve_csv_schema(reader, paths, schema, dialect["nullValue"])
    )
    reader.options(mode="FAILFAST", enforceSchema=by_position, columnPruning=False)
    df = reader.schema(read_schema).csv(paths)
    split_bytes = split_bytes or spark._jconf.filesMaxPartitionBytes()
    if not line_breaks or estimate_size_bytes(lines) <= split_bytes:
        return df.select(*schema.names)

    partition_fields = [field for field in read_schema if field.name in lines.columns]
    data_schema = StructType(
        [field for field in read_schema if field not in partition_fields]
    )
    reader = build_file_reader(spark, pattern).schema(
        StructType([lines.schema[0], *partition_fields])
    )
    is_large = F.col("_metadata.file_size") > split_bytes
    records, skipped_file_ids = split_records(
        reader.text(paths, lineSep="\n").where(is_large),
        read_csv_header(spark, paths, pattern),
        split_bytes,
    )
    parsed = F.from_csv("_text", data_schema.toDDL(), dialect | {"mode": "FAILFAST"})
    split_df = records.select("*", F.inline(F.array(parsed))).select(*schema.names)
    return (
        df.where(~is_large | file_id().isin(skipped_file_ids))
        .select(*schema.names)
        .union(split_df)
    )


def read_csv_header(
    spark: SparkSession, paths: str | list[str], pattern: str | None = None
) -> list[str]:
    """Return the column names exactly as they appear in the CSV header."""
    reader = build_file_reader(spark, pattern).options(
        **_CSV_DIALECT, recursiveFileLookup=True
    )
    header = reader.csv(paths, header=False, multiLine=True).first()
    return [name or "" for name in header or ()]


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files with a header, inferring each column's type from all its non-empty values."""
    return spark.read.options(**_CSV_DIALECT).csv(
        path, multiLine=True, inferSchema=True
    )


def write_json(
    rows: DataFrame,
    path: str,
    mode: SaveMode = "error",
    *,
    partition_by: Sequence[str] = (),
) -> None:
    """Write JSON Lines files."""
    with _open_writer(rows, path, mode, partition_by) as writer:
        writer.save(format="json", **_JSON_DIALECT)


def write_documents(
    documents: DataFrame,
    path: str,
    mode: SaveMode = "error",
    *,
    partition_by: Sequence[str] = (),
    per_array: int | None = None,
) -> None:
    """Write the single-line JSON strings in column ``document`` unchanged, one per line.

    With ``per_array``, each file instead contains one JSON array of at most that many documents.
    """
    documents = documents.select(*partition_by, "document")
    options = {}
    if per_array:
        documents = (
            # Sort for determinism, so a retried task assigns each row to the same file.
            documents.sortWithinPartitions(*partition_by, "document")
            .withColumn(
                "file_number", F.expr(f"monotonically_increasing_id() DIV {per_array}")
            )
            .groupBy(*partition_by, "file_number")
            .agg(
                F.expr(
                    "'[' || array_join(collect_list(document), ',') || ']' AS documents"
                )
            )
            .drop("file_number")
        )
        options = {"maxRecordsPerFile": 1}
    with _open_writer(documents, path, mode, partition_by) as writer:
        writer.save(format="text", **options)


def write_json_arrays(
    rows: DataFrame,
    path: str,
    mode: SaveMode = "error",
    *,
    partition_by: Sequence[str] = (),
    rows_per_file: int = 10_000,
) -> None:
    """Write text files that each contain one JSON array of up to ``rows_per_file`` rows."""
    fields = F.struct(*[name for name in rows.columns if name not in partition_by])
    documents = rows.select(
        *partition_by, F.to_json(fields, _JSON_DIALECT).alias("document")
    )
    write_documents(
        documents, path, mode, partition_by=partition_by, per_array=rows_per_file
    )


def write_binary_files(
    chunks: DataFrame, path: str, suffix: str, terminator: bytes
) -> None:
    """Overwrite a directory with one file per ``file`` number, ordering ``content`` by ``place``.

    All chunks of a file must be in the same partition. Spark can only write raw bytes through the
    text sink, which appends the ASCII ``terminator`` to each chunk.
    """
    spark = chunks.sparkSession
    sorted_df = chunks.sortWithinPartitions("file", "place").selectExpr(
        "file", "string(content)"
    )
    with replacing(spark, path) as staging_dir:
        parts_dir = TemporaryDirectory(spark, staging_dir)
        sorted_df.write.partitionBy("file").text(
            f"{parts_dir.location}/all", lineSep=terminator.decode()
        )
        for part_path in glob_paths(spark, f"{parts_dir.location}/all/file=*/part-*"):
            file_number = int(part_path.rpartition("/file=")[2].partition("/")[0])
            rename(spark, part_path, f"{staging_dir}/part-{file_number:012x}{suffix}")
        parts_dir.remove()


@contextmanager
def _open_writer(
    rows: DataFrame, path: str, mode: SaveMode, partition_by: Sequence[str] = ()
) -> Iterator[DataFrameWriter]:
    """Yield a writer configured with the output path and partitioned by ``partition_by``."""
    overwrite = mode == "overwrite"
    with (
        replacing(rows.sparkSession, path) if overwrite else nullcontext(path)
    ) as output_dir:
        writer = rows.write.mode("error" if overwrite else mode).partitionBy(
            *partition_by
        )
        yield writer.options(path=output_dir, **SUCCESS_MARKER_OPTIONS)


def _resolve_csv_schema(
    reader: DataFrameReader, paths: list[str], schema: StructType, null_marker: str
) -> StructType:
    """Return the files' full schema, using the types in ``schema`` and defaulting to string."""
    header = reader.csv(paths).columns
    if missing := [name for name in schema.names if name not in header]:
        raise ValueError(f"the header of {paths[0]} lacks {', '.join(missing)}")
    # Spark generates a name for an empty header field, but validates against the value it parsed.
    header = [
        null_marker if name == f"_c{i}" else name for i, name in enumerate(header)
    ]
    data_types = {field.name: field.dataType for field in schema}
    return StructType(
        [StructField(name, data_types.get(name, StringType())) for name in header]
    )
