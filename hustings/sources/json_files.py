"""Strict JSON readers that detect every malformed file.

Spark's built-in reader returns a null row for a truncated file, skips empty files and ignores
content after the first value. These readers load files as text and parse them strictly, keeping
the source file name for error reporting.
"""

import logging
from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from hustings.functions.payloads import object_texts, parse_objects
from hustings.operators.columns import with_pushdown_barrier
from hustings.operators.rows import union_all
from hustings.schemas import build_struct
from hustings.sources.files import (
    build_file_reader,
    create_local_dataframe,
    write_parquet,
)
from hustings.sources.filesystem import list_committed_directories, get_size_in_bytes
from hustings.sources.scratch import materialize

log = logging.getLogger(__name__)

_PADDING = " \t\r\n\N{BYTE ORDER MARK}"


def read_json(
    spark: SparkSession,
    path: str,
    schema: StructType,
    *,
    pattern: str | None = None,
    whole_files: bool = False,
    quarantine: str | None = None,
) -> DataFrame:
    """Read the JSON files whose names match ``pattern`` into one DataFrame.

    Files contain one object per line. With ``whole_files``, each contains a single object or array
    of objects with any formatting, and must fit in a task's memory. ``NAME=VALUE`` partition
    directories populate the matching columns of ``schema``.

    A line or file that is truncated or invalid, contains non-object values, or has a field of the
    wrong type raises an error naming the file. If a ``quarantine`` directory is given, such input
    is skipped instead, and that directory is overwritten with a table of the ``file``, ``fault``
    and ``text`` of each malformed record.
    """
    raw_df = _read_raw_text(spark, path, pattern, whole_files, schema)
    data_schema = StructType(
        [field for field in schema if field.name not in raw_df.columns]
    )
    objects = _objects(
        raw_df, lambda text: parse_objects(text, data_schema), quarantine
    )
    fields = {name: F.col("_object")[name].alias(name) for name in data_schema.names}
    return objects.select(*[fields.get(name, name) for name in schema.names])


def read_documents(
    spark: SparkSession,
    path: str,
    *,
    pattern: str | None = None,
    whole_files: bool = False,
    quarantine: str | None = None,
) -> DataFrame:
    """Like ``read_json``, but return each object's JSON string as ``document``, with its ``file``.

    ``NAME=VALUE`` partition directories are added as string columns.
    """
    objects = _objects(
        _read_raw_text(spark, path, pattern, whole_files), object_texts, quarantine
    )
    return objects.withColumnsRenamed({"_file": "file", "_object": "document"})


def _read_raw_text(
    spark: SparkSession,
    path: str,
    pattern: str | None,
    whole_files: bool,
    schema: StructType = build_struct(),
) -> DataFrame:
    """Read each non-blank line or whole file as ``_text``, with ``_file`` and partition columns."""
    data_types = {field.name: field.dataType for field in schema}
    discovered_df = build_file_reader(spark, pattern).schema("_text string").text(path)
    read_schema = build_struct(
        **{name: data_types.get(name, StringType()) for name in discovered_df.columns}
    )
    raw_df = (
        build_file_reader(spark, pattern)
        .schema(read_schema)
        .text(path, wholetext=whole_files)
    )
    raw_df = raw_df.withColumns(
        {
            "_text": F.btrim("_text", F.lit(_PADDING)),
            "_file": F.col("_metadata.file_path"),
        }
    )
    if not whole_files:
        return raw_df.where("_text != ''")
    files = discovered_df.inputFiles()
    # Spark lists empty files but never scans them. A binaryFile count does not open any files.
    if build_file_reader(spark, pattern).load(path, "binaryFile").count() == len(files):
        return raw_df
    truncated = [
        (file, "")
        for file in map(unquote, files)
        if _is_truncated_empty_file(spark, file)
    ]
    return union_all(
        raw_df, create_local_dataframe(spark, "_file string, _text string", truncated)
    )


def _is_truncated_empty_file(spark: SparkSession, file: str) -> bool:
    """Return whether a file is empty and its directory has no ``_SUCCESS`` marker."""
    return not get_size_in_bytes(spark, file) and not list_committed_directories(
        spark, file.rpartition("/")[0]
    )


def _objects(
    raw_df: DataFrame, parse: Callable[[Column], Column], quarantine: str | None
) -> DataFrame:
    """Parse ``_text`` into an array with ``parse`` and explode it into one row per ``_object``."""
    text = F.col("_text")
    objects = F.when(F.is_valid_utf8(text), parse(text))
    reason = (
        F.when(text == "", "it is empty")
        .when(~F.is_valid_utf8(text), "it is not UTF-8")
        .when(
            F.isnull(parse_objects(text, build_struct())),
            "it is no complete object or list of them",
        )
        .otherwise("a field has the wrong type")
    )
    if quarantine is None:
        error = F.raise_error(F.format_string("broken JSON in %s: %s", "_file", reason))
        return raw_df.withColumn("_object", F.explode(F.coalesce(objects, error))).drop(
            "_text"
        )

    error_record = F.struct(
        F.col("_file").alias("file"), reason.alias("fault"), text.alias("text")
    )
    parsed = with_pushdown_barrier(raw_df, "_objects", objects)
    parsed = parsed.withColumn(
        "_broken", F.when(F.isnull("_objects"), error_record)
    ).drop("_text")
    parsed = materialize(
        parsed.withColumn("_object", F.explode_outer("_objects")).drop("_objects")
    )
    malformed_df = parsed.where("_broken IS NOT NULL").select("_broken.*")
    malformed_df = malformed_df.withColumn("text", F.make_valid_utf8("text"))
    if malformed_count := write_parquet(malformed_df, quarantine, "overwrite"):
        log.warning(
            "set %d broken JSON texts aside; see %s", malformed_count, quarantine
        )
    return parsed.where("_object IS NOT NULL").drop("_broken")
