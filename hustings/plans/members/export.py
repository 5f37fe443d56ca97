"""Export all member document fields, including those not in the schema, as wide CSV tables."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from hustings.functions.documents import flatten_json
from hustings.operators.rows import union_all
from hustings.plans.members.directory import standing
from hustings.schemas import MEMBER_DOCUMENT, build_struct
from hustings.sources.files import read_csv_header, read_csv, write_csv
from hustings.sources.filesystem import replacing
from hustings.sources.json_files import read_documents
from hustings.sources.scratch import new_scratch_path, scratch_scope

log = logging.getLogger(__name__)

STATUSES = ("active", "former")
# Stay below the column limit of Spark's CSV reader.
MAX_COLUMNS = 20_000


def load_member_files(
    spark: SparkSession, path: str, pattern: str | None = None, whole_files: bool = True
) -> DataFrame:
    """Read each member's ``request_key`` and ``document`` from JSON files.

    An object with an ``id`` is treated as a member document. Otherwise it is a response envelope,
    with the document in ``value`` and an optional ``request_key`` that defaults to the document id.
    A malformed file, or an object in neither format, raises an error that names the file.
    """
    raw_df = read_documents(spark, path, pattern=pattern, whole_files=whole_files)
    root_fields = F.json_tuple("document", "id", "request_key", "value").alias(
        "id", "key", "value"
    )
    unwrapped = raw_df.select("*", root_fields).selectExpr(
        "file",
        "coalesce(id, key, get_json_object(value, '$.id')) AS request_key",
        "nvl2(id, document, value) AS document",
    )
    is_member = F.isnotnull("request_key") & F.col("document").startswith("{")
    error_expr = F.raise_error(
        F.format_string("an object in %s describes no member", "file")
    )
    document = F.when(is_member, F.col("document")).otherwise(error_expr)
    return unwrapped.select("request_key", document.alias("document"))


def export_all_fields(members: DataFrame, output_dir: str) -> None:
    """Overwrite ``output_dir`` with active and former member tables, writing both or neither.

    Each table has one row per ``document``: its ``request_key``, followed by one column per JSON
    leaf path found in that table's documents. If a field is also named ``request_key``, the key
    column is prefixed with an underscore.
    """
    spark = members.sparkSession
    flattened = members.withColumn(
        "value", F.from_json("document", MEMBER_DOCUMENT)
    ).select(
        "request_key",
        standing()["member_status"].alias("member_status"),
        flatten_json("document").alias("cells"),
    )
    # Field names may differ only in case, which requires a case-sensitive session.
    case_sensitive_spark = spark.newSession()
    case_sensitive_spark.conf.set("spark.sql.caseSensitive", "true")
    with scratch_scope(spark), replacing(spark, output_dir) as staging_dir:
        path = new_scratch_path(spark, "members")
        flattened.write.parquet(path)
        for status in STATUSES:
            materialized = case_sensitive_spark.read.schema(flattened.schema).parquet(
                path
            )
            wide_df = _pivot_cells(materialized.where(F.col("member_status") == status))
            write_csv(wide_df, f"{staging_dir}/{status}")
            log.info(
                "%s members have %d different fields", status, len(wide_df.columns) - 1
            )


def read_exported_cells(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read the exported tables and unpivot them to one row per member and column."""

    def read_unpivoted(status: str) -> DataFrame:
        path = f"{export_dir}/{status}"
        _, *names = read_csv_header(spark, path)
        fields = dict.fromkeys(
            (f"cell_{index}" for index in range(len(names))), StringType()
        )
        wide_df = read_csv(
            spark,
            path,
            build_struct(request_key=StringType(), **fields),
            by_position=True,
        )
        cell_map = F.map_from_arrays(F.lit(names), F.array(*fields)).cast(
            "map<string, string>"
        )
        return wide_df.select(
            "request_key",
            F.lit(status).alias("member_status"),
            F.explode(cell_map).alias("column_name", "cell_value"),
        )

    return union_all(*map(read_unpivoted, STATUSES))


def _pivot_cells(df: DataFrame) -> DataFrame:
    paths = (
        df.select(F.explode(F.map_keys("cells")).alias("path"))
        .distinct()
        .orderBy("path")
    )
    names = [path for (path,) in paths.take(MAX_COLUMNS + 1)]
    if len(names) > MAX_COLUMNS:
        raise ValueError(f"the documents have over {MAX_COLUMNS} different fields")
    key_col = "request_key"
    while key_col in names:
        key_col = f"_{key_col}"
    return df.select("request_key", *[F.col("cells")[name] for name in names]).toDF(
        key_col, *names
    )
