"""Jobs that validate the legislators' source data and publish tables and files from it."""

import logging
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hustings.plans.members.careers import build_job_lists, build_job_table
from hustings.plans.members.directory import (
    contact_entries,
    flatten_members,
    get_raw_member_documents,
)
from hustings.plans.members.responses import REQUEST_COLUMNS, verdict, with_is_current
from hustings.plans.members.roster import split_sitting_by_validity
from hustings.schemas import MEMBER_DOCUMENT
from hustings.sources.files import (
    read_csv,
    create_local_dataframe,
    write_csv,
    write_documents,
    write_parquet,
)
from hustings.sources.json_files import read_documents
from hustings.sources.scratch import materialize
from hustings.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

JOB_TABLE = "job_history"


def quarantine_malformed_numbers(
    roster: DataFrame, contacts: DataFrame, path: str
) -> int:
    """Quarantine sitting MPs' roster rows with a malformed member number and return the count."""
    _, malformed = split_sitting_by_validity(roster, contacts)
    count = write_parquet(malformed, path, "overwrite")
    if count:
        log.warning(
            "%d roster rows have a malformed member number; see %s", count, path
        )
    return count


def validate_responses(
    responses: DataFrame, quarantine_path: str
) -> tuple[DataFrame, DataFrame]:
    """Validate all responses and quarantine the invalid ones, including their bodies.

    Returns the ``verdict`` for each response, and response counts by endpoint and verdict.
    """
    validated = materialize(
        responses.withColumn("verdict", verdict()).withColumn(
            "body", F.when(F.col("verdict") != "ok", F.col("body"))
        )
    )
    write_parquet(validated.where("verdict != 'ok'"), quarantine_path, "overwrite")
    counts = validated.groupBy("endpoint", "verdict").count()
    for endpoint, outcome, count in sorted(counts.collect()):
        log.info("%s responses judged %s: %d", endpoint, outcome, count)
    return (
        with_is_current(validated).select(
            "response_id", *REQUEST_COLUMNS, "verdict", "is_current"
        ),
        counts,
    )


def publish_directory(
    responses: DataFrame, output_dir: str, schema: StructType = MEMBER_DOCUMENT
) -> DataFrame:
    """Overwrite the member directory CSV, partitioned by member status, and read it back."""
    members = flatten_members(responses, schema)
    write_csv(members, output_dir, "overwrite", partition_by=["member_status"])
    return read_csv(responses.sparkSession, output_dir, members.schema)


def publish_contact_entries(responses: DataFrame, path: str) -> DataFrame:
    """Overwrite the CSV of active members' contact entries and read it back."""
    entries = contact_entries(responses)
    write_csv(entries, path, "overwrite")
    return read_csv(responses.sparkSession, path, entries.schema)


def publish_job_table(
    warehouse: Warehouse,
    members: DataFrame,
    responses: DataFrame,
    table_name: str = JOB_TABLE,
) -> DataFrame:
    """Overwrite the job history table with the jobs of ``members`` and return its rows."""
    return warehouse.replace(table_name, build_job_table(members, responses))


def export_job_lists(
    members: DataFrame, responses: DataFrame, output_dir: str
) -> DataFrame:
    """Export each member's numbered jobs as CSV and read the files back as one DataFrame.

    Each export uses a unique subdirectory of ``output_dir``, so earlier exports are never read.
    """
    job_lists = build_job_lists(members, responses)
    path = f"{output_dir}/export-{uuid4().hex}"
    write_csv(job_lists.sortWithinPartitions("member_number", "id"), path)
    return read_csv(
        responses.sparkSession, path, job_lists.schema, pattern="part-*.csv"
    )


def archive_members(responses: DataFrame, path: str) -> None:
    """Overwrite the archive of raw member documents, partitioned by member status."""
    documents = get_raw_member_documents(responses)
    write_documents(documents, path, "overwrite", partition_by=["member_status"])


def bundle_archive(
    spark: SparkSession,
    archive_path: str,
    output_path: str,
    docs_per_file: int = 10_000,
) -> None:
    """Overwrite ``output_path`` with an archive copy for tools expecting one JSON array per file."""
    documents = spark.read.schema("document string, member_status string").text(
        archive_path
    )
    if not documents.inputFiles():
        documents = create_local_dataframe(spark, documents.schema)
    write_documents(
        documents,
        output_path,
        "overwrite",
        partition_by=["member_status"],
        per_array=docs_per_file,
    )


def load_archive(
    spark: SparkSession,
    path: str,
    schema: StructType = MEMBER_DOCUMENT,
    pattern: str = "part-*",
    arrays: bool = False,
) -> DataFrame:
    """Read archived documents with their ``member_status``. Set ``arrays`` for bundled archives.

    Malformed files raise an error. Documents are archived raw, so type mismatches parse as null.
    """
    archived = read_documents(spark, path, pattern=pattern, whole_files=arrays)
    if "member_status" not in archived.columns:
        archived = archived.withColumn("member_status", F.lit(None).cast("string"))
    fields = F.inline(F.array(F.from_json("document", schema)))
    return archived.select(fields, "member_status")
