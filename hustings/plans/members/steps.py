"""Individual legislator pipeline steps, for tracing values from response body to output table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hustings.functions import labels
from hustings.operators import columns, rows
from hustings.plans.members import careers, directory, jobs, responses, roster
from hustings.schemas import CONTACT_DOCUMENT, MEMBER_DOCUMENT
from hustings.sources.scratch import new_scratch_path
from hustings.sources.tables import Tables


def roster_of_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the roster rows of contacts classified as MPs, regardless of roster status."""
    tables = Tables(spark, data_dir)
    return roster.filter_mp_roster(tables.roster, tables.contacts)


def cast_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sitting MPs' valid roster rows with the member number cast to an integer."""
    tables = Tables(spark, data_dir)
    valid_df, _ = roster.split_sitting_by_validity(tables.roster, tables.contacts)
    return columns.cast_to_integers(valid_df, roster.NUMBER_COLUMN)


def response_scan(
    spark: SparkSession, data_dir: str, endpoint: str = "member"
) -> DataFrame:
    """Return the successful responses for an endpoint."""
    return responses.filter_successful(Tables(spark, data_dir).responses, endpoint)


def responses_for_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest successful raw biography response for each sitting MP's member number."""
    tables = Tables(spark, data_dir)
    raw_response = F.struct("response_id", "fetched_at", "body")
    keys_df = roster.with_request_key(
        roster.get_sitting_members(tables.roster, tables.contacts)
    )
    latest = responses.get_latest_responses(
        tables.responses, "biography", raw_response, keys_df
    )
    return latest.selectExpr(
        "try_cast(request_key AS bigint) AS member_number", "value.*"
    )


def parse_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return parsed fields from every successful member response, including superseded ones."""
    parsed = responses.parse_payloads(
        Tables(spark, data_dir).responses, "member", MEMBER_DOCUMENT
    )
    return parsed.selectExpr(
        "response_id",
        "value IS NOT NULL AS is_usable",
        "value.id",
        "value.nameDisplayAs AS name",
    )


def split_active_former(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member's membership end date and the status derived from it."""
    return _members(spark, data_dir).selectExpr(
        "request_key",
        "value.latestHouseMembership.membershipEndDate AS end_date",
        "member_status",
    )


def house_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member's house number and label."""
    return _members(spark, data_dir).selectExpr(
        "request_key", "value.latestHouseMembership.house AS house_number", "house"
    )


def flatten_struct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the member documents to one column per field, before any renaming or labelling."""
    return columns.flatten_struct(
        _members(spark, data_dir).select("request_key", "value.*"), "_"
    )


def clean_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flattened member documents with their published column names."""
    nested = _members(spark, data_dir).select("request_key", "value.*")
    return columns.clean_column_names(columns.flatten_struct(nested))


def json_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the member archive and count its documents by status and party."""
    path = new_scratch_path(spark, "archive")
    jobs.archive_members(Tables(spark, data_dir).responses, path)
    grouped = jobs.load_archive(spark, path).groupBy(
        "member_status", F.col("latestParty.id").alias("party_id")
    )
    return grouped.agg(F.count("*").alias("documents"))


def explode_with_parent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the latest contact documents to one row per entry, including former members."""
    responses_df = Tables(spark, data_dir).responses
    payloads = responses.get_latest_payloads(responses_df, "contact", CONTACT_DOCUMENT)
    return directory.explode_entries(payloads, "request_key")


def union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the postcodes from contacts' addresses and legislators' contact entries."""
    addresses = Tables(spark, data_dir).addresses
    return rows.union_all(
        addresses.selectExpr("contact_id", "postal_code AS postcode"),
        explode_with_parent(spark, data_dir).select("postcode", "request_key"),
    )


def combine_job_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the government, opposition and committee entries from the latest biographies."""
    return careers.extract_job_entries(Tables(spark, data_dir).responses)


def committee_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each job entry's name and its title for a non-chair member."""
    title = labels.committee_title(F.col("name")).alias("title")
    return combine_job_arrays(spark, data_dir).select(
        "request_key", "name", "remark", title
    )


def chair_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each job entry's name and final title, with chair titles applied."""
    title = labels.chair_title(F.col("title"), F.col("remark"))
    return committee_title(spark, data_dir).withColumn("title", title)


def join_jobs_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sitting MPs' job entries joined to their contacts, before deduplication."""
    tables = Tables(spark, data_dir)
    return careers.get_member_jobs(
        roster.get_sitting_members(tables.roster, tables.contacts), tables.responses
    )


def _members(spark: SparkSession, data_dir: str) -> DataFrame:
    return directory.get_member_documents(Tables(spark, data_dir).responses)
