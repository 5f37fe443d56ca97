"""Entry points that run the legislator jobs and reports on a directory of input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hustings.plans.handles.profiles import extract_mp_handles
from hustings.plans.handles.upsert import upsert_handles
from hustings.plans.members import careers, crawl, directory, jobs, overview, roster
from hustings.plans.members.autofill import autofill_roster
from hustings.plans.members.representatives import find_representatives
from hustings.settings import RECENT_SINCE, REPORT_DATE
from hustings.sources.scratch import materialize, new_scratch_path
from hustings.sources.tables import Tables
from hustings.sources.warehouse import Warehouse


def active_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """List sitting MPs with their member numbers, quarantining rows with malformed numbers."""
    tables = Tables(spark, data_dir)
    quarantine_path = new_scratch_path(spark, "malformed-roster")
    jobs.quarantine_malformed_numbers(tables.roster, tables.contacts, quarantine_path)
    return _get_sitting_members(tables)


def roster_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """List discrepancies between the roster and the fetched member data."""
    tables = Tables(spark, data_dir)
    statuses = directory.get_member_documents(tables.responses).select(
        "request_key", "member_status"
    )
    return roster.reconcile_roster(tables.roster, materialize(statuses))


def roster_autofill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct the roster and insert new MPs in temporary tables; return each roster row's change."""
    tables = Tables(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    return autofill_roster(tables.roster, tables.contacts, tables.responses, warehouse)


def member_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish flattened tables of active and former legislators."""
    return jobs.publish_directory(
        Tables(spark, data_dir).responses, new_scratch_path(spark, "members")
    )


def member_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish contact details for each active legislator."""
    path = new_scratch_path(spark, "member-contacts")
    return jobs.publish_contact_entries(Tables(spark, data_dir).responses, path)


def member_json_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the member documents, bundle them into JSON array files and read those back."""
    archive_path = new_scratch_path(spark, "archive")
    bundle_path = new_scratch_path(spark, "bundles")
    jobs.archive_members(Tables(spark, data_dir).responses, archive_path)
    jobs.bundle_archive(spark, archive_path, bundle_path)
    return jobs.load_archive(spark, bundle_path, arrays=True).selectExpr(
        "member_status",
        "id",
        "nameDisplayAs AS name",
        "latestParty.name AS party_name",
        "latestHouseMembership.house AS house",
        "latestHouseMembership.membershipEndDate AS end_date",
    )


def member_parties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sitting MP's latest party."""
    tables = Tables(spark, data_dir)
    members = directory.with_party(_get_sitting_members(tables), tables.responses)
    return members.selectExpr("party.*", "member_number AS mp_id")


def party_composition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each party's active and former members in each house."""
    return directory.count_seats_by_party(Tables(spark, data_dir).responses)


def member_party_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find legislators whose party changed between consecutive crawls."""
    return directory.detect_party_changes(Tables(spark, data_dir).responses)


def job_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the numbered job history table for all sitting MPs."""
    tables = Tables(spark, data_dir)
    return jobs.publish_job_table(
        Warehouse.temporary(spark), _get_sitting_members(tables), tables.responses
    )


def job_history_per_member(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export sitting MPs' jobs, numbered per member, and read the files back."""
    tables = Tables(spark, data_dir)
    return jobs.export_job_lists(
        _get_sitting_members(tables), tables.responses, new_scratch_path(spark, "jobs")
    )


def member_job_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the jobs for each crawled member number, or the reason none were found."""
    tables = Tables(spark, data_dir)
    requests = tables.responses.where("endpoint IN ('member', 'biography')")
    return careers.look_up_jobs(
        requests, _get_sitting_members(tables), tables.responses
    )


def job_flags(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return the job table with flags for current and front-bench jobs."""
    tables = Tables(spark, data_dir)
    return careers.build_flagged_job_table(
        _get_sitting_members(tables), tables.responses, as_of
    )


def member_service_days(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Calculate each legislator's days served in government, opposition and committee roles."""
    return careers.service_days(Tables(spark, data_dir).responses, as_of)


def committee_colleagues(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Find legislators who have served on a committee together."""
    return careers.find_committee_colleagues(Tables(spark, data_dir).responses, as_of)


def mp_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per sitting MP with party, email address, refreshed handle and job summary."""
    tables = Tables(spark, data_dir)
    contacts = tables.contacts
    responses = tables.responses
    handles = upsert_handles(
        tables.social_handles, materialize(extract_mp_handles(contacts, responses))
    )
    return overview.build_member_overview(
        _get_sitting_members(tables), contacts, responses, handles
    )


def contact_representatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each contact's sitting MP, with the MP's party and email address."""
    tables = Tables(spark, data_dir)
    return find_representatives(tables.contacts, tables.links, tables.responses)


def request_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every URL that a full crawl has to fetch."""
    tables = Tables(spark, data_dir)
    return crawl.build_manifest(tables.roster, tables.contacts, tables.responses)


def response_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate all fetched responses and quarantine the invalid ones."""
    quarantine_path = new_scratch_path(spark, "unusable-responses")
    verdicts, _ = jobs.validate_responses(
        Tables(spark, data_dir).responses, quarantine_path
    )
    return verdicts


def crawl_retry_list(
    spark: SparkSession, data_dir: str, stale_before: date = RECENT_SINCE
) -> DataFrame:
    """List the URLs to fetch when resuming a crawl, with the reason for each."""
    responses = Tables(spark, data_dir).responses
    return crawl.find_requests_to_retry(
        request_manifest(spark, data_dir), responses, stale_before
    )


def _get_sitting_members(tables: Tables) -> DataFrame:
    return roster.get_sitting_members(tables.roster, tables.contacts)
