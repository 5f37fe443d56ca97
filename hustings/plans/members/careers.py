"""Extract government, opposition and committee jobs from fetched biographies."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hustings.functions.dates import leading_date
from hustings.functions.labels import chair_title, committee_title
from hustings.operators.intervals import find_covered_intervals, find_overlapping_pairs
from hustings.operators.joins import semi_join, anti_join
from hustings.operators.rows import union_all
from hustings.operators.sequences import number_rows, number_rows_per_group
from hustings.plans.members.responses import get_latest_payloads
from hustings.plans.members.roster import join_documents, with_request_key
from hustings.schemas import BIOGRAPHY_DOCUMENT
from hustings.sources.scratch import materialize

# Descriptive columns and flag columns of the contact database's job table.
JOB_COLUMNS = [
    "entity_id",
    "job_title_11",
    "start_date_12",
    "end_date_13",
    "employer_govt_dept_committee_etc_14",
]
CURRENT_FLAG = "is_current_job_67"
FRONTBENCH_FLAG = "frontbench_job_69"

# Maps each job kind to its array field in the biography document.
_JOB_ARRAY_FIELDS = {
    "government": "governmentPosts",
    "opposition": "oppositionPosts",
    "committee": "committeeMemberships",
}


def extract_job_entries(
    responses: DataFrame, request_keys: DataFrame | None = None
) -> DataFrame:
    """Return one row per job in the latest biography for each key.

    If ``request_keys`` is provided, only those keys are included.
    """
    stack_args = ", ".join(
        f"'{kind}', value.{field}" for kind, field in _JOB_ARRAY_FIELDS.items()
    )
    return (
        get_latest_payloads(responses, "biography", BIOGRAPHY_DOCUMENT, request_keys)
        .selectExpr(
            "request_key",
            f"stack({len(_JOB_ARRAY_FIELDS)}, {stack_args}) AS (job_kind, entries)",
        )
        .selectExpr("request_key", "job_kind", "explode(entries) AS entry")
        .where("entry IS NOT NULL")
        .select(
            "request_key",
            "job_kind",
            F.col("entry.id").alias("office_id"),
            "entry.name",
            leading_date("entry.startDate").alias("start_date"),
            leading_date("entry.endDate").alias("end_date"),
            F.col("entry.additionalInfo").alias("remark"),
        )
    )


def get_member_jobs(members: DataFrame, responses: DataFrame) -> DataFrame:
    """Return all job entries for ``members``, mapped to the job table columns, with ``job_kind``."""
    entries = extract_job_entries(responses, with_request_key(members)).withColumn(
        "job_title_11", chair_title(committee_title(F.col("name")), F.col("remark"))
    )
    member_keys = members.select("entity_id", "member_number").distinct()
    return join_documents(member_keys, entries).selectExpr(
        "member_number",
        "entity_id",
        "job_title_11",
        "start_date AS start_date_12",
        "end_date AS end_date_13",
        "remark AS employer_govt_dept_committee_etc_14",
        "job_kind",
    )


def build_job_table(members: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the distinct jobs of ``members`` with sequential ids from 1 and both flags null."""
    jobs = get_member_jobs(members, responses).select(*JOB_COLUMNS).distinct()
    flags = dict.fromkeys([CURRENT_FLAG, FRONTBENCH_FLAG], F.lit(None).cast("int"))
    return number_rows(jobs, _job_order()).withColumns(flags)


def build_flagged_job_table(
    members: DataFrame, responses: DataFrame, as_of: date
) -> DataFrame:
    """Return the ``build_job_table`` rows, flagging jobs held on ``as_of`` and front-bench posts."""
    start = F.col("start_date_12")
    end = F.col("end_date_13")
    is_current = F.when((start <= as_of) & (end.isNull() | (end > as_of)), 1).otherwise(
        0
    )
    is_frontbench = F.bool_or(F.col("job_kind") != "committee").cast("int")
    jobs = (
        get_member_jobs(members, responses)
        .groupBy(*JOB_COLUMNS)
        .agg(is_current.alias(CURRENT_FLAG), is_frontbench.alias(FRONTBENCH_FLAG))
    )
    return number_rows(jobs, _job_order())


def build_job_lists(members: DataFrame, responses: DataFrame) -> DataFrame:
    """Return distinct jobs, numbered from 1 within each ``member_number``."""
    jobs = get_member_jobs(members, responses).drop("job_kind").distinct()
    numbered = number_rows_per_group(jobs, ["member_number"], _job_order())
    return numbered.select("member_number", "id", *JOB_COLUMNS)


def look_up_jobs(
    requests: DataFrame,
    members: DataFrame,
    responses: DataFrame,
    include_ids: bool = True,
) -> DataFrame:
    """Look up the jobs for each distinct ``request_key`` (a member number).

    Job rows have the ``outcome`` ``found``. Each unmatched request gets one row with null job
    columns and the reason: ``no_biography``, ``no_jobs`` or ``not_sitting``. If ``include_ids`` is
    true, ``id`` numbers each member's jobs from 1 and is 0 for unmatched requests.
    """
    job_arrays = F.array_compact(
        F.array(*[f"value.{field}" for field in _JOB_ARRAY_FIELDS.values()])
    )
    has_jobs = F.exists(F.flatten(job_arrays), lambda entry: entry.isNotNull()).alias(
        "has_jobs"
    )
    biographies = get_latest_payloads(
        responses, "biography", BIOGRAPHY_DOCUMENT, requests
    )
    join_key = F.col("member_number").cast("string")
    requested_members = semi_join(
        members.withColumn("request_key", join_key), requests, "request_key"
    )
    if include_ids:
        jobs = build_job_lists(requested_members, responses)
    else:
        jobs = get_member_jobs(requested_members, responses).drop("job_kind").distinct()
    outcome_sql = """
        CASE
            WHEN has_jobs IS NULL THEN 'no_biography'
            WHEN NOT has_jobs THEN 'no_jobs'
            ELSE 'not_sitting'
        END AS outcome
    """
    request_keys = requests.select("request_key").distinct()
    request_keys = request_keys.join(
        biographies.select("request_key", has_jobs), "request_key", "left"
    )
    matched = jobs.select(
        join_key.alias("request_key"), F.lit("found").alias("outcome"), "*"
    )
    unmatched = anti_join(request_keys, matched, "request_key").selectExpr(
        "request_key", outcome_sql
    )
    results = union_all(matched.drop("member_number"), unmatched)
    return results.fillna({"id": 0}) if include_ids else results


def service_days(responses: DataFrame, as_of: date) -> DataFrame:
    """Compute days of service per member and job kind, counting overlapping days only once."""
    group_cols = ["request_key", "job_kind"]
    return (
        find_covered_intervals(_with_service_intervals(responses, as_of), group_cols)
        .withColumn("days", F.expr("bigint(end - start)"))
        .groupBy(*group_cols)
        .agg(
            F.sum("days").alias("service_days"),
            F.count("*").alias("spells"),
            F.max("days").alias("longest_spell_days"),
        )
    )


def find_committee_colleagues(responses: DataFrame, as_of: date) -> DataFrame:
    """Find pairs of members with overlapping service on the same committee."""
    memberships = _with_service_intervals(responses, as_of).where(
        "job_kind = 'committee'"
    )
    merged_intervals = find_covered_intervals(
        memberships.where("office_id IS NOT NULL"), ["office_id", "request_key"]
    )
    return (
        find_overlapping_pairs(
            materialize(merged_intervals), group="office_id", owner="request_key"
        )
        .groupBy(F.col("owner_a").alias("member_a"), F.col("owner_b").alias("member_b"))
        .agg(
            F.count_distinct("office_id").alias("committees"),
            F.date_from_unix_date(F.min("start")).alias("first_day"),
            F.date_from_unix_date(F.max("end") - 1).alias("last_day"),
        )
    )


def _with_service_intervals(responses: DataFrame, as_of: date) -> DataFrame:
    """Return job entries with a ``[start, end)`` interval in epoch days, capped at ``as_of``."""
    return extract_job_entries(responses).withColumns(
        {
            "start": F.unix_date("start_date"),
            "end": F.unix_date(F.least("end_date", F.lit(as_of))),
        }
    )


def _job_order() -> list[Column]:
    return [F.asc_nulls_last(name) for name in JOB_COLUMNS]
