"""Build a denormalized overview with one row per sitting MP."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hustings.operators.joins import skew_join
from hustings.operators.rows import union_all
from hustings.plans.contacts.extracts import clean_handles
from hustings.plans.members.careers import JOB_COLUMNS, get_member_jobs
from hustings.plans.members.directory import get_member_emails, with_party
from hustings.plans.members.roster import get_lowest_member_numbers
from hustings.sources.scratch import materialize


def build_member_overview(
    members: DataFrame,
    contacts: DataFrame,
    responses: DataFrame,
    social_handles: DataFrame,
) -> DataFrame:
    """Return the party, email address, handle and job summary for each contact in ``members``.

    If an attribute has multiple values, the minimum is used.
    """
    members = materialize(members)
    member_numbers = get_lowest_member_numbers(members)
    parties = with_party(member_numbers, responses).selectExpr(
        "entity_id", "party.name AS party_name"
    )
    emails = get_member_emails(responses).withColumnRenamed("mp_id", "member_number")
    handles = clean_handles(social_handles).selectExpr(
        "entity_id", "twitter_handle_9 AS handle"
    )
    jobs = (
        get_member_jobs(members, responses)
        .select(*JOB_COLUMNS)
        .distinct()
        .selectExpr(
            "entity_id",
            "true AS is_job",
            """CASE WHEN start_date_12 IS NOT NULL AND job_title_11 IS NOT NULL
                THEN struct(-unix_date(start_date_12) AS age, job_title_11 AS title) END AS job""",
        )
    )
    attribute_cols = ["member_number", "party_name", "email", "handle"]
    # Union and aggregate in a single shuffle; joining would need one shuffle per input.
    aggregated = (
        union_all(
            member_numbers,
            parties,
            skew_join(member_numbers, emails, "member_number"),
            handles,
            jobs,
        )
        .groupBy("entity_id")
        .agg(
            *[F.min(name).alias(name) for name in attribute_cols],
            F.count("is_job").alias("job_count"),
            F.min("job")["title"].alias("latest_job"),
        )
    )
    names = contacts.selectExpr("id AS entity_id", "display_name")
    return names.join(member_numbers, "entity_id", "left_semi").join(
        aggregated, "entity_id"
    )
