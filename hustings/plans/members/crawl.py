"""Build request lists for the crawler. This module makes no network calls."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hustings.functions.dates import utc_midnight
from hustings.operators.rows import union_distinct
from hustings.plans.contacts.people import get_profile_keys
from hustings.plans.members.directory import get_active_member_ids
from hustings.plans.members.responses import (
    HTTP_NOT_FOUND,
    HTTP_OK,
    REQUEST_COLUMNS,
    verdict,
)
from hustings.plans.members.roster import get_sitting_members
from hustings.settings import MEMBERS_URL, PROBED_MEMBER_NUMBERS, PROFILES_URL


@dataclass(frozen=True)
class CrawlSites:
    """Base URLs for member documents and profile pages."""

    members: str = MEMBERS_URL
    profiles: str = PROFILES_URL

    def url(self) -> Column:
        """Build the request URL from the ``endpoint`` and ``request_key`` columns."""
        endpoint = F.col("endpoint")
        base_url = F.when(endpoint == "profile", self.profiles).otherwise(self.members)
        suffix = F.when(endpoint == "biography", "/Biography").when(
            endpoint == "contact", "/Contact"
        )
        return F.concat(base_url, "request_key", suffix.otherwise(""))


def build_manifest(
    roster: DataFrame,
    contacts: DataFrame,
    responses: DataFrame,
    sites: CrawlSites = CrawlSites(),
    max_probe_number: int = PROBED_MEMBER_NUMBERS,
) -> DataFrame:
    """Return the distinct requests for a full crawl, with their URLs.

    Member numbers up to ``max_probe_number`` are always requested, to discover new members.
    """
    sitting_members = get_sitting_members(roster, contacts).where(
        "member_number IS NOT NULL"
    )
    request_key_sql = "string(member_number) AS request_key"
    probes = roster.sparkSession.range(1, max_probe_number + 1).toDF("member_number")
    requests = union_distinct(
        probes.selectExpr("'member' AS endpoint", request_key_sql),
        sitting_members.selectExpr(
            "explode(array('member', 'biography')) AS endpoint", request_key_sql
        ),
        get_active_member_ids(responses).selectExpr(
            "'contact' AS endpoint", request_key_sql
        ),
        get_profile_keys(contacts).selectExpr("'profile' AS endpoint", "request_key"),
    )
    return requests.withColumn("url", sites.url())


def find_requests_to_retry(
    requests: DataFrame, responses: DataFrame, stale_before: date
) -> DataFrame:
    """Return requests whose latest fetch is missing, failed, unusable or stale, with the reason."""
    outcome = F.struct(
        "response_id", "status", "fetched_at", verdict().alias("verdict")
    )
    fetch_summary = (
        responses.select(*REQUEST_COLUMNS, outcome.alias("outcome"))
        .groupBy(*REQUEST_COLUMNS)
        .agg(F.count("*").alias("attempts"), F.max("outcome").alias("last"))
    )
    status = F.col("last.status")
    reason = (
        F.when(F.isnull("last"), "never")
        .when(status.isNull() | ~status.isin(HTTP_OK, HTTP_NOT_FOUND), "failed")
        .when((status == HTTP_OK) & (F.col("last.verdict") != "ok"), "unusable")
        .when(F.col("last.fetched_at") < utc_midnight(stale_before), "stale")
    )
    return (
        requests.join(fetch_summary, REQUEST_COLUMNS, "left")
        .select(
            *REQUEST_COLUMNS,
            "url",
            reason.alias("reason"),
            "attempts",
            status.alias("last_status")
        )
        .where("reason IS NOT NULL")
        .fillna({"attempts": 0})
    )
