"""Match contacts to the sitting MPs for their constituencies."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hustings.operators.joins import semi_join, skew_join
from hustings.operators.ranking import top_per_group
from hustings.plans.contacts.people import filter_undeleted_contacts
from hustings.plans.geography.links import filter_current_links
from hustings.plans.members.directory import get_member_documents, get_member_emails
from hustings.sources.scratch import materialize


def find_representatives(
    contacts: DataFrame, links: DataFrame, responses: DataFrame
) -> DataFrame:
    """Return each non-deleted contact's current constituencies and their MPs, if known.

    ``claimants`` is the number of sitting Commons members who list the constituency as their
    seat. If there are several, the one with the latest membership start date is selected.
    """
    contact_links = filter_current_links(links).selectExpr(
        "contact_id_a AS contact_id", "contact_id_b AS constituency_id"
    )
    undeleted_ids = filter_undeleted_contacts(contacts).selectExpr("id AS contact_id")
    names = contacts.selectExpr(
        "id AS constituency_id", "display_name AS constituency_name"
    )
    contact_links = semi_join(contact_links.distinct(), undeleted_ids, "contact_id")
    with_names = skew_join(contact_links, names, "constituency_id", "left")
    with_join_key = with_names.withColumn(
        "seat", _normalize_constituency_name("constituency_name")
    )
    with_mps = skew_join(
        with_join_key, _get_constituency_mps(responses), "seat", "left"
    )
    return with_mps.drop("seat").fillna({"claimants": 0})


def _normalize_constituency_name(col_name: str) -> Column:
    return F.nullif(F.lower(F.trim(col_name)), F.lit(""))


def _get_constituency_mps(responses: DataFrame) -> DataFrame:
    active_mps = materialize(
        get_member_documents(responses)
        .where(
            "member_status = 'active' AND house = 'Commons' AND value.id IS NOT NULL"
        )
        .select(
            _normalize_constituency_name(
                "value.latestHouseMembership.membershipFrom"
            ).alias("seat"),
            F.col("value.latestHouseMembership.membershipStartDate").alias("since"),
            "request_key",
            F.col("value.id").alias("mp_id"),
            F.col("value.nameDisplayAs").alias("mp_name"),
            "party_name",
        )
    )
    mp_counts = active_mps.groupBy("seat").agg(
        F.count_distinct("mp_id").alias("claimants")
    )
    latest_mps = top_per_group(
        active_mps, ["seat"], [F.desc_nulls_last("since"), "request_key"], 1
    )
    seat_mps = mp_counts.join(
        latest_mps.select("seat", "mp_id", "mp_name", "party_name"), "seat"
    )
    return skew_join(seat_mps, get_member_emails(responses), "mp_id", "left")
