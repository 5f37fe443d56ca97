"""Extract social handles from stored profile pages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hustings.functions.markup import extract_child_link
from hustings.functions.text import handle_from_url
from hustings.operators.joins import skew_join
from hustings.plans.contacts.people import get_profile_keys
from hustings.plans.members.responses import get_latest_responses, filter_successful
from hustings.settings import PROFILE_LINK_POSITION, PROFILE_LINKS_CLASS


def extract_page_links(
    responses: DataFrame,
    css_class: str = PROFILE_LINKS_CLASS,
    position: int = PROFILE_LINK_POSITION,
) -> DataFrame:
    """Extract the social link (``href``) and ``handle`` from each successfully fetched profile."""
    href = extract_child_link("body", css_class, position).alias("href")
    links = filter_successful(responses, "profile").select(
        "request_key", "response_id", href
    )
    return links.withColumn("handle", handle_from_url("href"))


def extract_latest_page_links(
    responses: DataFrame, request_keys: DataFrame | None = None
) -> DataFrame:
    """Extract the link and handle from the latest profile page for each key.

    If ``request_keys`` is provided, only those keys are included.
    """
    href = extract_child_link("body", PROFILE_LINKS_CLASS, PROFILE_LINK_POSITION)
    links = get_latest_responses(
        responses, "profile", href, request_keys
    ).withColumnRenamed("value", "href")
    return links.withColumn("handle", handle_from_url("href"))


def match_handles_to_contacts(contacts: DataFrame, links: DataFrame) -> DataFrame:
    """Join MPs to their non-empty ``found_handle``. ``links`` must have one row per page key."""
    valid_links = links.where("handle != ''")
    return skew_join(get_profile_keys(contacts), valid_links, "request_key").select(
        "entity_id", F.col("handle").alias("found_handle")
    )


def extract_mp_handles(contacts: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the ``found_handle`` of each MP whose latest profile page contains a handle."""
    return match_handles_to_contacts(
        contacts, extract_latest_page_links(responses, get_profile_keys(contacts))
    )
