"""Common contact filters shared across jobs."""

from pyspark.sql import DataFrame

from hustings.functions.text import name_slug
from hustings.operators.rows import filter_equals
from hustings.settings import MP_SUBTYPE, MP_SUFFIX_ID


def filter_undeleted_contacts(contacts: DataFrame) -> DataFrame:
    """Keep the contacts that have not been deleted."""
    return filter_equals(contacts, is_deleted=0)


def filter_mp_contacts(contacts: DataFrame, subtype: str = MP_SUBTYPE) -> DataFrame:
    """Keep the undeleted contacts with the MP subtype."""
    return filter_equals(contacts, is_deleted=0, contact_sub_type=subtype)


def get_profile_keys(
    contacts: DataFrame, subtype: str = MP_SUBTYPE, suffix_id: int = MP_SUFFIX_ID
) -> DataFrame:
    """Return the ``entity_id`` and ``request_key`` for each MP with a profile page."""
    return (
        filter_equals(filter_mp_contacts(contacts, subtype), suffix_id=suffix_id)
        .where("first_name IS NOT NULL AND last_name IS NOT NULL")
        .withColumnRenamed("id", "entity_id")
        .select("entity_id", name_slug("first_name", "last_name").alias("request_key"))
    )
