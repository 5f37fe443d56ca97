"""Cleaned copies of operational tables for analysts to query in the warehouse."""

from pyspark.sql import DataFrame

from hustings.functions.text import is_filled, remove_spaces
from hustings.operators.joins import filter_if_exists, skew_join


def filter_non_blank_handles(social_handles: DataFrame) -> DataFrame:
    """Keep rows with a non-blank handle."""
    return social_handles.where(is_filled("twitter_handle_9"))


def clean_handles(social_handles: DataFrame) -> DataFrame:
    """Drop rows with blank handles and remove spaces from the other handles; keep all columns."""
    handle = remove_spaces("twitter_handle_9")
    return filter_non_blank_handles(social_handles).withColumn(
        "twitter_handle_9", handle
    )


def join_handles_to_contacts(
    contacts: DataFrame, social_handles: DataFrame
) -> DataFrame:
    """Join each handle to its contact's type and name, including soft-deleted contacts."""
    contact_columns = ["id", "contact_type", "contact_sub_type", "display_name"]
    handles = social_handles.selectExpr("entity_id AS id", "twitter_handle_9")
    return skew_join(handles, contacts, "id").select(
        *contact_columns, "twitter_handle_9"
    )


def build_contact_handles(
    contacts: DataFrame,
    social_handles: DataFrame,
    tag_assignments: DataFrame | None = None,
) -> DataFrame:
    """Return each contact's distinct non-blank handles with the contact's type and name.

    Spaces are removed after deduplication, so handles that differ only in spaces each keep a row.
    If ``tag_assignments`` is provided but empty, the result is empty.
    """
    handles = (
        filter_non_blank_handles(social_handles)
        .select("entity_id", "twitter_handle_9")
        .distinct()
    )
    contact_handles = join_handles_to_contacts(contacts, handles).withColumns(
        {name: remove_spaces(name) for name in ("contact_sub_type", "twitter_handle_9")}
    )
    return (
        contact_handles
        if tag_assignments is None
        else filter_if_exists(contact_handles, tag_assignments)
    )
