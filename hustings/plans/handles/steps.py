"""Individual steps of the handle refresh, for debugging why a handle was or was not found."""

from pyspark.sql import DataFrame, SparkSession

from hustings.functions import text
from hustings.operators import joins
from hustings.plans.contacts.people import get_profile_keys
from hustings.plans.handles import profiles
from hustings.sources.scratch import materialize
from hustings.sources.tables import Tables


def name_slug(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the request key of each MP's profile page."""
    return get_profile_keys(Tables(spark, data_dir).contacts)


def extract_profile_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the social link from every fetched profile page, including older versions."""
    return handle_from_url(spark, data_dir).drop("handle")


def handle_from_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the handle parsed from the social link of every fetched profile page."""
    return profiles.extract_page_links(Tables(spark, data_dir).responses)


def drop_not_found(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the MPs whose latest profile page contains a handle."""
    tables = Tables(spark, data_dir)
    return profiles.extract_mp_handles(tables.contacts, tables.responses)


def outer_with_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join the stored handles (left) with the extracted handles (right)."""
    found_handles = materialize(drop_not_found(spark, data_dir))
    return joins.full_join_with_origin(
        Tables(spark, data_dir).social_handles, found_handles, "entity_id"
    )


def blank_at_sign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored handle before and after replacing ``@`` signs with spaces."""
    handle = text.blank_at_sign("twitter_handle_9").alias("handle")
    return Tables(spark, data_dir).social_handles.select(
        "entity_id", "twitter_handle_9", handle
    )
