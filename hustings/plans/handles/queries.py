"""Social handle jobs and reports that run on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from hustings.plans.handles import profiles, upsert
from hustings.sources.scratch import materialize, new_scratch_path
from hustings.sources.stored import ParquetTable
from hustings.sources.tables import Tables


def profile_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the social link and handle from the latest version of each profile page."""
    return profiles.extract_latest_page_links(Tables(spark, data_dir).responses)


def handle_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview how a refresh would change each handle row, without applying the changes."""
    tables = Tables(spark, data_dir)
    found_handles = materialize(
        profiles.extract_mp_handles(tables.contacts, tables.responses)
    )
    return upsert.compare_handles(tables.social_handles, found_handles).selectExpr(
        "entity_id",
        "twitter_handle_9 AS stored_handle",
        "found_handle",
        "origin",
        "outcome",
    )
