"""Geography jobs and reports that run on a directory of input tables."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hustings.functions.dates import utc_midnight
from hustings.plans.geography import history, postcodes
from hustings.settings import REPORT_DATE
from hustings.sources.scratch import new_scratch_path
from hustings.sources.stored import ParquetTable
from hustings.sources.tables import Tables


def address_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each address's constituency, or the reason it could not be resolved."""
    tables = Tables(spark, data_dir)
    return postcodes.diagnose_address_matches(
        tables.addresses, tables.postcode_directory, tables.area_codes
    )


def postcode_typo_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a correction and a constituency for each postcode missing from the lookup."""
    tables = Tables(spark, data_dir)
    return postcodes.suggest_corrections(tables.addresses, _build_lookup(tables))


def constituency_contact_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each constituency's contacts, and how many of them have a handle or a tag."""
    tables = Tables(spark, data_dir)
    return history.count_contacts_by_constituency(
        tables.area_codes,
        tables.contacts,
        tables.links,
        tables.social_handles,
        tables.tag_assignments,
        tables.tag_definitions,
    )


def constituency_move_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count moves between each pair of constituencies by year."""
    return history.count_constituency_moves(Tables(spark, data_dir).links)


def constituency_monthly_headcount(
    spark: SparkSession,
    data_dir: str,
    first_month: date = date(2021, 1, 1),
    last_month: date = REPORT_DATE,
) -> DataFrame:
    """Compute each constituency's contact count at the start of every month."""
    return history.compute_monthly_headcount(
        Tables(spark, data_dir).links, first_month, last_month
    )


def link_history_audit(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """List constituency links with invalid dates, inconsistent flags, duplicates or overlaps."""
    return history.audit_links(Tables(spark, data_dir).links, as_of)


def _build_lookup(tables: Tables) -> DataFrame:
    return postcodes.build_lookup(tables.postcode_directory, tables.area_codes)
