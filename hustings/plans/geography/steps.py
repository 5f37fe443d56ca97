"""Individual steps of the constituency update, for debugging why a link did or did not change."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hustings.functions import text
from hustings.functions.dates import utc_midnight
from hustings.operators import rows
from hustings.operators.joins import anti_join
from hustings.plans.geography import links, postcodes
from hustings.settings import RECENT_SINCE, REPORT_DATE
from hustings.sources.scratch import new_scratch_path
from hustings.sources.stored import ParquetTable
from hustings.sources.tables import Tables


def join_area_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the postcode directory to constituencies on area code."""
    tables = Tables(spark, data_dir)
    return postcodes.with_constituencies(tables.postcode_directory, tables.area_codes)


def normalize_postcode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and normalised postcode of each address."""
    postcode = text.normalize_postcode("postal_code").alias("postcode")
    return Tables(spark, data_dir).addresses.select("id", "postal_code", postcode)


def eligible_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the addresses eligible for the update."""
    return postcodes.filter_eligible_addresses(Tables(spark, data_dir).addresses)


def unseen_rows(
    spark: SparkSession, data_dir: str, last_run: date = RECENT_SINCE
) -> DataFrame:
    """Return the eligible addresses of contacts that had none before ``last_run``."""
    addresses = eligible_addresses(spark, data_dir)
    processed_addresses = addresses.where(F.col("entered_at") < utc_midnight(last_run))
    return anti_join(addresses, processed_addresses, "contact_id")


def lookup_postcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join eligible addresses to the lookup, leaving the constituency null if unmatched."""
    addresses = eligible_addresses(spark, data_dir).drop("entered_at")
    return postcodes.join_postcode_lookup(
        addresses, _build_lookup(Tables(spark, data_dir)), "left"
    )


def drop_null_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lookup results that have both a contact and a constituency."""
    return lookup_postcodes(spark, data_dir).dropna()


def with_constants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the desired links with the default type, permission and case columns."""
    return links.with_link_defaults(
        _build_desired_links(Tables(spark, data_dir)).drop("matches")
    )


def links_in_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current links of contacts that have an eligible address."""
    return links.filter_links_in_scope(
        Tables(spark, data_dir).links, eligible_addresses(spark, data_dir)
    )


def match_existing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each desired link to the current links of the same contact."""
    tables = Tables(spark, data_dir)
    return links.join_current_links(
        _build_desired_links(tables), links.filter_current_links(tables.links)
    )


def changed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the joined rows where the desired and current constituencies differ."""
    return rows.filter_changed_rows(
        match_existing(spark, data_dir), "contact_id_b", "linked_to"
    )


def without_existing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the desired links of contacts that have no current link."""
    tables = Tables(spark, data_dir)
    return anti_join(
        _build_desired_links(tables),
        links.filter_current_links(tables.links),
        "contact_id_a",
    )


def stamp_run_date(
    spark: SparkSession, data_dir: str, run_date: date = REPORT_DATE
) -> DataFrame:
    """Return the links that a run would close and insert, effective on ``run_date``."""
    tables = Tables(spark, data_dir)
    return links.build_link_upserts(
        _build_desired_links(tables), tables.links, F.lit(run_date)
    )


def replace_where(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Deactivate expired in-scope links in a scratch copy of the links table."""
    links_table = ParquetTable(
        new_scratch_path(spark, "links"), Tables(spark, data_dir).links, key=["id"]
    )
    expired_links = links_in_scope(spark, data_dir).where(F.col("end_date") < as_of)
    links_table.prepared().replace_where(
        expired_links, expired_links.withColumn("is_active", F.lit(0))
    )
    return links_table.read()


def _build_lookup(tables: Tables) -> DataFrame:
    return postcodes.build_lookup(tables.postcode_directory, tables.area_codes)


def _build_desired_links(tables: Tables) -> DataFrame:
    return postcodes.build_desired_links(tables.addresses, _build_lookup(tables))
