"""Jobs that load handles, contacts, tags and published CSV files into the warehouse."""

import logging
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, IntegralType, StringType

from hustings.operators.columns import profile_columns
from hustings.operators.rows import union_all
from hustings.plans.contacts.extracts import clean_handles, build_contact_handles
from hustings.plans.contacts.tags import get_assigned_tags
from hustings.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Names of the published tables.
HANDLE_TABLE = "twitter_handles"
CONTACT_TABLE = "contact_info_twitter"
TAG_TABLE = "tag_info"
# Source tables in the contact database.
DATABASE_TABLES = (
    "contacts",
    "addresses",
    "links",
    "area_codes",
    "social_handles",
    "tag_definitions",
    "tag_assignments",
    "roster",
)


class LoadReport(NamedTuple):
    """Row counts for a published table and its primary source."""

    table_name: str
    source_rows: int
    loaded_rows: int


def publish_handles(warehouse: Warehouse, social_handles: DataFrame) -> DataFrame:
    """Replace the handle table and return its rows."""
    return warehouse.replace(HANDLE_TABLE, clean_handles(social_handles))


def publish_contact_handles(
    warehouse: Warehouse,
    contacts: DataFrame,
    social_handles: DataFrame,
    tag_assignments: DataFrame,
) -> DataFrame:
    """Replace the table of contacts with handles and return its rows."""
    contact_handles = build_contact_handles(contacts, social_handles, tag_assignments)
    return warehouse.replace(CONTACT_TABLE, contact_handles)


def publish_tags(
    warehouse: Warehouse, tag_assignments: DataFrame, tag_definitions: DataFrame
) -> DataFrame:
    """Replace the tag table (one row per assignment) and return its rows."""
    return warehouse.replace(
        TAG_TABLE, get_assigned_tags(tag_assignments, tag_definitions)
    )


def sync_warehouse(
    warehouse: Warehouse,
    contacts: DataFrame,
    social_handles: DataFrame,
    tag_assignments: DataFrame,
    tag_definitions: DataFrame,
) -> list[LoadReport]:
    """Atomically replace all three tables and report their row counts; raise if a load fails."""
    extracts = {
        HANDLE_TABLE: clean_handles(social_handles),
        CONTACT_TABLE: build_contact_handles(contacts, social_handles, tag_assignments),
        TAG_TABLE: get_assigned_tags(tag_assignments, tag_definitions),
    }
    handles, contact_handles, tags = warehouse.replace_together(extracts).values()
    source_handle_count = social_handles.count()
    reports = [
        LoadReport(HANDLE_TABLE, source_handle_count, handles.count()),
        LoadReport(CONTACT_TABLE, source_handle_count, contact_handles.count()),
        LoadReport(TAG_TABLE, tag_assignments.count(), tags.count()),
    ]
    for report in reports:
        log.info("%s: %d source rows, %d loaded", *report)
    return reports


def mirror_tables(warehouse: Warehouse, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Copy tables of any schema to the warehouse and profile every copied column.

    If ``social_handles`` is included, its cleaned extract is also published. All copies are
    replaced atomically, so they always come from the same run.
    """
    if "social_handles" in tables:
        tables = {**tables, HANDLE_TABLE: clean_handles(tables["social_handles"])}
    mirrored_tables = warehouse.replace_together(tables)
    profiles = [
        profile_columns(df).select(F.lit(name).alias("table_name"), "*")
        for name, df in mirrored_tables.items()
    ]
    return union_all(*profiles)


def load_published_csv(warehouse: Warehouse, table_name: str, path: str) -> DataFrame:
    """Replace a table from CSV files using schema inference and summarize each loaded column."""
    row_count = warehouse.load_csv(table_name, path)
    df = warehouse.read(table_name)
    column_stats = [
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.lit(index + 1).alias("ordinal"),
            F.lit(_type_label(field.dataType)).alias("detected_kind"),
            F.count(df[index]).alias("filled_rows"),
            F.lit(row_count).cast("bigint").alias("loaded_rows"),
        )
        for index, field in enumerate(df.schema)
    ]
    return df.select(F.array(*column_stats).alias("columns")).select(
        F.inline("columns")
    )


def _type_label(data_type: DataType) -> str:
    is_integral_decimal = isinstance(data_type, DecimalType) and data_type.scale == 0
    if is_integral_decimal or isinstance(data_type, IntegralType):
        return "integer"
    return "text" if isinstance(data_type, StringType) else data_type.typeName()
