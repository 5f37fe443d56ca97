"""Individual warehouse extract steps, for debugging why a row was or was not published."""

from pyspark.sql import DataFrame, SparkSession

from hustings.functions import text
from hustings.operators.joins import filter_if_exists
from hustings.operators.rows import union_all
from hustings.plans.contacts import extracts, people, tags
from hustings.sources.files import read_csv, write_csv
from hustings.sources.scratch import new_scratch_path
from hustings.sources.tables import Tables
from hustings.sources.warehouse import Warehouse


def filter_equals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contacts that the jobs treat as MPs."""
    return people.filter_mp_contacts(Tables(spark, data_dir).contacts)


def non_blank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source rows with a non-blank handle."""
    return extracts.filter_non_blank_handles(Tables(spark, data_dir).social_handles)


def remove_spaces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each handle before and after removing spaces."""
    handle = text.remove_spaces("twitter_handle_9").alias("handle")
    return Tables(spark, data_dir).social_handles.select(
        "entity_id", "twitter_handle_9", handle
    )


def join_contact_handles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join raw handle rows to their contacts, before any cleaning."""
    tables = Tables(spark, data_dir)
    return extracts.join_handles_to_contacts(tables.contacts, tables.social_handles)


def cross_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return handles joined to contacts, or no rows if there are no tag assignments."""
    assignments = Tables(spark, data_dir).tag_assignments
    return filter_if_exists(join_contact_handles(spark, data_dir), assignments)


def join_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each assignment of a defined tag with its contact ID, tag name and description."""
    tables = Tables(spark, data_dir)
    return tags.join_tag_definitions(tables.tag_assignments, tables.tag_definitions)


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that a sync would publish in each table, without writing anything."""
    tables = Tables(spark, data_dir)
    handles = tables.social_handles
    assignments = tables.tag_assignments
    pending_extracts = {
        "handle_rows": extracts.clean_handles(handles),
        "contact_rows": extracts.build_contact_handles(
            tables.contacts, handles, assignments
        ),
        "tag_rows": tags.join_tag_definitions(assignments, tables.tag_definitions),
    }
    row_flags = union_all(
        *(df.selectExpr(f"true AS {name}") for name, df in pending_extracts.items())
    )
    return row_flags.selectExpr(
        *[f"count({name}) AS {name}" for name in pending_extracts]
    )


def table_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the undeleted contacts as a warehouse table and return its rows."""
    contacts = people.filter_undeleted_contacts(Tables(spark, data_dir).contacts)
    return Warehouse.temporary(spark).replace("contacts", contacts)


def csv_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned handles to CSV files and read them back."""
    handles = extracts.clean_handles(Tables(spark, data_dir).social_handles)
    path = new_scratch_path(spark, "handles")
    write_csv(handles, path)
    return read_csv(spark, path, handles.schema)
