"""Run contact database extracts, checks and reports on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from hustings.plans.contacts import erasure, jobs, merging, network, quality, tags
from hustings.sources.files import create_local_dataframe, write_csv
from hustings.sources.scratch import new_scratch_path
from hustings.sources.tables import Tables
from hustings.sources.warehouse import Warehouse


def handle_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every non-blank social handle with spaces removed."""
    return jobs.publish_handles(
        Warehouse.temporary(spark), Tables(spark, data_dir).social_handles
    )


def contact_handle_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each social handle with its contact's type and name."""
    tables = Tables(spark, data_dir)
    return jobs.publish_contact_handles(
        Warehouse.temporary(spark),
        tables.contacts,
        tables.social_handles,
        tables.tag_assignments,
    )


def tag_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every tag assignment with the tag's name and description."""
    tables = Tables(spark, data_dir)
    return jobs.publish_tags(
        Warehouse.temporary(spark), tables.tag_assignments, tables.tag_definitions
    )


def warehouse_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all three extracts and report their row counts."""
    tables = Tables(spark, data_dir)
    reports = jobs.sync_warehouse(
        Warehouse.temporary(spark),
        tables.contacts,
        tables.social_handles,
        tables.tag_assignments,
        tables.tag_definitions,
    )
    return create_local_dataframe(
        spark, "table_name string, source_rows bigint, loaded_rows bigint", reports
    )


def database_mirror(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the whole contact database to the warehouse and profile every copied column."""
    tables = {
        name: Tables(spark, data_dir).whole(name) for name in jobs.DATABASE_TABLES
    }
    return jobs.mirror_tables(Warehouse.temporary(spark), tables)


def csv_load_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the links as CSV, load the files into the warehouse and summarize the columns."""
    path = new_scratch_path(spark, "links")
    write_csv(Tables(spark, data_dir).links, path)
    return jobs.load_published_csv(Warehouse.temporary(spark), "links", path)


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys that reference missing or deleted contacts, or missing tags."""
    tables = Tables(spark, data_dir)
    contact_refs = {
        "addresses.contact_id": tables.addresses,
        "links.contact_id_a": tables.links,
        "links.contact_id_b": tables.links,
        "area_codes.entity_id": tables.area_codes,
        "social_handles.entity_id": tables.social_handles,
        "tag_assignments.entity_id": tables.tag_assignments,
        "roster.entity_id": tables.roster,
    }
    tag_refs = {"tag_assignments.tag_id": tables.tag_assignments}
    defined_tags = tables.tag_definitions.selectExpr("id", "0 AS is_deleted")
    return quality.count_broken_references(contact_refs, tables.contacts).unionByName(
        quality.count_broken_references(tag_refs, defined_tags)
    )


def shared_handles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find handles shared by multiple contacts, whose posts would be attributed to all of them."""
    tables = Tables(spark, data_dir)
    return quality.find_shared_handles(tables.social_handles, tables.contacts)


def duplicate_contact_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster contact records that likely represent the same person or organization."""
    tables = Tables(spark, data_dir)
    return quality.find_duplicate_clusters(
        tables.contacts, tables.addresses, tables.social_handles
    )


def duplicate_contact_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge duplicate contacts in a temporary warehouse and return row counts per survivor."""
    tables = {
        name: Tables(spark, data_dir).whole(name) for name in merging.MERGED_TABLES
    }
    return merging.merge_duplicates(tables, Warehouse.temporary(spark))


def deleted_contact_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase soft-deleted contacts from a temporary warehouse and return per-table statistics."""
    tables = Tables(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    warehouse.replace_together(
        {name: tables.whole(name) for name in erasure.ERASED_TABLES}
    )
    counts_ddl = ", ".join(
        f"{name} bigint" for name in erasure.ErasureStats._fields[1:]
    )
    return create_local_dataframe(
        spark, f"table_name string, {counts_ddl}", erasure.erase_deleted(warehouse)
    )


def contact_hops_to_mp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest MP that each contact can reach through personal links."""
    tables = Tables(spark, data_dir)
    return network.find_nearest_mps(tables.contacts, tables.links)


def tag_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute co-occurrence counts and lift for tag pairs assigned to the same contacts."""
    tables = Tables(spark, data_dir)
    return tags.compute_tag_cooccurrence(
        tables.tag_assignments, tables.tag_definitions, tables.contacts
    )
