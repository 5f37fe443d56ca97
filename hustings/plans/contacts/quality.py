"""Data quality checks to run on the contact database before publishing."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hustings.functions.text import bare_handle, normalize_postcode
from hustings.operators.graphs import connected_components
from hustings.operators.joins import skew_join
from hustings.operators.rows import union_all
from hustings.plans.contacts.people import filter_undeleted_contacts


def count_broken_references(
    child_tables: Mapping[str, DataFrame], parent_table: DataFrame
) -> DataFrame:
    """Count references to missing or deleted ``parent_table`` rows, per foreign key column and ID.

    ``child_tables`` maps ``table.column`` labels to that table's DataFrame. ``parent_table`` must
    have the columns ``id`` and ``is_deleted``.
    """
    references = [
        df.select(
            F.lit(label).alias("source_column"),
            F.col(label.rpartition(".")[2]).alias("referenced_id"),
        )
        for label, df in child_tables.items()
    ]
    return (
        union_all(*references)
        .where("referenced_id IS NOT NULL")
        .groupBy("source_column", "referenced_id")
        .count()
        .join(
            parent_table.selectExpr("id AS referenced_id", "is_deleted"),
            "referenced_id",
            "left",
        )
        .where("is_deleted IS DISTINCT FROM 0")
        .selectExpr(
            "source_column",
            "referenced_id",
            "if(is_deleted IS NULL, 'missing', 'deleted') AS problem",
            "count AS row_count",
        )
    )


def find_shared_handles(social_handles: DataFrame, contacts: DataFrame) -> DataFrame:
    """Find undeleted contacts that share a handle with another undeleted contact."""
    contact_handles = _get_contact_handle_pairs(social_handles, contacts)
    shared_handles = (
        contact_handles.groupBy("handle")
        .agg(F.count("*").alias("holders"))
        .where("holders > 1")
    )
    return skew_join(contact_handles, shared_handles, "handle").selectExpr(
        "handle", "id AS entity_id", "display_name", "holders"
    )


def find_duplicate_clusters(
    contacts: DataFrame, addresses: DataFrame, social_handles: DataFrame
) -> DataFrame:
    """Cluster undeleted contacts that match transitively on handle, or on name and postcode."""
    names = filter_undeleted_contacts(contacts).selectExpr(
        "id",
        "lower(trim(first_name)) AS first_name",
        "lower(trim(last_name)) AS last_name",
    )
    postcodes = addresses.select(
        F.col("contact_id").alias("id"),
        normalize_postcode("postal_code").alias("postcode"),
    )
    names_with_postcodes = skew_join(postcodes, names, "id").where(
        "postcode != '' AND first_name != '' AND last_name != ''"
    )
    edges = union_all(
        _build_star_edges(
            _get_contact_handle_pairs(social_handles, contacts), "handle"
        ),
        _build_star_edges(names_with_postcodes, "first_name", "last_name", "postcode"),
    )
    return connected_components(edges).selectExpr(
        "node AS contact_id", "component AS cluster_id", "size AS cluster_size"
    )


def _get_contact_handle_pairs(
    social_handles: DataFrame, contacts: DataFrame
) -> DataFrame:
    """Return one row per undeleted contact and normalized handle."""
    handle = F.lower(bare_handle("twitter_handle_9")).alias("handle")
    handles = social_handles.select(F.col("entity_id").alias("id"), handle).where(
        "handle != ''"
    )
    return skew_join(handles.distinct(), filter_undeleted_contacts(contacts), "id")


def _build_star_edges(contacts: DataFrame, *match_keys: str) -> DataFrame:
    """Link each contact to the lowest ID with the same ``match_keys``, avoiding all-pairs edges."""
    hubs = contacts.groupBy(*match_keys).agg(
        F.min("id").alias("target"), F.max("id").alias("last")
    )
    matched = skew_join(contacts, hubs.where("target < last"), match_keys)
    return matched.selectExpr("id AS source", "target")
