"""Merge each cluster of duplicate contacts into its survivor, the contact with the lowest ID."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hustings.operators.joins import semi_join, skew_join
from hustings.operators.rows import union_all
from hustings.plans.contacts.quality import find_duplicate_clusters
from hustings.sources.scratch import materialize
from hustings.sources.warehouse import Warehouse

# Foreign key columns that reference a contact, by table.
CONTACT_FOREIGN_KEYS = {
    "addresses": ["contact_id"],
    "links": ["contact_id_a", "contact_id_b"],
    "social_handles": ["entity_id"],
    "tag_assignments": ["entity_id"],
    "roster": ["entity_id"],
    "area_codes": ["entity_id"],
}
MERGED_TABLES = (*CONTACT_FOREIGN_KEYS, "contacts")
_DEDUPLICATED_TABLES = ("social_handles", "tag_assignments")
_COUNT_COLUMN_BY_TABLE = {
    "addresses": "address_rows",
    "links": "link_rows",
    "social_handles": "handle_rows",
    "tag_assignments": "tag_rows",
    "roster": "roster_rows",
}


def merge_duplicates(
    tables: Mapping[str, DataFrame], warehouse: Warehouse
) -> DataFrame:
    """Write the ``MERGED_TABLES`` with duplicates merged and return row counts per survivor.

    The other contacts in a cluster are soft-deleted and references to them are remapped to the
    survivor. Its self-links are dropped, and its handle and tag rows are deduplicated. All tables
    are replaced atomically, so a failed write leaves them unchanged.
    """
    contacts = tables["contacts"]
    handles = tables["social_handles"]
    clusters = materialize(
        find_duplicate_clusters(contacts, tables["addresses"], handles)
    )
    remapped_tables = {
        name: _remap_foreign_keys(name, tables[name], clusters)
        for name in CONTACT_FOREIGN_KEYS
    }
    is_deleted = F.when(F.col("_id") != F.col("id"), 1).otherwise(F.col("is_deleted"))
    updated_contacts = _with_survivor_id(contacts, "id", clusters).withColumn(
        "is_deleted", is_deleted
    )
    merged_tables = warehouse.replace_together(
        remapped_tables | {"contacts": updated_contacts.drop("_id")}
    )

    survivors = clusters.where("contact_id = cluster_id")
    contact_refs = [
        merged_tables[name].select(
            F.explode(F.array_distinct(F.array(*CONTACT_FOREIGN_KEYS[name]))).alias(
                "contact_id"
            ),
            F.lit(1).alias(count_column),
        )
        for name, count_column in _COUNT_COLUMN_BY_TABLE.items()
    ]
    merged_counts = survivors.selectExpr(
        "contact_id", "cluster_size - 1 AS merged_contacts"
    )
    partial_counts = union_all(
        merged_counts, semi_join(union_all(*contact_refs), survivors, "contact_id")
    )
    aggregations = [
        F.sum(count_column).alias(count_column)
        for count_column in partial_counts.columns[1:]
    ]
    return partial_counts.groupBy("contact_id").agg(*aggregations).fillna(0)


def _with_survivor_id(df: DataFrame, column: str, clusters: DataFrame) -> DataFrame:
    """Add the survivor ID for the contact in ``column`` as ``_<column>``; null if unclustered."""
    survivor_lookup = clusters.selectExpr(
        f"contact_id AS {column}", f"cluster_id AS _{column}"
    )
    return skew_join(df, survivor_lookup, column, "left")


def _remap_foreign_keys(
    table_name: str, df: DataFrame, clusters: DataFrame
) -> DataFrame:
    for column in CONTACT_FOREIGN_KEYS[table_name]:
        df = _with_survivor_id(df, column, clusters)
        df = df.withColumn(column, F.coalesce(f"_{column}", column))
    if table_name == "links":
        df = df.where("(_contact_id_a = _contact_id_b) IS NOT TRUE")
    elif table_name in _DEDUPLICATED_TABLES:
        references_survivor = F.isnotnull("_entity_id")
        df = union_all(
            df.where(~references_survivor), df.where(references_survivor).distinct()
        )
    return df.drop(*[f"_{column}" for column in CONTACT_FOREIGN_KEYS[table_name]])
