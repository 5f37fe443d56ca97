"""Permanently erase soft-deleted contacts, their posts and all rows that reference them."""

import logging
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hustings.functions.text import bare_handle
from hustings.operators.joins import semi_join, bloom_anti_join, skew_join
from hustings.operators.rows import union_all
from hustings.plans.contacts.merging import CONTACT_FOREIGN_KEYS
from hustings.plans.posts.authors import with_handle
from hustings.sources.scratch import materialize, scratch_scope
from hustings.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_CONTACT_ID_COLUMNS = {"contacts": ["id"], **CONTACT_FOREIGN_KEYS}
ERASED_TABLES = (*_CONTACT_ID_COLUMNS, "posts")


class ErasureStats(NamedTuple):
    """Row counts and the number of distinct contacts affected by an erasure in one table."""

    table_name: str
    rows_before: int
    rows_removed: int
    rows_after: int
    contacts_affected: int


class IncompleteErasureError(RuntimeError):
    """Current tables are purged, but ``folders`` from earlier runs may still hold erased rows."""

    def __init__(self, folders: list[str]):
        super().__init__(
            "\n".join(["to finish the erasure, remove these folders:", *folders])
        )
        self.folders = folders


def erase_deleted(warehouse: Warehouse) -> list[ErasureStats]:
    """Remove soft-deleted contacts and all their related rows from the ``ERASED_TABLES``.

    Posts are matched to contacts by author handle and retained if an undeleted contact shares that
    handle. All tables are updated atomically, and unaffected tables are not rewritten.

    Previous versions written by this ``warehouse`` instance are removed. The library never deletes
    another run's output, so if such versions remain, ``IncompleteErasureError`` lists them.
    Rerunning after they are removed changes nothing and verifies that no stale files remain.
    """
    with scratch_scope(warehouse.spark):
        tables = warehouse.read_together(ERASED_TABLES)
        contacts = tables["contacts"].selectExpr("id", "is_deleted <=> 1 AS is_erased")
        erased_ids = materialize(contacts.where("is_erased").select("id"))
        orphaned_handles = materialize(
            _find_orphaned_handles(tables["social_handles"], contacts)
        )
        affected_counts = _count_affected_contacts(tables, erased_ids, orphaned_handles)

        def drop_erased_rows(name: str, df: DataFrame) -> DataFrame:
            if name == "posts":
                posts = df.withColumn("_handle", F.lower("user_name"))
                handles = orphaned_handles.selectExpr("handle AS _handle")
                return bloom_anti_join(posts, handles, "_handle").drop("_handle")
            for column in _CONTACT_ID_COLUMNS[name]:
                df = bloom_anti_join(df, erased_ids.toDF(column), column)
            return df

        rows_before = _count_rows_by_table(tables)
        if updated_tables := {
            name: drop_erased_rows(name, tables[name])
            for name in tables
            if name in affected_counts
        }:
            tables |= warehouse.replace_together(updated_tables)
    rows_after = _count_rows_by_table(tables)
    stats = [
        ErasureStats(
            name,
            rows_before[name],
            rows_before[name] - rows_after[name],
            rows_after[name],
            affected_counts.get(name, 0),
        )
        for name in tables
    ]
    for table_stats in stats:
        log.info(
            "%s: %d rows before, %d removed, %d after, %d contacts affected",
            *table_stats,
        )
        warehouse.discard_own_versions(table_stats.table_name)
    if stale_folders := [
        folder for name in tables for folder in warehouse.superseded_folders(name)
    ]:
        raise IncompleteErasureError(stale_folders)
    return stats


def _find_orphaned_handles(social_handles: DataFrame, contacts: DataFrame) -> DataFrame:
    """Return (``handle``, ``id``) pairs for handles that belong only to erased contacts."""
    handle = F.lower(bare_handle("twitter_handle_9")).alias("handle")
    handles = social_handles.select(F.col("entity_id").alias("id"), handle).where(
        "handle != ''"
    )
    contact_handles = skew_join(handles.distinct(), contacts, "id")
    handle_status = contact_handles.groupBy("handle").agg(
        F.bool_and("is_erased").alias("is_silenced")
    )
    return skew_join(
        contact_handles, handle_status.where("is_silenced"), "handle"
    ).select("handle", "id")


def _count_affected_contacts(
    tables: Mapping[str, DataFrame], erased_ids: DataFrame, orphaned_handles: DataFrame
) -> dict[str, int]:
    """Count distinct erased contacts with rows to remove per table, omitting unaffected tables."""
    contact_refs = [
        tables[name].select(
            F.lit(name).alias("name"), F.explode(F.array(*columns)).alias("id")
        )
        for name, columns in _CONTACT_ID_COLUMNS.items()
    ]
    authors = semi_join(orphaned_handles, with_handle(tables["posts"]), "handle")
    contact_refs = union_all(*contact_refs, authors.selectExpr("'posts' AS name", "id"))
    return dict(
        semi_join(contact_refs, erased_ids, "id")
        .distinct()
        .groupBy("name")
        .count()
        .collect()
    )


def _count_rows_by_table(tables: Mapping[str, DataFrame]) -> dict[str, int]:
    row_labels = union_all(
        *(df.select(F.lit(name).alias("name")) for name, df in tables.items())
    )
    return dict.fromkeys(tables, 0) | dict(row_labels.groupBy("name").count().collect())
