"""Merge staff-entered source data with the changes made by previous refresh runs.

The pipeline never writes to its source. It stores only its own changes, and each run replays them
on the current source snapshot. ``AS_ENTERED_COLUMN`` holds the source values of the columns the
pipeline may update, and is null for rows the pipeline inserted.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hustings.operators.joins import semi_join, anti_join, skew_join
from hustings.operators.rows import repeat_rows, union_all
from hustings.operators.sequences import number_rows
from hustings.plans.geography.links import LINK_CONTACT_COLUMNS
from hustings.sources.scratch import materialize, materialize_with

AS_ENTERED_COLUMN = "as_entered"


def replayed_links(source: DataFrame, changes: DataFrame | None) -> DataFrame:
    """Return the source links with the closures and inserts from previous runs applied.

    A link stays closed unless staff have since changed its contact ids, type, active flag or end
    date. An inserted link gets a new id if the source has since assigned its id to another link.
    """
    key_cols = ["id", *LINK_CONTACT_COLUMNS, "relationship_type_id"]
    mutable_cols = ["is_active", "end_date"]
    updated_source = _replay_updates(source, changes, key_cols, mutable_cols)
    if changes is None:
        return updated_source
    # Only source links with the same id can match or conflict with an insert, and they are
    # usually few.
    same_id_links = materialize(
        semi_join(source, changes.where(F.isnull(AS_ENTERED_COLUMN)), "id")
    )
    inserts = _get_inserted_rows(same_id_links, changes, key_cols, mutable_cols)
    non_conflicting = union_all(updated_source, anti_join(inserts, same_id_links, "id"))
    links, max_id = materialize_with(
        non_conflicting.select(*updated_source.columns), F.max("id")
    )
    conflicting = semi_join(inserts, same_id_links, "id").withColumnRenamed(
        "id", "_old_id"
    )
    rekeyed = number_rows(conflicting, ["_old_id"]).withColumn(
        "id", F.col("id") + max_id
    )
    return union_all(links, rekeyed).select(*updated_source.columns)


def replayed_handles(source: DataFrame, changes: DataFrame | None) -> DataFrame:
    """Return the source handle rows with the upserts from previous runs applied.

    The table has no primary key, so a row that staff have edited in any way is treated as new.
    """
    shared_cols = (
        source.columns
        if changes is None
        else set(source.columns) & set(changes.columns)
    )
    mutable_cols = ["twitter_handle_9"]
    key_cols = sorted(set(shared_cols) - set(mutable_cols))
    updated_source = _replay_updates(source, changes, key_cols, mutable_cols)
    if changes is None:
        return updated_source
    merged = union_all(
        updated_source, _get_inserted_rows(source, changes, key_cols, mutable_cols)
    )
    return materialize(merged.select(*updated_source.columns))


def get_local_changes(df: DataFrame) -> DataFrame:
    """Return the rows of a replayed table that were inserted or updated relative to the source."""
    current_values = F.struct(*df.schema[AS_ENTERED_COLUMN].dataType.names)
    return df.where(~F.equal_null(AS_ENTERED_COLUMN, current_values))


def _replay_updates(
    source: DataFrame,
    changes: DataFrame | None,
    key_cols: Sequence[str],
    mutable_cols: Sequence[str],
) -> DataFrame:
    """Reapply each update to matching source rows, up to the number of copies it first changed."""
    snapshot = source.withColumn(AS_ENTERED_COLUMN, F.struct(*mutable_cols))
    if changes is None:
        return snapshot
    keyed = snapshot.withColumn("_row", F.struct(*key_cols, AS_ENTERED_COLUMN))
    updates = materialize(
        changes.where(F.isnotnull(AS_ENTERED_COLUMN))
        .groupBy(F.struct(*key_cols, AS_ENTERED_COLUMN).alias("_row"))
        .agg(
            F.max(F.struct(*mutable_cols)).alias("_values"),
            F.count("*").alias("_changed"),
        )
    )
    matched = skew_join(keyed, updates, "_row")
    matched = matched.groupBy(*matched.columns).agg(F.count("*").alias("_copies"))
    # Explode each row into two versions: one for its updated copies and one for the unchanged ones.
    versions = matched.withColumn(
        "_is_changed", F.explode(F.array(F.lit(True), F.lit(False)))
    )
    is_changed = F.col("_is_changed")
    copies = F.col("_copies")
    values = {
        c: F.when(is_changed, F.col("_values")[c]).otherwise(F.col(c))
        for c in mutable_cols
    }
    repeat_count = F.when(is_changed, F.least(copies, "_changed")).otherwise(
        copies - F.col("_changed")
    )
    versions = versions.withColumns({**values, "_copies": repeat_count})
    return union_all(
        anti_join(keyed, updates, "_row"), repeat_rows(versions, "_copies")
    ).select(*snapshot.columns)


def _get_inserted_rows(
    source: DataFrame,
    changes: DataFrame,
    key_cols: Sequence[str],
    mutable_cols: Sequence[str],
) -> DataFrame:
    """Return the rows inserted by previous runs.

    Rows that now also exist in the source, e.g. after a write-back, are excluded as duplicates.
    """
    join_key = F.struct(*key_cols, F.struct(*mutable_cols).alias(AS_ENTERED_COLUMN))
    inserts = changes.where(F.isnull(AS_ENTERED_COLUMN)).withColumn("_row", join_key)
    return anti_join(inserts, source.withColumn("_row", join_key), "_row").drop("_row")
