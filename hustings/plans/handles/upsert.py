"""Upsert extracted handles. ``found_handles`` must have at most one row per ``entity_id``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hustings.operators.joins import full_join_with_origin


def compare_handles(stored_handles: DataFrame, found_handles: DataFrame) -> DataFrame:
    """Full outer join stored and extracted handles, adding ``origin`` and upsert ``outcome``."""
    outcome_sql = """
        CASE
            WHEN origin = 'stored_only' THEN 'keep'
            WHEN origin = 'found_only' THEN 'insert'
            WHEN twitter_handle_9 = found_handle THEN 'same'
            ELSE 'update'
        END
    """
    joined = full_join_with_origin(
        stored_handles,
        found_handles,
        "entity_id",
        ("stored_only", "both", "found_only"),
    )
    return joined.withColumn("outcome", F.expr(outcome_sql))


def upsert_handles(stored_handles: DataFrame, found_handles: DataFrame) -> DataFrame:
    """Return the stored rows with ``found_handles`` upserted, plus each row's ``outcome``."""
    return (
        compare_handles(stored_handles, found_handles)
        .withColumn("twitter_handle_9", F.coalesce("found_handle", "twitter_handle_9"))
        .select(*stored_handles.columns, "outcome")
    )
