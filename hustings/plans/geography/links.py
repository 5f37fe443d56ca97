"""Synchronise constituency links with contact addresses.

``desired_links`` is always the output of ``postcodes.build_desired_links`` or a DataFrame with
the same two contact columns.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hustings.functions.dates import MAX_DAY_NUMBER, MIN_DAY_NUMBER
from hustings.operators.joins import semi_join, anti_join, skew_join
from hustings.operators.rows import (
    filter_changed_rows,
    filter_equals,
    repeat_rows,
    union_all,
)
from hustings.operators.sequences import number_rows
from hustings.settings import CONSTITUENCY_LINK_TYPE
from hustings.sources.scratch import materialize

LINK_CONTACT_COLUMNS = ["contact_id_a", "contact_id_b"]
_CHANGE_COLUMNS = [
    "change_kind",
    *LINK_CONTACT_COLUMNS,
    "relationship_type_id",
    "start_date",
    "end_date",
    "is_active",
    "description",
    "is_permission_a_b",
    "is_permission_b_a",
    "case_id",
]


def filter_current_links(
    links: DataFrame, link_type: int = CONSTITUENCY_LINK_TYPE
) -> DataFrame:
    """Return the active links of the given type."""
    return filter_equals(links, relationship_type_id=link_type, is_active=1)


def filter_links_in_scope(
    links: DataFrame, addresses: DataFrame, link_type: int = CONSTITUENCY_LINK_TYPE
) -> DataFrame:
    """Return the current links of contacts that appear in ``addresses``."""
    contact_ids = addresses.selectExpr("contact_id AS contact_id_a")
    return semi_join(
        filter_current_links(links, link_type), contact_ids, "contact_id_a"
    )


def get_residence_intervals(
    links: DataFrame, link_type: int = CONSTITUENCY_LINK_TYPE
) -> DataFrame:
    """Return each link's validity interval in days since the Unix epoch.

    A null start date is treated as unbounded. A null end date is unbounded only for active
    links; inactive links without an end date are dropped because their interval is unknown.
    """
    return (
        filter_equals(links, relationship_type_id=link_type)
        .where("end_date IS NOT NULL OR is_active = 1")
        .selectExpr(
            *LINK_CONTACT_COLUMNS,
            f"coalesce(unix_date(start_date), {MIN_DAY_NUMBER}) AS start",
            f"coalesce(unix_date(end_date), {MAX_DAY_NUMBER}) AS end",
        )
        .where("start < end")
    )


def with_link_defaults(
    df: DataFrame, link_type: int = CONSTITUENCY_LINK_TYPE
) -> DataFrame:
    """Add the constant columns shared by every link that the update writes."""
    return df.withColumns(
        {
            "relationship_type_id": F.lit(link_type),
            "is_permission_a_b": F.lit(0),
            "is_permission_b_a": F.lit(0),
            "case_id": F.lit(None).cast("bigint"),
        }
    )


def join_current_links(
    desired_links: DataFrame, current_links: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each desired link to the distinct current links of the same contact.

    ``linked_to`` is the current link's constituency and ``links`` is its row count before
    deduplication.
    """
    link_counts = (
        current_links.withColumnRenamed("contact_id_b", "linked_to")
        .groupBy("contact_id_a", "linked_to", "start_date", "end_date", "description")
        .agg(F.count("*").alias("links"))
    )
    return skew_join(desired_links, link_counts, "contact_id_a", how)


def compute_link_changes(
    desired_links: DataFrame,
    links: DataFrame,
    run_date: date,
    link_type: int = CONSTITUENCY_LINK_TYPE,
) -> DataFrame:
    """Compute change rows by comparing each matched address with its contact's current links.

    A link to a different constituency produces a ``close`` and an ``open`` row. An address whose
    contact has no current link produces a ``new`` row. Duplicate addresses and links are compared
    once, and the resulting rows are then replicated to restore the original counts.
    """
    joined = join_current_links(
        desired_links, filter_current_links(links, link_type), "left"
    )
    run_date_sql = f"DATE'{run_date.isoformat()}'"
    candidate_changes = filter_changed_rows(
        joined, "contact_id_b", "linked_to"
    ).selectExpr(
        "contact_id_a",
        "description",
        f"""stack(3,
            'close', linked_to, start_date, {run_date_sql}, 0, matches * links,
            'open', contact_id_b, {run_date_sql}, end_date, 1, matches * links,
            'new', contact_id_b, {run_date_sql}, NULL, 1, if(links IS NULL, matches, 0)
        ) AS (change_kind, contact_id_b, start_date, end_date, is_active, copies)""",
    )
    changes = repeat_rows(candidate_changes, "copies")
    return with_link_defaults(changes, link_type).select(*_CHANGE_COLUMNS)


def build_link_upserts(
    desired_links: DataFrame,
    links: DataFrame,
    change_date: Column,
    link_type: int = CONSTITUENCY_LINK_TYPE,
    max_id: int | None = None,
) -> DataFrame:
    """Return the links to close and insert so that contacts have exactly their desired links.

    Merge the result into ``links`` by id to get the updated history. Contacts absent from
    ``desired_links`` are unchanged. ``change_date`` is a literal or a column of ``desired_links``.
    An inserted link inherits the end date and description of the contact's outdated link with the
    highest id. If ``links`` is filtered to these contacts, ``max_id`` must be the maximum id of
    the full table.
    """
    desired_links = materialize(
        desired_links.select(*LINK_CONTACT_COLUMNS, change_date.alias("change_date"))
    )
    current_links = filter_current_links(links, link_type)
    change_dates = desired_links.groupBy("contact_id_a").agg(
        F.max("change_date").alias("change_date")
    )
    outdated_links = materialize(
        skew_join(
            skew_join(current_links, desired_links, LINK_CONTACT_COLUMNS, "left_anti"),
            change_dates,
            "contact_id_a",
        )
    )
    closed_links = outdated_links.withColumns(
        {"is_active": F.lit(0), "end_date": F.col("change_date")}
    )

    inherited_values = outdated_links.groupBy("contact_id_a").agg(
        F.max_by("end_date", "id").alias("end_date"),
        F.max_by("description", "id").alias("description"),
    )
    missing_links = anti_join(
        desired_links, current_links, *LINK_CONTACT_COLUMNS
    ).selectExpr(*LINK_CONTACT_COLUMNS, "change_date AS start_date", "1 AS is_active")
    missing_links = skew_join(missing_links, inherited_values, "contact_id_a", "left")
    new_links = _as_new_links(missing_links, links, link_type, max_id)
    return union_all(closed_links, new_links).select(*links.columns)


def rebuild_links(
    desired_links: DataFrame,
    deleted_links: DataFrame,
    links: DataFrame,
    run_date: date,
    link_type: int = CONSTITUENCY_LINK_TYPE,
) -> DataFrame:
    """Build one link per desired pair to replace the ``deleted_links`` subset of ``links``.

    Each keeps the dates and description of the pair's deleted link with the lowest id, if any.
    """
    history = F.struct("start_date", "end_date", "description")
    previous_links = deleted_links.groupBy(*LINK_CONTACT_COLUMNS).agg(
        F.min_by(history, "id").alias("earlier")
    )
    start_date = F.when(F.isnull("earlier"), run_date).otherwise(
        F.col("earlier.start_date")
    )
    rebuilt_links = skew_join(
        desired_links, previous_links, LINK_CONTACT_COLUMNS, "left"
    ).select(
        *LINK_CONTACT_COLUMNS,
        start_date.alias("start_date"),
        "earlier.end_date",
        "earlier.description",
        F.lit(1).alias("is_active"),
    )
    return _as_new_links(rebuilt_links, links, link_type)


def fix_invalid_end_dates(links: DataFrame) -> DataFrame:
    """Replace an end date that precedes the start with null if active, else the start date."""
    corrected_end_date = F.expr(
        "if(end_date < start_date, if(is_active = 1, NULL, start_date), end_date)"
    )
    return links.withColumn("end_date", corrected_end_date)


def _as_new_links(
    df: DataFrame, links: DataFrame, link_type: int, max_id: int | None = None
) -> DataFrame:
    """Assign sequential ids after the maximum id in ``links`` and add the link defaults."""
    if max_id is None:
        max_id = links.selectExpr("coalesce(max(id), 0)").scalar()
    numbered = number_rows(df, LINK_CONTACT_COLUMNS)
    return with_link_defaults(
        numbered.withColumn("id", F.col("id") + max_id), link_type
    )
