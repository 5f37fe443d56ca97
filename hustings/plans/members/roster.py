"""Filter, validate and reconcile the roster, which maps contacts to parliamentary member numbers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hustings.functions.text import is_filled, loosely_equals, whole_number
from hustings.operators.joins import full_join_with_origin, skew_join
from hustings.plans.contacts.people import filter_mp_contacts
from hustings.settings import ACTIVE_ROSTER_STATUS

NUMBER_COLUMN = "parliament_api_number_68"
STATUS_COLUMN = "active_or_former_member__64"


def filter_mp_roster(roster: DataFrame, contacts: DataFrame) -> DataFrame:
    """Filter the roster to non-deleted contacts classified as MPs."""
    mps = filter_mp_contacts(contacts).selectExpr("id AS entity_id")
    return skew_join(roster, mps, "entity_id", "left_semi")


def split_sitting_by_validity(
    roster: DataFrame, contacts: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split sitting MPs' roster rows into valid rows and rows with a malformed member number.

    Rows with a missing number are treated as valid.
    """
    sitting_mps = filter_mp_roster(roster.where(_has_active_status()), contacts)
    is_malformed = (
        is_filled(NUMBER_COLUMN) & whole_number(NUMBER_COLUMN).isNull()
    ).eqNullSafe(True)
    return sitting_mps.where(~is_malformed), sitting_mps.where(is_malformed)


def get_sitting_members(roster: DataFrame, contacts: DataFrame) -> DataFrame:
    """Return ``id``, ``entity_id`` and ``member_number`` for sitting MPs' valid roster rows."""
    valid_df, _ = split_sitting_by_validity(roster, contacts)
    return valid_df.select(
        "id", "entity_id", whole_number(NUMBER_COLUMN).alias("member_number")
    )


def get_lowest_member_numbers(members: DataFrame) -> DataFrame:
    """Return one row per contact with its lowest ``member_number``, or null if it has none."""
    return members.groupBy("entity_id").agg(
        F.min("member_number").alias("member_number")
    )


def with_request_key(members: DataFrame) -> DataFrame:
    """Add ``request_key``, the string form of ``member_number`` used to fetch member documents."""
    return members.withColumn("request_key", F.col("member_number").cast("string"))


def join_documents(members: DataFrame, documents: DataFrame) -> DataFrame:
    """Join members to their fetched documents by matching ``member_number`` to ``request_key``."""
    return skew_join(with_request_key(members), documents, "request_key").drop(
        "request_key"
    )


def reconcile_roster(roster: DataFrame, directory: DataFrame) -> DataFrame:
    """List discrepancies between the roster and the member directory, each with a ``finding``."""
    normalized = roster.select(
        F.col("id").alias("roster_id"),
        "entity_id",
        whole_number(NUMBER_COLUMN).cast("string").alias("request_key"),
        _has_active_status().alias("says_active"),
    )
    finding_expr = """
        CASE
            WHEN origin = 'right_only' AND member_status = 'active' THEN 'missing_from_roster'
            WHEN request_key IS NULL THEN 'bad_number'
            WHEN origin = 'left_only' THEN 'not_fetched'
            WHEN says_active AND member_status = 'former' THEN 'now_former'
            WHEN says_active IS NOT TRUE AND member_status = 'active' THEN 'now_active'
        END AS finding
    """
    return (
        full_join_with_origin(
            normalized, directory.select("request_key", "member_status"), "request_key"
        )
        .selectExpr("roster_id", "entity_id", "request_key", finding_expr)
        .where("finding IS NOT NULL")
    )


def _has_active_status() -> Column:
    return loosely_equals(STATUS_COLUMN, ACTIVE_ROSTER_STATUS)
