"""Synchronise the roster and contacts with fetched member data, e.g. after an election."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hustings.operators.joins import semi_join, skew_join
from hustings.operators.rows import union_all
from hustings.operators.sequences import number_rows
from hustings.plans.contacts.people import filter_mp_contacts
from hustings.plans.members.directory import get_member_documents
from hustings.plans.members.roster import NUMBER_COLUMN, STATUS_COLUMN, reconcile_roster
from hustings.settings import (
    ACTIVE_ROSTER_STATUS,
    FORMER_ROSTER_STATUS,
    MP_SUBTYPE,
    MP_SUFFIX_ID,
)
from hustings.sources.scratch import materialize, materialize_with
from hustings.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

FILLED_TABLES = ("roster", "contacts")
CHANGE_KINDS = ("now_former", "now_active", "new_row", "new_contact")
# Only keys matching this pattern round-trip through the roster unchanged.
_POSITIVE_INTEGER_PATTERN = r"\A[1-9][0-9]{0,17}\z"


def autofill_roster(
    roster: DataFrame, contacts: DataFrame, responses: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Update roster statuses and insert new MPs, writing both tables in a single operation.

    Each active Commons member missing from the roster gets a new row. It references an existing
    MP contact if there is a unique exact name match (``new_row``), or else a ``new_contact``. All
    other rows and columns are unchanged. Returns the stored roster with each row's
    ``display_name`` and ``change_kind``.
    """
    members = materialize(
        get_member_documents(responses).selectExpr(
            "request_key",
            "member_status",
            "house",
            "value.nameDisplayAs AS display_name",
        )
    )
    findings = materialize(reconcile_roster(roster, members))
    missing_members = findings.where("finding = 'missing_from_roster'")
    missing_mps = semi_join(
        members.where("house = 'Commons'"), missing_members, "request_key"
    )
    inserts = _assign_ids(missing_mps, roster, contacts)
    status_updates = findings.where("finding IN ('now_former', 'now_active')")
    changes, counts = materialize_with(
        union_all(
            status_updates.selectExpr("roster_id AS id", "finding AS change_kind"),
            inserts,
        ),
        F.array(*[F.count_if(F.col("change_kind") == kind) for kind in CHANGE_KINDS]),
    )
    change_kinds = changes.select("id", "change_kind")
    stored_tables = warehouse.replace_together(
        {
            "roster": _apply_roster_changes(roster, changes),
            "contacts": _append_new_contacts(contacts, changes),
        }
    )
    log.info("roster changes: %s", dict(zip(CHANGE_KINDS, counts)))

    contact_names = stored_tables["contacts"].selectExpr(
        "id AS entity_id", "display_name"
    )
    roster_with_names = skew_join(
        stored_tables["roster"], contact_names, "entity_id", "left"
    )
    return skew_join(roster_with_names, change_kinds, "id", "left").fillna(
        {"change_kind": "kept"}
    )


def _assign_ids(
    new_members: DataFrame, roster: DataFrame, contacts: DataFrame
) -> DataFrame:
    """Assign each member a new roster ``id`` and a contact ``entity_id``, in member number order."""
    ids = union_all(
        roster.select("id", "entity_id"), contacts.selectExpr("id AS entity_id")
    )
    max_roster_id, max_contact_id = (
        ids.agg(F.max("id"), F.max("entity_id")).fillna(0).first()
    )
    contacts_by_name = filter_mp_contacts(contacts).groupBy("display_name")
    name_lookup = contacts_by_name.agg(
        F.when(F.count("*") == 1, F.max("id")).alias("entity_id")
    )
    valid_members = new_members.where(
        F.col("request_key").rlike(_POSITIVE_INTEGER_PATTERN)
    )
    joined = skew_join(
        valid_members.select("request_key", "display_name"),
        name_lookup,
        "display_name",
        "left",
    )
    new_rows = number_rows(
        joined, [F.col("request_key").cast("bigint")], "id", max_roster_id + 1
    )
    unmatched = new_rows.where("entity_id IS NULL").drop("entity_id")
    new_contact_rows = number_rows(unmatched, ["id"], "entity_id", max_contact_id + 1)
    return union_all(
        new_rows.where("entity_id IS NOT NULL").withColumn(
            "change_kind", F.lit("new_row")
        ),
        new_contact_rows.withColumn("change_kind", F.lit("new_contact")),
    )


def _apply_roster_changes(roster: DataFrame, changes: DataFrame) -> DataFrame:
    inserts = changes.where("request_key IS NOT NULL").withColumnRenamed(
        "request_key", NUMBER_COLUMN
    )
    status = (
        F.when(F.isnull("_change"), F.col(STATUS_COLUMN))
        .when(F.col("_change") == "now_former", FORMER_ROSTER_STATUS)
        .otherwise(ACTIVE_ROSTER_STATUS)
    )
    combined = union_all(roster, inserts.select("id", "entity_id", NUMBER_COLUMN))
    combined = skew_join(
        combined, changes.selectExpr("id", "change_kind AS _change"), "id", "left"
    )
    return combined.withColumn(STATUS_COLUMN, status).drop("_change")


def _append_new_contacts(contacts: DataFrame, changes: DataFrame) -> DataFrame:
    new_contacts = changes.where("change_kind = 'new_contact'").select(
        F.col("entity_id").alias("id"),
        F.lit("Individual").alias("contact_type"),
        F.lit(MP_SUBTYPE).alias("contact_sub_type"),
        "display_name",
        F.lit(MP_SUFFIX_ID).alias("suffix_id"),
        F.lit(0).alias("is_deleted"),
    )
    return union_all(contacts, new_contacts)
