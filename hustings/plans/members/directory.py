"""Extract members, their parties and their contact entries from fetched documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from hustings.functions.labels import house_label, member_status
from hustings.functions.payloads import parse_payload
from hustings.operators.columns import clean_column_names, flatten_struct
from hustings.operators.joins import skew_join
from hustings.operators.sequences import detect_value_changes
from hustings.plans.members.responses import (
    get_latest_payloads,
    get_latest_responses,
    parse_payloads,
)
from hustings.plans.members.roster import join_documents, with_request_key
from hustings.schemas import CONTACT_DOCUMENT, MEMBER_DOCUMENT, PARTY, build_struct
from hustings.sources.scratch import materialize


def standing() -> dict[str, Column]:
    """Return status, house and party expressions for the member document in column ``value``."""
    return {
        "member_status": member_status(
            F.col("value.latestHouseMembership.membershipEndDate")
        ),
        "house": house_label(F.col("value.latestHouseMembership.house")),
        "party_id": F.col("value.latestParty.id"),
        "party_name": F.col("value.latestParty.name"),
    }


def get_member_documents(
    responses: DataFrame, schema: StructType = MEMBER_DOCUMENT
) -> DataFrame:
    """Return the latest member document per key as ``value``, plus the ``standing`` columns."""
    return get_latest_payloads(responses, "member", schema).withColumns(standing())


def get_raw_member_documents(responses: DataFrame) -> DataFrame:
    """Return the latest ``document`` per key as single-line JSON, with its ``member_status``."""
    raw_json = F.translate(parse_payload("body", StringType()), "\r\n", "  ")
    raw_and_parsed = F.struct(
        raw_json.alias("document"),
        parse_payload("body", MEMBER_DOCUMENT).alias("value"),
    )
    documents = get_latest_responses(responses, "member", raw_and_parsed).select(
        "request_key", "value.*"
    )
    status = standing()["member_status"].alias("member_status")
    return documents.where("value IS NOT NULL").select(
        "request_key", "document", status
    )


def flatten_members(
    responses: DataFrame, schema: StructType = MEMBER_DOCUMENT
) -> DataFrame:
    """Flatten each member to one column per ``schema`` field, mapping the house code to a label."""
    nested = get_member_documents(responses, schema).select(
        "request_key", "member_status", "value.*"
    )
    house_col = "latesthousemembershiphouse"
    return clean_column_names(flatten_struct(nested)).withColumn(
        house_col, house_label(F.col(house_col))
    )


def get_active_member_ids(
    responses: DataFrame, members: DataFrame | None = None
) -> DataFrame:
    """Return the distinct ids of active members as ``member_number``.

    Pass the output of ``flatten_members`` as ``members`` to avoid parsing the responses again.
    """
    if members is None:
        members = get_member_documents(responses).select("member_status", "value.id")
    active_members = members.where("member_status = 'active' AND id IS NOT NULL")
    return active_members.selectExpr("id AS member_number").distinct()


def explode_entries(documents: DataFrame, parent_col: Column | str) -> DataFrame:
    """Explode ``value`` into one row per non-null entry: ``parent_col``, then the entry's fields."""
    entries = documents.select(parent_col, F.explode("value").alias("entry"))
    return entries.where("entry IS NOT NULL").select(entries.columns[0], "entry.*")


def contact_entries(
    responses: DataFrame, members: DataFrame | None = None
) -> DataFrame:
    """Return the postal, email and web contact entries of every active member (``mp_id``).

    See ``get_active_member_ids`` for the ``members`` parameter.
    """
    request_keys = with_request_key(get_active_member_ids(responses, members))
    documents = get_latest_payloads(
        responses, "contact", CONTACT_DOCUMENT, request_keys
    )
    return explode_entries(
        documents, F.col("request_key").try_cast("bigint").alias("mp_id")
    )


def get_member_emails(responses: DataFrame) -> DataFrame:
    """Return the lexicographically first ``email`` of each active member (``mp_id``) with one."""
    email_entries = contact_entries(responses).where("email != ''")
    return email_entries.groupBy("mp_id").agg(F.min("email").alias("email"))


def with_party(members: DataFrame, responses: DataFrame) -> DataFrame:
    """Add the ``party`` struct by ``member_number``, dropping rows that have no party."""
    # Parse the party as a string first so that non-object values still count as present.
    raw_party_schema = build_struct(latestParty=StringType())
    documents = get_latest_payloads(
        responses, "member", raw_party_schema, with_request_key(members)
    )
    parties = documents.where("value.latestParty IS NOT NULL").select(
        "request_key", F.from_json("value.latestParty", PARTY).alias("party")
    )
    return join_documents(members, parties)


def get_party_memberships(members: DataFrame, responses: DataFrame) -> DataFrame:
    """Return one row per contact in ``members`` and ``party_id``, with a ``party_name``."""
    return (
        with_party(members, responses)
        .where("party.id IS NOT NULL")
        .groupBy("entity_id", F.col("party.id").alias("party_id"))
        .agg(F.min("party.name").alias("party_name"))
    )


def count_seats_by_party(responses: DataFrame) -> DataFrame:
    """Count active and former members per house and party, and compute each party's seat share."""
    party_counts = materialize(
        get_member_documents(responses)
        .groupBy("house", "party_id")
        .agg(
            F.min("party_name").alias("party_name"),
            F.expr("count_if(member_status = 'active') AS active_members"),
            F.expr("count_if(member_status = 'former') AS former_members"),
        )
    )
    house_totals = party_counts.groupBy("house").agg(
        F.sum("active_members").alias("seats")
    )
    seat_share = F.try_divide("active_members", "seats")
    return (
        skew_join(party_counts, house_totals, "house")
        .withColumn("seat_share", seat_share)
        .drop("seats")
    )


def detect_party_changes(responses: DataFrame) -> DataFrame:
    """Return the responses where a member's party differs from the previous valid response."""
    party_snapshots = materialize(
        parse_payloads(responses, "member", build_struct(latestParty=PARTY)).selectExpr(
            "request_key",
            "response_id",
            "fetched_at",
            "value.latestParty.id AS party_id",
            "value.latestParty.name AS party_name",
        )
    ).where("party_id IS NOT NULL")
    changes = detect_value_changes(
        party_snapshots, ["request_key"], ["response_id"], "party_id", ["party_name"]
    )
    return changes.selectExpr(
        "response_id",
        "request_key",
        "fetched_at AS noticed_at",
        "previous.party_id AS old_party_id",
        "previous.party_name AS old_party_name",
        "party_id AS new_party_id",
        "party_name AS new_party_name",
    )
