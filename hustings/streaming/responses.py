"""Streaming upserts of fetched documents and pages. Late data never overwrites newer data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType

from hustings.operators.columns import with_pushdown_barrier
from hustings.operators.ranking import latest_per_key
from hustings.plans.handles.profiles import (
    match_handles_to_contacts,
    extract_page_links,
)
from hustings.plans.handles.upsert import upsert_handles
from hustings.plans.members.directory import standing
from hustings.plans.members.responses import parse_payloads
from hustings.schemas import MEMBER_DOCUMENT, build_struct
from hustings.sources.scratch import materialize
from hustings.sources.stored import StoredTable
from hustings.streaming.runner import StreamConfig

STATUS_KEY = ["request_key"]
STATUS_SCHEMA = build_struct(
    request_key=StringType(),
    response_id=LongType(),
    member_status=StringType(),
    house=StringType(),
    party_id=LongType(),
    party_name=StringType(),
)


def maintain_member_status(
    responses: DataFrame, statuses: StoredTable, config: StreamConfig
) -> StreamingQuery:
    """Upsert each member's status, house and party from their latest valid document."""
    documents = _get_latest_non_null(
        parse_payloads(responses, "member", MEMBER_DOCUMENT), "value"
    )
    latest_df = documents.withColumns(standing()).select(*STATUS_SCHEMA.names)
    return config.for_each_batch(latest_df, statuses.merge)


def maintain_handles(
    responses: DataFrame,
    contacts: DataFrame,
    handles: StoredTable,
    config: StreamConfig,
) -> StreamingQuery:
    """Upsert the latest handle from each MP's pages into ``handles``, keyed by ``entity_id``."""

    def upsert_batch(batch_df: DataFrame) -> None:
        matched_df = materialize(
            match_handles_to_contacts(contacts, materialize(batch_df))
        )
        handles.merge(
            upsert_handles(handles.read(), matched_df)
            .where("outcome != 'keep'")
            .drop("outcome")
        )

    links = extract_page_links(responses).withColumn(
        "handle", F.nullif("handle", F.lit(""))
    )
    return config.for_each_batch(_get_latest_non_null(links, "handle"), upsert_batch)


def _get_latest_non_null(parsed_df: DataFrame, column: str) -> DataFrame:
    """Return the latest response with a non-null ``column`` for each request key."""
    parsed_df = parsed_df.select("request_key", "response_id", column)
    non_null_df = with_pushdown_barrier(parsed_df, column, F.col(column)).where(
        F.isnotnull(column)
    )
    return latest_per_key(non_null_df, ["request_key"], "response_id")
