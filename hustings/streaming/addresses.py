"""Streaming jobs that process newly entered addresses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, LongType

from hustings.functions.dates import utc_day
from hustings.functions.text import normalize_postcode
from hustings.operators.rows import union_all
from hustings.plans.geography.jobs import apply_updates
from hustings.plans.geography.links import (
    LINK_CONTACT_COLUMNS,
    build_link_upserts,
    fix_invalid_end_dates,
)
from hustings.plans.geography.postcodes import (
    filter_eligible_addresses,
    join_postcode_lookup,
)
from hustings.schemas import build_struct
from hustings.settings import CONSTITUENCY_LINK_TYPE, EXCLUDED_POSTCODE_PREFIX
from hustings.sources.scratch import materialize, new_scratch_path
from hustings.sources.stored import ParquetTable, StoredTable
from hustings.streaming.runner import StreamConfig, deduplicate_stream

FIRST_SEEN_SCHEMA = build_struct(contact_id=LongType())
_CONTACT_CONSTITUENCY_SCHEMA = build_struct(
    contact_id_a=LongType(), contact_id_b=LongType(), entered_on=DateType()
)


def emit_first_seen(
    addresses: DataFrame,
    path: str,
    config: StreamConfig,
    excluded_prefix: str = EXCLUDED_POSTCODE_PREFIX,
) -> StreamingQuery:
    """Append each contact to the Parquet sink at ``path`` on its first eligible address."""
    contact_ids = (
        filter_eligible_addresses(addresses, excluded_prefix)
        .select("contact_id")
        .dropna()
    )
    return config.append_to(deduplicate_stream(contact_ids), path)


def maintain_links(
    addresses: DataFrame,
    lookup: DataFrame,
    links: StoredTable,
    config: StreamConfig,
    excluded_prefix: str = EXCLUDED_POSTCODE_PREFIX,
    link_type: int = CONSTITUENCY_LINK_TYPE,
    buckets: int | None = None,
) -> StreamingQuery:
    """Keep each contact linked to exactly the constituencies of all its addresses so far.

    ``links`` is keyed by ``id``. A link starts on its address's entry date and ends on the entry
    date of the contact's latest constituency, but never before its own start. Dates are derived
    from the data, so replaying a batch is idempotent.

    Joins run per micro-batch because Spark would not split skewed postcodes in a streaming join.
    The lookup is written once at startup. It and the known contact-constituency pairs are split
    into ``buckets`` buckets, so a batch reads only those for its postcodes and contacts. The same
    pruning applies to ``links`` if it comes from ``links_by_contact``, which also provides its
    maximum id without a scan.
    """
    spark = lookup.sparkSession
    lookup = lookup.distinct()
    by_postcode = {"bucket_by": "pcd", "buckets": buckets}
    by_contact = {
        "key": ["contact_id_a"],
        "bucket_by": "contact_id_a",
        "buckets": buckets,
    }
    lookup_table = ParquetTable(
        new_scratch_path(spark, "lookup"), lookup, **by_postcode
    ).prepared()
    pairs_table = ParquetTable.with_schema(
        spark, f"{config.checkpoint}/homes", _CONTACT_CONSTITUENCY_SCHEMA, **by_contact
    )

    def upsert_batch(batch_df: DataFrame) -> None:
        postcodes = batch_df.select(normalize_postcode("postal_code").alias("pcd"))
        incoming_pairs = materialize(
            join_postcode_lookup(batch_df, lookup_table.rows_for(postcodes)).select(
                F.col("contact_id").alias("contact_id_a"),
                F.col("entity_id").alias("contact_id_b"),
                utc_day("entered_at").alias("entered_on"),
            )
        )
        contact_ids = incoming_pairs.select("contact_id_a")
        desired_pairs = materialize(
            union_all(pairs_table.rows_for(contact_ids), incoming_pairs)
            .groupBy(*LINK_CONTACT_COLUMNS)
            .agg(F.min("entered_on").alias("entered_on"))
        )
        pairs_table.merge(desired_pairs)
        existing_links = materialize(links.rows_for(contact_ids))
        updates = build_link_upserts(
            desired_pairs,
            existing_links,
            F.col("entered_on"),
            link_type,
            links.highest_key(),
        )
        apply_updates(fix_invalid_end_dates(updates), links)

    eligible_df = filter_eligible_addresses(addresses, excluded_prefix).where(
        "contact_id IS NOT NULL"
    )
    return config.for_each_batch(eligible_df, upsert_batch)
