"""Run the streaming jobs over all available data in a directory of input tables."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hustings.functions.phrases import Phrases
from hustings.operators.partitions import partitions_for
from hustings.plans.geography.links import LINK_CONTACT_COLUMNS, filter_current_links
from hustings.plans.geography.postcodes import build_lookup
from hustings.plans.posts.archive import open_archive
from hustings.settings import SEARCH_PHRASES, SEARCH_SINCE
from hustings.sources.filesystem import get_size_in_bytes
from hustings.sources.scratch import new_scratch_path
from hustings.sources.stored import ParquetTable
from hustings.sources.tables import Tables
from hustings.streaming import addresses, capacity, posts, responses
from hustings.streaming.runner import StreamConfig

_INPUT_BYTES_PER_PARTITION = 512 * 1024


def first_seen_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each contact once, when its first eligible address arrives."""
    stream, config = _open_stream(Tables(spark, data_dir), "addresses")
    path = new_scratch_path(spark, "first-seen")
    addresses.emit_first_seen(stream, path, config).awaitTermination()
    return spark.read.schema(addresses.FIRST_SEEN_SCHEMA).parquet(path)


def keyword_monitor_stream(
    spark: SparkSession,
    data_dir: str,
    phrases: Phrases = SEARCH_PHRASES,
    since: date | None = SEARCH_SINCE,
) -> DataFrame:
    """Archive the tracked authors' matching posts as they arrive, without duplicates."""
    tables = Tables(spark, data_dir)
    archive = open_archive(spark, new_scratch_path(spark, "archive"))
    stream, config = _open_stream(tables, "posts")
    handles = tables.social_handles
    posts.collect_matches(
        stream, handles, archive, config, phrases, since
    ).awaitTermination()
    return archive.read()


def phrase_daily_counts_stream(
    spark: SparkSession, data_dir: str, phrases: Phrases = SEARCH_PHRASES
) -> DataFrame:
    """Count posts per search phrase and day as they arrive."""
    stream, config = _open_stream(Tables(spark, data_dir), "posts")
    counts = _create_scratch_table(
        spark, posts.PHRASE_COUNT_SCHEMA, posts.PHRASE_COUNT_KEY
    )
    posts.maintain_phrase_counts(stream, counts, config, phrases).awaitTermination()
    return counts.read()


def term_counts_stream(
    spark: SparkSession, data_dir: str, phrases: Phrases = SEARCH_PHRASES
) -> DataFrame:
    """Count the terms in matching posts as they arrive, for a live word cloud."""
    stream, config = _open_stream(Tables(spark, data_dir), "posts")
    counts = _create_scratch_table(spark, posts.TERM_COUNT_SCHEMA, posts.TERM_COUNT_KEY)
    posts.maintain_term_counts(stream, counts, config, phrases).awaitTermination()
    return counts.read()


def handle_upsert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert into a stored copy of the handle table as profile pages arrive."""
    tables = Tables(spark, data_dir)
    stream, config = _open_stream(tables, "responses")
    handles = ParquetTable(
        new_scratch_path(spark, "handles"), tables.social_handles, key=["entity_id"]
    )
    responses.maintain_handles(
        stream, tables.contacts, handles, config
    ).awaitTermination()
    return handles.read()


def member_status_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each legislator's status and party as their documents arrive."""
    stream, config = _open_stream(Tables(spark, data_dir), "responses")
    statuses = _create_scratch_table(
        spark, responses.STATUS_SCHEMA, responses.STATUS_KEY
    )
    responses.maintain_member_status(stream, statuses, config).awaitTermination()
    return statuses.read()


def capacity_alert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each file system's severity band as disk reports arrive."""
    stream, config = _open_stream(Tables(spark, data_dir), "disk_reports")
    state_table = _create_scratch_table(
        spark, capacity.STATE_SCHEMA, capacity.STATE_KEY
    )
    capacity.maintain_bands(stream, state_table, config).awaitTermination()
    return state_table.read()


def _open_stream(tables: Tables, name: str) -> tuple[DataFrame, StreamConfig]:
    """Open a table as a stream, with a new checkpoint and state partitions scaled to its size."""
    spark = tables.spark
    size_bytes = get_size_in_bytes(spark, tables.path(name))
    partitions = partitions_for(spark, size_bytes, _INPUT_BYTES_PER_PARTITION)
    return tables.stream(name), StreamConfig(
        new_scratch_path(spark, "checkpoint"), partitions=partitions
    )


def _create_scratch_table(
    spark: SparkSession, schema: StructType, key: Sequence[str] = ()
) -> ParquetTable:
    return ParquetTable.with_schema(
        spark, new_scratch_path(spark, "table"), schema, key
    )
