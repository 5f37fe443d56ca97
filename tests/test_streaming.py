"""Streaming results must match the batch SQL regardless of row order, batching and restarts."""

import random
from dataclasses import dataclass
from pathlib import Path

import pytest

from hustings import plain_sql, schemas
from hustings.plans.geography.links import filter_current_links
from hustings.plans.geography.postcodes import build_lookup
from hustings.plans.posts.archive import open_archive
from hustings.settings import SEARCH_PHRASES, SEARCH_SINCE
from hustings.sources.stored import ParquetTable
from hustings.sources.tables import SCHEMAS, Tables
from hustings.streaming import addresses, capacity, posts, responses
from hustings.streaming.runner import StreamConfig
from tests import odd_tables
from tests.support import assert_matches_sql, assert_rows, collect_tuples, write_table


@dataclass
class StreamHarness:
    """Edge-case tables and a directory for one stream's input, checkpoint and output."""

    tables: Tables
    folder: Path

    @property
    def output(self) -> str:
        return str(self.folder / "output")

    def new_table(self, *table_args) -> ParquetTable:
        return ParquetTable.with_schema(self.tables.spark, self.output, *table_args)

    def feed(self, table_name: str, start_query, read_output) -> None:
        """Stream a table in random order over three micro-batches, restarting the query for each.

        The second batch is replayed to simulate a crash between the sink write and the
        checkpoint commit. ``read_output`` must return the same rows after both attempts.
        """
        rows = odd_tables.generate_tables()[table_name]
        random.Random(1).shuffle(rows)
        source = Tables(self.tables.spark, str(self.folder / "inbox"))
        config = StreamConfig(str(self.folder / "checkpoint"))
        for batch_id in range(3):
            write_table(
                Path(source.path(table_name)) / f"{batch_id}.parquet",
                SCHEMAS[table_name],
                rows[batch_id::3],
            )
            start_query(source.stream(table_name), config).awaitTermination()
            if batch_id == 1:
                rows_before_replay = collect_tuples(read_output())
                for commit_file in Path(config.checkpoint, "commits").glob("*1*"):
                    commit_file.unlink()
                start_query(source.stream(table_name), config).awaitTermination()
                assert_rows(read_output(), rows_before_replay)

    def assert_final(self, result_df, statement_name: str) -> None:
        assert_matches_sql(
            result_df, self.tables.data_dir, plain_sql.load_statement(statement_name)
        )


def first_seen(harness: StreamHarness):
    def read_output():
        return harness.tables.spark.read.parquet(harness.output)

    harness.feed(
        "addresses",
        lambda stream, config: addresses.emit_first_seen(
            stream, harness.output, config
        ),
        read_output,
    )
    harness.assert_final(read_output(), "first_seen_stream")


def keyword_monitor(harness: StreamHarness):
    archive = open_archive(harness.tables.spark, harness.output)
    harness.feed(
        "posts",
        lambda stream, config: posts.collect_matches(
            stream,
            harness.tables.social_handles,
            archive,
            config,
            SEARCH_PHRASES,
            SEARCH_SINCE,
        ),
        archive.read,
    )
    harness.assert_final(archive.read(), "keyword_monitor_stream")


def phrase_counts(harness: StreamHarness):
    counts = harness.new_table(posts.PHRASE_COUNT_SCHEMA, posts.PHRASE_COUNT_KEY)
    harness.feed(
        "posts",
        lambda stream, config: posts.maintain_phrase_counts(
            stream, counts, config, SEARCH_PHRASES
        ),
        counts.read,
    )
    harness.assert_final(counts.read(), "phrase_daily_counts_stream")


def term_counts(harness: StreamHarness):
    counts = harness.new_table(posts.TERM_COUNT_SCHEMA, posts.TERM_COUNT_KEY)
    harness.feed(
        "posts",
        lambda stream, config: posts.maintain_term_counts(
            stream, counts, config, SEARCH_PHRASES
        ),
        counts.read,
    )
    harness.assert_final(counts.read(), "term_counts_stream")


def handle_upserts(harness: StreamHarness):
    handles = ParquetTable(harness.output, harness.tables.social_handles, ["entity_id"])
    harness.feed(
        "responses",
        lambda stream, config: responses.maintain_handles(
            stream, harness.tables.contacts, handles, config
        ),
        handles.read,
    )
    harness.assert_final(handles.read(), "handle_upsert_stream")


def member_status(harness: StreamHarness):
    statuses = harness.new_table(responses.STATUS_SCHEMA, responses.STATUS_KEY)
    harness.feed(
        "responses",
        lambda stream, config: responses.maintain_member_status(
            stream, statuses, config
        ),
        statuses.read,
    )
    harness.assert_final(statuses.read(), "member_status_stream")


def capacity_bands(harness: StreamHarness):
    states = harness.new_table(capacity.STATE_SCHEMA, capacity.STATE_KEY)
    harness.feed(
        "disk_reports",
        lambda stream, config: capacity.maintain_bands(stream, states, config),
        states.read,
    )
    harness.assert_final(states.read(), "capacity_alert_stream")


@pytest.fixture(scope="module")
def tables(spark, odd_dir) -> Tables:
    return Tables(spark, odd_dir)


def test_running_stream_compacts_patches_and_preserves_session_config(
    spark, tables, tmp_path
):
    rows = odd_tables.generate_tables()["disk_reports"]
    source = Tables(spark, str(tmp_path / "inbox"))
    harness = StreamHarness(tables, tmp_path)
    states = harness.new_table(capacity.STATE_SCHEMA, capacity.STATE_KEY)
    states.max_patches = 2
    input_dir = Path(source.path("disk_reports"))
    original_conf = spark.conf.getAll
    for batch_id in range(6):
        write_table(
            input_dir / f"{batch_id}.parquet", schemas.DISK_REPORTS, rows[batch_id::6]
        )

    stream = source.stream("disk_reports", maxFilesPerTrigger="1")
    config = StreamConfig(
        str(tmp_path / "checkpoint"), interval="10 milliseconds", partitions=2
    )
    query = capacity.maintain_bands(stream, states, config)
    query.processAllAvailable()
    query.stop()

    harness.assert_final(states.read(), "capacity_alert_stream")
    assert states.superseded_folders()
    assert spark.conf.getAll == original_conf
