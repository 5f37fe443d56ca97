from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hustings.llm.documents import text_sha256, text_or_empty
from hustings.llm.exact_dedup import (
    DedupLedger,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from hustings.streaming.runner import StreamConfig
from tests.llm.corpora import make_documents_df, make_edge_case_documents
from tests.support import assert_rows, collect_tuples, write_table

DOCUMENT_SCHEMA = StructType().add("doc_id", "long").add("text", "string")


def brute_force_dedup(rows: list[tuple]) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[text or ""].append(doc_id)
    keep_ids = {
        text: max(set(ids) - {None}, default=None) for text, ids in groups.items()
    }
    digests = {text: sha256(text.encode()).hexdigest() for text in groups}
    return [
        (doc_id, keep_ids[text], len(ids), doc_id == keep_ids[text], digests[text])
        for text, ids in groups.items()
        for doc_id in ids
    ]


def length_as_digest():
    return F.length(text_or_empty()).cast("string")


@pytest.mark.parametrize(
    "rows", [make_edge_case_documents(), []], ids=["odd rows", "no rows"]
)
def test_duplicate_groups_match_brute_force(spark, tmp_path, rows):
    make_documents_df(spark, rows).write.parquet(f"{tmp_path}/in box")
    assert_rows(
        find_exact_duplicates(spark, f"{tmp_path}/in box").drop("first_id"),
        brute_force_dedup(rows),
    )


@pytest.mark.parametrize("digest", [text_sha256, length_as_digest])
def test_streaming_dedup_handles_restarts_replays_and_hash_collisions(
    spark, tmp_path, digest
):
    batches = [
        [(5, "aa"), (6, "bb"), (7, "c")],
        [(1, "aa"), (9, "bb"), (3, "cc")],
        [(8, "aa")],
    ]
    ledger = DedupLedger(spark, f"{tmp_path}/in box", f"{tmp_path}/ledger", digest)
    config = StreamConfig(f"{tmp_path}/checkpoint", partitions=2)
    for batch_id, rows in enumerate(batches):
        write_table(
            tmp_path / "in box" / f"{9 - batch_id}.parquet", DOCUMENT_SCHEMA, rows
        )
        ledger.start(config).awaitTermination()
    for commit_file in tmp_path.glob("checkpoint/commits/*2*"):
        commit_file.unlink()
    replay_query = ledger.start(config)
    replay_query.awaitTermination()

    expected = [
        row[:4] for row in brute_force_dedup([row for rows in batches for row in rows])
    ]
    assert_rows(ledger.groups().drop("first_id", "digest"), expected)
    assert_rows(ledger.groups().where("keep_id = 8").select("first_id"), [(5,)] * 3)
    (state,) = replay_query.lastProgress.stateOperators
    assert "rocksdbSstFileSize" in state.customMetrics and state.numRowsRemoved == 0


def test_drop_exact_duplicates_keeps_one_full_row_per_text(spark):
    rows = [
        (1, "a"),
        (2, "a"),
        (2, "a"),
        (2, "b"),
        (3, "b"),
        (4, None),
        (0, ""),
        (None, "A"),
    ]
    expected_df = make_documents_df(spark, [(2, "a"), (3, "b"), (4, None), (None, "A")])
    assert_rows(
        drop_exact_duplicates(make_documents_df(spark, rows)),
        collect_tuples(expected_df),
    )
