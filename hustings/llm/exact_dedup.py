"""Streaming exact deduplication of documents in Parquet files.

For every digest seen, the stream stores the id of the first document with that digest and a
locator for its content: a file path and row index. State is stored on disk in RocksDB and never
expires. When a document matches a known digest, both texts are fetched by locator and compared
byte for byte, so the result is exact even with hash collisions. Text is never stored in state.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hustings.llm.documents import select_distinct_documents, text_sha256, text_or_empty
from hustings.llm.steps import stored_step
from hustings.operators.joins import skew_join
from hustings.operators.partitions import partitions_for
from hustings.sources.filesystem import (
    SUCCESS_MARKER_OPTIONS,
    list_committed_directories,
    is_directory,
    get_size_in_bytes,
)
from hustings.sources.scratch import materialize, materialize_with, new_scratch_path
from hustings.streaming.runner import StreamConfig

_DOCUMENT_SCHEMA = "doc_id long, text string"
_DEDUP_RESULT_SCHEMA = (
    "doc_id long, digest string, first_id long, colliding_text string"
)
_BYTES_PER_STATE_PARTITION = 64 << 20


@dataclass(frozen=True)
class DedupLedger:
    """Deduplication results for all documents in ``source``, stored under ``path``.

    ``source`` is a Parquet file or an append-only directory whose files are never modified or
    deleted. ``digest`` returns a string column computed from ``text``.
    """

    spark: SparkSession
    source: str
    path: str
    digest: Callable[[], Column] = text_sha256

    def start(self, config: StreamConfig) -> StreamingQuery:
        """Start a streaming query that deduplicates files not yet recorded in the checkpoint."""
        parent, _, name = self.source.rpartition("/")
        # The streaming file source only accepts a single file as a glob pattern.
        path = (
            self.source
            if is_directory(self.spark, self.source)
            else f"{parent}/{{{name}}}"
        )
        incoming = self.spark.readStream.schema(_DOCUMENT_SCHEMA).parquet(path)
        incoming = incoming.select(
            "doc_id", self.digest().alias("digest"), *_row_locator_columns()
        )
        arrival_order = F.struct(
            F.current_timestamp().alias("arrived"), "file", "row", "doc_id"
        )
        first_seen = (
            incoming.withColumn("first", arrival_order)
            .groupBy("digest")
            .agg(F.min("first").alias("first"))
        )
        combined = incoming.unionByName(first_seen, allowMissingColumns=True)
        return config.for_each_batch(combined, self._record)

    def groups(self) -> DataFrame:
        """Return one row per document processed so far, including dropped duplicates.

        The output columns are ``doc_id``, ``keep_id`` (the largest id with the same text),
        ``group_size``, ``kept``, ``first_id`` (the id of the first document seen with the same
        digest, which later batches never change) and ``digest``.
        """
        batch_dirs = list_committed_directories(self.spark, f"{self.path}/batch-*")
        results = self.spark.read.schema(_DEDUP_RESULT_SCHEMA).parquet(*batch_dirs)
        results = results.withColumn(
            "content", F.concat_ws(":", "digest", "colliding_text")
        )
        groups = results.groupBy("content").agg(
            F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
        )
        is_kept = F.equal_null("doc_id", "keep_id").alias("kept")
        return skew_join(results, groups, "content").select(
            "doc_id", "keep_id", "group_size", is_kept, "first_id", "digest"
        )

    def _record(self, batch_df: DataFrame) -> None:
        """Write a micro-batch's results, keyed by its first file so replays are idempotent."""
        batch_df, batch_key = materialize_with(batch_df, F.sha2(F.min("file"), 256))
        batch_dir = f"{self.path}/batch-{batch_key}"
        if batch_key is None or list_committed_directories(self.spark, batch_dir):
            return
        first_seen = batch_df.where("first IS NOT NULL").select("digest", "first")
        incoming = batch_df.where("first IS NULL").drop("first")
        incoming = materialize(skew_join(incoming, first_seen, "digest"))
        hits = incoming.where("file != first.file OR row != first.row")
        results = incoming.join(
            _collisions(hits, self.source), ["file", "row"], "left"
        ).select(
            "doc_id",
            "digest",
            F.col("first.doc_id").alias("first_id"),
            "colliding_text",
        )
        results.write.options(**SUCCESS_MARKER_OPTIONS).parquet(
            batch_dir, mode="overwrite"
        )


def find_exact_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Stream the documents in ``source`` through a new ledger and return the duplicate groups.

    Texts are compared byte for byte, with null treated as empty. Every row is returned and
    counted, so all rows that share a text's largest id are marked ``kept``. A null id is kept only
    if its text has no non-null id. Other columns are ignored. Empty input returns an empty
    DataFrame.
    """
    ledger = DedupLedger(spark, source, new_scratch_path(spark, "copies"))
    partitions = partitions_for(
        spark, get_size_in_bytes(spark, source), _BYTES_PER_STATE_PARTITION
    )
    ledger.start(
        StreamConfig(new_scratch_path(spark, "digests"), partitions=partitions)
    ).awaitTermination()
    return ledger.groups().withColumnRenamed("digest", "text_sha256")


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Deduplicate by text, keeping exactly one full row with the largest ``doc_id``.

    Null and empty texts are treated as equal, and a null id is kept only if its text has no
    non-null id. All columns pass through, regardless of name. Empty input returns an empty
    DataFrame.
    """
    return select_distinct_documents(documents, _kept_documents(documents))


@stored_step
def _kept_documents(documents: DataFrame) -> DataFrame:
    source = new_scratch_path(documents.sparkSession, "documents")
    documents.select(F.col("doc_id").cast("long"), "text").write.parquet(source)
    duplicate_groups = find_exact_duplicates(documents.sparkSession, source)
    return duplicate_groups.where("kept").select("doc_id", "text_sha256")


def _row_locator_columns() -> list[Column]:
    return [
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.row_index").alias("row"),
    ]


@stored_step
def _collisions(hits: DataFrame, source: str) -> DataFrame:
    """Return the locator and text of each hit whose text differs from its digest's first document.

    Only files containing a hit or its first document are read, and each text is fetched once.
    """
    first_seen = hits.selectExpr(
        "digest", "first.file", "first.row", "true AS is_first"
    ).distinct()
    locators = materialize(
        first_seen.union(hits.selectExpr("digest", "file", "row", "false"))
    )
    files = [row.file for row in locators.select("file").distinct().collect()]
    documents = hits.sparkSession.read.schema(_DOCUMENT_SCHEMA).parquet(source)
    texts = documents.select(
        *_row_locator_columns(), text_or_empty().alias("text")
    ).where(F.col("file").isin(files))
    fetched = materialize(texts.join(locators, ["file", "row"]))
    originals = fetched.where("is_first").selectExpr("digest", "text AS original")
    text_pairs = skew_join(fetched.where("NOT is_first"), originals, "digest")
    return text_pairs.where("text != original").selectExpr(
        "file", "row", "text AS colliding_text"
    )
