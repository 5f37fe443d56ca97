"""Shared utilities for starting streaming queries and deduplicating streams."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from threading import Lock

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from hustings.operators.partitions import PARTITIONS_SETTING, get_shuffle_partitions
from hustings.session import temporary_settings
from hustings.sources.scratch import scratch_scope

_ADAPTIVE_SETTING = "spark.sql.adaptive.enabled"
_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

_settings_lock = Lock()


@dataclass(frozen=True)
class StreamConfig:
    """Checkpoint location, trigger interval and state partitioning for a streaming query.

    Without an ``interval`` such as ``"1 minute"``, the query processes available data and stops.
    ``partitions`` is the number of state partitions and defaults to the session's shuffle
    partitions. It is fixed in the checkpoint on the first run.
    """

    checkpoint: str
    interval: str | None = None
    partitions: int | None = None

    def append_to(self, stream: DataFrame, path: str) -> StreamingQuery:
        """Append each row of the stream to a Parquet directory exactly once."""
        return self._start(
            stream.sparkSession, stream.writeStream.format("parquet"), path
        )

    def for_each_batch(
        self, stream: DataFrame, batch_handler: Callable[[DataFrame], None]
    ) -> StreamingQuery:
        """Pass each batch's new or updated rows to ``batch_handler``, which must be idempotent."""
        # Spark disables adaptive execution for stateful streams, but downstream joins need it.
        aqe_settings = {
            _ADAPTIVE_SETTING: stream.sparkSession.conf.get(_ADAPTIVE_SETTING)
        }

        def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
            with scratch_scope(batch_df.sparkSession), temporary_settings(
                batch_df.sparkSession, aqe_settings
            ):
                batch_handler(batch_df)

        writer = stream.writeStream.outputMode("update").foreachBatch(process_batch)
        return self._start(stream.sparkSession, writer)

    def _start(
        self, spark: SparkSession, writer: DataStreamWriter, path: str | None = None
    ) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = writer.option("checkpointLocation", self.checkpoint).trigger(**trigger)
        # A streaming query copies the session's settings when it starts.
        with _settings_lock, temporary_settings(spark, self._settings(spark)):
            return writer.start(path)

    def _settings(self, spark: SparkSession) -> dict[str, str | int]:
        return {
            # State grows with the data, so default to RocksDB to keep it off the executor heap.
            _STATE_STORE_SETTING: spark.conf.get(_STATE_STORE_SETTING, None)
            or _ROCKSDB_PROVIDER,
            # Otherwise each partition's state store preallocates megabytes of disk, even if tiny.
            "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
            PARTITIONS_SETTING: self.partitions or get_shuffle_partitions(spark),
        }


def deduplicate_stream(stream: DataFrame, by_digest: bool = False) -> DataFrame:
    """Emit each distinct row once, dropping duplicates no matter how late they arrive.

    Spark's streaming deduplication shuffles all copies of a row to one task with no map-side
    combine, so each Arrow batch is deduplicated first. With ``by_digest``, the state store holds a
    SHA-256 digest instead of the full row, which reduces state size for wide rows.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.Table.from_batches([batch]).group_by(
                batch.column_names, use_threads=False
            )
            yield from groups.aggregate([]).to_batches()

    pre_deduped_df = stream.mapInArrow(deduplicate_batches, stream.schema)
    if not by_digest:
        return pre_deduped_df.dropDuplicates()
    json_options = {"timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS", "timeZone": "UTC"}
    digest = F.unhex(F.sha2(F.to_json(F.struct("*"), json_options), 256))
    return (
        pre_deduped_df.withColumn("_digest", digest)
        .dropDuplicates(["_digest"])
        .drop("_digest")
    )
