"""Apply vectorized functions to a text column in small slices to bound per-task memory."""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hustings.llm.arrays import run_offsets
from hustings.operators.partitions import repartition_by_key
from hustings.operators.rows import union_all

SLICE_BYTES = 1 << 20
BATCH_BYTES = 4 << 20
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python at ``BATCH_BYTES``, unless the session sets its own limit.

    The config must stay set because Spark only reads it when the plan executes.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, BATCH_BYTES)


def release_memory() -> None:
    """Release unused memory to the OS so a reused worker does not hold it in later stages."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def text_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield evenly sized row slices of about ``slice_bytes``, never splitting a single text."""
    end_offsets = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy())
    total_bytes = int(end_offsets.max(initial=0))
    n_slices = max(round(total_bytes / slice_bytes), 1)
    for start, end in pairwise(
        run_offsets(end_offsets * n_slices // (total_bytes + 1)).tolist()
    ):
        yield slice(start, end)


def make_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF from a function that returns one value per text in an array."""
    limit_arrow_batch_size(SparkSession.active())

    @F.arrow_udf(return_type)
    def text_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in text_slices(texts, slice_bytes):
                yield func(texts[row_slice])
            release_memory()

    # Mark as nondeterministic so Spark does not evaluate the UDF twice when filtering on it.
    return text_udf.asNondeterministic()


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Flat-map ``func`` over slices of ``df``, which must have a ``text`` column."""
    limit_arrow_batch_size(df.sparkSession)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in text_slices(batch["text"], slice_bytes):
                yield func(batch[row_slice])
            release_memory()

    return df.mapInArrow(process_partition, schema)


def cogroup_in_batches(
    buffered_df: DataFrame,
    streamed_df: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch, pa.RecordBatch], pa.RecordBatch],
    schema: str,
    batch_bytes: int = 2 * SLICE_BYTES,
) -> DataFrame:
    """Cogroup by ``key``, calling ``func`` with a group's buffered rows and each streamed batch.

    ``key`` is an integer column in both DataFrames. Each group of ``buffered_df`` must fit in
    memory, while groups of ``streamed_df`` are processed in batches and can be any size.
    """

    def split_into_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets = run_offsets(batch[key].to_numpy(), batch["visits"].to_numpy())
            yield from (batch[start:end] for start, end in pairwise(offsets.tolist()))

    def get_key_and_side(run: pa.RecordBatch) -> tuple[int, int]:
        return run[key][0].as_py(), run["visits"][0].as_py()

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffered = {}
        for (group_key, is_streamed), runs in groupby(
            split_into_runs(batches), get_key_and_side
        ):
            if not is_streamed:
                buffered = {group_key: pa.concat_batches(list(runs))}
            elif group_key in buffered:
                yield from (
                    func(buffered[group_key], part)
                    for part in rebatch(runs, batch_bytes)
                )
        release_memory()

    sides = buffered_df.withColumn("visits", F.lit(0)), streamed_df.withColumn(
        "visits", F.lit(1)
    )
    sorted_df = repartition_by_key(union_all(*sides), key).sortWithinPartitions(
        key, "visits"
    )
    return sorted_df.mapInArrow(process_partition, schema)


def rebatch(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split and concatenate record batches to roughly ``target_bytes`` each."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        rows_per_slice = max(len(batch) * target_bytes // (4 * batch.nbytes + 1), 1)
        for start in range(0, len(batch), rows_per_slice):
            buffer.append(batch[start : start + rows_per_slice])
            buffered_bytes += buffer[-1].nbytes
            if buffered_bytes >= target_bytes:
                yield pa.concat_batches(buffer)
                buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)
