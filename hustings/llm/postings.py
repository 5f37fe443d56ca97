"""Shuffle one small record per corpus word without the overhead of one Spark row per record.

Each task hash-partitions its records into buckets and emits a single row of packed integers per
bucket. The bucket count is chosen so that each bucket fits comfortably in one task.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hustings.llm.arrays import from_binary, mix64, run_offsets, to_binary
from hustings.llm.batches import rebatch
from hustings.operators.partitions import get_shuffle_partitions, repartition_by_key

_TEXT_BYTES_PER_BUCKET = 4 << 20
_PORTION_BYTES = 16 << 20

Records = dict[str, np.ndarray]


class RecordLayout:
    """Binary record layout that defines how many low-order bytes of each 64-bit field to store."""

    def __init__(self, **widths: int):
        self._widths = widths
        self.schema = ", ".join(["bucket long", *(f"{name} binary" for name in widths)])

    def pack(self, buckets: np.ndarray, **fields: np.ndarray) -> pa.RecordBatch:
        """Serialize records into one row per non-empty bucket."""
        downcast_buckets = buckets.astype(np.min_scalar_type(buckets.max(initial=0)))
        order = np.argsort(downcast_buckets, kind="stable")
        offsets = run_offsets(buckets[order])
        columns = {"bucket": buckets[order[offsets[:-1]]].astype(np.int64)}
        for name, width in self._widths.items():
            packed = _low_bytes(fields[name][order].astype("<u8"), width).copy()
            columns[name] = to_binary(packed.view(np.uint8), offsets * width)
        return pa.record_batch(columns)

    def unpack(self, batch: pa.RecordBatch) -> Records:
        """Deserialize packed rows into one signed 64-bit integer array per field."""
        records = {}
        for name, width in self._widths.items():
            packed = from_binary(batch[name])[0].view(f"V{width}")
            records[name] = np.zeros(len(packed), "<i8")
            _low_bytes(records[name], width)[:] = packed
        return records


def reduce_buckets(
    layout: RecordLayout,
    packed_df: DataFrame,
    reducer: Callable[[int, Iterator[Records]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Call ``reducer`` with each bucket's id and its records, in batches of bounded size."""

    def reduce_bucket(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        yield from reducer(
            key[0].as_py(), map(layout.unpack, rebatch(batches, _PORTION_BYTES))
        )

    return (
        repartition_by_key(packed_df, "bucket")
        .groupBy("bucket")
        .applyInArrow(reduce_bucket, schema)
    )


def text_bytes(documents: DataFrame) -> int:
    """Return the total size of the ``text`` column in UTF-8 bytes."""
    return documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def bucket_count(documents: DataFrame, size: int) -> int:
    """Return a bucket count for ``size`` bytes of text, enough to use all shuffle partitions."""
    min_buckets = 4 * get_shuffle_partitions(documents.sparkSession)
    return max(math.ceil(size / _TEXT_BYTES_PER_BUCKET), min_buckets)


def assign_buckets(hashes: np.ndarray, buckets: int | np.ndarray) -> np.ndarray:
    """Bucket hashes by their high bits, so the low bits still distinguish them within a bucket."""
    return (((hashes >> 32) * np.asarray(buckets, np.uint64)) >> 32).astype(np.int64)


def salt_repeated_keys(
    keys: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and keys of the records to shuffle, salted to avoid hot keys.

    Within a task, only the records with a key's lowest owner keep the original key. The rest get
    a salted key, along with a copy of one lowest-owner record so that they are still grouped with
    a lower owner.
    """
    min_owner_idx = _lowest_owner_indices(keys, owners)
    needs_salt = owners > owners[min_owner_idx]
    unsalted_idx = np.flatnonzero(~needs_salt)
    salted_idx = np.append(
        np.flatnonzero(needs_salt), np.unique(min_owner_idx[needs_salt])
    )
    salted_keys = mix64(keys[salted_idx] + mix64(owners[min_owner_idx[salted_idx]]))
    return np.append(unsalted_idx, salted_idx), np.append(
        keys[unsalted_idx], salted_keys
    )


def with_lowest_owner(
    bucket: Iterator[Records],
) -> Iterator[tuple[Records, np.ndarray]]:
    """Yield each batch with, per record, the index of its ``key``'s lowest ``owner`` so far.

    Lowest-owner records are carried over from each batch into the next.
    """
    carryover = None
    for records in bucket:
        if carryover:
            records = {
                name: np.append(carryover[name], field)
                for name, field in records.items()
            }
        min_owner_idx = _lowest_owner_indices(records["key"], records["owner"])
        yield records, min_owner_idx
        is_min_owner = records["owner"] == records["owner"][min_owner_idx]
        carryover = {name: field[is_min_owner] for name, field in records.items()}


def _low_bytes(values: np.ndarray, width: int) -> np.ndarray:
    return np.ndarray(len(values), f"V{width}", values, strides=(8,))


def _lowest_owner_indices(keys: np.ndarray, owners: np.ndarray) -> np.ndarray:
    codes, unique_keys = pd.factorize(keys)
    min_owners = np.full(len(unique_keys), np.iinfo(np.int64).max)
    np.minimum.at(min_owners, codes, owners)
    min_owner_idx = np.flatnonzero(owners == min_owners[codes])
    idx_by_key = np.empty(len(unique_keys), np.intp)
    idx_by_key[codes[min_owner_idx]] = min_owner_idx
    return idx_by_key[codes]
