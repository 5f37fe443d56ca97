"""Mutable tables with atomic writes: a failed write must leave the existing rows readable."""

from collections.abc import Sequence
from functools import cache
from typing import Protocol
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType, StructType

from hustings.operators.joins import semi_join, skew_join
from hustings.operators.partitions import get_shuffle_partitions, scaled_shuffle_config
from hustings.operators.rows import union_all
from hustings.session import temporary_settings
from hustings.sources.files import create_local_dataframe
from hustings.sources.filesystem import (
    SUCCESS_MARKER_OPTIONS,
    list_committed_directories,
    glob_paths,
    read_json_metadata,
    get_size_in_bytes,
    write_note,
)

# Spark's default Parquet timestamp type has no statistics, which prevents data skipping by time.
_PARQUET_TIMESTAMP_SETTINGS = {
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"
}
# A patch row is an upsert on its key, unless this column is 'add' or 'delete'.
_CHANGE_TYPE_COLUMN = "_effect"


class StoredTable(Protocol):
    """A table whose changes are applied atomically."""

    def read(self) -> DataFrame:
        """Return the current rows."""

    def rows_for(self, lookup_df: DataFrame) -> DataFrame:
        """Return the current rows that match a value in the single column of ``lookup_df``."""

    def highest_key(self) -> int:
        """Return an upper bound on the stored keys. The key must be a single integer column."""

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, preserving the table definition."""

    def merge(self, df: DataFrame) -> None:
        """Upsert ``df``, replacing all rows with the same key; append if the table has no key."""

    def replace_where(self, keys_df: DataFrame, df: DataFrame) -> None:
        """Delete the stored rows whose key appears in ``keys_df``, and insert ``df``."""


class ParquetTable:
    """A ``StoredTable`` backed by immutable, versioned Parquet directories.

    A ``full`` directory contains a complete snapshot. Each later ``patch`` directory contains the
    rows and deleted keys of one change, so only affected rows are written. Uncommitted directories
    are ignored. Until the first write, the table contains the rows of ``initial``. Concurrent
    writers are not supported, and key columns must not be null.

    When the patch count exceeds ``max_patches``, the latest directories of similar size are
    compacted into one, which keeps write amplification logarithmic. Each directory is sorted by
    ``order``, if given, to enable data skipping on those columns. Range partitioning for that sort
    requires an extra pass over the data. A ``period`` expression, such as the month of a
    timestamp, avoids that pass: data is partitioned by period and each file is sorted separately.

    With ``bucket_by``, each directory is hash-partitioned on that column into ``buckets``
    subdirectories (default: one per shuffle partition), and ``rows_for`` reads only the matching
    buckets. Each directory records its own bucket count, so the count can grow over time. A merge
    must not change a key's bucket.
    """

    def __init__(
        self,
        path: str,
        initial: DataFrame,
        key: Sequence[str] = (),
        max_patches: int = 16,
        order: Sequence[str] = (),
        bucket_by: str | None = None,
        buckets: int | None = None,
        period: Column | None = None,
    ):
        self.path = path
        self.key = list(key)
        self.order = list(order)
        self.period = period
        self.max_patches = max_patches
        self.bucket_by = bucket_by
        self._initial = initial
        self._spark = initial.sparkSession
        self.buckets = buckets or get_shuffle_partitions(self._spark)

    @classmethod
    def with_schema(
        cls,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str] = (),
        **layout,
    ) -> "ParquetTable":
        """Open a table that is empty until its first write."""
        return cls(path, create_local_dataframe(spark, schema), key, **layout)

    def prepared(self) -> "ParquetTable":
        """Write the initial rows in this table's layout if it has no commits; return ``self``."""
        if not self._live_folders():
            self.replace(self._initial)
        return self

    def read(self) -> DataFrame:
        """Return a snapshot of the current rows that is unaffected by later writes."""
        active_dirs = self._live_folders()
        return (
            self._combined([[path] for path in active_dirs])
            if active_dirs
            else self._initial
        )

    def rows_for(self, lookup_df: DataFrame) -> DataFrame:
        """Return the current rows that match a value in the single column of ``lookup_df``."""
        (column,) = lookup_df.columns

        @cache
        def get_bucket_names(buckets: int) -> set[str]:
            bucket_ids = (
                lookup_df.select(self._bucket(column, buckets)).distinct().collect()
            )
            return {f"_bucket={bucket_id}" for (bucket_id,) in bucket_ids}

        def get_scan_paths(directory: str) -> list[str]:
            layout = self._layout(directory)
            if layout.get("bucket_by") != column:
                return [directory]
            names = ",".join(get_bucket_names(layout["buckets"]))
            return glob_paths(self._spark, f"{directory}/{{{names}}}") if names else []

        active_dirs = self._live_folders()
        df = (
            self._combined(list(map(get_scan_paths, active_dirs)))
            if active_dirs
            else self._initial
        )
        return semi_join(df, lookup_df, column)

    def highest_key(self) -> int:
        """Return an upper bound on the stored keys, read from metadata for bucketed tables."""
        max_keys = [
            self._layout(path).get("highest_key") for path in self._live_folders()
        ]
        if max_keys and None not in max_keys:
            return max(max_keys)
        return self.read().agg(F.max(*self.key)).first()[0] or 0

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, preserving the table schema."""
        self._write(self._conform(df), "full", self._live_folders())

    def merge(self, df: DataFrame) -> None:
        """Upsert ``df``, replacing all rows with the same key; append if the table has no key."""
        self._patch(self._marked(df, None))

    def replace_where(self, keys_df: DataFrame, df: DataFrame) -> None:
        """Delete the stored rows whose key appears in ``keys_df``, and insert ``df``."""
        if not self.key:
            raise ValueError("a table without a key has no rows to name in a scope")
        delete_keys = keys_df.select(*self.key)
        if self.bucket_by not in (None, *self.key):
            # A tombstone must be in the same bucket as the rows it deletes.
            delete_keys = semi_join(self.read(), keys_df, *self.key).select(
                *self.key, self.bucket_by
            )
        tombstones = union_all(self._initial.limit(0), delete_keys.distinct())
        self._patch(
            union_all(self._marked(tombstones, "delete"), self._marked(df, "add"))
        )

    def superseded_folders(self) -> list[str]:
        """List the directories used only by older snapshots, for a retention job to delete."""
        committed_dirs = self._folders()
        return sorted(
            set(committed_dirs) - set(_get_active_directories(committed_dirs))
        )

    def _live_folders(self) -> list[str]:
        return _get_active_directories(self._folders())

    def _folders(self) -> list[str]:
        return list_committed_directories(
            self._spark, f"{self.path}/*-{{full,patch,fold*}}"
        )

    def _layout(self, directory: str) -> dict:
        return read_json_metadata(self._spark, f"{directory}/_SUCCESS")

    def _patch(self, changes: DataFrame) -> None:
        active_dirs = self._live_folders()
        if not active_dirs:
            self._write(self._overlay(self._initial, [changes]), "full", active_dirs)
            return
        self._write(changes, "patch", active_dirs)
        if len(active_dirs) > self.max_patches:
            self._fold(self._live_folders())

    def _fold(self, active_dirs: list[str]) -> None:
        sizes = [get_size_in_bytes(self._spark, path) for path in reversed(active_dirs)]
        count = 2
        while count < len(active_dirs) and sizes[count] <= 2 * sum(sizes[:count]):
            count += 1
        if count == len(active_dirs):
            self._write(self.read(), "full", active_dirs)
        else:
            # Keep tombstones in the compacted patch: older directories still hold the deleted rows.
            patches = [self._scan([path]) for path in active_dirs[-count:]]
            self._write(self._net_changes(patches), f"fold{count}", active_dirs)

    def _combined(self, path_groups: list[list[str]]) -> DataFrame:
        """Merge a snapshot with its patches, given the paths to scan in each version directory."""
        if not self.key:
            return self._scan([path for paths in path_groups for path in paths]).drop(
                _CHANGE_TYPE_COLUMN
            )
        patches = [self._scan(paths) for paths in path_groups[1:] if paths]
        return self._overlay(
            self._scan(path_groups[0]).drop(_CHANGE_TYPE_COLUMN), patches
        )

    def _scan(self, paths: list[str]) -> DataFrame:
        schema = StructType(list(self._initial.schema)).add(
            _CHANGE_TYPE_COLUMN, StringType()
        )
        return self._spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)

    def _overlay(self, base_df: DataFrame, patches: list[DataFrame]) -> DataFrame:
        if not patches:
            return base_df
        if self.key:
            base_df = skew_join(
                base_df, self._last_replaced(patches), self.key, "left_anti"
            )
        upserts = self._net_changes(patches).where(
            f"{_CHANGE_TYPE_COLUMN} IS DISTINCT FROM 'delete'"
        )
        return base_df.unionByName(upserts.drop(_CHANGE_TYPE_COLUMN))

    def _net_changes(self, patches: list[DataFrame]) -> DataFrame:
        """Return the patch rows that are not replaced or deleted by a later patch."""
        if len(patches) == 1 or not self.key:
            return union_all(*patches)
        replaced_keys = self._last_replaced(patches)
        is_superseded = F.expr("_patch < _replaced_by")
        changes = skew_join(
            _union_with_patch_index(patches),
            replaced_keys,
            self.key,
            "left_anti",
            where=is_superseded,
        )
        return changes.drop("_patch")

    def _last_replaced(self, patches: list[DataFrame]) -> DataFrame:
        superseding_df = _union_with_patch_index(patches).where(
            f"{_CHANGE_TYPE_COLUMN} IS DISTINCT FROM 'add'"
        )
        return superseding_df.groupBy(*self.key).agg(
            F.max("_patch").alias("_replaced_by")
        )

    def _conform(self, df: DataFrame) -> DataFrame:
        schema = self._initial.schema
        return df.select(*[F.col(field.name).cast(field.dataType) for field in schema])

    def _marked(self, df: DataFrame, change_type: str | None) -> DataFrame:
        return self._conform(df).withColumn(
            _CHANGE_TYPE_COLUMN, F.lit(change_type).cast("string")
        )

    def _bucket(self, column: str, buckets: int) -> Column:
        value = F.col(column).try_cast(self._initial.schema[column].dataType)
        return F.pmod(F.xxhash64(value), F.lit(buckets))

    def _write(self, df: DataFrame, commit_type: str, existing_dirs: list[str]) -> None:
        output_dir = f"{self.path}/{next_version(existing_dirs)}-{commit_type}"
        with temporary_settings(
            df.sparkSession, _PARQUET_TIMESTAMP_SETTINGS if self.order else {}
        ):
            if self.bucket_by:
                self._write_buckets(df, output_dir)
                return
            if self.period is not None:
                self._write_periods(df, output_dir)
                return
            if self.order:
                df = df.repartitionByRange(*self.order).sortWithinPartitions(
                    *self.order
                )
            df.write.options(**SUCCESS_MARKER_OPTIONS).parquet(output_dir)

    def _write_periods(self, df: DataFrame, output_dir: str) -> None:
        """Write data partitioned by period, splitting skewed periods across multiple tasks."""
        rebalanced_df = df.withColumn("_period", self.period).hint(
            "rebalance", "_period"
        )
        writer = rebalanced_df.sortWithinPartitions("_period", *self.order).write
        # A rebalanced partition can exceed the advisory size, and sorting buffers all of its rows.
        with temporary_settings(
            df.sparkSession, scaled_shuffle_config(df.sparkSession, 2)
        ):
            writer.options(**SUCCESS_MARKER_OPTIONS).partitionBy("_period").parquet(
                output_dir
            )

    def _write_buckets(self, df: DataFrame, output_dir: str) -> None:
        """Write data partitioned by bucket, then commit with layout metadata in ``_SUCCESS``."""
        int_keys = [
            key for key in self.key if isinstance(df.schema[key].dataType, IntegralType)
        ]
        max_key = F.max(int_keys[0] if int_keys else F.lit(0)).alias("highest")
        observation = Observation()
        # Unlike repartitioning by bucket, the rebalance hint splits skewed buckets across tasks.
        bucketed_df = df.withColumn(
            "_bucket", self._bucket(self.bucket_by, self.buckets)
        )
        bucketed_df = bucketed_df.hint("rebalance", "_bucket").observe(
            observation, max_key
        )
        writer = bucketed_df.sortWithinPartitions(
            "_bucket", self.bucket_by, *self.order
        ).write
        no_marker_options = dict.fromkeys(SUCCESS_MARKER_OPTIONS, "false")
        writer.options(**no_marker_options).partitionBy("_bucket").parquet(output_dir)
        layout = {"bucket_by": self.bucket_by, "buckets": self.buckets}
        metadata = layout | {"highest_key": observation.get["highest"] or 0}
        write_note(self._spark, f"{output_dir}/_SUCCESS", metadata)


def next_version(version_dirs: list[str]) -> str:
    """Return a unique directory name that sorts after the existing ``version_dirs``."""
    version = (
        int(version_dirs[-1].rpartition("/")[2].partition("-")[0]) + 1
        if version_dirs
        else 0
    )
    return f"{version:010d}-{uuid4().hex}"


def _union_with_patch_index(patches: list[DataFrame]) -> DataFrame:
    return union_all(
        *(df.withColumn("_patch", F.lit(i)) for i, df in enumerate(patches))
    )


def _get_active_directories(committed_dirs: list[str]) -> list[str]:
    """Return the active directories: ``full`` supersedes all earlier ones, ``foldN`` the last N."""
    active_dirs = []
    for directory in committed_dirs:
        commit_type = directory.rpartition("-")[2]
        if commit_type == "full":
            active_dirs.clear()
        elif commit_type != "patch":
            del active_dirs[-int(commit_type.removeprefix("fold")) :]
        active_dirs.append(directory)
    return active_dirs
