"""The analytical warehouse: named tables in one database of Spark's catalog."""

import logging
from collections.abc import Iterable, Mapping
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hustings.sources.files import read_csv_inferred
from hustings.sources.filesystem import (
    ManagedDirectory,
    qualify_path,
    glob_paths,
    write_note,
)
from hustings.sources.scratch import new_scratch_path
from hustings.sources.stored import next_version

log = logging.getLogger(__name__)


class Warehouse:
    """A catalog database stored under ``location``, or the catalog's default location.

    A load writes each table to a new version folder, then publishes them all atomically with one
    commit marker. The markers are the source of truth: if a job stops before updating the catalog,
    the next read repairs the entry. Concurrent writes to the same table are not supported.
    """

    def __init__(self, spark: SparkSession, database: str, location: str | None = None):
        self.spark = spark
        self.database = database
        # The catalog would resolve a relative location against its default warehouse directory.
        location = location and qualify_path(spark, location)
        create_sql = "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name)"
        location_clause = " LOCATION :location" if location else ""
        spark.sql(
            create_sql + location_clause, {"name": database, "location": location}
        )
        self.location = location or qualify_path(
            spark, spark.catalog.getDatabase(database).locationUri
        )
        self._own_folders: dict[str, ManagedDirectory] = {}

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Return a new, empty warehouse in scratch space."""
        return cls(
            spark, f"hustings_{uuid4().hex}", new_scratch_path(spark, "warehouse")
        )

    def has_table(self, table: str) -> bool:
        """Return whether a table is in the catalog or has a committed version."""
        in_catalog = self.spark.catalog.tableExists(f"{self.database}.{table}")
        return in_catalog or bool(self._current([table]))

    def read(self, table: str) -> DataFrame:
        """Read a table, repairing its catalog entry if it is missing or stale."""
        name = f"{self.database}.{table}"
        folder = self._current([table]).get(table)
        if not folder:
            return self.spark.table(name)
        if self.spark.catalog.tableExists(name):
            df = self.spark.table(name)
            if any(_parse_version(folder) in file for file in df.inputFiles()):
                return df
        return self._register(table, folder, self.spark.read.parquet(folder).schema)

    def read_together(self, tables: Iterable[str]) -> dict[str, DataFrame]:
        """Read a consistent snapshot of several tables, unaffected by concurrent loads."""
        tables = list(tables)
        folders = self._current(tables)
        if missing := [table for table in tables if table not in folders]:
            raise LookupError(
                f"the warehouse {self.database} lacks {', '.join(missing)}"
            )
        return {
            table: self.spark.read.parquet(folder) for table, folder in folders.items()
        }

    def replace(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite a table's data and schema, and return the published table.

        If the write fails, the previous version remains current.
        """
        return self.replace_together({table: df})[table]

    def replace_together(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Atomically overwrite several tables and return the published DataFrames.

        If any write fails or is interrupted, all tables remain at their previous versions.
        """
        version = next_version(self._commits())
        staged_dirs = {}
        try:
            for table, df in tables.items():
                staged_dirs[table] = ManagedDirectory(
                    self.spark, f"{self.location}/{table}/{version}"
                )
                df.write.parquet(staged_dirs[table].location, mode="append")
        except Exception:
            for staged_dir in staged_dirs.values():
                staged_dir.remove()
            raise
        write_note(
            self.spark, f"{self.location}/_commits/{version}", {"tables": list(tables)}
        )
        self._own_folders |= {
            staged_dir.location: staged_dir for staged_dir in staged_dirs.values()
        }
        return {
            table: self._register(table, staged_dirs[table].location, df.schema)
            for table, df in tables.items()
        }

    def superseded_folders(self, table: str) -> list[str]:
        """List a table's old and uncommitted folders, for a retention job run between loads."""
        current = self._current([table]).get(table)
        return [folder for folder in self._folders(table) if folder != current]

    def discard_own_versions(self, table: str) -> None:
        """Delete only the superseded folders written by this instance."""
        for folder in self.superseded_folders(table):
            if folder in self._own_folders:
                self._own_folders.pop(folder).remove()

    def load_csv(self, table: str, path: str) -> int:
        """Overwrite a table from CSVs with headers, inferring the schema; return the row count."""
        row_count = self.replace(table, read_csv_inferred(self.spark, path)).count()
        log.info("loaded %d rows into %s", row_count, table)
        return row_count

    def _register(self, table: str, folder: str, schema: StructType) -> DataFrame:
        name = f"{self.database}.{table}"
        catalog = self.spark.catalog
        if catalog.tableExists(name):
            if self.spark.table(name).schema.simpleString() == schema.simpleString():
                alter_sql = "ALTER TABLE IDENTIFIER(:name) SET LOCATION :folder"
                self.spark.sql(alter_sql, {"name": name, "folder": folder})
                return self.spark.table(name)
            # This drops only the catalog entry, which ``read`` restores if the job stops here.
            self.spark.sql("DROP TABLE IDENTIFIER(:name)", {"name": name})
        return catalog.createTable(name, folder, "parquet", schema)

    def _current(self, tables: Iterable[str]) -> dict[str, str]:
        """Find each table's latest committed folder from a single listing of commit markers."""
        committed_versions = set(map(_parse_version, self._commits()))
        return {
            table: folder
            for table in tables
            for folder in self._folders(table)
            if _parse_version(folder) in committed_versions
        }

    def _commits(self) -> list[str]:
        return self._folders("_commits")

    def _folders(self, table: str) -> list[str]:
        return glob_paths(self.spark, f"{self.location}/{table}/[0-9]*")


def _parse_version(path: str) -> str:
    return path.rpartition("/")[2]
