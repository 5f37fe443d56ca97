"""File operations not covered by the DataFrame API, for any Hadoop-compatible file system."""

import json
from collections.abc import Iterator
from contextlib import closing, contextmanager
from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import SparkSession

# Writer option that makes Spark add a ``_SUCCESS`` marker once all output files are committed.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return a location's fully qualified URI, resolved as Spark's readers and writers would."""
    filesystem, path = _get_filesystem_and_path(spark, location)
    return filesystem.makeQualified(path).toString()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    filesystem, path = _get_filesystem_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in filesystem.globStatus(path) or []
    )


def list_committed_directories(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted directories that match a glob pattern and have a ``_SUCCESS`` marker."""
    markers = glob_paths(spark, f"{pattern}/_SUCCESS")
    return [marker.removesuffix("/_SUCCESS") for marker in markers]


def is_directory(spark: SparkSession, location: str) -> bool:
    """Return whether a location is a directory."""
    filesystem, path = _get_filesystem_and_path(spark, location)
    return filesystem.isDirectory(path)


def get_size_in_bytes(spark: SparkSession, location: str) -> int:
    """Return the size of a file, or the total size of all files in a directory."""
    filesystem, path = _get_filesystem_and_path(spark, location)
    return filesystem.getContentSummary(path).getLength()


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory within the same file system."""
    filesystem, path = _get_filesystem_and_path(spark, source)
    if not filesystem.rename(path, _get_filesystem_and_path(spark, target)[1]):
        raise OSError(f"could not rename {source} to {target}")


@contextmanager
def replacing(spark: SparkSession, location: str) -> Iterator[str]:
    """Yield a staging directory path, and rename it to ``location`` if the block succeeds.

    Existing data is moved to the sibling ``.NAME.superseded-TIME``, which Spark's readers ignore.
    """
    parent, _, name = qualify_path(spark, location).rpartition("/")
    staging_dir = f"{parent}/.{name}.staging-{uuid4().hex}"
    yield staging_dir
    filesystem, path = _get_filesystem_and_path(spark, location)
    if filesystem.exists(path):
        timestamp = f"{datetime.now(UTC):%Y%m%dT%H%M%S.%f}"
        rename(spark, location, f"{parent}/.{name}.superseded-{timestamp}")
    rename(spark, staging_dir, location)


def write_note(spark: SparkSession, location: str, metadata: dict) -> None:
    """Write a small JSON metadata file via a staging path, so readers never see a partial write."""
    parent, _, name = location.rpartition("/")
    staging_path = f"{parent}/.{name}.staging-{uuid4().hex}"
    filesystem, path = _get_filesystem_and_path(spark, staging_path)
    with closing(filesystem.create(path, False)) as stream:
        stream.write(json.dumps(metadata).encode())
    rename(spark, staging_path, location)


def read_json_metadata(spark: SparkSession, location: str) -> dict:
    """Parse a small JSON file, returning an empty dict if the file is empty."""
    filesystem, path = _get_filesystem_and_path(spark, location)
    with closing(filesystem.open(path)) as stream:
        return json.loads(stream.readAllBytes() or "{}")


class ManagedDirectory:
    """A newly created directory. The library only ever deletes directories that it created."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = location
        self._filesystem, self._path = _get_filesystem_and_path(spark, location)
        if self._filesystem.exists(self._path):
            raise FileExistsError(location)
        self._filesystem.mkdirs(self._path)

    def remove(self) -> None:
        """Delete the directory and its contents immediately."""
        self._filesystem.delete(self._path, True)
        self._filesystem.cancelDeleteOnExit(self._path)


class TemporaryDirectory(ManagedDirectory):
    """A uniquely named directory under ``parent``, deleted on application exit at the latest."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent.rstrip('/')}/hustings-{uuid4().hex}")
        self._filesystem.deleteOnExit(self._path)


def _get_filesystem_and_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
