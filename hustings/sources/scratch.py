"""Store intermediate results in the shared checkpoint directory so they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from hustings.sources.filesystem import TemporaryDirectory

_CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

_get_application_dir = cache(TemporaryDirectory)
_scoped_dir: ContextVar[TemporaryDirectory | None] = ContextVar(
    "scoped_folder", default=None
)


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path accessible to all executors.

    It is deleted when the enclosing ``scratch_scope`` exits, or otherwise on application exit.
    """
    scratch_dir = _scoped_dir.get() or _get_application_dir(
        spark, _get_shared_dir(spark)
    )
    return f"{scratch_dir.location}/{label}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete a block's scratch files on exit, so long-running applications do not fill storage."""
    scratch_dir = TemporaryDirectory(spark, _get_shared_dir(spark))
    try:
        with _use_scratch_dir(scratch_dir):
            yield
    finally:
        scratch_dir.remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to scratch files once and return a DataFrame that reads them back.

    This truncates the lineage and gives the optimizer accurate size statistics, so the result is
    broadcast only if it is actually small.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "rows")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with(rows: DataFrame, aggregate: Column) -> tuple[DataFrame, Any]:
    """Materialize ``rows`` and compute one aggregate over them in the same pass."""
    observation = Observation()
    materialized_df = materialize(rows.observe(observation, aggregate.alias("value")))
    return materialized_df, observation.get["value"]


def materialize_counted(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and count them in the same pass."""
    return materialize_with(rows, F.count("*"))


class LoopState:
    """Checkpointed state for an iterative job; only the latest checkpoint is retained."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._parent = new_scratch_path(spark, "loop")
        self._current: TemporaryDirectory | None = None

    def advance(self, rows: DataFrame, aggregate: Column) -> tuple[DataFrame, Any]:
        """Like ``materialize_with``, but then delete the previous call's checkpoint."""
        previous_dir, self._current = self._current, TemporaryDirectory(
            self._spark, self._parent
        )
        with _use_scratch_dir(self._current):
            result = materialize_with(rows, aggregate)
        if previous_dir:
            previous_dir.remove()
        return result


@contextmanager
def _use_scratch_dir(folder: TemporaryDirectory) -> Iterator[None]:
    token = _scoped_dir.set(folder)
    try:
        yield
    finally:
        _scoped_dir.reset(token)


def _get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to the temp directory in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(_CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {_CHECKPOINT_DIR_SETTING} to a folder that all executors share"
        )
    return tempfile.gettempdir()
