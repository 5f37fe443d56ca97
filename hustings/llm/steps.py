"""Storing the steps of an operator so that each frees the disk space of the one before it."""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame

from hustings.session import temporary_settings
from hustings.sources.scratch import new_scratch_path, scratch_scope

# Without this, shuffle files stay until the application happens to collect its garbage.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def stored_step(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Make a function of a DataFrame store its result in the shared checkpoint folder.

    The result then survives the loss of executors, while the shuffle files and the scratch
    tables that led to it are removed as soon as it is written.
    """

    @wraps(step)
    def stored(rows: DataFrame, *args, **kwargs) -> DataFrame:
        spark = rows.sparkSession
        path = new_scratch_path(spark, step.__name__.strip("_"))
        with scratch_scope(spark), temporary_settings(spark, SHUFFLE_CLEANUP_CONF):
            result = step(rows, *args, **kwargs)
            result.write.parquet(path)
        return spark.read.schema(result.schema).parquet(path)

    return stored
