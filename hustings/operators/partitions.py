"""Partition sizing and join strategy selection for cases adaptive execution cannot handle."""

import math

from pyspark.sql import DataFrame, SparkSession

PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_SCAN_BYTES_SETTING = "spark.sql.files.maxPartitionBytes"
_OPEN_BYTES_SETTING = "spark.sql.files.openCostInBytes"
_SHUFFLE_BYTES_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get(PARTITIONS_SETTING))


def partitions_for(spark: SparkSession, total_size: int, partition_size: int) -> int:
    """Return the partition count for ``total_size``, capped at the session's shuffle partitions."""
    return max(
        1, min(math.ceil(total_size / partition_size), get_shuffle_partitions(spark))
    )


def repartition_by_key(df: DataFrame, *key_columns: str) -> DataFrame:
    """Hash-partition ``df`` across all shuffle partitions, regardless of its size.

    Spark would otherwise coalesce small partitions without accounting for downstream fan-out.
    """
    return df.repartition(get_shuffle_partitions(df.sparkSession), *key_columns)


def get_max_partition_bytes(spark: SparkSession) -> int:
    """Return the session's maximum number of bytes per file scan partition."""
    return _get_bytes_setting(spark, _SCAN_BYTES_SETTING)


def scaled_shuffle_config(spark: SparkSession, divisor: int) -> dict[str, int]:
    """Return a config override that divides the advisory shuffle partition size by ``divisor``."""
    return {
        _SHUFFLE_BYTES_SETTING: math.ceil(
            _get_bytes_setting(spark, _SHUFFLE_BYTES_SETTING) / divisor
        )
    }


def clone_session_with_smaller_tasks(
    spark: SparkSession, scans: int, shuffles: int
) -> SparkSession:
    """Clone the session, dividing scan and shuffle partition sizes by ``scans`` and ``shuffles``.

    Spark sizes tasks by compressed bytes, which makes them too large for rows that expand greatly
    in memory. The original session is not modified, so its other queries are unaffected.
    """
    divisors = {
        _SCAN_BYTES_SETTING: scans,
        _OPEN_BYTES_SETTING: scans,
        _SHUFFLE_BYTES_SETTING: shuffles,
    }
    overrides = {
        name: str(math.ceil(_get_bytes_setting(spark, name) / divisor))
        for name, divisor in divisors.items()
    }
    new_session = spark.newSession()
    for name, value in (
        spark.conf.getAll | overrides
    ).items() - new_session.conf.getAll.items():
        new_session.conf.set(name, value)
    return new_session


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df`` without triggering a job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the broadcast join threshold."""
    threshold = df.sparkSession._jconf.autoBroadcastJoinThreshold()
    return estimate_size_bytes(df) <= threshold


def _get_bytes_setting(spark: SparkSession, setting: str) -> int:
    java_utils = getattr(spark._jvm, "org.apache.spark.network.util.JavaUtils")
    return java_utils.byteStringAsBytes(spark.conf.get(setting))
