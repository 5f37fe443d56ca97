"""Latest-record and top-N selection without shuffling a whole group to a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hustings.operators.partitions import get_shuffle_partitions

_MAP_SIDE_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def latest_per_key(
    df: DataFrame, key_columns: Sequence[str], version_column: str
) -> DataFrame:
    """Return the latest row per key by ``version_column``, which must be unique within a key."""
    value_columns = [name for name in df.columns if name not in key_columns]
    return df.groupBy(*key_columns).agg(
        *[F.max_by(name, version_column).alias(name) for name in value_columns]
    )


def top_per_group(
    df: DataFrame,
    group_columns: Sequence[Column | str],
    order_by: Sequence[Column | str],
    limit: int,
    rank: str = "rank",
) -> DataFrame:
    """Return the top ``limit`` rows of each group, numbered from 1 in column ``rank``.

    For small limits Spark applies the group limit before the shuffle. Larger limits use a salted
    first pass instead, so no task receives more than ``limit`` rows per group from each partition.
    """

    def take_top_n(candidates: DataFrame, *partition_by: Column | str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_by).orderBy(*order_by)
        )
        return candidates.withColumn(rank, row_number).where(F.col(rank) <= limit)

    if limit > int(df.sparkSession.conf.get(_MAP_SIDE_LIMIT_SETTING)):
        salt = F.pmod(
            F.xxhash64(*df.columns), F.lit(get_shuffle_partitions(df.sparkSession))
        )
        df = take_top_n(df, *group_columns, salt)
    return take_top_n(df, *group_columns)
