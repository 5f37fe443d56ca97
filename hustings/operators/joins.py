"""Skew-tolerant and Bloom-filtered joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hustings.operators.bloom import BloomFilter
from hustings.operators.partitions import fits_broadcast
from hustings.sources.scratch import materialize_counted


def skew_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    where: Column | None = None,
) -> DataFrame:
    """Equi-join on non-null keys, allowing a hot key to be split across many tasks.

    Adaptive execution splits a skewed join partition only if both inputs come directly from a
    shuffle and nothing downstream depends on their partitioning. An input that was just
    aggregated by the join key, as most lookups are, has no shuffle of its own and silently disables
    skew handling. Null-safe equality hashes differently from the plain key, which forces a
    shuffle of both inputs and costs nothing when ``right`` is small enough to broadcast.

    An inner join may have hot keys on either side; left, semi and anti joins only on the left.
    ``where`` is an additional join condition.
    """
    aliases = {key: f"_right_{key}" for key in ([on] if isinstance(on, str) else on)}
    condition = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    )
    non_null_right = right.where(
        " AND ".join(f"`{key}` IS NOT NULL" for key in aliases)
    )
    return left.join(
        non_null_right.withColumnsRenamed(aliases),
        condition if where is None else condition & where,
        how,
    ).drop(*aliases.values())


def semi_join(left: DataFrame, right: DataFrame, *join_keys: str) -> DataFrame:
    """Return the rows of ``left`` whose join key is in ``right``."""
    return skew_join(left, right.select(*join_keys).distinct(), join_keys, "left_semi")


def anti_join(left: DataFrame, right: DataFrame, *join_keys: str) -> DataFrame:
    """Return the rows of ``left`` whose join key is not in ``right``; null keys never match."""
    return skew_join(left, right.select(*join_keys).distinct(), join_keys, "left_anti")


def bloom_semi_join(left: DataFrame, right: DataFrame, *join_keys: str) -> DataFrame:
    """Like ``semi_join``, optimized for a large or wide ``left`` where few rows match.

    If the key set is too large to broadcast, a Bloom filter is broadcast instead and drops
    nearly all non-matching rows before the shuffle.
    """
    keys_df, bloom_filter = _prepare_key_filter(right.select(*join_keys).distinct())
    return skew_join(
        bloom_filter.passing(left) if bloom_filter else left,
        keys_df,
        join_keys,
        "left_semi",
    )


def bloom_anti_join(left: DataFrame, right: DataFrame, *join_keys: str) -> DataFrame:
    """Like ``anti_join``, optimized for a large or wide ``left`` where few rows are dropped.

    If the key set is too large to broadcast, ``left`` is scanned twice, and only the rows that
    pass a Bloom filter of the keys are shuffled.
    """
    keys_df, bloom_filter = _prepare_key_filter(right.select(*join_keys).distinct())
    if not bloom_filter:
        return skew_join(left, keys_df, join_keys, "left_anti")
    return bloom_filter.failing(left).union(
        skew_join(bloom_filter.passing(left), keys_df, join_keys, "left_anti")
    )


def full_join_with_origin(
    left: DataFrame,
    right: DataFrame,
    join_key: str,
    labels: tuple[str, str, str] = ("left_only", "both", "right_only"),
) -> DataFrame:
    """Full outer join with an ``origin`` column indicating which sides each row came from.

    Spark cannot split a hot key in a full join, so this is a left join plus the unmatched rows
    of ``right``, which should have few rows per key.
    """
    left_only, both, right_only = labels
    joined_df = skew_join(
        left, right.withColumn("origin", F.lit(both)), join_key, "left"
    )
    unmatched_df = anti_join(right, left, join_key).withColumn(
        "origin", F.lit(right_only)
    )
    return joined_df.fillna({"origin": left_only}).unionByName(
        unmatched_df, allowMissingColumns=True
    )


def filter_if_exists(df: DataFrame, subquery: DataFrame) -> DataFrame:
    """Return all rows of ``df`` if ``subquery`` is non-empty, and no rows otherwise."""
    return df.where(subquery.exists())


def _prepare_key_filter(keys_df: DataFrame) -> tuple[DataFrame, BloomFilter | None]:
    """Return the keys, with a Bloom filter unless their estimated or actual size is broadcastable."""
    if fits_broadcast(keys_df):
        return keys_df, None
    keys_df, key_count = materialize_counted(keys_df)
    return keys_df, None if fits_broadcast(keys_df) else BloomFilter(keys_df, key_count)
