"""Distinct id counts per group, where each bucket of ids belongs to many groups.

Joining every id to every group of its bucket would be quadratic. However, nearly every id occurs
in only one bucket, so counts of those ids are additive. They are pre-aggregated to one row per
bucket before the join. Only ids in multiple buckets keep their own rows, keyed by ``roaming_id``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hustings.operators.joins import skew_join
from hustings.sources.scratch import materialize


def count_ids_by_bucket(
    df: DataFrame, id_column: str, place: Sequence[str], **conditions: Column
) -> DataFrame:
    """Count the distinct ids matching each of ``conditions``, bucketed by the ``place`` columns."""
    flags = [F.bool_or(condition).alias(name) for name, condition in conditions.items()]
    id_flags = materialize(df.groupBy(*place, id_column).agg(*flags))
    multi_bucket_ids = id_flags.groupBy(id_column).count().where("count > 1")
    multi_bucket_ids = multi_bucket_ids.select(
        id_column, F.col(id_column).alias("roaming_id")
    )
    return (
        skew_join(id_flags, multi_bucket_ids, id_column, "left")
        .groupBy(*place, "roaming_id")
        .agg(*[F.count_if(name).alias(name) for name in conditions])
    )


def sum_bucket_counts(
    bucket_counts: DataFrame, group_columns: Sequence[str], *count_columns: str
) -> DataFrame:
    """Roll up bucket counts into distinct id counts per group; a bucket must not repeat in a group."""
    per_id_aggs = [
        f"if(roaming_id IS NULL, sum({name}), max({name})) AS {name}"
        for name in count_columns
    ]
    return (
        bucket_counts.groupBy(*group_columns, "roaming_id")
        .agg(*map(F.expr, per_id_aggs))
        .groupBy(*group_columns)
        .agg(*[F.sum(name).alias(name) for name in count_columns])
    )
