"""Order-dependent operators that scale to groups of any size.

A window partitioned by a key sorts each key's rows in a single task. These operators instead
range-partition the table into evenly sized buckets, process each bucket independently, and then
reconcile only the bucket boundaries.
"""

from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hustings.operators.joins import skew_join
from hustings.operators.rows import filter_changed_rows
from hustings.sources.scratch import materialize

# monotonically_increasing_id() stores the row index in this many low bits and the partition id above.
_ROW_BITS = 33


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], name: str = "id", first: int = 1
) -> DataFrame:
    """Prepend a bigint column of consecutive row numbers in the given order."""
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn("_place", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("_place", _ROW_BITS).cast("int")
    row_counts = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (row_counts.get(i, 0) for i in range(max(row_counts, default=0))), initial=first
    )
    partition_offset = F.expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})"
    )[partition_id]
    row_index = F.col("_place").bitwiseAND(2**_ROW_BITS - 1)
    return sorted_df.select((partition_offset + row_index).alias(name), *df.columns)


def number_rows_per_group(
    df: DataFrame,
    group_columns: Sequence[str],
    order_by: Sequence[Column | str],
    name: str = "id",
) -> DataFrame:
    """Number the rows of each group from 1; ``group_columns`` must not contain nulls."""
    numbered_df = number_rows(df, [*group_columns, *order_by], name)
    group_offsets = numbered_df.groupBy(*group_columns).agg(F.min(name).alias("_first"))
    group_row_number = F.col(name) - F.col("_first") + 1
    return skew_join(numbered_df, group_offsets, group_columns).select(
        group_row_number.alias(name), *df.columns
    )


def detect_value_changes(
    df: DataFrame,
    key_columns: Sequence[str],
    order_by: Sequence[str],
    value_column: str,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return the rows whose ``value_column`` differs from the previous row with the same key.

    The previous row's ``value_column`` and ``carry`` columns are added as the struct ``previous``.
    ``order_by`` must be unique within a key.
    """
    lag_struct = F.struct(value_column, *carry)
    bucket_window = Window.partitionBy(*key_columns, "_slice").orderBy(*order_by)
    lagged_df = _with_range_bucket(df, [*key_columns, *order_by]).withColumns(
        {
            "previous": F.lag(lag_struct).over(bucket_window),
            "_closes_slice": F.lead("_slice").over(bucket_window).isNull(),
        }
    )
    is_boundary = F.col("previous").isNull() | F.col("_closes_slice")
    # Only bucket boundary rows share a window partition; every other row gets its own.
    boundary_window = Window.partitionBy(
        *key_columns, F.when(~is_boundary, F.struct(*order_by))
    ).orderBy(*order_by)
    candidates = lagged_df.where(
        is_boundary | ~F.equal_null(value_column, f"previous.{value_column}")
    ).withColumn(
        "previous", F.coalesce("previous", F.lag(lag_struct).over(boundary_window))
    )
    changes = filter_changed_rows(
        candidates.where("previous IS NOT NULL"),
        value_column,
        f"previous.{value_column}",
    )
    return changes.select(*df.columns, "previous")


def collapse_runs(
    df: DataFrame,
    key_columns: Sequence[str],
    order_by: str,
    value_column: str,
    aggregations: Mapping[str, Callable[[str], Column]],
) -> DataFrame:
    """Collapse each key's consecutive rows with the same non-null ``value_column`` into one row.

    ``order_by`` must be unique within a key and is taken from the run's first row. ``aggregations``
    maps columns to aggregate functions, which must give the same result when reapplied to partial
    aggregates, as ``sum`` and ``max`` do. ``next_value`` is the value of the key's next run.
    """

    def merge_runs(partial_runs: DataFrame, partition_column: str) -> DataFrame:
        window = Window.partitionBy(*key_columns, partition_column).orderBy(order_by)
        open_run_value = F.when(F.col("next_value").isNull(), F.col(value_column))
        is_run_start = ~F.equal_null(F.lag(open_run_value).over(window), value_column)
        next_value = F.coalesce("next_value", F.lead(value_column).over(window))
        return (
            partial_runs.withColumns(
                {"_starts_run": is_run_start, "next_value": next_value}
            )
            .withColumn("_run", F.count_if("_starts_run").over(window))
            .groupBy(*key_columns, partition_column, "_run", value_column)
            .agg(
                F.min(order_by).alias(order_by),
                *[
                    agg_func(name).alias(name)
                    for name, agg_func in aggregations.items()
                ],
                F.max_by("next_value", order_by).alias("next_value"),
            )
        )

    bucketed_df = _with_range_bucket(df, [*key_columns, order_by]).withColumn(
        "next_value", F.lit(None).cast(df.schema[value_column].dataType)
    )
    partial_runs = merge_runs(bucketed_df, "_slice")
    # Only a bucket's first and last runs can cross a boundary; the rest get their own window partition.
    interior_run_id = F.when(
        (F.col("_run") > 1) & F.col("next_value").isNotNull(), F.col(order_by)
    )
    runs = merge_runs(
        partial_runs.withColumn("_inner_piece", interior_run_id), "_inner_piece"
    )
    return runs.select(
        *key_columns, order_by, value_column, *aggregations, "next_value"
    )


def _with_range_bucket(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition ``df`` into evenly sized buckets and add the bucket id as ``_slice``."""
    return df.repartitionByRange(*order_by).withColumn("_slice", F.spark_partition_id())
