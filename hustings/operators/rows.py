"""Row filters, unions, replication and duplicate profiling."""

import operator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hustings.functions.text import loosely_equals
from hustings.operators.partitions import repartition_by_key


def filter_equals(df: DataFrame, **values: str | int) -> DataFrame:
    """Keep rows matching all given column values, ignoring case and trailing spaces in strings."""
    conditions = [
        loosely_equals(name, value) if isinstance(value, str) else F.col(name) == value
        for name, value in values.items()
    ]
    return df.where(reduce(operator.and_, conditions))


def filter_changed_rows(df: DataFrame, new_column: str, old_column: str) -> DataFrame:
    """Keep rows where the two columns differ, using a null-safe comparison."""
    return df.where(~F.equal_null(new_column, old_column))


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_distinct(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name and deduplicate the result."""
    return union_all(*dfs).distinct()


def summarize_duplicates(df: DataFrame) -> DataFrame:
    """Return a single row with the total row count, distinct row count and column count."""
    row_counts = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    return row_counts.agg(
        F.coalesce(F.sum("_copies"), F.lit(0)).alias("total_rows"),
        F.count("*").alias("distinct_rows"),
        F.lit(len(df.columns)).alias("column_count"),
    )


def repeat_rows(
    df: DataFrame, count_column: str, block_size: int = 10_000
) -> DataFrame:
    """Repeat each row the number of times given in ``count_column``, and drop that column.

    Copies are distributed across tasks in blocks, so a single row may have billions of them.
    """
    blocks = (
        df.where(F.col(count_column) > 0)
        .withColumn(
            "_left", F.explode(F.sequence(count_column, F.lit(1), F.lit(-block_size)))
        )
        .drop(count_column)
    )
    copy_indices = F.sequence(F.lit(1), F.least("_left", F.lit(block_size)))
    return (
        repartition_by_key(blocks, *blocks.columns)
        .withColumn("_copy", F.explode(copy_indices))
        .drop("_left", "_copy")
    )
