"""Column-level transformations and profiling."""

from collections import Counter
from collections.abc import Iterator, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hustings.functions.text import is_filled, whole_number


def project_rename(df: DataFrame, column_mapping: Mapping[str, str]) -> DataFrame:
    """Select and rename the columns in ``column_mapping``, in mapping order."""
    return df.select(
        *[_column_from_path(old).alias(new) for old, new in column_mapping.items()]
    )


def with_pushdown_barrier(df: DataFrame, name: str, expression: Column) -> DataFrame:
    """Add a column that is evaluated once per row, even if downstream filters reference it.

    Catalyst pushes a filter below a projection by inlining the projected expression. It cannot
    do that with the output of a generator.
    """
    return df.withColumn(name, F.explode(F.array(expression)))


def cast_to_integers(df: DataFrame, *columns: str) -> DataFrame:
    """Cast strings like ``172`` or ``172.0`` to bigint; blanks become null, other text raises."""

    def cast_column(name: str) -> Column:
        error_message = F.concat(F.lit(f"{name} is not a whole number: "), name)
        return F.when(
            is_filled(name),
            F.coalesce(whole_number(name), F.raise_error(error_message)),
        )

    return df.withColumns({name: cast_column(name) for name in columns})


def flatten_struct(df: DataFrame, separator: str = ".") -> DataFrame:
    """Flatten nested struct fields into columns named by their path; arrays are left as is."""
    paths = list(_leaf_paths(df.schema))
    names = _require_unique_names([separator.join(path) for path in paths])
    return df.select(
        *[_column_from_path(*path).alias(name) for path, name in zip(paths, names)]
    )


def clean_column_names(df: DataFrame) -> DataFrame:
    """Lowercase column names and remove dots, raising ``ValueError`` if the results collide."""
    return df.toDF(
        *_require_unique_names([name.replace(".", "").lower() for name in df.columns])
    )


def _leaf_paths(
    schema: StructType, prefix: tuple[str, ...] = ()
) -> Iterator[tuple[str, ...]]:
    for field in schema:
        if isinstance(field.dataType, StructType):
            yield from _leaf_paths(field.dataType, (*prefix, field.name))
        else:
            yield (*prefix, field.name)


def _column_from_path(*path: str) -> Column:
    return F.col(".".join("`" + name.replace("`", "``") + "`" for name in path))


def _require_unique_names(names: list[str]) -> list[str]:
    duplicates = [name for name, count in Counter(names).items() if count > 1]
    if duplicates:
        raise ValueError(f"column names collide: {', '.join(duplicates)}")
    return names


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute the row, null and distinct counts of every column in a single scan."""
    renamed_df = df.toDF(*[f"column_{i}" for i in range(len(df.columns))])
    profiles = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(ordinal).alias("ordinal"),
            F.count("*").alias("loaded_rows"),
            F.count_if(F.isnull(column)).alias("null_rows"),
            F.count_distinct(column).alias("distinct_values"),
        )
        for ordinal, (name, column) in enumerate(zip(df.columns, renamed_df.columns), 1)
    ]
    return renamed_df.agg(F.array(*profiles).alias("profiles")).select(
        F.inline("profiles")
    )
