"""Read and write the input tables, each a Parquet file or directory named ``NAME.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hustings import schemas
from hustings.sources.files import SaveMode, write_parquet
from hustings.sources.filesystem import is_directory

SCHEMAS = {
    "contacts": schemas.CONTACTS,
    "addresses": schemas.ADDRESSES,
    "links": schemas.LINKS,
    "area_codes": schemas.AREA_CODES,
    "postcode_directory": schemas.POSTCODE_DIRECTORY,
    "social_handles": schemas.SOCIAL_HANDLES,
    "tag_definitions": schemas.TAG_DEFINITIONS,
    "tag_assignments": schemas.TAG_ASSIGNMENTS,
    "roster": schemas.ROSTER,
    "responses": schemas.RESPONSES,
    "posts": schemas.POSTS,
    "disk_reports": schemas.DISK_REPORTS,
}


class Tables:
    """Expose a directory's tables as attributes, such as ``posts``, read with declared schemas."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = str(data_dir).rstrip("/")

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(f"there is no input table called {name}")
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def path(self, name: str) -> str:
        """Return the path of the named table."""
        return f"{self.data_dir}/{name}.parquet"

    def whole(self, name: str) -> DataFrame:
        """Read the named table with schema merging, including columns only some files have."""
        return self.spark.read.parquet(self.path(name), mergeSchema=True)

    def write(self, name: str, df: DataFrame, mode: SaveMode = "error") -> None:
        """Write ``df`` as the named table, filling missing columns with null and keeping extras."""
        write_parquet(_conform_to_schema(df, SCHEMAS[name]), self.path(name), mode)

    def stream(self, name: str, **options: str) -> DataFrame:
        """Read the named table as a streaming file source.

        ``options`` are passed to Spark's file source, for example ``maxBytesPerTrigger``.
        """
        path = self.path(name)
        if not is_directory(self.spark, path):
            # The file source accepts a single file only in the form of a glob pattern.
            path = f"{self.data_dir}/{{{name}.parquet}}"
        return (
            self.spark.readStream.schema(SCHEMAS[name]).options(**options).parquet(path)
        )


def _conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    missing_columns = dict.fromkeys(set(schema.names) - set(df.columns), F.lit(None))
    schema_columns = [F.col(field.name).cast(field.dataType) for field in schema]
    extra_columns = [f"`{name}`" for name in df.columns if name not in schema.names]
    return df.withColumns(missing_columns).select(*schema_columns, *extra_columns)
