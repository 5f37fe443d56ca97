"""Storage for collected posts: incremental archiving, CSV import and export, and deduplication."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hustings.functions.dates import utc_day, utc_day_number
from hustings.plans.posts.search import unescape_ampersands
from hustings.schemas import POSTS
from hustings.sources.files import read_csv, create_local_dataframe, write_csv
from hustings.sources.scratch import (
    materialize_counted,
    materialize_with,
    scratch_scope,
)
from hustings.sources.stored import ParquetTable, StoredTable

HARVEST_ARCHIVE_SCHEMA = StructType(list(POSTS)).add("first_harvest", "integer")
_SECONDS_PER_DAY = 86_400


def append_missing_posts(archive: StoredTable, posts: DataFrame) -> int:
    """Append the posts missing from an unkeyed archive and return the number appended.

    ``posts`` must already be deduplicated. The archive is sorted by time and only the incoming
    dates are read, so a late-arriving post scans one day of data. The call is idempotent, so an
    interrupted job can safely be rerun.
    """
    with scratch_scope(posts.sparkSession):
        posts, days = materialize_with(
            posts, F.collect_set(utc_day_number("posted_at"))
        )
        if not days:
            return 0
        archived = archive.read().where(_build_date_predicate(days))
        join_condition = [
            posts[name].eqNullSafe(archived[name]) for name in POSTS.names
        ]
        new_posts, count = materialize_counted(
            posts.join(archived, join_condition, "left_anti")
        )
        if count:
            archive.merge(new_posts)
    return count


def open_archive(
    spark: SparkSession, path: str, schema: StructType = POSTS
) -> ParquetTable:
    """Open an archive of posts, which is empty until its first write."""
    layout = {
        "period": F.trunc(utc_day("posted_at"), "month"),
        "order": ["posted_at", "tweet_id"],
    }
    return ParquetTable(path, create_local_dataframe(spark, schema), **layout)


def merge_harvest(archive: StoredTable, batch: DataFrame, batch_number: int) -> None:
    """Unescape a batch of posts and archive new ones with ``batch_number`` as ``first_harvest``."""
    posts = unescape_ampersands(batch.select(*POSTS.names)).distinct()
    posts = posts.withColumn("first_harvest", F.lit(batch_number))
    # Unlike isEmpty(), take() stops at the first non-empty partition.
    if not archive.read().take(1) and batch.select("posted_at").dropna().take(1):
        # The initial load has nothing to deduplicate against, so skip materializing it to scratch.
        archive.merge(posts)
    else:
        append_missing_posts(archive, posts)


def save_csv(posts: DataFrame, path: str) -> None:
    """Overwrite ``path`` with the posts as CSV files with a leading index column."""
    write_csv(posts.select(*POSTS.names), path, "overwrite", index=True)


def load_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read posts from CSV files with a leading index column."""
    return read_csv(spark, path, POSTS)


def profile_duplicates(posts: DataFrame) -> DataFrame:
    """Return a one-row summary counting posts, duplicate rows and ids with conflicting rows."""
    version_counts = posts.groupBy(*POSTS.names).agg(F.count("*").alias("copies"))
    id_counts = version_counts.groupBy("tweet_id").agg(
        F.sum("copies").alias("copies"), F.count("*").alias("versions")
    )
    return id_counts.selectExpr(
        "sum(copies) AS total_rows",
        "sum(versions) AS distinct_rows",
        "sum(copies - versions) AS duplicate_rows",
        "count(*) AS distinct_ids",
        "count_if(versions > 1) AS conflicting_ids",
    ).fillna(0)


def _build_date_predicate(days: list[int]) -> str:
    """Build a SQL predicate that supports pushdown, with one range per run of consecutive days."""
    unique_days = set(days)
    starts = sorted(day for day in unique_days if day - 1 not in unique_days)
    ends = sorted(day + 1 for day in unique_days if day + 1 not in unique_days)
    return " OR ".join(
        f"posted_at >= timestamp_seconds({start * _SECONDS_PER_DAY}) "
        f"AND posted_at < timestamp_seconds({end * _SECONDS_PER_DAY})"
        for start, end in zip(starts, ends)
    )
