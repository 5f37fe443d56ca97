"""Streaming job that updates each file system's usage state from disk reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, StringType, TimestampType

from hustings.plans.capacity.readings import (
    FILE_SYSTEM_KEY,
    UsageThresholds,
    extract_usage_samples,
)
from hustings.schemas import build_struct
from hustings.sources.stored import StoredTable
from hustings.streaming.runner import StreamConfig

STATE_KEY = FILE_SYSTEM_KEY
STATE_SCHEMA = build_struct(
    host=StringType(),
    mount=StringType(),
    reported_at=TimestampType(),
    used_pct=IntegerType(),
    band=StringType(),
    peak_pct=IntegerType(),
    first_required_at=TimestampType(),
)


def maintain_bands(
    reports: DataFrame,
    state_table: StoredTable,
    config: StreamConfig,
    thresholds: UsageThresholds = UsageThresholds(),
) -> StreamingQuery:
    """Upsert each file system's latest reading, peak usage, and when it first required action."""
    required_at = F.when(F.col("used_pct") >= thresholds.required, F.col("reported_at"))
    state_df = (
        extract_usage_samples(reports)
        .groupBy(*STATE_KEY)
        .agg(
            F.max(F.struct("reported_at", "used_pct")).alias("latest"),
            F.max("used_pct").alias("peak_pct"),
            F.min(required_at).alias("first_required_at"),
        )
        .select("*", "latest.*", thresholds.of(F.col("latest.used_pct")).alias("band"))
    )
    return config.for_each_batch(
        state_df.select(*STATE_SCHEMA.names), state_table.merge
    )
