"""Disk usage trends over time and across hosts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hustings.functions.dates import SECONDS_PER_DAY, utc_day
from hustings.operators.rows import union_all
from hustings.operators.sequences import collapse_runs
from hustings.plans.capacity.readings import (
    FILE_SYSTEM_KEY,
    UsageThresholds,
    get_deduplicated_readings,
    extract_usage_samples,
)
from hustings.sources.scratch import materialize


def find_band_episodes(
    reports: DataFrame, thresholds: UsageThresholds = UsageThresholds()
) -> DataFrame:
    """Collapse each file system's consecutive readings in the same band into episodes."""
    # Range partitioning samples its input before shuffling; materialize to avoid parsing twice.
    readings = materialize(get_deduplicated_readings(reports)).select(
        *FILE_SYSTEM_KEY,
        F.col("reported_at").alias("first_at"),
        F.col("reported_at").alias("last_at"),
        thresholds.of(F.col("used_pct")).alias("band"),
        F.lit(1).alias("readings"),
        F.col("used_pct").alias("peak_pct"),
    )
    aggregations = {"last_at": F.max, "readings": F.sum, "peak_pct": F.max}
    episodes = collapse_runs(
        readings, FILE_SYSTEM_KEY, "first_at", "band", aggregations
    )
    episode_columns = ["first_at", "last_at", "band", "readings", "peak_pct"]
    return episodes.selectExpr(
        *FILE_SYSTEM_KEY, *episode_columns, "next_value AS next_band"
    )


def count_daily_hosts_by_band(
    reports: DataFrame, thresholds: UsageThresholds = UsageThresholds()
) -> DataFrame:
    """Return daily counts of hosts in each band and of known hosts with no readings."""
    day = utc_day("reported_at")
    daily_host_bands = (
        extract_usage_samples(reports)
        .groupBy("host", day.alias("report_day"))
        .agg(thresholds.of(F.max("used_pct")).alias("band"))
    )
    known_host_counts = (
        reports.groupBy("host")
        .agg(F.min(day).alias("first_day"))
        .groupBy("first_day")
        .agg(F.count("*").alias("known_hosts"))
        .withColumn("last_day", reports.select(F.max(day)).scalar())
        .selectExpr(
            "explode(sequence(first_day, last_day)) AS report_day", "known_hosts"
        )
    )
    band_counts = [
        F.count_if(F.col("band") == band).alias(f"hosts_{band}")
        for band in ("ok", "recommended", "required")
    ]
    silent_count = (F.sum("known_hosts") - F.count("band")).alias("hosts_silent")
    return (
        union_all(daily_host_bands, known_host_counts)
        .groupBy("report_day")
        .agg(*band_counts, silent_count)
    )


def estimate_usage_percentiles(
    reports: DataFrame, relative_error: float = 0.001
) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of usage per day and mount point."""
    percentiles = F.percentile_approx(
        "used_pct", [0.5, 0.9, 0.99], int(1 / relative_error)
    )
    return (
        get_deduplicated_readings(reports)
        .groupBy(utc_day("reported_at").alias("report_day"), "mount")
        .agg(F.count("*").alias("readings"), percentiles.alias("p"))
        .selectExpr(
            "report_day",
            "mount",
            "readings",
            "p[0] AS p50",
            "p[1] AS p90",
            "p[2] AS p99",
        )
    )


def forecast_disk_usage(
    reports: DataFrame,
    thresholds: UsageThresholds = UsageThresholds(),
    min_readings: int = 3,
    min_slope_per_day: float = 0.01,
) -> DataFrame:
    """Fit a linear trend per file system and estimate the days until action is required.

    The estimate is zero if fitted usage has already reached the threshold. Otherwise, it is null
    where usage grows by ``min_slope_per_day`` percentage points per day or less.
    """
    # A double represents integer microseconds exactly, unlike fractional days.
    time_micros = F.unix_micros("reported_at")
    is_constant = F.min("used_pct") == F.max("used_pct")
    slope = F.when(is_constant, 0.0).otherwise(F.regr_slope("used_pct", time_micros))
    trends = (
        get_deduplicated_readings(reports)
        .groupBy(*FILE_SYSTEM_KEY)
        .agg(
            F.count("*").alias("readings"),
            (slope * (SECONDS_PER_DAY * 1e6)).alias("slope_per_day"),
            (
                F.avg("used_pct") + slope * (F.max(time_micros) - F.avg(time_micros))
            ).alias("fitted_pct"),
        )
        .where(F.col("readings") >= min_readings)
    )
    headroom = thresholds.required - F.col("fitted_pct")
    daily_growth = F.col("slope_per_day")
    # Round to nine decimals so comparisons exactly at a threshold are deterministic across runs.
    days_left = F.when(F.round(headroom, 9) <= 0, 0.0).when(
        F.round(daily_growth, 9) > min_slope_per_day, headroom / daily_growth
    )
    return trends.withColumn("days_to_required", days_left)
