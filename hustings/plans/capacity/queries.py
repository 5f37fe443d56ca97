"""Disk capacity reports that run on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from hustings.plans.capacity import readings, trends
from hustings.sources.tables import Tables


def capacity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a severity band and alert message for each file system in each report."""
    return readings.with_alerts(
        readings.parse_report_lines(Tables(spark, data_dir).disk_reports)
    )


def capacity_band_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return when and for how long each file system stayed in the same severity band."""
    return trends.find_band_episodes(Tables(spark, data_dir).disk_reports)


def capacity_daily_fleet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily host counts by severity band, including non-reporting hosts."""
    return trends.count_daily_hosts_by_band(Tables(spark, data_dir).disk_reports)


def approx_usage_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the fleet's daily usage percentiles for each mount point."""
    return trends.estimate_usage_percentiles(Tables(spark, data_dir).disk_reports)


def disk_fill_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast when each file system will need action, based on its usage growth."""
    return trends.forecast_disk_usage(Tables(spark, data_dir).disk_reports)
