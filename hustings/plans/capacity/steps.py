"""Individual steps of the capacity alert pipeline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hustings.plans.capacity import readings
from hustings.sources.tables import Tables


def parse_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse usage metrics from each file system line in the disk reports."""
    return readings.parse_report_lines(Tables(spark, data_dir).disk_reports)


def usage_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the severity band for each file system and report timestamp."""
    band = readings.UsageThresholds().of(F.col("used_pct"))
    return readings.get_deduplicated_readings(
        Tables(spark, data_dir).disk_reports
    ).withColumn("band", band)


def format_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return formatted alert messages where action is recommended or required."""
    alerts = readings.with_alerts(parse_usage(spark, data_dir)).where("band != 'ok'")
    return alerts.select("host", "reported_at", "band", "message")
