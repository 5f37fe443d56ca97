"""Entry point for running the scheduled refresh on a directory of input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hustings.functions.phrases import Phrases
from hustings.plans.upkeep.jobs import refresh_all
from hustings.settings import REPORT_DATE, SEARCH_PHRASES, SEARCH_SINCE
from hustings.sources.files import create_local_dataframe
from hustings.sources.tables import Tables
from hustings.sources.warehouse import Warehouse

REPORT_SCHEMA = "job_name string, rows_before long, rows_after long, rows_added long, rows_removed long"


def scheduled_refresh(
    spark: SparkSession,
    data_dir: str,
    run_date: date = REPORT_DATE,
    phrases: Phrases = SEARCH_PHRASES,
    since: date | None = SEARCH_SINCE,
) -> DataFrame:
    """Run all ten refresh jobs against a new temporary warehouse and return row counts per job."""
    tables = Tables(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    changes = refresh_all(tables, warehouse, run_date, phrases, since)
    return create_local_dataframe(spark, REPORT_SCHEMA, changes)
