"""UTC date and timestamp expressions, independent of the session time zone."""

from datetime import UTC, date, datetime, time

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400

# Sentinel epoch days that sort before and after every date, used for open-ended intervals.
MIN_DAY_NUMBER = -(2**31)
MAX_DAY_NUMBER = 2**31 - 1

_LEADING_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


def utc_day_number(instant: Column | str) -> Column:
    """Return the number of days from 1970-01-01 to a timestamp's UTC date."""
    return F.floor(F.unix_seconds(instant) / SECONDS_PER_DAY).cast("int")


def utc_day(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(utc_day_number(instant))


def utc_midnight(day: date) -> Column:
    """Return the timestamp for the start of ``day`` in UTC."""
    return F.lit(datetime.combine(day, time.min, UTC))


def leading_date(text: Column | str) -> Column:
    """Parse the first ten characters as ``YYYY-MM-DD``, returning null for an invalid date."""
    return F.regexp_extract(text, _LEADING_DATE, 0).try_cast("date")
