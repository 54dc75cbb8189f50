"""Column expressions for dates and wall-clock timestamps.

Timestamps are ``timestamp_ntz``. Spark's ``timestampdiff``, ``date_trunc`` and ``date_format``
convert such values through the session time zone, which shifts those in a daylight-saving gap, so
this module avoids them.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.rules import DAYS_PER_YEAR

# yyyy-MM-dd, and yyyy-MM-dd HH:mm:ss with up to nine fractional digits (truncated to microseconds).
DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}\z"
TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,9})?\z"

MONTHS = range(1, 13)


def parse_date(text: Column) -> Column:
    """Parse a yyyy-MM-dd string as a date; return null for any other format or an invalid date."""
    return F.when(text.rlike(DATE_PATTERN), text.try_cast("date"))


def parse_time(text: Column) -> Column:
    """Parse a yyyy-MM-dd HH:mm:ss[.fraction] string as a timestamp; return null for anything else."""
    return F.when(text.rlike(TIME_PATTERN), text.try_cast("timestamp_ntz"))


def year_and_month(timestamp: Column | str) -> list[Column]:
    """Extract the ``year`` and ``month`` columns."""
    return [F.year(timestamp).alias("year"), F.month(timestamp).alias("month")]


def iso_weekday(timestamp: Column | str) -> Column:
    """Return the ISO day of the week, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(timestamp) + 1


def week_start(timestamp: Column | str) -> Column:
    """Return the Monday of the week as a date."""
    return F.trunc(F.to_date(timestamp), "week")


def minutes_between(start: Column, end: Column) -> Column:
    """Return the minutes from start to end, truncated toward zero."""
    return (end - start).cast("interval minute").cast("bigint")


def age_in_years(
    birth_date: Column | str, as_of: date, days_per_year: float = DAYS_PER_YEAR
) -> Column:
    """Return the age in completed years on ``as_of``; negative for a later birth date."""
    return F.floor(F.datediff(F.lit(as_of), birth_date) / days_per_year)
