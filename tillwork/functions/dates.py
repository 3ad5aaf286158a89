"""Calendar arithmetic on dates and ``timestamp_ntz`` values, independent of session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def timestamp_literal(value: date) -> Column:
    """Create a ``timestamp_ntz`` literal. A date without a time is treated as midnight."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def calendar_date(column: str) -> Column:
    """Return the date part of a timestamp."""
    return F.col(column).cast("date")


def month_of(column: str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(calendar_date(column), "month")


def format_year_month(column: str) -> Column:
    """Format a date or timestamp as ``YYYY-MM``."""
    return F.substring_index(calendar_date(column).cast("string"), "-", 2)


def calendar_months_between(start: str, end: str) -> Column:
    """Count calendar months from ``start`` to ``end``: 31 January to 1 February is 1."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)
