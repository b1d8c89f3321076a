"""Arithmetic on the ERP's `timestamp_ntz` values, independent of the session time zone."""

from datetime import date, datetime, time

from pyspark.sql import Column
from pyspark.sql.functions import col, datediff, lit

EPOCH = datetime(1970, 1, 1)
SECONDS_PER_HOUR = 3600


def timestamp_literal(value: datetime | date) -> Column:
    """Build a `timestamp_ntz` literal, treating a date as the start of that day."""
    if not isinstance(value, datetime):
        value = datetime.combine(value, time.min)
    if value.tzinfo is not None:
        raise ValueError(f"ERP times have no time zone, but got {value}")
    return lit(value.isoformat(" ")).cast("timestamp_ntz")


def day_of(timestamp_col: str) -> Column:
    """Cast a timestamp column to a date."""
    return col(timestamp_col).cast("date")


def days_until(end_date: date, start_col: str) -> Column:
    """Count the calendar days from a timestamp column to `end_date`, ignoring the time of day."""
    return datediff(lit(end_date), day_of(start_col)).cast("long")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact seconds from `start` to `end`, negative if `end` is earlier."""
    return (end - start).cast("decimal(18,6)")


def hours_between(start_col: str, end_col: str) -> Column:
    """Return the signed, fractional hours between two timestamp columns."""
    return (
        seconds_between(col(start_col), col(end_col)).cast("double") / SECONDS_PER_HOUR
    )


def epoch_seconds(timestamp_col: str) -> Column:
    """Convert a timestamp column to exact epoch seconds, for bucketing or descending sorts."""
    return seconds_between(timestamp_literal(EPOCH), col(timestamp_col))


def to_demand_period(day: date, month_offset: int = 0) -> int:
    """Return the date's demand period (yyyymm), shifted forward by `month_offset` months."""
    year, month = divmod(day.year * 12 + day.month - 1 + month_offset, 12)
    return year * 100 + month + 1
