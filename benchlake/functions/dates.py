"""Date range and timestamp helpers that don't depend on the session time zone."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, make_dt_interval, trunc, unix_seconds, when


def in_date_window(
    column: str, anchor_date: date, days_after: int, days_before: int = 0
) -> Column:
    """Check whether a date is in the inclusive window around `anchor_date`. Supports Parquet predicate pushdown."""
    return col(column).between(
        anchor_date - timedelta(days_before), anchor_date + timedelta(days_after)
    )


def in_year_range(column: str, start_year: int, end_year: int) -> Column:
    """Check whether a date is in the inclusive year range. Supports Parquet predicate pushdown."""
    return col(column).between(date(start_year, 1, 1), date(end_year, 12, 31))


def month_start(column: str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(column, "month")


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert Unix epoch seconds to a UTC timestamp_ntz, or null outside the years 1 to 9999."""
    epoch = expr("timestamp_ntz '1970-01-01 00:00:00'")
    return when(
        seconds.between(-62135596800, 253402300799),
        epoch + make_dt_interval(secs=seconds),
    )


def to_utc_timestamp_ntz(timestamp: Column) -> Column:
    """Convert a timestamp, such as a file modification time, to a UTC timestamp_ntz truncated to seconds."""
    return from_epoch_seconds(unix_seconds(timestamp))
