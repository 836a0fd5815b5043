"""Date expressions for ``timestamp_ntz`` values, all independent of the session time zone."""

from datetime import date, datetime, time, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    convert_timezone,
    date_format,
    expr,
    format_string,
    lit,
    to_date,
    trunc,
    when,
)

# 9999-12-31 23:59:59 UTC
MAX_EPOCH_SECONDS = 253_402_300_799


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime in whole seconds, matching stored timestamps."""
    return datetime.now(timezone.utc).replace(tzinfo=None, microsecond=0)


def first_of_month(day: date, months_back: int = 0) -> date:
    """Return the first day of the month ``months_back`` months before ``day``."""
    year, month = divmod(day.year * 12 + day.month - 1 - months_back, 12)
    return date(year, month + 1, 1)


def timestamp_ntz_literal(value: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal; plain ``lit`` would apply the system time zone offset."""
    return lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def start_of_day(day: date) -> Column:
    """Return the start of ``day`` as a ``timestamp_ntz`` literal."""
    return timestamp_ntz_literal(datetime.combine(day, time()))


def is_midnight(timestamp_col: str) -> Column:
    """Check whether the timestamp in the named column is exactly midnight."""
    return col(timestamp_col) == to_date(timestamp_col).cast("timestamp_ntz")


def from_epoch(seconds: Column, time_zone: str = "UTC") -> Column:
    """Convert epoch seconds to local time in ``time_zone``, or null if past the year 9999."""
    valid_seconds = when(seconds <= MAX_EPOCH_SECONDS, seconds)
    utc_timestamp = (
        start_of_day(date(1970, 1, 1)) + expr("INTERVAL '1' SECOND") * valid_seconds
    )
    return (
        utc_timestamp if time_zone == "UTC" else utc_to_local(utc_timestamp, time_zone)
    )


def utc_to_local(utc_timestamp: Column | str, time_zone: str) -> Column:
    """Convert a UTC timestamp to local time in ``time_zone``, accounting for daylight saving."""
    return convert_timezone(lit("UTC"), lit(time_zone), utc_timestamp)


def truncate_to_month(timestamp_col: Column | str) -> Column:
    """Truncate a timestamp to the first day of its month, for use as a cheap grouping key."""
    return trunc(to_date(timestamp_col), "month")


def to_month_index(date_col: Column | str) -> Column:
    """Return the number of months since year 0, so that consecutive months differ by one."""
    return F.year(date_col) * 12 + F.month(date_col) - 1


def format_month(date_col: Column | str) -> Column:
    """Format a date as a year-month string, such as "2025-03"."""
    return date_format(date_col, "yyyy-MM")


def format_year(year_col: Column | str) -> Column:
    """Format a year as a zero-padded four-digit string."""
    return format_string("%04d", year_col)
