"""Helpers for timezone-naive (wall-clock) timestamps.

Source timestamps have no time zone. ``date_format`` and ``date_trunc`` interpret them in the
session time zone, which shifts any time that falls in a daylight-saving gap, so these functions
use only timezone-independent operations.
"""

import calendar
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit, lpad, month, right, substring_index


def timestamp_ntz_literal(dt: datetime) -> Column:
    """Convert a datetime to a ``timestamp_ntz`` literal."""
    return lit(dt.isoformat(sep=" ")).cast("timestamp_ntz")


def months_before(dt: datetime, months: int) -> datetime:
    """Subtract calendar months, clamping the day to the end of the target month."""
    year, month_index = divmod(dt.year * 12 + dt.month - 1 - months, 12)
    last_day = calendar.monthrange(year, month_index + 1)[1]
    return dt.replace(year=year, month=month_index + 1, day=min(dt.day, last_day))


def start_of_next_month(dt: datetime) -> datetime:
    """Return the start of the next calendar month."""
    year, month_index = divmod(dt.year * 12 + dt.month, 12)
    return datetime(year, month_index + 1, 1)


def format_compact_timestamp(dt: datetime) -> str:
    """Format a datetime as ``yyyyMMddHHmmss``, which sorts chronologically as a string."""
    return dt.strftime("%Y%m%d%H%M%S")


def format_time(timestamp: Column, clock24: bool = False) -> Column:
    """Format as ``yyyy-MM-dd hh:mm:ss``, truncated to seconds; 12-hour clock unless ``clock24``."""
    text = substring_index(timestamp.cast("string"), ".", 1)
    if clock24:
        return text
    hour = lpad(((F.hour(timestamp) + 11) % 12 + 1).cast("string"), 2, "0")
    return concat(substring_index(text, " ", 1), lit(" "), hour, right(text, lit(6)))


def year_month(timestamp: Column) -> Column:
    """Format a date or timestamp as ``yyyyMM``."""
    return lpad((F.year(timestamp) * 100 + month(timestamp)).cast("string"), 6, "0")


def seconds_between(start: Column, end: Column) -> Column:
    """Return elapsed seconds as a decimal with microsecond precision."""
    return (end - start).cast("decimal(18,6)")


def hours_between(start: Column, end: Column) -> Column:
    """Return elapsed time in fractional hours."""
    return seconds_between(start, end).cast("double") / 3600
