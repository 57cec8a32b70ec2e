"""Expressions for ``timestamp_ntz`` values and the hour and day keys derived from them.

``date_format`` and ``to_timestamp`` convert through the session time zone, which shifts timestamps
that fall in a daylight-saving gap. This module uses plain casts instead.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# Formats of quote service timestamps and user-supplied backfill dates.
QUOTE_TIME_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{1,6}\z"
PROCESS_DATE_PATTERN = r"^(?!0000)\d{4}-\d\d?-\d\d?\z"
HOUR_KEY_PATTERN = r"^(\d{4})_(\d\d)_(\d\d)_(\d\d)_00\z"
DAY_KEY_LENGTH = 10


def timestamp(dt: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal. A naive ``dt`` is assumed UTC; an aware one is converted."""
    if dt.tzinfo is not None:
        dt = dt.astimezone(timezone.utc).replace(tzinfo=None)
    return F.lit(dt.isoformat()).cast("timestamp_ntz")


def hour_key(ts: Column) -> Column:
    """Format a timestamp as ``YYYY_MM_DD_HH_00``, which sorts chronologically."""
    date_and_hour = F.substring(ts.cast("string"), 1, 13)
    return F.concat(F.translate(date_and_hour, "- ", "__"), F.lit("_00"))


def parse_hour_key(hour: Column) -> Column:
    """Parse an hour key as a timestamp; null if it is malformed."""
    iso_string = F.regexp_replace(hour, HOUR_KEY_PATTERN, "$1-$2-$3T$4:00")
    return F.when(hour.rlike(HOUR_KEY_PATTERN), iso_string.try_cast("timestamp_ntz"))


def day_key(hour: Column | str = "hour_key") -> Column:
    """Truncate an hour key to its day, ``YYYY_MM_DD``."""
    return F.substring(hour, 1, DAY_KEY_LENGTH)


def parse_quote_time(text: Column, pattern: str = QUOTE_TIME_PATTERN) -> Column:
    """Parse an ISO timestamp; null unless it matches ``pattern`` and is a valid date and time."""
    return F.when(text.rlike(pattern), text.try_cast("timestamp_ntz"))


def parse_process_date(text: Column) -> Column:
    """Parse a year-month-day date as a midnight timestamp; null if it is malformed."""
    return F.when(text.rlike(PROCESS_DATE_PATTERN), text.try_cast("timestamp_ntz"))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return (end - start).cast("decimal(20,6)").cast("double")
