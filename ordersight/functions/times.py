"""Helpers for timezone-naive timestamps. No expression here depends on the session time zone."""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
EPOCH = datetime(2000, 1, 1)

# Southern-hemisphere seasons in order, starting with December to February.
SEASONS = ("summer", "autumn", "winter", "spring")

_TIMESTAMP_PATTERN = (
    r"\A *(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} *\z"
)


def parse_time(text: Column) -> Column:
    """Parse ``YYYY-MM-DD HH:MM:SS``, returning null for other formats and for invalid dates or times."""
    return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def time_literal(timestamp: datetime | None) -> Column:
    """Return a ``timestamp_ntz`` literal. Plain ``lit`` would interpret the value in the local time zone."""
    return F.lit(timestamp and timestamp.isoformat()).cast("timestamp_ntz")


def _seconds_between(start: Column, end: Column) -> Column:
    # timestamp_diff uses the session time zone and is an hour off inside a daylight-saving gap.
    return (end - start).cast("decimal(18,6)")


def days_between(start: Column, end: Column) -> Column:
    """Return the signed difference in fractional days of 86,400 seconds."""
    return _seconds_between(start, end).cast("double") / SECONDS_PER_DAY


def to_micros(timestamp: Column) -> Column:
    """Convert a timestamp to microseconds since ``EPOCH``, for operators that need numeric input."""
    return (_seconds_between(time_literal(EPOCH), timestamp) * 1_000_000).cast("bigint")


def from_micros(micros: int) -> datetime:
    """Convert a single :func:`to_micros` value back to a datetime."""
    return EPOCH + timedelta(microseconds=micros)


def year_month(timestamp: Column) -> Column:
    """Format a timestamp as ``YYYY-MM``."""
    return F.date_format(timestamp.cast("date"), "yyyy-MM")


def season(timestamp: Column) -> Column:
    """Return the southern-hemisphere season of a timestamp."""
    return F.get(F.lit(list(SEASONS)), (F.month(timestamp) % 12 / 3).cast("int"))
