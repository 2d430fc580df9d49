"""Date string parsing and timestamp arithmetic that is independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    date_sub,
    floor,
    lit,
    regexp_replace,
    sequence,
    substring,
    timestamp_add,
    trim,
    unix_micros,
    weekday,
    when,
)

from closepass.functions.columns import ColumnOrName, as_column

# Each run requests its run date plus this many preceding days from the feed.
LOOKBACK_DAYS = 7

UNKNOWN_MONTH = "unknown"

_EPOCH = date(1970, 1, 1)

# Patterns for other source date formats, mapped to replacements that normalize them to yyyy-MM-dd.
_ALTERNATE_DATE_FORMATS = {
    r"^(\d{4})/(\d\d)/(\d\d)\z": "$1-$2-$3",
    r"^(\d\d)\.(\d\d)\.(\d{4})\z": "$3-$2-$1",
    r"(?s)^(\d{4}-\d\d-\d\d)T.*": "$1",
}


def real_day(text: ColumnOrName) -> Column:
    """Parse ``text`` as a strict yyyy-MM-dd date, returning null if it is invalid.

    There are fewer than 3.7 million valid dates, so any dataset with one row per date is bounded in size.
    """
    text = as_column(text)
    return when(text.rlike(r"^(?!0000)\d{4}-\d\d-\d\d\z"), text.try_cast("date"))


def parse_date_lenient(text: ColumnOrName) -> Column:
    """Parse a date like :func:`real_day`, also accepting padding, yyyy/MM/dd, dd.MM.yyyy and a trailing time."""
    normalized = trim(text)
    for pattern, replacement in _ALTERNATE_DATE_FORMATS.items():
        normalized = regexp_replace(normalized, pattern, replacement)
    return coalesce(real_day(text), real_day(normalized))


def month_label(date_col: ColumnOrName) -> Column:
    """Format a date as yyyy-MM, or 'unknown' if it is null."""
    return coalesce(
        substring(as_column(date_col).cast("string"), 1, 7), lit(UNKNOWN_MONTH)
    )


def week_start(date_col: ColumnOrName) -> Column:
    """Return the Monday on or before a date, valid date string or timestamp."""
    date_col = as_column(date_col).try_cast("date")
    return date_sub(date_col, weekday(date_col))


def date_range(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return all dates from ``start`` to ``end`` inclusive, or null if the range is reversed."""
    return when(as_column(start) <= as_column(end), sequence(start, end))


def timestamp_ntz_literal(value: date) -> Column:
    """Build a ``timestamp_ntz`` literal from a datetime, or from a date at midnight."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds elapsed between two ``timestamp_ntz`` values, with microsecond precision."""
    return (as_column(end) - as_column(start)).cast("decimal(18, 6)").cast("double")


def time_bucket(timestamp: ColumnOrName, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width time bucket containing a timestamp, counted from the epoch."""
    return floor(
        seconds_between(timestamp_ntz_literal(_EPOCH), timestamp) / bucket_seconds
    )


def to_utc_ntz(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to ``timestamp_ntz`` in UTC."""
    return timestamp_add(
        "MICROSECOND", unix_micros(timestamp), timestamp_ntz_literal(_EPOCH)
    )
