"""UTC timestamp and date helpers, all independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    expr,
    floor,
    lit,
    regexp_replace,
    regexp_substr,
    timestamp_add,
    unix_seconds,
)

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
# Sentinel end date for the current version of a record.
OPEN_END_DATE = datetime(9999, 12, 31, tzinfo=UTC)

_ISO_TIMESTAMP_PATTERN = (
    r"^\d{4}-\d\d-\d\d[T ]\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)\z"
)


def to_micros(dt: datetime) -> int:
    """Convert a timezone-aware datetime to epoch microseconds."""
    return (dt - EPOCH) // timedelta(microseconds=1)


def from_micros(micros: int) -> datetime:
    """Convert epoch microseconds to a timezone-aware UTC datetime."""
    return EPOCH + timedelta(microseconds=micros)


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / 86400).cast("int"))


def format_utc_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss`` in UTC.

    Version end dates are returned in this format because pandas cannot represent the year 9999.
    """
    utc_ntz = timestamp_add(
        "SECOND", unix_seconds(timestamp), expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    )
    return utc_ntz.cast("string")


def parse_iso_timestamp(text: Column | str) -> Column:
    """Parse an ISO 8601 timestamp with ``Z`` or an offset, returning null for any other text."""
    matched = regexp_substr(text, lit(_ISO_TIMESTAMP_PATTERN))
    with_seconds = regexp_replace(matched, r"^(.{16})(?!:)", "$1:00")
    return with_seconds.try_cast("timestamp")
