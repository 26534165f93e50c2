"""Timestamp parsing and bucketing, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    date_from_unix_date,
    floor,
    lit,
    regexp_extract,
    timestamp_millis,
    timestamp_seconds,
    to_json,
    trunc,
    try_to_timestamp,
    unix_millis,
    unix_seconds,
    when,
)

PLAIN_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR

# Spark's parsers tolerate extra characters, so validate the exact format with a regex first.
_YEAR_PATTERN = r"(?!0000)\d{4}"
_TIME_PATTERN = r"\d\d:\d\d:\d\d"
_PLAIN_TIMESTAMP_PATTERN = rf"\A{_YEAR_PATTERN}-\d\d-\d\d {_TIME_PATTERN}\z"
_ISO_TIMESTAMP_PATTERN = (
    rf"\A{_YEAR_PATTERN}-\d\d-\d\dT{_TIME_PATTERN}(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)\z"
)
_FEED_TIMESTAMP_PATTERN = rf"\A[A-Za-z]{{3}} ([A-Za-z]{{3}} \d\d {_TIME_PATTERN} [+-]\d{{4}} {_YEAR_PATTERN})\z"
# Range of epoch milliseconds covering the years 1 to 9999.
_MILLIS_RANGE = (-62_135_596_800_000, 253_402_300_799_999)


def parse_plain_timestamp(text: Column) -> Column:
    """Read 'yyyy-MM-dd HH:mm:ss' as a time in UTC; anything else gives null."""
    return when(
        text.rlike(_PLAIN_TIMESTAMP_PATTERN),
        _try_parse_in_zone(text, PLAIN_TIMESTAMP_FORMAT, "UTC"),
    )


def parse_timestamp(text: Column, pattern: str, zone: str = "UTC") -> Column:
    """Parse a timestamp in `zone` that exactly matches a Spark datetime pattern; return null otherwise.

    Nonexistent local times (DST gaps) also yield null. Ambiguous ones resolve to the earlier instant.
    """
    parsed = _try_parse_in_zone(text, pattern, zone)
    json_options = {"timestampFormat": pattern, "timeZone": zone}
    round_trips = to_json(array(parsed), json_options) == to_json(array(text))
    return when(round_trips & unix_millis(parsed).between(*_MILLIS_RANGE), parsed)


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp ending in 'Z' or an offset; return null for any other input."""
    return when(text.rlike(_ISO_TIMESTAMP_PATTERN), text.try_cast("timestamp"))


def parse_feed_timestamp(text: Column | str) -> Column:
    """Parse a timestamp like 'Mon Dec 04 16:00:00 +0000 2017', ignoring the weekday; return null if invalid."""
    return try_to_timestamp(
        regexp_extract(text, _FEED_TIMESTAMP_PATTERN, 1), lit("MMM dd HH:mm:ss Z yyyy")
    )


def from_epoch_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp; return null outside the years 1 to 9999."""
    return timestamp_millis(when(millis.between(*_MILLIS_RANGE), millis))


def period_index(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the number of whole periods of the given length since the epoch."""
    return floor(unix_seconds(timestamp) / period_seconds)


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_seconds(
        period_index(timestamp, SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(period_index(timestamp, SECONDS_PER_DAY).cast("int"))


def utc_week(timestamp: Column | str) -> Column:
    """Return the Monday of a timestamp's UTC week."""
    return trunc(utc_day(timestamp), "week")


def _try_parse_in_zone(text: Column, pattern: str, zone: str) -> Column:
    return try_to_timestamp(concat(text, lit(f" {zone}")), lit(f"{pattern} VV"))
