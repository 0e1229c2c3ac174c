"""Timestamp parsing that is independent of the session and system time zones."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches the 19-character format yyyy-MM-dd HH:mm:ss.
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"
TIMESTAMP_LENGTH = 19


def _extract_timestamp_text(text: Column) -> Column:
    return F.when(text.rlike(TIMESTAMP_PATTERN), F.substring(text, 1, TIMESTAMP_LENGTH))


def parse_timestamp_ntz(text: Column) -> Column:
    """Parse the leading timestamp as ``timestamp_ntz``, returning null if it is missing or invalid."""
    return _extract_timestamp_text(text).try_cast("timestamp_ntz")


def parse_timestamp_utc(text: Column) -> Column:
    """Parse the leading timestamp as UTC, returning null if it is missing or invalid."""
    return F.concat(_extract_timestamp_text(text), F.lit("Z")).try_cast("timestamp")


def day_of_week(timestamp: Column) -> Column:
    """Return the day of the week, from 1 (Sunday) to 7 (Saturday)."""
    return F.dayofweek(timestamp)


def epoch_millis(timestamp: Column) -> Column:
    """Convert a timestamp to milliseconds since the Unix epoch."""
    return F.unix_millis(timestamp)
