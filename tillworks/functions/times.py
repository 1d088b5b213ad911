"""Strict parsing of timezone-naive timestamps, independent of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"
TIME_PATTERN = r"\d{2}:\d{2}:\d{2}"


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, consistent with all stored timestamps."""
    return datetime.now(UTC).replace(tzinfo=None)


def time_literal(timestamp: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal. Plain ``lit`` would interpret the value in the system time zone."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def parse_feed_time(text: Column) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ss`` with an optional fraction, truncated to microseconds. Return null if invalid."""
    return _parse_timestamp(text, rf"{ISO_DATE_PATTERN}T{TIME_PATTERN}(?:\.\d+)?")


def parse_sheet_time(text: Column) -> Column:
    """Parse a ``dd/MM/yyyy`` or ISO date with an optional time of day. Return null if invalid."""
    iso_text = F.regexp_replace(F.trim(text), r"^(\d{2})/(\d{2})/(\d{4})", "$3-$2-$1")
    return _parse_timestamp(iso_text, rf"{ISO_DATE_PATTERN}(?: {TIME_PATTERN})?")


def _parse_timestamp(text: Column, pattern: str) -> Column:
    return F.regexp_extract(text, rf"^{pattern}\z", 0).try_cast("timestamp_ntz")
