"""Date and timestamp helpers that use UTC regardless of the session time zone."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    date_from_unix_date,
    floor,
    regexp_extract,
    struct,
    substring,
    timestamp_seconds,
    to_csv,
    trunc,
    unix_date,
    unix_seconds,
    when,
)

from playledger.functions.columns import ColumnOrName, column

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

# Snapshot timestamps use STAMP_FORMAT; run state and the warehouse use ISO_FORMAT.
STAMP_FORMAT = "yyyyMMdd_HHmmss"
ISO_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx"

_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_ISO_TIMESTAMP_PATTERN = (
    _DATE_PATTERN + r"T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})\z"
)
_STAMP_PATTERN = r"\A(?!0000)[0-9]{8}_(?:[01][0-9]|2[0-3])[0-5][0-9][0-5][0-9]\z"


def run_time(timestamp: datetime | None = None) -> datetime:
    """Return the run time in UTC, defaulting to now. A naive datetime is treated as UTC."""
    if timestamp is None:
        return datetime.now(timezone.utc)
    if timestamp.tzinfo is None:
        return timestamp.replace(tzinfo=timezone.utc)
    return timestamp.astimezone(timezone.utc)


def utc_day(instant: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(instant) / SECONDS_PER_DAY).cast("int")
    )


def truncate_to_week(date: ColumnOrName) -> Column:
    """Truncate a date to the start of its week (Monday)."""
    return trunc(date, "week")


def written_date(text: ColumnOrName) -> Column:
    """Parse the leading ``yyyy-MM-dd`` date of a string, ignoring any time zone offset."""
    return regexp_extract(text, _DATE_PATTERN, 0).try_cast("date")


def parse_instant(text: ColumnOrName) -> Column:
    """Parse an ISO-8601 timestamp. Seconds and either ``Z`` or a UTC offset are required."""
    return when(column(text).rlike(_ISO_TIMESTAMP_PATTERN), column(text)).try_cast(
        "timestamp"
    )


def parse_stamp(text: ColumnOrName) -> Column:
    """Parse a snapshot timestamp string such as ``20240131_060000``."""
    year = substring(text, 1, 4)
    month = substring(text, 5, 2)
    day = substring(text, 7, 2)
    epoch_days = unix_date(concat_ws("-", year, month, day).try_cast("date")).cast(
        "bigint"
    )
    hour, minute, second = (
        substring(text, start, 2).try_cast("int") for start in (10, 12, 14)
    )
    epoch_seconds = (
        epoch_days * SECONDS_PER_DAY + hour * SECONDS_PER_HOUR + minute * 60 + second
    )
    return when(column(text).rlike(_STAMP_PATTERN), timestamp_seconds(epoch_seconds))


def iso_text(instant: ColumnOrName) -> Column:
    """Format a timestamp as an ISO-8601 string such as ``2024-01-31T06:00:00.000000+00:00``."""
    return _format_utc(instant, ISO_FORMAT)


def stamp_text(instant: ColumnOrName) -> Column:
    """Format a timestamp in the snapshot format, truncated to seconds."""
    return _format_utc(instant, STAMP_FORMAT)


def _format_utc(instant: ColumnOrName, pattern: str) -> Column:
    # Unlike date_format, the CSV writer takes its time zone as an option.
    formatted = to_csv(struct(instant), {"timestampFormat": pattern, "timeZone": "UTC"})
    return when(column(instant).isNotNull(), formatted)
