"""UTC date and fixed-duration helpers that use epoch arithmetic to stay independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    timestamp_micros,
    unix_micros,
    unix_seconds,
)

DAY = timedelta(days=1)


def utc(*components: int) -> datetime:
    """Build a UTC datetime from its components (year, month, day and so on)."""
    return datetime(*components, tzinfo=timezone.utc)


def epoch_micros(timestamp: datetime) -> int:
    """Convert a datetime to epoch microseconds, the representation used by Spark and by persisted job state."""
    return (timestamp - utc(1970, 1, 1)) // timedelta(microseconds=1)


def timestamp_from_micros(micros: int | None) -> Column:
    """Convert epoch microseconds to a timestamp column. None becomes null."""
    return timestamp_micros(lit(micros).cast("bigint"))


def period_number(timestamp: Column | str, duration: timedelta) -> Column:
    """Return the index of the epoch-aligned period containing `timestamp`. `duration` is truncated to whole seconds."""
    return floor(unix_seconds(timestamp) / int(duration.total_seconds()))


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(period_number(timestamp, DAY).cast("int"))


def add_duration(timestamp: Column | str, duration: timedelta) -> Column:
    """Add an exact duration to `timestamp`. Unlike interval arithmetic, this is unaffected by daylight saving time."""
    return timestamp_micros(
        unix_micros(timestamp) + duration // timedelta(microseconds=1)
    )
