"""Strict parsing of payload strings into numbers and timestamps.

Spark's casts are too lenient for client input: they accept '5d' as a price and '2025' as a timestamp. Each
conversion therefore validates the format first. Surrounding spaces are trimmed, and invalid input becomes null.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit, trim, when

_INTEGER = r"\A[+-]?[0-9]+\z"
_NUMBER = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = r"[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?"
_ZONE = r"(?:Z|[+-][0-9]{2}:[0-9]{2})"


def _trim_and_validate(text: Column | str, pattern: str) -> Column:
    return when(trim(text).rlike(pattern), trim(text))


def to_int(text: Column | str) -> Column:
    """Parse optionally signed ASCII digits as a 32-bit integer, returning null on overflow."""
    return _trim_and_validate(text, _INTEGER).try_cast("int")


def to_bigint(text: Column | str) -> Column:
    """Parse optionally signed ASCII digits as a 64-bit integer, returning null on overflow."""
    return _trim_and_validate(text, _INTEGER).try_cast("bigint")


def to_price(text: Column | str) -> Column:
    """Parse a finite decimal number, with an optional sign and exponent, as a double."""
    number = trim(text).try_cast("double")
    return when(trim(text).rlike(_NUMBER) & (F.abs(number) < float("inf")), number)


def to_instant(text: Column | str) -> Column:
    """Parse a timestamp: a valid `yyyy-MM-dd` date with optional time (up to microseconds) and offset (default UTC)."""
    trimmed = trim(text)
    normalized = (
        when(trimmed.rlike(rf"\A{_DATE}{_TIME}{_ZONE}\z"), trimmed)
        .when(trimmed.rlike(rf"\A{_DATE}{_TIME}\z"), concat(trimmed, lit("Z")))
        .when(trimmed.rlike(rf"\A{_DATE}\z"), concat(trimmed, lit("T00:00:00Z")))
    )
    return normalized.try_cast("timestamp")


EVENT_CONVERSIONS: dict[str, Callable[[Column | str], Column]] = {
    "quantity": to_int,
    "unit_price": to_price,
    "event_timestamp": to_instant,
}
PAYLOAD_CONVERSIONS = {"id": to_bigint, **EVENT_CONVERSIONS}


def typed_events(df: DataFrame) -> DataFrame:
    """Replace quantity, unit_price and event_timestamp with their parsed values."""
    return df.withColumns(
        {name: convert(name) for name, convert in EVENT_CONVERSIONS.items()}
    )


def is_unparseable(column_name: Column, text: Column) -> Column:
    """Check whether `text` is non-null and fails the conversion for the payload column `column_name`."""
    parse_failed = when(text.isNull(), False)
    for name, convert in PAYLOAD_CONVERSIONS.items():
        parse_failed = parse_failed.when(column_name == name, convert(text).isNull())
    return parse_failed.otherwise(False)
