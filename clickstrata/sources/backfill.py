"""Resumable backfills that read an archive one calendar period at a time."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, trunc, unix_micros

from clickstrata.functions.times import timestamp_from_micros, utc_day


@dataclass(frozen=True)
class Period:
    """Rows of the period starting on `first_day`. Save `last_micros`, their latest timestamp, to resume later."""

    rows: DataFrame
    first_day: str
    last_micros: int


def split_into_periods(
    archive: DataFrame, time_column: str, unit: str, after_micros: int | None = None
) -> list[Period]:
    """Split the rows after `after_micros` by UTC 'day', 'week' or 'month' of `time_column`, earliest first.

    Each period uses a timestamp range filter, which lets its scan skip the files of other periods.
    """
    if after_micros is not None:
        archive = archive.filter(col(time_column) > timestamp_from_micros(after_micros))
    first_day = (
        utc_day(time_column) if unit == "day" else trunc(utc_day(time_column), unit)
    )
    bounds = archive.groupBy(first_day).agg(
        unix_micros(F.min(time_column)), unix_micros(F.max(time_column))
    )
    return [
        Period(
            archive.filter(
                col(time_column).between(
                    timestamp_from_micros(start), timestamp_from_micros(end)
                )
            ),
            day.isoformat(),
            end,
        )
        for day, start, end in sorted(bounds.collect())
    ]
