"""UTC day helpers for date and timestamp columns. Jobs pass days as ISO strings, since their cardinality is low."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from functools import reduce
from itertools import chain, pairwise
from operator import or_

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, date_add, date_from_unix_date, lit
from pyspark.sql.types import DateType

from clickstrata.functions.text import quoted
from clickstrata.functions.times import timestamp_from_micros, utc_day

_DAY_MICROS = 24 * 3600 * 10**6

# Maximum number of range predicates pushed down to the file scan, regardless of how many days are requested.
_MAX_RANGES = 4


def day_of(df: DataFrame, col_name: str) -> Column:
    """Return the UTC day of a date or timestamp column."""
    return (
        col(quoted(col_name)) if _is_date(df, col_name) else utc_day(quoted(col_name))
    )


def collect_distinct_days(
    df: DataFrame, col_name: str, days_before: int = 0, days_after: int = 0
) -> list[str]:
    """Collect a column's distinct days in sorted order, padding each by `days_before` and `days_after`."""
    days = df.select(day_of(df, col_name).alias("day")).dropna().distinct()
    padded_days = array(
        *[
            date_add("day", offset).cast("string")
            for offset in range(-days_before, days_after + 1)
        ]
    )
    return sorted({day for row in days.select(padded_days).collect() for day in row[0]})


def filter_by_days(
    df: DataFrame, col_name: str, days: Collection[str | None]
) -> DataFrame:
    """Keep rows where `col_name` falls on one of `days`, skipping files for other days. None matches null."""
    column = col(quoted(col_name))
    epoch_days = sorted({int(np.datetime64(day).astype(int)) for day in days if day})
    predicate = day_of(df, col_name).isin(
        [date_from_unix_date(lit(epoch_day)) for epoch_day in epoch_days]
    )
    if epoch_days and not _is_date(df, col_name):
        # Predicate pushdown only applies to comparisons on the untransformed column.
        ranges = [
            (first * _DAY_MICROS, (last + 1) * _DAY_MICROS - 1)
            for first, last in _covering_ranges(epoch_days)
        ]
        predicate &= reduce(
            or_,
            [
                column.between(timestamp_from_micros(start), timestamp_from_micros(end))
                for start, end in ranges
            ],
        )
    return df.filter(predicate | column.isNull() if None in days else predicate)


def _covering_ranges(values: Sequence[int]) -> list[tuple[int, int]]:
    """Cover the sorted `values` with at most `_MAX_RANGES` inclusive ranges, splitting at the widest gaps."""
    widest_gaps = sorted(pairwise(values), key=lambda gap: gap[0] - gap[1])[
        : _MAX_RANGES - 1
    ]
    bounds = [values[0], *chain(*sorted(widest_gaps)), values[-1]]
    return list(zip(bounds[::2], bounds[1::2]))


def _is_date(df: DataFrame, col_name: str) -> bool:
    return df.schema[col_name].dataType == DateType()
