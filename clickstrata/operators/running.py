"""Skew-tolerant running aggregates over ordered groups that may be too large for a single task.

A window function sends an entire group to one task. Here, rows with hot keys are range-partitioned into
slices instead, and each slice is seeded with one row that aggregates the preceding (or following) slices.
Lag, lead, as-of lookups, ranks and sliding counts can all be expressed as running aggregates.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, desc, lit, spark_partition_id

from clickstrata.operators.skew import find_hot_keys
from clickstrata.sources.scratch import materialize

_SLICE = "_slice"
_IS_DATA = "_is_data"


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of `value` over the rows preceding or following the current row. Null if the frame is empty."""

    aggregate: Callable[[str], Column]
    value: Column
    looks_ahead: bool = False


def sum_before(value: Column) -> RunningAggregate:
    """Define a sum over all preceding rows in the group."""
    return RunningAggregate(F.sum, value)


def max_before(value: Column) -> RunningAggregate:
    """Define a maximum over all preceding rows in the group."""
    return RunningAggregate(F.max, value)


def min_after(value: Column) -> RunningAggregate:
    """Define a minimum over all following rows in the group."""
    return RunningAggregate(F.min, value, looks_ahead=True)


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    sample_from: DataFrame | None = None,
    **aggs: RunningAggregate,
) -> DataFrame:
    """Add one column per aggregate, partitioned by `keys` and sorted by `order_by` ascending.

    Ties in `order_by` are broken arbitrarily. If `rows` is expensive to compute, pass a plain scan with the
    same keys as `sample_from` for hot key detection.
    """
    hot = find_hot_keys(sample_from or rows, keys)
    inputs = rows.withColumns({name: agg.value for name, agg in aggs.items()})
    if not hot:
        return _accumulate(inputs, keys, order_by, aggs)
    unskewed = _accumulate(inputs.filter(~hot.holds(keys)), keys, order_by, aggs)
    return unskewed.unionByName(
        _accumulate_in_slices(
            inputs.filter(hot.holds(keys)), keys, order_by, aggs, hot.tasks
        )
    )


def _accumulate(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggs: Mapping[str, RunningAggregate],
    leading: Sequence[str] = (),
) -> DataFrame:
    def build_window_expr(name: str, agg: RunningAggregate) -> Column:
        # An unbounded following frame takes quadratic time, so look-ahead aggregates reverse the sort instead.
        direction = desc if agg.looks_ahead else asc
        window = Window.partitionBy(*keys).orderBy(*leading, *map(direction, order_by))
        return agg.aggregate(name).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    return rows.withColumns(
        {name: build_window_expr(name, agg) for name, agg in aggs.items()}
    )


def _accumulate_in_slices(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggs: Mapping[str, RunningAggregate],
    num_slices: int,
) -> DataFrame:
    # Both shuffles set a partition count, because AQE sizes by bytes and duplicate rows compress to almost nothing.
    range_partitioned = rows.repartitionByRange(
        num_slices, *keys, *order_by, spark_partition_id()
    )
    # Range boundaries are sampled, so materialize to make both consumers below see the same slices.
    sliced = materialize(range_partitioned.withColumn(_SLICE, spark_partition_id()))
    slice_totals = sliced.groupBy(*keys, _SLICE).agg(
        *[agg.aggregate(name).alias(name) for name, agg in aggs.items()]
    )
    seed_rows = _accumulate(slice_totals, keys, [_SLICE], aggs).withColumn(
        _IS_DATA, lit(False)
    )
    seeded = sliced.withColumn(_IS_DATA, lit(True)).unionByName(
        seed_rows, allowMissingColumns=True
    )
    by_slice = seeded.repartitionById(num_slices, _SLICE)
    accumulated = _accumulate(
        by_slice, [*keys, _SLICE], order_by, aggs, leading=[_IS_DATA]
    )
    return accumulated.filter(_IS_DATA).drop(_SLICE, _IS_DATA)
