"""Decimal arithmetic for monetary amounts and rates, so totals are independent of row order.

Rounding is half-up. Values that overflow their type become null instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, try_divide, try_sum, when

MONEY = "decimal(18,2)"


def to_money(amount: Column) -> Column:
    """Round to cents, returning null if the amount is non-finite or overflows."""
    return amount.try_cast(MONEY)


def sum_or_zero(amount: Column) -> Column:
    """Sum a group's monetary amounts, treating nulls as 0 and returning null on overflow."""
    return to_money(try_sum(coalesce(amount, lit(0).cast(MONEY))))


def mean_of(total: Column, count: Column) -> Column:
    """Return `total / count` rounded to six decimal places and then to cents, matching `avg` on a money column."""
    return to_money(
        try_divide(total.cast("decimal(38,2)"), count).try_cast("decimal(38,6)")
    )


def rate(numerator: Column, denominator: Column) -> Column:
    """Return the ratio of two counts to four decimal places: 0 if `denominator` is 0, null if the ratio is >= 10."""
    ratio = when(
        denominator > 0, numerator.cast("decimal(19,0)") / denominator
    ).otherwise(0)
    return ratio.try_cast("decimal(5,4)")
