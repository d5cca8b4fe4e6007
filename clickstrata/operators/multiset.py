"""Multiset operations for tables without a primary key, where each distinct row has a signed count.

Rows are compared by grouping, so null equals null and NaN equals NaN.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add, and_

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    explode,
    greatest,
    isnull,
    least,
    lit,
    sequence,
    shiftright,
    xxhash64,
    zeroifnull,
)

from clickstrata.functions.text import quoted
from clickstrata.operators.days import day_of

COPIES = "_copies"
_HASH = "_clickstrata_hash"

# Maximum number of copies of a row that one task generates.
COPIES_PER_TASK = 100_000


@dataclass(frozen=True)
class MultisetComparison:
    """Row counts of two multisets and per-day checksums of their difference (all zeros where they match).

    Comparisons of disjoint subsets can be added to get the comparison of their union.
    """

    left_rows: int
    right_rows: int
    checksums: Mapping[str | None, Sequence[int]]

    def __add__(self, other: MultisetComparison) -> MultisetComparison:
        checksums = {**self.checksums, **other.checksums}
        for day in self.checksums.keys() & other.checksums.keys():
            checksums[day] = list(map(add, self.checksums[day], other.checksums[day]))
        return MultisetComparison(
            self.left_rows + other.left_rows,
            self.right_rows + other.right_rows,
            checksums,
        )


def data_columns(rows: DataFrame) -> list[str]:
    """Return the quoted names of all columns except the count column."""
    return [quoted(name) for name in rows.columns if name != COPIES]


def counted(rows: DataFrame) -> DataFrame:
    """Convert rows to a multiset, defaulting missing or null counts to 1."""
    one = lit(1).cast("bigint")
    return rows.withColumn(
        COPIES, coalesce(COPIES, one) if COPIES in rows.columns else one
    )


def signed_difference(left: DataFrame, right: DataFrame) -> DataFrame:
    """Union two multisets, negating the counts of `right`. Missing columns are filled with null."""
    return left.unionByName(
        right.withColumn(COPIES, -col(COPIES)), allowMissingColumns=True
    )


def consolidate_counts(rows: DataFrame) -> DataFrame:
    """Sum the counts of each distinct row and drop rows with a net count of zero."""
    return (
        rows.groupBy(*data_columns(rows))
        .agg(F.sum(COPIES).alias(COPIES))
        .filter(col(COPIES) != 0)
    )


def summarize_changes(rows: DataFrame, group_key: Column) -> DataFrame:
    """Count the rows `added` and `removed` per `group_key` and check whether they cancel out.

    `is_balanced` is based on a 64-bit `checksum`, so it needs one scan and shuffles only partial aggregates.
    """
    hashed = rows.select(group_key.alias("part"), COPIES, _row_hash(rows))
    sums = _checksum_sums()
    return hashed.groupBy("part").agg(
        F.sum(greatest(COPIES, lit(0))).alias("added"),
        F.sum(greatest(-col(COPIES), lit(0))).alias("removed"),
        reduce(and_, [total == 0 for total in sums]).alias("is_balanced"),
        array(*sums).alias("checksum"),
    )


def compute_checksum(rows: DataFrame) -> list[int | None]:
    """Return a multiset's checksum, whose first element is the row count. All elements are None for empty input."""
    return list(rows.select(COPIES, _row_hash(rows)).agg(*_checksum_sums()).first())


def observe_checksum(rows: DataFrame, observation: Observation) -> DataFrame:
    """Return `rows` unchanged, with an observed `checksum` metric equivalent to `compute_checksum`."""
    hashed = counted(rows).select("*", _row_hash(rows))
    return hashed.observe(
        observation, array(*_checksum_sums()).alias("checksum")
    ).select(*map(quoted, rows.columns))


def _row_hash(rows: DataFrame) -> Column:
    # xxhash64 skips nulls, so null flags are needed to distinguish (null, 'a') from ('a', null).
    hash_inputs = [
        value for name in data_columns(rows) for value in (isnull(name), col(name))
    ]
    return xxhash64(*hash_inputs).alias(_HASH)


def _checksum_sums() -> list[Column]:
    # Sum the hashes in 16-bit chunks so that even a hundred trillion rows don't overflow a bigint.
    terms = [
        lit(1),
        *[shiftright(_HASH, bits).bitwiseAND(0xFFFF) for bits in range(0, 64, 16)],
    ]
    return [F.sum(term * col(COPIES)) for term in terms]


def compare_by_day(
    left: DataFrame, right: DataFrame, time_col: str | None
) -> MultisetComparison:
    """Count and compare two multisets in one scan, grouped by the date of `time_col`."""
    observation = Observation()
    diff = signed_difference(
        left.observe(observation, zeroifnull(F.sum(COPIES)).alias("rows")), right
    )
    day = day_of(diff, time_col) if time_col else lit(None).cast("date")
    days = (
        summarize_changes(diff, day)
        .withColumn("part", col("part").cast("string"))
        .collect()
    )
    left_rows = observation.get["rows"] if days else 0
    count_diff = sum(row.added - row.removed for row in days)
    return MultisetComparison(
        left_rows, left_rows - count_diff, {row.part: row.checksum for row in days}
    )


def find_mismatched_days(
    left: DataFrame,
    right: DataFrame,
    time_col: str | None,
    prior_comparison: MultisetComparison | None = None,
) -> tuple[list[str | None], int]:
    """Return the dates of `time_col` on which two multisets differ, and the row count of `left`.

    Rows without a timestamp are grouped under None. `prior_comparison` covers additional rows, with the same columns
    on both sides, that were already compared and are not rescanned.
    """
    comparison = compare_by_day(left, right, time_col)
    if prior_comparison:
        comparison += prior_comparison
    return [
        day for day, checksum in comparison.checksums.items() if any(checksum)
    ], comparison.left_rows


def explode_copies(rows: DataFrame) -> DataFrame:
    """Repeat each row according to its count, splitting very large counts across multiple tasks."""

    def repeat_rows(df: DataFrame, count: Column) -> DataFrame:
        copy = explode(array_repeat(lit(True), count.cast("int")))
        return df.withColumn("_copy", copy).select(*data_columns(rows))

    copies = col(COPIES)
    offsets = sequence(lit(0), copies - 1, lit(COPIES_PER_TASK))
    chunks = rows.filter(copies > COPIES_PER_TASK).withColumn(
        "_offset", explode(offsets)
    )
    repartitioned = chunks.repartition(
        rows.sparkSession.sparkContext.defaultParallelism, "_offset"
    )
    exploded_chunks = repeat_rows(
        repartitioned, least(copies - col("_offset"), lit(COPIES_PER_TASK))
    )
    return repeat_rows(rows.filter(copies <= COPIES_PER_TASK), copies).unionByName(
        exploded_chunks
    )
