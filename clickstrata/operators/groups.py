"""Per-group operators that reduce each group map-side, before the shuffle."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from clickstrata.functions.text import quoted


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep each group's first row by `order_by`, ascending with nulls last. The remaining columns break ties."""
    other_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    sort_fields = [
        field
        for name in order_by
        for field in (col(name).isNull().alias(f"_no_{name}"), col(name))
    ]
    # Use positional field names, because columns parsed from JSON can have arbitrary names.
    tiebreakers = [
        col(quoted(name)).alias(f"_{index}") for index, name in enumerate(other_cols)
    ]
    first_rows = df.groupBy(*keys).agg(
        F.min(struct(*sort_fields, *tiebreakers)).alias("_least")
    )
    field_names = {
        **{name: name for name in order_by},
        **{name: f"_{index}" for index, name in enumerate(other_cols)},
    }
    return first_rows.select(
        *[
            name if name in keys else col("_least")[field_names[name]].alias(name)
            for name in df.columns
        ]
    )


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Keep each group's first `n` rows by `order_by`, numbered from 1 in `rank_col`.

    Spark applies the window group limit in every input partition before the shuffle, so a large group shuffles
    only `n` rows per partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def merge_totals(
    df: DataFrame,
    keys: Sequence[str],
    least: Collection[str] = (),
    greatest: Collection[str] = (),
) -> DataFrame:
    """Merge partial aggregates per group: min for `least` columns, max for `greatest` columns and sum for the rest."""

    def build_aggregate(name: str) -> Column:
        agg_func = F.min if name in least else F.max if name in greatest else F.sum
        return agg_func(name).try_cast(df.schema[name].dataType).alias(name)

    return df.groupBy(*keys).agg(
        *[build_aggregate(name) for name in df.columns if name not in keys]
    )
