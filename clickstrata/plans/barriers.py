"""Optimizer barriers that prevent repeated evaluation of expensive expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode


def with_computed_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column whose expression the optimizer cannot inline into downstream operators.

    Spark pushes a filter below a projection by inlining the projected expressions, so an input line would be
    parsed again for every reference. Generator output cannot be inlined this way.
    """
    return df.withColumn(name, value).withColumn(name, explode(array(name)))


def let(name: str, value: str, body: str) -> str:
    """Build SQL that evaluates `value` once and binds it to `name` in `body`. The result is null if `value` is null."""
    return f"transform(array({value}), {name} -> if({name} IS NULL, NULL, {body}))[0]"
