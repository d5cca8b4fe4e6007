"""Small DataFrames and literals built from driver-side values, such as a job's per-table status."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit


def create_literal_df(
    spark: SparkSession, records: Iterable[Mapping[str, object]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few records without starting Python workers."""
    records_json = json.dumps(list(records), default=str)
    return spark.range(1, numPartitions=1).select(
        inline(from_json(lit(records_json), f"array<struct<{schema}>>"))
    )


def string_array_literal(values: Iterable[str]) -> Column:
    """Build a constant string array, passing all values to the JVM in a single call."""
    return from_json(lit(json.dumps(list(values))), "array<string>")
