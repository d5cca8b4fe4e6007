"""Audits for gaps in column masking: re-identifiable users and PII in rescued data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    grouping,
    map_filter,
    map_keys,
    when,
)

from clickstrata.columns import RESCUED_DATA, SOURCE_FILE, USER_ATTRIBUTES
from clickstrata.functions.json_fields import is_kind, with_field_values, raw_fields
from clickstrata.functions.masks import apply_masks, mask_rescued_data
from clickstrata.functions.text import ascii_lower
from clickstrata.sources.datasets import read_table
from clickstrata.sources.warehouse import Warehouse

SAFE_GROUP_SIZE = 5


def anonymity_by_columns(users: DataFrame) -> DataFrame:
    """Compute k-anonymity group size statistics for every combination of masked attributes."""
    size = col("size")
    column_set = concat_ws(
        ",", *[when(grouping(name) == 0, name) for name in USER_ATTRIBUTES]
    )
    groups = (
        apply_masks(users)
        .cube(*USER_ATTRIBUTES)
        .agg(column_set.alias("column_set"), count("*").alias("size"))
    )
    return (
        groups.filter(col("column_set") != "")
        .groupBy("column_set")
        .agg(
            count("*").alias("group_count"),
            count_if(size == 1).alias("unique_users"),
            F.sum(when(size < SAFE_GROUP_SIZE, size).otherwise(0)).alias(
                "users_below_five"
            ),
            F.min(size).alias("smallest_group"),
            F.max(size).alias("largest_group"),
        )
    )


def _is_leak(name: Column, json: Column) -> Column:
    return ascii_lower(name).isin(*USER_ATTRIBUTES) & is_kind(json, "string")


def find_rescued_attributes(bronze: DataFrame) -> DataFrame:
    """Return one row per user attribute in _rescued_data, with its field_name, value, source file and record ids."""
    rescued = col(RESCUED_DATA)
    name = col("field_name")
    rescued_rows = bronze.filter(rescued.isNotNull()).select(
        SOURCE_FILE, "id", "event_id", rescued
    )
    leaked_fields = explode(
        map_keys(map_filter(expr(raw_fields(RESCUED_DATA)), _is_leak))
    )
    leaks = with_field_values(rescued_rows, RESCUED_DATA).withColumn(
        "field_name", leaked_fields
    )
    return leaks.select(
        SOURCE_FILE, "id", "event_id", name, col("texts")[name].alias("value")
    )


def mask_anonymity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how many users can still be re-identified from their masked attributes."""
    return anonymity_by_columns(read_table(spark, data_dir, "dim_users"))


def rescued_data_masking(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Write a copy of bronze with its rescued data masked and return the masked values."""
    masked_table = Warehouse(spark, warehouse).table("bronze", "masked_events")
    masked_table.replace(
        mask_rescued_data(read_table(spark, data_dir, "bronze_events"))
    )
    return find_rescued_attributes(masked_table.read()).withColumnRenamed(
        "value", "masked_value"
    )
