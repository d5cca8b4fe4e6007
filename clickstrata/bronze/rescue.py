"""Capture values that don't match the schema as rescued data, and use them to repair rows later."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_min,
    coalesce,
    col,
    concat_ws,
    inline,
    isnotnull,
    lit,
    map_entries,
    map_filter,
    map_keys,
    struct,
    transform,
    when,
)

from clickstrata.bronze.schema import BRONZE_TABLE
from clickstrata.columns import PAYLOAD_COLUMNS, RESCUED_DATA, SOURCE_FILE
from clickstrata.functions.convert import PAYLOAD_CONVERSIONS
from clickstrata.functions.json_fields import with_field_values
from clickstrata.functions.text import ascii_lower, is_blank
from clickstrata.sources.datasets import read_table
from clickstrata.sources.tables import Table
from clickstrata.sources.warehouse import Warehouse

REPAIRED_COLUMNS = "repaired_columns"


def _rescued_value(name: Column, value: Column, reason: Column) -> Column:
    return struct(
        name.alias("field_name"), value.alias("raw_value"), reason.alias("reason")
    )


def read_typed(lines: DataFrame) -> DataFrame:
    """Parse lines with the declared, typed schema. `rescued` lists each nonconforming value with a reason."""
    parsed = with_field_values(lines.filter(~is_blank("raw_line")), "raw_line")
    untyped_df = parsed.withColumns(
        {name: col("texts")[name] for name in PAYLOAD_COLUMNS}
    )
    typed_df = untyped_df.withColumns(
        {name: convert(name) for name, convert in PAYLOAD_CONVERSIONS.items()}
    )

    def build_rescued_entry(name: Column) -> Column:
        reason = (
            when(name.isin(*PAYLOAD_COLUMNS), "type_mismatch")
            .when(ascii_lower(name).isin(*PAYLOAD_COLUMNS), "case_mismatch")
            .otherwise("unknown_field")
        )
        return _rescued_value(name, col("texts")[name], reason)

    non_null_fields = array(*[when(isnotnull(name), name) for name in PAYLOAD_COLUMNS])
    fields_to_rescue = F.filter(
        array_except(map_keys("texts"), non_null_fields),
        lambda name: col("texts")[name].isNotNull(),
    )
    malformed_line = array(
        _rescued_value(lit(""), col("raw_line"), lit("malformed_line"))
    )
    rescued = coalesce(transform(fields_to_rescue, build_rescued_entry), malformed_line)
    return typed_df.select(
        "source_file", "line_no", *PAYLOAD_COLUMNS, rescued.alias("rescued")
    )


def repair_from_rescued(bronze: DataFrame) -> DataFrame:
    """Fill null payload columns from rescued fields whose names differ only in case.

    If several fields match, the name that sorts first is used. `repaired_columns` lists the filled columns, or is ''.
    """

    def get_fill_value(name: str) -> Column:
        matching_fields = map_filter(
            "_texts",
            lambda field, value: (ascii_lower(field) == name) & value.isNotNull(),
        )
        return when(
            col(name).isNull(), array_min(map_entries(matching_fields))["value"]
        )

    fill_values = {name: col(f"_fill_{name}") for name in PAYLOAD_COLUMNS}
    parsed = with_field_values(bronze, RESCUED_DATA, into="_texts")
    return (
        parsed.withColumns(
            {f"_fill_{name}": get_fill_value(name) for name in fill_values}
        )
        .withColumns(
            {name: coalesce(name, value) for name, value in fill_values.items()}
        )
        .withColumn(
            REPAIRED_COLUMNS,
            concat_ws(
                ",",
                *[when(value.isNotNull(), name) for name, value in fill_values.items()],
            ),
        )
        .drop("_texts", *fill_values.values())
    )


def repair_table(bronze: Table) -> DataFrame:
    """Rewrite only the parts of a bronze table that contain repairable rows and return the repaired rows."""

    def get_repaired_rows(df: DataFrame) -> DataFrame:
        return repair_from_rescued(df.filter(isnotnull(RESCUED_DATA))).filter(
            col(REPAIRED_COLUMNS) != ""
        )

    return get_repaired_rows(
        bronze.update(
            get_repaired_rows, lambda df: repair_from_rescued(df).drop(REPAIRED_COLUMNS)
        )
    )


def landing_rescue_values(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Write the landing data as typed rows and return all rescued values."""
    typed_table = Warehouse(spark, warehouse).table("bronze", "typed_events")
    typed_table.replace(read_typed(read_table(spark, data_dir, "landing_lines")))
    return typed_table.read().select("source_file", "line_no", inline("rescued"))


def bronze_rescue_repair(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Commit a repaired version of bronze and return the rows that changed."""
    repaired = repair_table(
        Warehouse(spark, warehouse).seeded("bronze", BRONZE_TABLE, data_dir)
    )
    return repaired.select(*PAYLOAD_COLUMNS, SOURCE_FILE, REPAIRED_COLUMNS)
