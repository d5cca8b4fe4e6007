"""JSON schema inference and schema evolution for the bronze table."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    struct,
    when,
)

from clickstrata.columns import LINEAGE_COLUMNS
from clickstrata.functions.json_fields import (
    VALUE_KINDS,
    field_names,
    is_kind,
    may_have_other_fields,
    raw_fields,
)
from clickstrata.functions.text import ascii_lower
from clickstrata.sources.datasets import read_table
from clickstrata.sources.literals import string_array_literal
from clickstrata.sources.tables import Table
from clickstrata.sources.warehouse import Warehouse

BRONZE_TABLE = "bronze_events"


def infer_fields(lines: DataFrame) -> DataFrame:
    """Return one row per top-level JSON field with its line and null counts, value types and first occurrence."""
    json_value = col("json")
    fields = explode(expr(raw_fields("raw_line"))).alias("field_name", "json")
    by_file = lines.select(fields, "landed_at", "source_file").groupBy(
        "field_name", "source_file"
    )
    file_stats = by_file.agg(
        count("*").alias("lines"),
        count_if(json_value == "null").alias("nulls"),
        F.min("landed_at").alias("landed_at"),
        *[
            bool_or(is_kind(json_value, kind)).alias(f"has_{kind}")
            for kind in VALUE_KINDS
        ],
    )
    first_seen = F.min(struct("landed_at", "source_file"))
    return file_stats.groupBy("field_name").agg(
        F.sum("lines").alias("line_count"),
        F.sum("nulls").alias("null_count"),
        concat_ws(
            ",", *[when(bool_or(f"has_{kind}"), kind) for kind in VALUE_KINDS]
        ).alias("value_kinds"),
        first_seen["landed_at"].alias("first_landed_at"),
        first_seen["source_file"].alias("first_file"),
    )


def count_unknown_names(lines: DataFrame, known_fields: Sequence[str]) -> DataFrame:
    """Return field_name and line_count, as in `infer_fields`, for fields not in `known_fields`."""
    candidate_lines = lines.withColumn(
        "known", string_array_literal(known_fields)
    ).filter(may_have_other_fields("raw_line", "known"))
    unknown_fields = candidate_lines.selectExpr(
        f"explode(array_except({field_names('raw_line')}, known)) AS field_name"
    )
    return unknown_fields.groupBy("field_name").agg(count("*").alias("line_count"))


def evolve_schema(known_fields: Sequence[str], field_counts: DataFrame) -> list[str]:
    """Return `known_fields` followed by the new fields in `field_counts` (ignoring case), sorted by code point.

    If a new field has several case variants, the most frequent is used. Ties go to the name that sorts last.
    """
    existing_names = [
        name.encode().lower().decode() for name in (*known_fields, *LINEAGE_COLUMNS)
    ]
    normalized_name = ascii_lower("field_name")
    case_variants = field_counts.filter(~normalized_name.isin(existing_names)).groupBy(
        normalized_name
    )
    new_fields = case_variants.agg(
        F.max(struct("line_count", "field_name")).alias("winner")
    ).select("winner.*")
    return [*known_fields, *sorted(row.field_name for row in new_fields.collect())]


def column_names(fields: Iterable[str]) -> list[str]:
    """Return a column name for each field, appending its position if it would collide with an earlier column.

    Spark's case-insensitive name resolution also applies to non-ASCII letters, so a field 'É' that follows 'é'
    gets a position suffix.
    """
    names, used_names = [], {*LINEAGE_COLUMNS}
    for position, name in enumerate(fields, start=1):
        while name.upper().lower() in used_names:
            name = f"{name}_{position}"
        used_names.add(name.upper().lower())
        names.append(name)
    return names


def inferred_fields_table(bronze: Table) -> Table:
    """Return the companion table that stores the inferred schema for the next ingest run into `bronze`."""
    return bronze.companion("inferred_fields")


def landing_schema_inference(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Infer the schema of the landing JSON from every line, without sampling, and store it for ingestion."""
    inferred_table = inferred_fields_table(
        Warehouse(spark, warehouse).table("bronze", BRONZE_TABLE)
    )
    inferred_table.replace(infer_fields(read_table(spark, data_dir, "landing_lines")))
    return inferred_table.read()
