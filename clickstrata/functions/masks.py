"""Column masking functions for PII.

Each mask is defined once in SQL and shared by the DataFrame helpers and the SQL UDFs.
Nulls are preserved. Malformed emails and IP addresses are fully masked, so they neither leak data nor fail a job.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstrata.columns import RESCUED_DATA
from clickstrata.functions.json_fields import (
    json_object,
    json_string,
    string_value,
    raw_fields,
)
from clickstrata.functions.text import quoted
from clickstrata.plans.barriers import let

# SQL template for each mask; {0} is the input value. Unlike split_part, substring_index avoids a per-row regex.
MASKS = {
    "mask_name": "left({0}, 1) || '***'",
    "mask_email": """
        CASE WHEN contains({0}, '@')
             THEN left(substring_index({0}, '@', 1), 2) || '***@'
                  || substring_index(substring_index({0}, '@', 2), '@', -1)
             WHEN {0} IS NOT NULL THEN '***' END""",
    "mask_credit_card": "'****-****-****-' || right({0}, 4)",
    "mask_ip": """
        CASE WHEN substring_index({0}, '.', 3) != {0}
             THEN substring_index({0}, '.', 1) || '.XXX.XXX.' || substring_index(substring_index({0}, '.', 4), '.', -1)
             WHEN {0} IS NOT NULL THEN '***' END""",
    "mask_user_id": "'USR_***' || right({0}, 2)",
}

# Default mask for each user attribute. user_id is left unmasked because it is the join key for events.
ATTRIBUTE_MASKS = {
    "full_name": "mask_name",
    "email": "mask_email",
    "credit_card_num": "mask_credit_card",
    "ip_address": "mask_ip",
}


def mask_sql(mask: str, value_sql: str) -> str:
    """Return a SQL expression that applies the named mask to `value_sql`."""
    return f"({MASKS[mask].format(value_sql).strip()})"


def masks_for(columns: Iterable[str]) -> dict[str, str]:
    """Return the masking policy for columns whose names match a user attribute (case-insensitive)."""
    return {
        name: ATTRIBUTE_MASKS[name.lower()]
        for name in columns
        if name.lower() in ATTRIBUTE_MASKS
    }


def apply_masks(
    df: DataFrame, policy: Mapping[str, str] = ATTRIBUTE_MASKS
) -> DataFrame:
    """Mask each column listed in `policy`. Fails if a column is missing."""
    return df.withColumns(
        {name: F.expr(mask_sql(mask, quoted(name))) for name, mask in policy.items()}
    )


def masked_json_sql(json_sql: str) -> str:
    """Return SQL that masks a JSON object's string values whose keys match a user attribute (case-insensitive).

    An object with a matching key is reserialized, which keeps only the last value of any duplicate key. All other
    input is returned verbatim.
    """
    lower_name = f"translate(name, '{ascii_uppercase}', '{ascii_lowercase}')"
    is_attribute = f"{lower_name} IN {tuple(ATTRIBUTE_MASKS)}"
    cases = " ".join(
        f"WHEN '{name}' THEN {mask_sql(mask, 'clear')}"
        for name, mask in ATTRIBUTE_MASKS.items()
    )
    masked_value = let(
        "clear", string_value("json"), json_string(f"CASE {lower_name} {cases} END")
    )
    masked_map = f"transform_values(fields, (name, json) -> coalesce(if({is_attribute}, {masked_value}, NULL), json))"
    masked_json = f"if(exists(map_keys(fields), name -> {is_attribute}), {json_object(masked_map)}, NULL)"
    return f"if({json_sql} IS NULL, NULL, coalesce({let('fields', raw_fields(json_sql), masked_json)}, {json_sql}))"


def mask_rescued_data(df: DataFrame) -> DataFrame:
    """Apply `masked_json_sql` to the _rescued_data column, if present."""
    if RESCUED_DATA not in df.columns:
        return df
    return df.withColumn(RESCUED_DATA, F.expr(masked_json_sql(RESCUED_DATA)))


def masked_columns_sql(columns: Iterable[str]) -> list[str]:
    """Return a SELECT list for `columns` with all user attributes masked, including those in rescued data."""
    select_exprs = {name: quoted(name) for name in columns}
    select_exprs |= {
        name: mask_sql(mask, quoted(name))
        for name, mask in masks_for(select_exprs).items()
    }
    select_exprs |= {
        name: masked_json_sql(name) for name in select_exprs if name == RESCUED_DATA
    }
    return [f"{expr} AS {quoted(name)}" for name, expr in select_exprs.items()]


def register_masks(spark: SparkSession, schema: str | None = None) -> None:
    """Register all masks as SQL UDFs in `schema`, or as temporary functions if no schema is given."""
    for mask in MASKS:
        function_clause = (
            f"FUNCTION {quoted(schema)}.{mask}"
            if schema
            else f"TEMPORARY FUNCTION {mask}"
        )
        spark.sql(
            f"CREATE OR REPLACE {function_clause}(value STRING) RETURNS STRING RETURN {mask_sql(mask, 'value')}"
        )
