"""Reporting and quarantine for rows that fail silver's data quality rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from clickstrata.columns import (
    EVENT_COLUMNS,
    INGESTED_AT,
    PAYLOAD_COLUMNS,
    RESCUED_DATA,
    SOURCE_FILE,
)
from clickstrata.functions.convert import typed_events
from clickstrata.operators.rules import failed_rules, rule_counts
from clickstrata.silver.batch import deduplicate_events
from clickstrata.silver.table import SILVER_RULES
from clickstrata.sources.datasets import read_table
from clickstrata.sources.tables import Table
from clickstrata.sources.warehouse import Warehouse


def rule_report(bronze: DataFrame) -> DataFrame:
    """Return `rule_counts` after deduplication, where the rules run, alongside failure counts for all raw rows."""
    events = typed_events(bronze.select(*EVENT_COLUMNS, INGESTED_AT))
    raw_failures = rule_counts(events, SILVER_RULES).select(
        "rule_name", col("failed_rows").alias("failed_raw_rows")
    )
    return rule_counts(deduplicate_events(events), SILVER_RULES).join(
        raw_failures, "rule_name"
    )


def quarantine_table(warehouse: Warehouse, schema: str = "silver") -> Table:
    """Return the table that stores rejected rows for repair and replay."""
    return warehouse.table(schema, "quarantined_events")


def split_by_rules(bronze: DataFrame, accepted: Table, quarantine: Table) -> None:
    """Write each raw bronze row to `accepted` or `quarantine`. Quarantined rows get a `failed_rules` column."""
    typed = typed_events(bronze.select(struct("*").alias("_raw"), *EVENT_COLUMNS))
    evaluated = typed.select("_raw", failed_rules(SILVER_RULES).alias("failed_rules"))
    quarantine.replace(
        evaluated.filter(col("failed_rules") != "").select("_raw.*", "failed_rules")
    )
    accepted.replace(evaluated.filter(col("failed_rules") == "").select("_raw.*"))


def silver_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the bronze backlog that would pass and fail each silver rule."""
    return rule_report(read_table(spark, data_dir, "bronze_events"))


def silver_quarantine(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Quarantine invalid bronze rows for repair and replay, and return them."""
    store = Warehouse(spark, warehouse)
    quarantine = quarantine_table(store)
    split_by_rules(
        read_table(spark, data_dir, "bronze_events"),
        store.table("silver", "accepted_events"),
        quarantine,
    )
    return quarantine.read().select(
        *PAYLOAD_COLUMNS, RESCUED_DATA, SOURCE_FILE, "failed_rules"
    )
