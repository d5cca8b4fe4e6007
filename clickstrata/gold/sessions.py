"""Gold session summary table, with one row per session."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from clickstrata.columns import SESSION_KEY
from clickstrata.functions.events import (
    FUNNEL_STEPS,
    funnel_counts,
    in_session,
    purchase_revenue,
)
from clickstrata.functions.money import sum_or_zero
from clickstrata.sources.datasets import read_table
from clickstrata.sources.warehouse import Warehouse


def summarize_sessions(silver: DataFrame) -> DataFrame:
    """Compute each session's start and end times, event counts, entry and exit products, and purchase revenue.

    Pre-aggregating by product reduces skew from very long crawler sessions and also gives the distinct product count.
    """
    by_product = silver.filter(in_session()).groupBy(*SESSION_KEY, "product_id")
    product_totals = by_product.agg(
        F.min("event_timestamp").alias("first"),
        F.max("event_timestamp").alias("last"),
        count("*").alias("event_count"),
        *funnel_counts(),
        F.sum(purchase_revenue()).alias("revenue"),
    )
    return product_totals.groupBy(*SESSION_KEY).agg(
        F.min("first").alias("session_start"),
        F.max("last").alias("session_end"),
        *[
            F.sum(f"{prefix}_count").alias(f"{prefix}_count")
            for prefix in ("event", *FUNNEL_STEPS)
        ],
        count("*").alias("unique_products"),
        F.min(struct("first", "product_id"))["product_id"].alias("entry_product"),
        F.max(struct("last", "product_id"))["product_id"].alias("exit_product"),
        sum_or_zero(col("revenue")).alias("purchase_revenue"),
    )


def session_summary(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Recompute and overwrite the session summary table."""
    sessions_table = Warehouse(spark, warehouse).table("gold", "sessions")
    sessions_table.replace(
        summarize_sessions(read_table(spark, data_dir, "silver_events"))
    )
    return sessions_table.read()
