"""Streaming upserts into the daily user metrics gold table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp
from pyspark.sql.streaming import StreamingQuery

from clickstrata.gold.metrics import (
    mergeable_user_totals,
    priced_events,
    user_metric_columns,
)
from clickstrata.gold.tables import PROCESSED_AT, USER_METRICS
from clickstrata.operators.groups import merge_totals
from clickstrata.sources.datasets import stream_table
from clickstrata.sources.tables import Table
from clickstrata.sources.warehouse import Warehouse
from clickstrata.streaming.deliveries import MicroBatch, Source, process_micro_batches
from clickstrata.streaming.state import StateStore, get_affected_days, merge_into_days

# Maps each distinct-count metric to the column it counts.
_DISTINCT_COUNTS = {
    "unique_products_viewed": "product_id",
    "session_count": "session_id",
}

# Partial aggregates stored alongside the metrics, because a rounded mean cannot be merged.
_MEAN_PARTS = ("revenue_sum", "revenue_count")


def upsert_user_metrics(delivery: MicroBatch, gold: Table) -> None:
    """Aggregate a micro-batch of `priced_events` and upsert the metrics into `gold`.

    Distinct counts are made additive by tracking the products and sessions of each user and day in a state
    store, and counting only values not seen before.
    """
    keys, events = USER_METRICS.key, delivery.rows
    days = get_affected_days(gold, events)
    batch_values = (
        events.unpivot(keys, list(_DISTINCT_COUNTS.values()), "column", "value")
        .dropna()
        .distinct()
    )
    state_store = StateStore(gold, "seen_values", "event_date", delivery)
    state_store.keep(
        batch_values.join(
            state_store.recall(days, like=batch_values),
            batch_values.columns,
            "left_anti",
        )
    )

    increments = [
        (col("column") == column).cast("bigint").alias(metric)
        for metric, column in _DISTINCT_COUNTS.items()
    ]
    totals = events.groupBy(*keys).agg(*mergeable_user_totals())
    updates = totals.unionByName(
        state_store.kept().select(*keys, *increments), allowMissingColumns=True
    )
    merge_into_days(gold, days, updates, _merge_metrics, delivery, USER_METRICS.rules)


def _merge_metrics(parts: DataFrame) -> DataFrame:
    totals = merge_totals(
        parts,
        USER_METRICS.key,
        least=["first_event_time"],
        greatest=["last_event_time", "max_order_value"],
    )
    return totals.select(
        *user_metric_columns(), current_timestamp().alias(PROCESSED_AT), *_MEAN_PARTS
    )


def live_user_metrics_table(warehouse: Warehouse) -> Table:
    """Return the target table for `maintain_user_metrics`."""
    return warehouse.table("gold", "live_user_metrics", USER_METRICS.layout)


def maintain_user_metrics(
    silver: Source, gold: Table, continuous: bool = False
) -> StreamingQuery | None:
    """Upsert each micro-batch of a silver stream into `gold`."""

    def prepare(events: DataFrame) -> DataFrame:
        return priced_events(events).drop("price")

    return process_micro_batches(
        silver, gold, upsert_user_metrics, prepare=prepare, continuous=continuous
    )


def current_user_metrics(gold: Table) -> DataFrame:
    """Return the current metrics without internal columns, matching the fully recomputed gold table."""
    return gold.read().drop(PROCESSED_AT, *_MEAN_PARTS)


def stream_gold_upsert(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Update the daily user metrics incrementally from the silver stream instead of recomputing them."""
    gold = live_user_metrics_table(Warehouse(spark, warehouse))
    maintain_user_metrics(stream_table(spark, data_dir, "silver_events"), gold)
    return current_user_metrics(gold)
