"""Cleanse events within seconds of landing, for consumers that cannot wait for the scheduled pipeline.

This stream uses Spark's built-in watermark and state store, so it reads each line once. There are two trade-offs:
deduplication keeps an arbitrary copy of an event, whereas silver, the source of truth, always keeps the one that
sorts first; and all duplicates of an id are processed by a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull
from pyspark.sql.streaming import StreamingQuery

from clickstrata.columns import EVENT_COLUMNS
from clickstrata.silver.admission import WATERMARK_DELAY
from clickstrata.silver.table import (
    ENRICHED_EVENT_COLUMNS,
    SILVER_RULES,
    with_processing_timestamp,
    with_masked_attributes,
)
from clickstrata.sources.datasets import read_table, stream_table
from clickstrata.sources.landing import with_typed_event
from clickstrata.sources.scratch import materialize
from clickstrata.sources.tables import Table
from clickstrata.sources.warehouse import Warehouse
from clickstrata.streaming.deliveries import MicroBatch, process_micro_batches


def deduplicate_live_events(lines: DataFrame) -> DataFrame:
    """Parse lines into events, drop null timestamps and late events, and deduplicate by id within the watermark."""
    events = (
        with_typed_event(lines)
        .select(*EVENT_COLUMNS)
        .filter(isnotnull("event_timestamp"))
    )
    watermarked = events.withWatermark(
        "event_timestamp", f"{WATERMARK_DELAY.total_seconds()} seconds"
    )
    return watermarked.dropDuplicatesWithinWatermark(["event_id"])


def live_events_table(warehouse: Warehouse) -> Table:
    """Return the target table for `maintain_live_events`."""
    return warehouse.table("silver", "live_events")


def maintain_live_events(
    lines: DataFrame, users: DataFrame, live_table: Table, continuous: bool = False
) -> StreamingQuery | None:
    """Enrich deduplicated events with masked user attributes and append those that pass the silver quality rules."""

    def append_batch(batch: MicroBatch, table: Table) -> None:
        # Materialize the micro-batch so that each action doesn't rerun the stateful operators.
        events = materialize(batch.rows)
        table.append(
            with_processing_timestamp(with_masked_attributes(events, users)),
            rules=SILVER_RULES,
            notes=batch.receipt,
        )

    return process_micro_batches(
        deduplicate_live_events(lines), live_table, append_batch, continuous=continuous
    )


def stream_live_events(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Cleanse landed lines directly into a live table, without waiting for the bronze and silver loads."""
    live_table = live_events_table(Warehouse(spark, warehouse))
    maintain_live_events(
        stream_table(spark, data_dir, "landing_lines"),
        read_table(spark, data_dir, "dim_users"),
        live_table,
    )
    return live_table.read().select(*ENRICHED_EVENT_COLUMNS)
