"""Per-product metrics over one-hour windows that slide every fifteen minutes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, window, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from clickstrata.functions.events import funnel_counts, purchase_revenue
from clickstrata.functions.money import to_money
from clickstrata.operators.groups import merge_totals
from clickstrata.sources.datasets import stream_table
from clickstrata.sources.layout import Layout
from clickstrata.sources.tables import Table
from clickstrata.sources.warehouse import Warehouse
from clickstrata.streaming.deliveries import (
    MicroBatch,
    Source,
    process_micro_batches,
    make_projection,
)
from clickstrata.streaming.state import get_affected_days, merge_into_days

WINDOW = "1 hour"
SLIDE = "15 minutes"
_KEY = ("window_start", "product_id", "window_end")


def add_to_windows(delivery: MicroBatch, windows: Table) -> None:
    """Merge a micro-batch into the stored windows, pre-aggregating per slide interval before expanding to windows."""
    slide_totals = delivery.rows.groupBy(
        window("event_timestamp", SLIDE)["start"].alias("slide"), "product_id"
    ).agg(
        count("*").alias("event_count"),
        *funnel_counts(),
        F.sum(purchase_revenue()).alias("purchase_revenue"),
    )
    windowed = slide_totals.withColumn("window", window("slide", WINDOW, SLIDE))
    bounds = {"window_start": col("window.start"), "window_end": col("window.end")}
    updates = windowed.withColumns(bounds).drop("slide", "window")
    days = get_affected_days(windows, delivery.rows, before=1)
    merge_into_days(
        windows,
        days,
        updates,
        lambda partial_totals: merge_totals(partial_totals, _KEY),
        delivery,
    )


def product_windows_table(warehouse: Warehouse) -> Table:
    """Return the target table for `maintain_product_windows`."""
    return warehouse.table("gold", "product_windows", Layout(day_of="window_start"))


def maintain_product_windows(
    silver: Source, windows: Table, continuous: bool = False
) -> StreamingQuery | None:
    """Merge each micro-batch of a silver stream into `windows`."""
    projection = make_projection(
        "product_id", "event_type", "quantity", "unit_price", "event_timestamp"
    )
    return process_micro_batches(
        silver, windows, add_to_windows, prepare=projection, continuous=continuous
    )


def current_windows(windows: Table) -> DataFrame:
    """Return all stored windows, including those that are still open."""
    return windows.read().withColumn(
        "purchase_revenue", to_money(zeroifnull("purchase_revenue"))
    )


def stream_product_windows(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Track each product's views, carts, purchases and revenue in sliding one-hour windows."""
    windows = product_windows_table(Warehouse(spark, warehouse))
    maintain_product_windows(stream_table(spark, data_dir, "silver_events"), windows)
    return current_windows(windows)
