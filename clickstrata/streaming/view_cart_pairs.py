"""Match view events to subsequent cart events for the same product and session."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode
from pyspark.sql.streaming import StreamingQuery

from clickstrata.columns import SESSION_KEY
from clickstrata.functions.events import in_session, is_event_type
from clickstrata.functions.times import period_number, add_duration
from clickstrata.operators.skew import skew_join
from clickstrata.sources.datasets import stream_table
from clickstrata.sources.tables import Table
from clickstrata.sources.warehouse import Warehouse
from clickstrata.streaming.deliveries import MicroBatch, Source, process_micro_batches
from clickstrata.streaming.state import StateStore, get_affected_days

MAX_VIEW_TO_CART_DELAY = timedelta(minutes=30)
_JOIN_KEY = (*SESSION_KEY, "product_id")


def match_views_to_carts(view_source: DataFrame, cart_source: DataFrame) -> DataFrame:
    """Join the views in `view_source` to the cart events in `cart_source` that follow within 30 minutes.

    The join key includes a 30-minute time bucket, so views in a long session are compared only with nearby carts.
    """

    def select_events(events: DataFrame, event_type: str) -> DataFrame:
        renames = {
            "event_id": f"{event_type}_event_id",
            "event_timestamp": f"{event_type}_time",
        }
        return (
            events.filter(is_event_type(event_type))
            .select(*_JOIN_KEY, *renames)
            .withColumnsRenamed(renames)
        )

    cart_period = period_number("cart_time", MAX_VIEW_TO_CART_DELAY)
    views = select_events(view_source, "view").withColumn(
        "period", period_number("view_time", MAX_VIEW_TO_CART_DELAY)
    )
    carts = select_events(cart_source, "cart").withColumn(
        "period", explode(array(cart_period - 1, cart_period))
    )
    within_max_delay = col("cart_time").between(
        col("view_time"), add_duration("view_time", MAX_VIEW_TO_CART_DELAY)
    )
    return (
        skew_join(views, carts, [*_JOIN_KEY, "period"])
        .filter(within_max_delay)
        .drop("period")
    )


def append_pairs(delivery: MicroBatch, pairs: Table) -> None:
    """Append a micro-batch's new pairs: new views joined to all carts, and previous views joined to new carts."""
    new_events = delivery.rows
    state_store = StateStore(pairs, "views_and_carts", "event_timestamp", delivery)
    previous_events = state_store.recall(
        get_affected_days(pairs, new_events, before=1, after=1), like=new_events
    )
    state_store.keep(new_events)
    new_pairs = match_views_to_carts(
        new_events, new_events.union(previous_events)
    ).union(match_views_to_carts(previous_events, new_events))
    pairs.append(new_pairs, notes=delivery.receipt)


def pairs_table(warehouse: Warehouse) -> Table:
    """Return the target table for `maintain_pairs`."""
    return warehouse.table("gold", "view_cart_pairs")


def maintain_pairs(
    silver: Source, pairs: Table, continuous: bool = False
) -> StreamingQuery | None:
    """Append each view-cart pair to `pairs` once both events have arrived, in either order."""

    def select_views_and_carts(events: DataFrame) -> DataFrame:
        filtered = events.filter(in_session() & is_event_type("view", "cart"))
        return filtered.select(*_JOIN_KEY, "event_type", "event_id", "event_timestamp")

    return process_micro_batches(
        silver,
        pairs,
        append_pairs,
        prepare=select_views_and_carts,
        continuous=continuous,
    )


def stream_view_cart_pairs(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Join the view and cart streams to find views followed by a cart event within 30 minutes."""
    pairs = pairs_table(Warehouse(spark, warehouse))
    maintain_pairs(stream_table(spark, data_dir, "silver_events"), pairs)
    return pairs.read()
