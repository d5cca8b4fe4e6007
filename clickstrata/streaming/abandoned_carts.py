"""Streaming alerts for abandoned carts.

Deadlines are checked against the stream's maximum event time, so a cart expires even if its user never returns.
The alert table is append-only. Its `entry` is an 'alert' once per cart, a 'correction' when a late row changes
the value of an alerted cart, and a 'retraction' when a late-arriving purchase converts one.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    isnotnull,
    lit,
    max_by,
    struct,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from clickstrata.analytics.conversion import CART_KEY, with_cart_outcome
from clickstrata.functions.events import is_event_type, revenue
from clickstrata.functions.times import timestamp_from_micros, utc_day
from clickstrata.operators.groups import merge_totals
from clickstrata.sources.datasets import stream_table
from clickstrata.sources.layout import Layout
from clickstrata.sources.scratch import materialize
from clickstrata.sources.tables import Table
from clickstrata.sources.warehouse import Warehouse
from clickstrata.streaming.deliveries import (
    MicroBatch,
    Source,
    process_micro_batches,
    make_projection,
)
from clickstrata.streaming.state import StateStore, get_affected_days, merge_into_days

CLOCK_NOTE = "clock_micros"
CLOCK_DAY_NOTE = "clock_day"
_ALERT_COLUMNS = (*CART_KEY, "deadline", "cart_value")


def _open_carts_table(alerts: Table) -> Table:
    return alerts.companion("open_carts", Layout(day_of="deadline"))


def _is_due(max_event_micros: int | None) -> Column:
    return (
        lit(False)
        if max_event_micros is None
        else unix_micros("deadline") < max_event_micros
    )


def update_open_carts(delivery: MicroBatch, days: list[str], open_carts: Table) -> None:
    """Upsert a micro-batch's carts into `open_carts` and remove those converted by a new or earlier purchase."""
    events = delivery.rows
    new_purchases = events.filter(is_event_type("purchase")).select(
        "user_id", "product_id", "event_timestamp"
    )
    state_store = StateStore(open_carts, "purchases", "event_timestamp", delivery)
    purchases = new_purchases.union(state_store.recall(days, like=new_purchases))
    state_store.keep(new_purchases)

    def merge_open_carts(combined_carts: DataFrame) -> DataFrame:
        carts = merge_totals(combined_carts, CART_KEY, greatest=["cart_value"])
        return (
            with_cart_outcome(carts, purchases)
            .filter(~col("converted"))
            .drop("converted")
        )

    new_carts = events.filter(is_event_type("cart")).select(
        "user_id",
        "product_id",
        col("event_timestamp").alias("cart_time"),
        revenue().alias("cart_value"),
    )
    merge_into_days(open_carts, days, new_carts, merge_open_carts, delivery)


def raise_alerts(delivery: MicroBatch, alerts: Table) -> None:
    """Append the alerts, corrections and retractions that reconcile `alerts` with the expired open carts."""
    previous_max_micros = alerts.note(CLOCK_NOTE)
    observation = Observation()
    max_time = greatest(
        F.max("event_timestamp"), timestamp_from_micros(previous_max_micros)
    )
    observed_events = delivery.rows.observe(
        observation,
        unix_micros(max_time).alias(CLOCK_NOTE),
        utc_day(max_time).cast("string").alias(CLOCK_DAY_NOTE),
    )
    events = materialize(observed_events.filter(is_event_type("cart", "purchase")))
    open_carts = _open_carts_table(alerts)
    days = get_affected_days(alerts, events, after=1)
    progress = observation.get
    if delivery.is_new_to(open_carts):
        update_open_carts(replace(delivery, rows=events), days, open_carts)

    days = [
        *days,
        *(
            day
            for day in open_carts.days()
            if day >= (alerts.note(CLOCK_DAY_NOTE) or "")
        ),
    ]
    expired = (
        open_carts.read(days=days)
        .filter(_is_due(progress[CLOCK_NOTE]))
        .select(*_ALERT_COLUMNS)
    )
    entries = _build_alert_entries(
        expired,
        (
            _get_active_alerts(alerts.read(days=days))
            if alerts.exists()
            else expired.limit(0)
        ),
    )
    versioned_entries = entries.withColumn(
        "entry_version", lit(alerts.version() + 1).cast("bigint")
    )
    alerts.append(versioned_entries, notes={**delivery.receipt, **progress})


def _build_alert_entries(
    expired_carts: DataFrame, active_alerts: DataFrame
) -> DataFrame:
    join_keys = [*CART_KEY, "deadline"]
    new = col("now")
    old = col("before")
    joined = expired_carts.select(*join_keys, struct("cart_value").alias("now")).join(
        active_alerts.select(*join_keys, struct("cart_value").alias("before")),
        join_keys,
        "full",
    )
    entry_type = (
        when(old.isNull(), "alert")
        .when(new.isNull(), "retraction")
        .when(new != old, "correction")
    )
    entries = joined.select(
        *join_keys,
        coalesce(new, old)["cart_value"].alias("cart_value"),
        entry_type.alias("entry"),
    )
    return entries.filter(isnotnull("entry"))


def _get_active_alerts(entries: DataFrame) -> DataFrame:
    latest_aggs = [
        max_by(name, "entry_version").alias(name) for name in ("cart_value", "entry")
    ]
    return (
        entries.groupBy(*CART_KEY, "deadline")
        .agg(*latest_aggs)
        .filter(col("entry") != "retraction")
        .drop("entry")
    )


def cart_alerts_table(warehouse: Warehouse) -> Table:
    """Return the target table for `watch_carts`."""
    return warehouse.table("gold", "cart_alerts", Layout(day_of="deadline"))


def watch_carts(
    silver: Source, alerts: Table, continuous: bool = False
) -> StreamingQuery | None:
    """Emit abandoned cart alerts for each micro-batch of a silver stream."""
    projection = make_projection(
        "user_id",
        "product_id",
        "event_type",
        "quantity",
        "unit_price",
        "event_timestamp",
    )
    return process_micro_batches(
        silver, alerts, raise_alerts, prepare=projection, continuous=continuous
    )


def standing_alerts(alerts: Table) -> DataFrame:
    """Return the active (not retracted) alerts with their latest cart values."""
    return _get_active_alerts(alerts.read())


def stream_abandoned_carts(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Emit one alert for each cart that its user has not purchased within 24 hours."""
    alerts = cart_alerts_table(Warehouse(spark, warehouse))
    watch_carts(stream_table(spark, data_dir, "silver_events"), alerts)
    return standing_alerts(alerts)
