"""Streaming alerts for users whose event rate suggests bot traffic."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    greatest,
    inline,
    lit,
    sequence,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from clickstrata.functions.events import event_date
from clickstrata.functions.times import period_number, add_duration
from clickstrata.operators.skew import lookup_join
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
from clickstrata.streaming.state import StateStore, get_affected_days

BURST_WINDOW = timedelta(seconds=60)
BURST_EVENTS = 10


def _clock_minute() -> Column:
    return period_number("event_timestamp", BURST_WINDOW)


def filter_burst_candidates(events: DataFrame) -> DataFrame:
    """Filter to the few events that could be part of a burst.

    A burst spans at most two one-minute buckets, so one of them must hold at least half of `BURST_EVENTS`.
    """
    bucketed_events = events.withColumn("minute", _clock_minute())
    hot_buckets = (
        bucketed_events.groupBy("user_id", "minute")
        .count()
        .filter(2 * col("count") >= BURST_EVENTS)
    )
    candidates = hot_buckets.select(
        "user_id",
        explode(sequence(col("minute") - 1, col("minute") + 1)).alias("minute"),
    )
    return lookup_join(
        bucketed_events, materialize(candidates), ["user_id", "minute"], "left_semi"
    ).drop("minute")


def find_bursts(events: DataFrame) -> DataFrame:
    """Return the first burst time, burst event count and peak rolling count per user and day.

    An event is a burst event if its rolling one-minute count (`load`) is at least `BURST_EVENTS`. Each minute
    bucket starts from the previous bucket's count. Events are added at their timestamp and subtracted a minute
    later. Unlike a sliding window frame, the cost per row is independent of the number of events in the window,
    and each window partition holds at most two minutes of a user's distinct timestamps.
    """
    timestamp_counts = (
        filter_burst_candidates(events).groupBy("user_id", "event_timestamp").count()
    )
    deltas = array(
        struct(col("event_timestamp"), col("count").alias("change")),
        struct(
            add_duration("event_timestamp", BURST_WINDOW).alias("event_timestamp"),
            (-col("count")).alias("change"),
        ),
    )
    timeline = timestamp_counts.select("user_id", inline(deltas)).withColumn(
        "minute", _clock_minute()
    )
    delta = col("change")
    running_window = Window.partitionBy("user_id", "minute").orderBy("event_timestamp")
    bucket_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    rolling_count = F.sum(greatest(-delta, lit(0))).over(bucket_window) + F.sum(
        delta
    ).over(running_window)
    burst_events = timeline.withColumn("load", rolling_count).filter(
        (delta > 0) & (col("load") >= BURST_EVENTS)
    )
    return burst_events.groupBy("user_id", event_date()).agg(
        F.min("event_timestamp").alias("first_burst_time"),
        F.sum("change").alias("burst_rows"),
        F.max("load").alias("peak_load"),
    )


def update_burst_alerts(delivery: MicroBatch, alerts: Table) -> None:
    """Recompute alerts for a micro-batch's users, on its event dates and any date its last window extends into."""
    new_events = delivery.rows
    state_store = StateStore(alerts, "event_times", "event_timestamp", delivery)
    state_store.keep(new_events)
    days = get_affected_days(alerts, new_events, after=1)
    if not days:
        alerts.append(find_bursts(new_events), notes=delivery.receipt)
        return
    affected_users = materialize(new_events.select("user_id").distinct())
    stored_events = state_store.recall(
        get_affected_days(alerts, new_events, before=1, after=1), like=new_events
    )
    bursts = find_bursts(
        new_events.unionByName(
            lookup_join(stored_events, affected_users, ["user_id"], "left_semi")
        )
    )
    recomputed_alerts = bursts.filter(col("event_date").cast("string").isin(days))
    unaffected_alerts = alerts.read(days=days).join(
        affected_users, "user_id", "left_anti"
    )
    alerts.replace_days(
        unaffected_alerts.unionByName(recomputed_alerts), days, notes=delivery.receipt
    )


def burst_alerts_table(warehouse: Warehouse) -> Table:
    """Return the target table for `watch_bursts`."""
    return warehouse.table("gold", "burst_alerts", Layout(day_of="event_date"))


def watch_bursts(
    silver: Source, alerts: Table, continuous: bool = False
) -> StreamingQuery | None:
    """Update `alerts` for each micro-batch of a silver stream. Bursts that span micro-batches are counted in full."""
    projection = make_projection("user_id", "event_timestamp")
    return process_micro_batches(
        silver, alerts, update_burst_alerts, prepare=projection, continuous=continuous
    )


def stream_burst_alerts(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Detect crawlers in the event stream: users with ten or more events within one minute."""
    alerts = burst_alerts_table(Warehouse(spark, warehouse))
    watch_bursts(stream_table(spark, data_dir, "silver_events"), alerts)
    return alerts.read()
