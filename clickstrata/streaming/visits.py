"""Sessionize each user's events into visits by inactivity timeout, ignoring client-provided session ids."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, exists, lit, when, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from clickstrata.functions.events import is_event_type, purchase_revenue
from clickstrata.functions.money import to_money
from clickstrata.functions.times import period_number, add_duration, utc_day
from clickstrata.operators.days import collect_distinct_days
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

INACTIVITY_TIMEOUT = timedelta(minutes=30)


def aggregate_partial_visits(events: DataFrame) -> DataFrame:
    """Aggregate events into 30-minute buckets, at most 48 per user per day. Each bucket belongs to a single visit."""
    grouped = events.groupBy(
        "user_id", period_number("event_timestamp", INACTIVITY_TIMEOUT).alias("period")
    )
    return grouped.agg(
        F.min("event_timestamp").alias("visit_start"),
        F.max("event_timestamp").alias("visit_end"),
        count("*").alias("event_count"),
        count_if(is_event_type("purchase")).alias("purchase_count"),
        F.sum(purchase_revenue()).alias("purchase_revenue"),
    ).drop("period")


def join_fragments(fragments: DataFrame) -> DataFrame:
    """Merge partial and existing visits that overlap or fall within the inactivity timeout of each other."""
    user_window = Window.partitionBy("user_id").orderBy("visit_start")
    timeout_at = add_duration(
        F.max("visit_end").over(user_window.rowsBetween(Window.unboundedPreceding, -1)),
        INACTIVITY_TIMEOUT,
    )
    new_visit_start = when(
        timeout_at.isNull() | (col("visit_start") > timeout_at), col("visit_start")
    )
    sessionized = fragments.withColumn("opening", new_visit_start).withColumn(
        "visit_start", F.max("opening").over(user_window)
    )
    return merge_totals(
        sessionized.drop("opening"), ["user_id", "visit_start"], greatest=["visit_end"]
    )


def extend_visits(delivery: MicroBatch, visits: Table) -> None:
    """Merge a micro-batch into the stored visits that overlap its event days or the adjacent days."""
    days = get_affected_days(visits, delivery.rows, before=1, after=1)
    if later_days := [
        day for day in visits.days() if days and day > days[0] and day not in days
    ]:
        start_day = utc_day("visit_start")
        end_day = utc_day("visit_end")
        overlaps_affected_days = exists(
            lit(days).cast("array<date>"), lambda day: day.between(start_day, end_day)
        )
        days += collect_distinct_days(
            visits.read(days=later_days).filter(
                (start_day < end_day) & overlaps_affected_days
            ),
            "visit_end",
        )
    merge_into_days(
        visits, days, aggregate_partial_visits(delivery.rows), join_fragments, delivery
    )


def visits_table(warehouse: Warehouse) -> Table:
    """Return the target table for `maintain_visits`."""
    return warehouse.table("gold", "user_visits", Layout(day_of="visit_end"))


def maintain_visits(
    silver: Source, visits: Table, continuous: bool = False
) -> StreamingQuery | None:
    """Merge each micro-batch of a silver stream into `visits`."""
    projection = make_projection(
        "user_id", "event_type", "quantity", "unit_price", "event_timestamp"
    )
    return process_micro_batches(
        silver, visits, extend_visits, prepare=projection, continuous=continuous
    )


def current_visits(visits: Table) -> DataFrame:
    """Return all stored visits, including those that are still open."""
    return visits.read().withColumn(
        "purchase_revenue", to_money(zeroifnull("purchase_revenue"))
    )


def stream_user_visits(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Sessionize each user's event stream into visits with a 30-minute inactivity timeout."""
    visits = visits_table(Warehouse(spark, warehouse))
    maintain_visits(stream_table(spark, data_dir, "silver_events"), visits)
    return current_visits(visits)
