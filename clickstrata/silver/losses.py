"""Reports on rows dropped between bronze and silver, computed with the same operators as the stream."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct

from clickstrata.columns import EVENT_COLUMNS, INGESTED_AT, SOURCE_FILE
from clickstrata.functions.convert import typed_events
from clickstrata.functions.events import is_event_type
from clickstrata.functions.times import add_duration
from clickstrata.operators.rules import passes_drop_rules
from clickstrata.silver import admission
from clickstrata.silver.table import SILVER_RULES
from clickstrata.sources.datasets import read_table

COMPARED_DELAYS_MINUTES = (5, 60, 360, 1440)


def late_rows_by_delay(
    bronze: DataFrame, delays_minutes: Sequence[int] = COMPARED_DELAYS_MINUTES
) -> DataFrame:
    """Count the events and purchases that would be dropped as late, per ingest batch and watermark delay."""
    events = typed_events(bronze)
    watermarked = admission.with_watermarks(
        events, admission.arrival_watermarks(events, delay=timedelta(0))
    )

    def count_late_rows(minutes: int) -> Column:
        watermark = add_duration(admission.WATERMARK, timedelta(minutes=-minutes))
        is_late = col("event_timestamp") <= watermark
        return struct(
            lit(minutes).alias("delay_minutes"),
            watermark.alias("watermark_time"),
            count("event_timestamp").alias("timed_rows"),
            count_if(is_late).alias("late_rows"),
            count_if(is_late & is_event_type("purchase")).alias("late_purchases"),
        )

    losses = watermarked.groupBy(INGESTED_AT, admission.WATERMARK).agg(
        array(*map(count_late_rows, delays_minutes)).alias("losses")
    )
    return losses.select(INGESTED_AT, inline("losses"))


def reconcile(bronze: DataFrame) -> DataFrame:
    """Count rows per source file that reach silver, lack a timestamp, or are late, duplicate or invalid."""
    events = typed_events(bronze.select(*EVENT_COLUMNS, INGESTED_AT, SOURCE_FILE))
    watermarked = admission.with_watermarks(
        events, admission.arrival_watermarks(events)
    )
    is_dedup_eligible = col("event_timestamp").isNotNull() & col("event_id").isNotNull()
    bronze_counts = watermarked.groupBy(SOURCE_FILE).agg(
        count("*").alias("bronze_rows"),
        count_if(col("event_timestamp").isNull()).alias("untimed_rows"),
        count_if(admission.is_late()).alias("late_rows"),
        count_if(is_dedup_eligible & ~admission.is_late()).alias("competing_rows"),
    )
    candidates = admission.find_dedup_candidates(watermarked)
    deduped = admission.deduplicate_within_watermark(
        watermarked, candidates, admission.held_ids(candidates)
    )
    deduped_counts = deduped.groupBy(SOURCE_FILE).agg(
        count_if(is_dedup_eligible).alias("admitted_rows"),
        count_if(passes_drop_rules(SILVER_RULES)).alias("silver_rows"),
    )
    duplicate_count = col("competing_rows") - col("admitted_rows")
    evaluated_count = (
        col("bronze_rows") - col("untimed_rows") - col("late_rows") - duplicate_count
    )
    return (
        bronze_counts.join(deduped_counts, SOURCE_FILE, "left")
        .fillna(0)
        .select(
            SOURCE_FILE,
            "bronze_rows",
            "untimed_rows",
            "late_rows",
            duplicate_count.alias("duplicate_rows"),
            (evaluated_count - col("silver_rows")).alias("invalid_rows"),
            "silver_rows",
        )
    )


def late_event_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report late events dropped per ingest batch with the five-minute watermark and with longer delays."""
    return late_rows_by_delay(read_table(spark, data_dir, "bronze_events"))


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile bronze-to-silver row counts for each source file."""
    return reconcile(read_table(spark, data_dir, "bronze_events"))
