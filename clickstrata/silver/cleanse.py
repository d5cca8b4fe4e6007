"""Bronze-to-silver stream: cast types, drop late and duplicate events, join users and enforce quality rules."""

from __future__ import annotations

from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, unix_micros
from pyspark.sql.streaming import StreamingQuery

from clickstrata.functions.times import timestamp_from_micros, add_duration
from clickstrata.silver import admission
from clickstrata.silver.table import (
    ENRICHED_EVENT_COLUMNS,
    SILVER_RULES,
    from_bronze,
    silver_table,
    with_processing_timestamp,
    with_masked_attributes,
)
from clickstrata.sources.datasets import read_table, stream_table
from clickstrata.sources.scratch import materialize
from clickstrata.sources.tables import STATE_NOTE, Commit, Table
from clickstrata.sources.warehouse import Warehouse
from clickstrata.streaming.deliveries import MicroBatch, Source, process_micro_batches

WATERMARK_NOTE = "watermark_micros"
_DEDUP_STATE = "held_ids"


def read_dedup_state(silver: Table) -> DataFrame | None:
    """Return the event ids not yet expired by the watermark, or None if no state has been committed."""
    if (version := silver.note(STATE_NOTE, {}).get(_DEDUP_STATE)) is None:
        return None
    is_unexpired = col(admission.EXPIRES_AT) > timestamp_from_micros(
        silver.note(WATERMARK_NOTE)
    )
    return (
        silver.companion(_DEDUP_STATE)
        .read(version)
        .filter(coalesce(is_unexpired, lit(True)))
    )


def _store_state(
    silver: Table, watermark: int | None, dedup_state: DataFrame
) -> dict[str, Any]:
    """Write the deduplication state and return commit notes for silver with its version and the watermark.

    State is only visible through these notes, so state from an attempt that fails before committing is never read.
    """
    return {
        WATERMARK_NOTE: watermark,
        STATE_NOTE: {
            _DEDUP_STATE: silver.companion(_DEDUP_STATE).replace(dedup_state).version
        },
    }


def state_after_batch(
    silver: Table, events: DataFrame, moves_watermark: bool = True
) -> dict[str, Any]:
    """Write updated state and return the notes a batch job must commit so the stream won't re-add its `events`."""
    watermark = silver.note(WATERMARK_NOTE)
    max_event_time = F.max("event_timestamp")
    if moves_watermark:
        next_watermark = greatest(
            timestamp_from_micros(watermark),
            add_duration(max_event_time, -admission.WATERMARK_DELAY),
        )
        watermark = events.agg(unix_micros(next_watermark)).first()[0]
    expires_at = col(admission.EXPIRES_AT)
    event_expiry = add_duration("event_timestamp", admission.WATERMARK_DELAY)
    seen_ids = events.select("event_id", event_expiry.alias(admission.EXPIRES_AT))
    if (previous_state := read_dedup_state(silver)) is not None:
        seen_ids = seen_ids.union(previous_state.select("event_id", expires_at))
    unexpired = seen_ids.dropna().filter(
        coalesce(expires_at > timestamp_from_micros(watermark), lit(True))
    )
    return _store_state(
        silver,
        watermark,
        unexpired.groupBy("event_id").agg(
            F.max(expires_at).alias(admission.EXPIRES_AT)
        ),
    )


def cleanse_delivery(
    delivery: MicroBatch, silver: Table, users: DataFrame | Table
) -> Commit:
    """Cleanse one or more complete bronze ingest batches and append them to silver with per-rule counts.

    Bronze is read and cast once. Watermarks and deduplication state are then derived from three columns of the result.
    """
    events = materialize(from_bronze(delivery.rows))
    start_watermark = silver.note(WATERMARK_NOTE)
    watermarks = admission.arrival_watermarks(events, start_micros=start_watermark)
    next_watermark = watermarks.agg(
        unix_micros(F.max(admission.NEXT_WATERMARK))
    ).first()[0]
    watermarked = admission.with_watermarks(events, watermarks)

    candidates = admission.find_dedup_candidates(watermarked)
    dedup_state = admission.held_ids(candidates, read_dedup_state(silver))
    state_notes = _store_state(
        silver,
        start_watermark if next_watermark is None else next_watermark,
        dedup_state,
    )
    deduped = admission.deduplicate_within_watermark(
        watermarked,
        candidates,
        silver.companion(_DEDUP_STATE).read(state_notes[STATE_NOTE][_DEDUP_STATE]),
    )
    enriched = with_masked_attributes(
        deduped, users.read() if isinstance(users, Table) else users, sample_from=events
    )
    return silver.append(
        with_processing_timestamp(enriched),
        rules=SILVER_RULES,
        notes={**delivery.receipt, **state_notes},
    )


def cleanse(
    bronze: Source, users: DataFrame | Table, silver: Table, continuous: bool = False
) -> StreamingQuery | None:
    """Cleanse the bronze rows added since the last run. Ingest batches must arrive complete and in order.

    If `users` is a stored table, each micro-batch is joined to its latest version.
    """
    return process_micro_batches(
        bronze, silver, partial(cleanse_delivery, users=users), continuous=continuous
    )


def silver_cleanse(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Stream the bronze backlog into silver with a five-minute watermark and return silver's events."""
    silver = silver_table(Warehouse(spark, warehouse))
    bronze = stream_table(spark, data_dir, "bronze_events", delivery_bytes=None)
    cleanse(bronze, read_table(spark, data_dir, "dim_users"), silver)
    return silver.read().select(*ENRICHED_EVENT_COLUMNS)
