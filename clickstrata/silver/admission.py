"""Watermark-based deduplication: drop late events and events whose id is already in the deduplication state.

Rows with the same _ingested_at form an ingestion batch. Its watermark is the maximum event time of all earlier
batches minus a delay. An accepted event's id stays in state until the watermark passes its event time plus that delay.

These are the semantics of `dropDuplicatesWithinWatermark` with one micro-batch per ingestion batch. Implementing
them as aggregations has three benefits: the retained duplicate is deterministic, duplicates of a hot id are
partially aggregated before the shuffle, and a backlog of many batches is processed in one pass.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    greatest,
    inline,
    lit,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
)

from clickstrata.columns import EVENT_COLUMNS, INGESTED_AT, SOURCE_FILE
from clickstrata.functions.times import timestamp_from_micros, add_duration
from clickstrata.operators.groups import first_per_group
from clickstrata.operators.running import max_before, with_running_aggregates
from clickstrata.operators.skew import lookup_join
from clickstrata.sources.scratch import materialize

WATERMARK_DELAY = timedelta(minutes=5)
WATERMARK = "_watermark"
NEXT_WATERMARK = "_next_watermark"
EXPIRES_AT = "_held_until"
_RETAINED_SINCE = "_held_since"
_ARRIVAL_DEDUP_KEY = ("event_id", INGESTED_AT)

# Sort order that determines which duplicate of an event is kept.
DEDUP_ORDER = ("event_timestamp", *EVENT_COLUMNS[1:-1])


def arrival_watermarks(
    events: DataFrame,
    delay: timedelta = WATERMARK_DELAY,
    start_micros: int | None = None,
) -> DataFrame:
    """Compute the watermark before and after each batch. Pass `start_micros` to resume from an earlier run."""
    batches = events.groupBy(INGESTED_AT).agg(
        add_duration(F.max("event_timestamp"), -delay).alias("own")
    )
    batches = with_running_aggregates(
        materialize(batches), [], [INGESTED_AT], earlier=max_before(col("own"))
    )
    initial_watermark = timestamp_from_micros(start_micros)
    return batches.select(
        INGESTED_AT,
        greatest(initial_watermark, "earlier").alias(WATERMARK),
        greatest(initial_watermark, "earlier", "own").alias(NEXT_WATERMARK),
    )


def with_watermarks(events: DataFrame, watermarks: DataFrame) -> DataFrame:
    """Join each event to the watermarks of its batch."""
    return lookup_join(events, watermarks, [INGESTED_AT], "left")


def is_late() -> Column:
    """Return a predicate for events at or before their watermark. Events with a null timestamp are not late."""
    return coalesce(col("event_timestamp") <= col(WATERMARK), lit(False))


def find_dedup_candidates(
    watermarked: DataFrame, delay: timedelta = WATERMARK_DELAY
) -> DataFrame:
    """Find the ids in each batch that have duplicates (`copies` > 1) or are still unexpired when the batch ends.

    This is the only shuffle that involves every event, and it moves only ids and timestamps.
    """
    eligible = watermarked.filter(~is_late() & col("event_id").isNotNull())
    id_stats = eligible.groupBy(*_ARRIVAL_DEDUP_KEY, WATERMARK, NEXT_WATERMARK).agg(
        add_duration(F.min("event_timestamp"), delay).alias(EXPIRES_AT),
        count("*").alias("copies"),
    )
    return materialize(
        id_stats.filter((col("copies") > 1) | (col(EXPIRES_AT) > col(NEXT_WATERMARK)))
    )


def held_ids(
    candidates: DataFrame, previous_state: DataFrame | None = None
) -> DataFrame:
    """Return the state entries of accepted events that outlive their batch, including those in `previous_state`.

    Only events from a batch's last few minutes qualify, so the result is small. Each id has at most one entry
    per batch, regardless of duplicates, and the entries are processed in order to determine which were accepted.
    """
    unexpired = candidates.filter(col(EXPIRES_AT) > col(NEXT_WATERMARK))
    entries = unexpired.withColumnRenamed(INGESTED_AT, _RETAINED_SINCE)
    if previous_state is not None:
        entries = entries.unionByName(
            previous_state.select("event_id", EXPIRES_AT), allowMissingColumns=True
        )

    def append_if_new(acc: Column, entry: Column) -> Column:
        is_new = (size(acc) == 0) | (
            try_element_at(acc, lit(-1))[EXPIRES_AT] <= entry[WATERMARK]
        )
        return when(is_new, concat(acc, array(entry))).otherwise(acc)

    sorted_entries = sort_array(
        collect_list(struct(_RETAINED_SINCE, WATERMARK, EXPIRES_AT))
    )
    entries_by_id = entries.groupBy("event_id").agg(sorted_entries.alias("claims"))
    accepted = aggregate("claims", F.slice("claims", 1, 0), append_if_new)
    return entries_by_id.select("event_id", inline(accepted)).drop(WATERMARK)


def deduplicate_within_watermark(
    watermarked: DataFrame, candidates: DataFrame, state: DataFrame
) -> DataFrame:
    """Keep the first on-time row by `DEDUP_ORDER` per batch and event_id, unless the id is already in state.

    Full rows are compared only for duplicated ids. Rows with a null timestamp or id also pass through, one per id,
    so that the quality rules can count and drop them.
    """
    on_time = watermarked.filter(~is_late()).drop(NEXT_WATERMARK)
    has_id = col("event_id").isNotNull()
    duplicate_keys = candidates.filter(col("copies") > 1).select(*_ARRIVAL_DEDUP_KEY)
    unique = lookup_join(
        on_time.filter(has_id), duplicate_keys, _ARRIVAL_DEDUP_KEY, "left_anti"
    )
    duplicates = lookup_join(
        on_time.filter(has_id), duplicate_keys, _ARRIVAL_DEDUP_KEY, "left_semi"
    )
    to_deduplicate = duplicates.unionByName(on_time.filter(~has_id))
    deduped = unique.unionByName(
        first_per_group(to_deduplicate, _ARRIVAL_DEDUP_KEY, [*DEDUP_ORDER, SOURCE_FILE])
    )
    is_in_state = (
        (col("event_id") == col("_held_id"))
        & (col(_RETAINED_SINCE).isNull() | (col(_RETAINED_SINCE) < col(INGESTED_AT)))
        & (col(EXPIRES_AT) > col(WATERMARK))
    )
    return deduped.join(
        state.withColumnRenamed("event_id", "_held_id"), is_in_state, "left_anti"
    ).drop(WATERMARK)
