"""Batch jobs that write silver. They apply no watermark, so they recover late events dropped by the stream."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, when

from clickstrata.columns import EVENT_COLUMNS, INGESTED_AT, USER_ATTRIBUTES
from clickstrata.functions.text import quoted
from clickstrata.operators.groups import first_per_group
from clickstrata.operators.skew import lookup_join
from clickstrata.plans.sizes import will_broadcast
from clickstrata.silver.admission import DEDUP_ORDER
from clickstrata.silver.cleanse import state_after_batch
from clickstrata.silver.table import (
    ENRICHED_EVENT_COLUMNS,
    SILVER_RULES,
    SILVER_TABLE,
    from_bronze,
    silver_table,
    with_processing_timestamp,
    with_masked_attributes,
)
from clickstrata.sources.datasets import read_table, read_with_progress
from clickstrata.sources.scratch import materialize, releasing_steps
from clickstrata.sources.tables import Commit, Table
from clickstrata.sources.warehouse import Warehouse

# Temporary columns for an attribute refresh: the row's stored attributes and a flag for whether they changed.
_STORED_ATTRIBUTES = "_frozen"
_IS_CHANGED = "_is_changed"


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Keep the first ingested row per event_id, with no time bound on duplicates. Null ids are treated as one key."""
    return first_per_group(events, ["event_id"], [INGESTED_AT, *DEDUP_ORDER])


def rebuild(
    bronze: DataFrame,
    users: DataFrame,
    silver: Table,
    progress: Mapping[str, int] | None = None,
) -> Commit:
    """Overwrite silver with the deduplicated, valid events from all of bronze.

    The commit also records the resulting watermark and deduplication state, plus the `progress` from
    `read_with_progress`, so that the stream resumes after these rows.
    """
    events = from_bronze(bronze)
    enriched = with_masked_attributes(
        deduplicate_events(events), users, sample_from=events
    )
    notes = {**(progress or {}), **state_after_batch(silver, events)}
    return silver.replace(
        with_processing_timestamp(enriched), rules=SILVER_RULES, notes=notes
    )


def find_existing_ids(silver: Table, events: DataFrame) -> DataFrame:
    """Return the distinct ids in `events` that already exist in silver. A small set of incoming ids is broadcast."""
    stored_ids, incoming_ids = (
        df.select("event_id").distinct() for df in (silver.read(), events)
    )
    return stored_ids.join(incoming_ids, "event_id", "left_semi")


def append_events(
    events: DataFrame, silver: Table, users: DataFrame | None, notes: Mapping[str, Any]
) -> Commit:
    """Append typed events using silver's existing schema. `users` is required if that includes user attributes."""
    silver_columns = silver.read().columns
    df = events.select(
        *[quoted(name) for name in events.columns if name in silver_columns]
    )
    if has_user_attributes(silver):
        if users is None:
            raise ValueError(
                f"The rows of {silver.path} carry user attributes, so the users are needed."
            )
        df = with_masked_attributes(df, users)
    return silver.append(with_processing_timestamp(df), rules=SILVER_RULES, notes=notes)


def has_user_attributes(silver: Table) -> bool:
    """Return whether the table's schema includes the masked user attributes."""
    return set(USER_ATTRIBUTES) <= set(silver.read().columns)


def merge_backlog(
    bronze: DataFrame,
    silver: Table,
    users: DataFrame | None = None,
    progress: Mapping[str, int] | None = None,
) -> Commit:
    """Append deduplicated, valid events whose event_id is not in silver. Reruns and the stream won't add them again.

    See `append_events` for `users` and `rebuild` for `progress`.
    """
    events = from_bronze(bronze)
    silver_columns = silver.read().columns
    shared_columns = [
        quoted(name)
        for name in events.columns
        if name in (*silver_columns, INGESTED_AT)
    ]
    new_events = deduplicate_events(events.select(*shared_columns)).join(
        find_existing_ids(silver, events), "event_id", "left_anti"
    )
    return append_events(
        new_events,
        silver,
        users,
        {**(progress or {}), **state_after_batch(silver, events)},
    )


def refresh_user_attributes(silver: Table, users: DataFrame) -> DataFrame:
    """Update silver with the current masked attributes from `users` and return the changed rows.

    Attributes are captured at write time, so they go stale when the dimension is reloaded. If the dimension is too
    large to broadcast, changes are detected per user and events are joined only to the changed users. The rewrite
    flags the rows it updates, so returning them needs no extra join.
    """
    base_version, silver_df, users = (
        silver.version(),
        silver.read(),
        users.select("user_id", *USER_ATTRIBUTES),
    )

    def refresh_rows(df: DataFrame) -> DataFrame:
        return _flag_changed_rows(with_masked_attributes(_frozen(df), users))

    def find_changed_rows(df: DataFrame) -> DataFrame:
        return refresh_rows(df).filter(_IS_CHANGED).drop(_IS_CHANGED)

    # With duplicate user ids, an event must join to every matching dimension row, including unchanged ones.
    if will_broadcast(users) or _has_duplicate_ids(users):
        silver.update(find_changed_rows, refresh_rows, mark=_IS_CHANGED)
    else:
        with releasing_steps():
            users_by_file = silver_df.select(
                col("_metadata.file_path").alias("_file"), *users.columns
            ).distinct()
            changes_by_file = materialize(find_changed_rows(materialize(users_by_file)))
            changes = materialize(changes_by_file.drop("_file").distinct())
            silver.update(
                lambda _: changes_by_file,
                lambda df: _apply_attribute_changes(df, changes),
                mark=_IS_CHANGED,
            )
    other_columns = map(quoted, silver_df.drop("user_id", *USER_ATTRIBUTES).columns)
    return silver.read_marked(base_version, _IS_CHANGED).select(
        "user_id", *other_columns, *USER_ATTRIBUTES
    )


def _apply_attribute_changes(df: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply attribute `changes` by user_id and flag the changed rows. A null user_id gets null attributes."""
    lookup = changes.select("user_id", struct(*USER_ATTRIBUTES).alias("_present"))
    if not will_broadcast(lookup):
        # A shuffle hash join avoids sorting the events; each task holds only its partition's changed users in memory.
        lookup = lookup.hint("shuffle_hash")
    joined = lookup_join(_frozen(df), lookup, ["user_id"], "left")
    attributes = when(
        col("user_id").isNotNull(), coalesce("_present", _STORED_ATTRIBUTES)
    )
    return _flag_changed_rows(
        joined.withColumns({name: attributes[name] for name in USER_ATTRIBUTES}).drop(
            "_present"
        )
    )


def _has_duplicate_ids(users: DataFrame) -> bool:
    return not users.groupBy("user_id").count().filter(col("count") > 1).isEmpty()


def _frozen(df: DataFrame) -> DataFrame:
    return df.withColumn(_STORED_ATTRIBUTES, struct(*USER_ATTRIBUTES)).drop(
        *USER_ATTRIBUTES
    )


def _flag_changed_rows(df: DataFrame) -> DataFrame:
    return df.withColumn(
        _IS_CHANGED, col(_STORED_ATTRIBUTES) != struct(*USER_ATTRIBUTES)
    ).drop(_STORED_ATTRIBUTES)


def silver_batch_rebuild(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Rebuild silver from all of bronze and return its events."""
    silver = silver_table(Warehouse(spark, warehouse))
    bronze, progress = read_with_progress(spark, data_dir, "bronze_events")
    rebuild(bronze, read_table(spark, data_dir, "dim_users"), silver, progress)
    return silver.read().select(*ENRICHED_EVENT_COLUMNS)


def silver_merge_backlog(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Merge the bronze backlog into the existing silver table and return it with inserted rows flagged."""
    silver = Warehouse(spark, warehouse).seeded("silver", SILVER_TABLE, data_dir)
    bronze, progress = read_with_progress(spark, data_dir, "bronze_events")
    users = (
        read_table(spark, data_dir, "dim_users")
        if has_user_attributes(silver)
        else None
    )
    version = merge_backlog(bronze, silver, users, progress).version
    existing = silver.read(version - 1).select(
        *EVENT_COLUMNS, lit(False).alias("is_inserted")
    )
    return existing.union(
        silver.read_appended(version - 1, version).select(*EVENT_COLUMNS, lit(True))
    )
