"""A masked replica of the user dimension, built from a change feed that may have out-of-order or duplicate rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from clickstrata.columns import USER_ATTRIBUTES
from clickstrata.functions.masks import apply_masks
from clickstrata.sources.datasets import read_table, stream_table
from clickstrata.sources.tables import Table
from clickstrata.sources.warehouse import Warehouse
from clickstrata.streaming.deliveries import MicroBatch, Source, process_micro_batches
from clickstrata.streaming.state import bucketed_layout, merge_into_buckets
from clickstrata.users.states import (
    get_changed_states,
    latest_states,
    get_initial_states,
)


def upsert_replica(delivery: MicroBatch, replica: Table) -> None:
    """Upsert a micro-batch of user states, keeping the latest state for each user.

    Deleted users remain as tombstones with null attributes, so a stale update cannot restore them.
    """
    merge_into_buckets(
        replica,
        bucketed_layout(replica.spark, "user_id"),
        delivery.rows,
        latest_states,
        delivery,
    )


def replica_table(warehouse: Warehouse, users: DataFrame) -> Table:
    """Return the target table for `maintain_replica`, initializing it with masked `users` if it doesn't exist."""
    replica = warehouse.table("published", "users_replica")
    if not replica.exists():
        replica.with_layout(bucketed_layout(replica.spark, "user_id")).replace(
            apply_masks(get_initial_states(users)), "CREATE"
        )
    return replica


def maintain_replica(
    feed: Source, replica: Table, continuous: bool = False
) -> StreamingQuery | None:
    """Mask each micro-batch of a change feed and upsert it into `replica`."""

    def get_masked_states(changes: DataFrame) -> DataFrame:
        return apply_masks(get_changed_states(changes))

    return process_micro_batches(
        feed, replica, upsert_replica, prepare=get_masked_states, continuous=continuous
    )


def current_replica(replica: Table) -> DataFrame:
    """Return all users, including deleted ones, with their masked attributes, `is_deleted` and `last_version`."""
    return replica.read().select(
        "user_id", *USER_ATTRIBUTES, "is_deleted", col("version").alias("last_version")
    )


def stream_users_replica(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Keep a masked replica of the user dimension in sync with its change feed."""
    replica = replica_table(
        Warehouse(spark, warehouse), read_table(spark, data_dir, "dim_users")
    )
    maintain_replica(stream_table(spark, data_dir, "user_changes"), replica)
    return current_replica(replica)
