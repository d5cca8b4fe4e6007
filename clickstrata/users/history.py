"""Reconstruct the user dimension's history from its initial load and change feed."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, struct

from clickstrata.columns import USER_ATTRIBUTES
from clickstrata.functions.events import is_event_type
from clickstrata.functions.masks import apply_masks
from clickstrata.functions.times import utc
from clickstrata.operators.running import max_before, min_after, with_running_aggregates
from clickstrata.sources.datasets import read_table
from clickstrata.sources.warehouse import Warehouse
from clickstrata.users.states import (
    get_changed_states,
    latest_states,
    get_initial_states,
)


def get_users_at_version(
    users: DataFrame, feed: DataFrame, version: Column | int
) -> DataFrame:
    """Return the dimension after applying all changes up to and including `version`."""
    states = get_initial_states(users).unionByName(
        get_changed_states(feed).filter(col("version") <= version)
    )
    return (
        latest_states(states)
        .filter(~col("is_deleted"))
        .select("user_id", *USER_ATTRIBUTES)
    )


def get_users_at_time(users: DataFrame, feed: DataFrame, time: datetime) -> DataFrame:
    """Return the dimension as of the latest version committed at or before `time`."""
    version = (
        get_changed_states(feed)
        .filter(col("changed_at") <= time)
        .agg(F.max("version"))
        .scalar()
    )
    return get_users_at_version(users, feed, version)


def validity_intervals(users: DataFrame, feed: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history: one row per interval in which a user exists with unchanged attributes."""
    changes = latest_states(
        get_changed_states(feed).filter(col("version") >= 1), per=["user_id", "version"]
    )
    states = get_initial_states(users).fillna(0, ["version"]).unionByName(changes)

    content = struct("is_deleted", *USER_ATTRIBUTES).alias("content")
    with_previous = with_running_aggregates(
        states,
        ["user_id"],
        ["version"],
        feed,
        previous=max_before(struct("version", content)),
    )
    transitions = with_previous.filter(~col("previous.content").eqNullSafe(content))
    intervals = with_running_aggregates(
        transitions,
        ["user_id"],
        ["version"],
        feed,
        end=min_after(struct("version", "changed_at")),
    )
    return intervals.filter(~col("is_deleted")).select(
        "user_id",
        col("version").alias("from_version"),
        col("end.version").alias("to_version"),
        col("changed_at").alias("valid_from"),
        col("end.changed_at").alias("valid_to"),
        *USER_ATTRIBUTES,
    )


def with_user_as_of(events: DataFrame, users: DataFrame, feed: DataFrame) -> DataFrame:
    """Add `user_known`, `user_version`, and the masked email and card number as of each event's timestamp.

    The as-of join unions events and states into one timeline per user, to avoid joining each event to all of its
    user's changes.
    """
    states = apply_masks(
        get_initial_states(users).unionByName(get_changed_states(feed))
    ).select(
        "user_id",
        col("changed_at").alias("event_timestamp"),
        struct("version", "step", "is_deleted", "email", "credit_card_num").alias(
            "_state"
        ),
    )
    timeline = events.unionByName(states, allowMissingColumns=True).withColumn(
        "_is_event", isnull("_state")
    )
    forward_filled = with_running_aggregates(
        timeline,
        ["user_id"],
        ["event_timestamp", "_is_event"],
        _state=max_before(col("_state")),
    )
    return forward_filled.filter("_is_event").select(
        *events.columns,
        coalesce(~col("_state.is_deleted"), lit(False)).alias("user_known"),
        col("_state.version").alias("user_version"),
        "_state.email",
        "_state.credit_card_num",
    )


def _read_users_and_feed(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "dim_users"), read_table(
        spark, data_dir, "user_changes"
    )


def users_time_travel(
    spark: SparkSession,
    data_dir: str,
    version: int = 20,
    time: datetime = utc(2025, 1, 1),
) -> DataFrame:
    """Read the user dimension as of a given version and as of a given timestamp."""
    users, feed = _read_users_and_feed(spark, data_dir)
    by_version = get_users_at_version(users, feed, version).select(
        lit("version").alias("target_kind"), "*"
    )
    return by_version.union(
        get_users_at_time(users, feed, time).select(lit("timestamp"), "*")
    )


def users_history_intervals(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Store the history of the user dimension, with one validity interval per state of each user."""
    history = Warehouse(spark, warehouse).table("bronze", "user_history")
    history.replace(validity_intervals(*_read_users_and_feed(spark, data_dir)))
    return history.read()


def purchases_user_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each purchase with the user's masked email and card number as of the purchase time."""
    purchases = read_table(spark, data_dir, "silver_events").filter(
        is_event_type("purchase")
    )
    return with_user_as_of(
        purchases.select("event_id", "user_id", "event_timestamp"),
        *_read_users_and_feed(spark, data_dir),
    )
