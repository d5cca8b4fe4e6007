"""A common user state schema for dimension rows and change feed rows.

Each state records the `version`, and the `step` within that version, at which it took effect. A user's current
state is the one that sorts last, so out-of-order and duplicate feed rows don't affect the result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, lit, struct, when

from clickstrata.columns import USER_ATTRIBUTES

# Change types that modify a user's state, in the order they are applied within a version.
STATE_CHANGE_TYPES = ("delete", "insert", "update_postimage")


def state() -> Column:
    """Return the state columns as a struct that sorts by version, then step."""
    return struct("version", "step", "changed_at", "is_deleted", *USER_ATTRIBUTES)


def get_initial_states(users: DataFrame) -> DataFrame:
    """Convert dimension rows to initial states, which sort before every change."""
    return users.select(
        "user_id",
        lit(None).cast("bigint").alias("version"),
        lit(0).alias("step"),
        lit(None).cast("timestamp").alias("changed_at"),
        lit(False).alias("is_deleted"),
        *USER_ATTRIBUTES,
    )


def get_changed_states(feed: DataFrame) -> DataFrame:
    """Convert change feed rows to the resulting user states. Deleted users have null attributes."""
    change_type = col("_change_type")
    return feed.filter(change_type.isin(*STATE_CHANGE_TYPES)).select(
        "user_id",
        col("_commit_version").alias("version"),
        array_position(lit(list(STATE_CHANGE_TYPES)), change_type)
        .cast("int")
        .alias("step"),
        col("_commit_timestamp").alias("changed_at"),
        (change_type == "delete").alias("is_deleted"),
        *[
            when(change_type != "delete", col(name)).alias(name)
            for name in USER_ATTRIBUTES
        ],
    )


def latest_states(states: DataFrame, per: Sequence[str] = ("user_id",)) -> DataFrame:
    """Return the latest state in each group defined by the `per` columns."""
    latest = states.groupBy(*per).agg(F.max(state()).alias("state"))
    return latest.select("user_id", "state.*")
