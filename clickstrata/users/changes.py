"""Derive the user dimension's change feed, and merge change feeds into the dimension."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    current_timestamp,
    inline,
    lit,
    struct,
    when,
)

from clickstrata.columns import USER_ATTRIBUTES
from clickstrata.sources.datasets import read_table
from clickstrata.sources.scratch import materialize
from clickstrata.sources.tables import Commit, Table
from clickstrata.sources.warehouse import Warehouse
from clickstrata.users.states import get_changed_states, latest_states


def change_set(old_snapshot: DataFrame, new_snapshot: DataFrame) -> DataFrame:
    """Diff two full snapshots and return the inserts, deletes, and update preimages and postimages."""
    before, after = col("before"), col("after")
    attributes = struct(*USER_ATTRIBUTES)
    joined = old_snapshot.select("user_id", attributes.alias("before")).join(
        new_snapshot.select("user_id", attributes.alias("after")), "user_id", "full"
    )

    def make_change(change_type: str, image: Column) -> Column:
        return struct(lit(change_type).alias("_change_type"), image.alias("image"))

    changes = (
        when(before.isNull(), array(make_change("insert", after)))
        .when(after.isNull(), array(make_change("delete", before)))
        .when(
            before != after,
            array(
                make_change("update_preimage", before),
                make_change("update_postimage", after),
            ),
        )
    )
    return joined.select("user_id", inline(changes)).select(
        "user_id", "_change_type", "image.*"
    )


def commit_change_set(
    changes: DataFrame, feed: Table, metadata: Mapping[str, int] | None = None
) -> DataFrame:
    """Append changes to a feed as its next commit, and return the stored rows. Version 0 is the initial load."""
    commit_columns = {
        "_commit_version": lit(feed.version() + 2).cast("bigint"),
        "_commit_timestamp": current_timestamp(),
    }
    version = feed.append(changes.withColumns(commit_columns), notes=metadata).version
    return feed.read_appended(version - 1, version)


def record_changes(dimension: Table, feed: Table) -> None:
    """Append to `feed` the changes made to `dimension` since the last recorded version."""
    latest_commit = dimension.commit()
    if (
        recorded_version := feed.note(latest_commit.progress_note, 0)
    ) < latest_commit.version:
        changes = change_set(
            dimension.read(recorded_version), dimension.read(latest_commit.version)
        )
        commit_change_set(
            changes, feed, {latest_commit.progress_note: latest_commit.version}
        )


def merge_changes(feed: DataFrame, dimension: Table) -> Commit:
    """Merge each user's latest change into the dimension, recording insert, update and delete counts.

    The table tracks `last_version` per user, and changes at or below that version are skipped.
    """
    existing = dimension.read()
    if "last_version" not in existing.columns:
        existing = existing.withColumn("last_version", lit(None).cast("bigint"))
    existing_versions = existing.select(
        "user_id", "last_version", lit(True).alias("is_known")
    )
    joined = latest_states(get_changed_states(feed)).join(
        existing_versions, "user_id", "left"
    )
    pending_changes = materialize(
        joined.filter(coalesce(col("version") > col("last_version"), lit(True)))
    )

    is_known = col("is_known").isNotNull()
    is_deleted = col("is_deleted")
    counts = pending_changes.agg(
        count_if(~is_known & ~is_deleted).alias("inserted"),
        count_if(is_known & ~is_deleted).alias("updated"),
        count_if(is_known & is_deleted).alias("deleted"),
    )
    upserts = pending_changes.filter(~is_deleted).select(
        "user_id", *USER_ATTRIBUTES, col("version").alias("last_version")
    )
    merged = existing.join(pending_changes, "user_id", "left_anti").unionByName(upserts)
    return dimension.replace(merged, "MERGE", figures=counts.first().asDict())


def users_change_set(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Compare the dimension with its reload, and store the differences as one commit of the change feed."""
    changes = change_set(
        read_table(spark, data_dir, "dim_users"),
        read_table(spark, data_dir, "users_reload"),
    )
    feed = Warehouse(spark, warehouse).table("bronze", "user_changes")
    return commit_change_set(changes, feed).select(*changes.columns)


def users_merge_changes(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Merge the change feed into the stored dimension, and return the result."""
    dimension = Warehouse(spark, warehouse).seeded("bronze", "dim_users", data_dir)
    merge_changes(read_table(spark, data_dir, "user_changes"), dimension)
    return dimension.read()
