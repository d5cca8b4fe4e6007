"""Erasure of deleted users' events from every table that contains them.

Erasure commits new table versions. Older versions still contain the rows until their files are purged, as planned
by `clickstrata.catalog.versions.plan_retention`. Lagging streams also skip the erased rows, so the pipeline cannot
reintroduce a deleted user.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from clickstrata.bronze.schema import BRONZE_TABLE
from clickstrata.operators.multiset import COPIES, counted
from clickstrata.plans.parallel import run_concurrently
from clickstrata.silver.table import SILVER_TABLE
from clickstrata.sources.datasets import read_table
from clickstrata.sources.scratch import materialize
from clickstrata.sources.tables import Table
from clickstrata.sources.tombstones import delete_keys
from clickstrata.sources.warehouse import Warehouse
from clickstrata.users.states import get_changed_states, latest_states

_DERIVED_SCHEMAS = ("silver", "gold", "backup")


def deleted_users(change_feed: DataFrame) -> DataFrame:
    """Return the users whose latest change is a delete, with the deletion timestamp."""
    deleted = latest_states(get_changed_states(change_feed)).filter("is_deleted")
    return deleted.select("user_id", col("changed_at").alias("deleted_at"))


def erase_users(
    users: DataFrame,
    tables: Mapping[str, Table],
    audit_log: Table,
    derived: Sequence[Table] = (),
) -> DataFrame:
    """Delete the users' rows by rewriting the affected data. Return `<label>_rows` (deleted) and `rows_left` per user.

    Row counts are appended to `audit_log` before deletion, so a retry after an interrupted run still reports
    the rows that were already deleted. `derived` tables are rewritten but not counted.
    """
    users = materialize(users)

    def group_rows_by_user() -> GroupedData:
        labelled = [
            counted(table.read()).select("user_id", COPIES, lit(label).alias("label"))
            for label, table in tables.items()
        ]
        return reduce(DataFrame.union, labelled).groupBy("user_id")

    counts = [
        F.sum(when(col("label") == label, col(COPIES))).alias(f"{label}_rows")
        for label in tables
    ]
    matched_counts = (
        group_rows_by_user().agg(*counts).join(users, "user_id", "left_semi")
    )
    audit_log.append(users.join(matched_counts, "user_id", "left").fillna(0))
    run_concurrently(
        audit_log.spark,
        lambda table: delete_keys(table, users.select("user_id")),
        [*tables.values(), *derived],
    )

    audit_entries = (
        audit_log.read().join(users, users.columns, "left_semi").groupBy(*users.columns)
    )
    deleted_counts = audit_entries.agg(
        *[F.max(f"{label}_rows").alias(f"{label}_rows") for label in tables]
    )
    remaining_counts = (
        group_rows_by_user()
        .agg(count("*").alias("rows_left"))
        .join(users, "user_id", "left_semi")
    )
    return deleted_counts.join(remaining_counts, "user_id", "left").fillna(0)


def user_erasure(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Propagate deletes from the change feed to bronze, silver, the backup and all derived tables."""
    store = Warehouse(spark, warehouse)
    tables = {
        "bronze": store.seeded("bronze", BRONZE_TABLE, data_dir),
        "silver": store.seeded("silver", SILVER_TABLE, data_dir),
        "backup": store.seeded("backup", SILVER_TABLE, data_dir, "silver_backup"),
    }
    users = deleted_users(read_table(spark, data_dir, "user_changes"))
    table_names = [
        (schema, name)
        for schema, name in store.table_names()
        if schema in _DERIVED_SCHEMAS
    ]
    candidates = [
        store.table(schema, name)
        for schema, name in table_names
        if name != SILVER_TABLE
    ]
    derived = [table for table in candidates if "user_id" in table.read().columns]
    return erase_users(users, tables, store.table("privacy", "erasures"), derived)
