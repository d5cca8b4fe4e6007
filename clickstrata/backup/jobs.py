"""Jobs that verify, sync and restore the silver table's backup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when, zeroifnull

from clickstrata.backup.backup_set import BackupSet
from clickstrata.functions.events import event_date, revenue
from clickstrata.functions.money import sum_or_zero
from clickstrata.operators.days import collect_distinct_days, filter_by_days
from clickstrata.operators.multiset import (
    COPIES,
    summarize_changes,
    counted,
    signed_difference,
    consolidate_counts,
    data_columns,
)
from clickstrata.silver.table import SILVER_TABLE
from clickstrata.sources.scratch import materialize
from clickstrata.sources.warehouse import Warehouse


def compare_by_day(source: DataFrame, backup: DataFrame) -> DataFrame:
    """Compare two event tables row by row and count the backup's missing and extra rows per day.

    Days with matching checksums are skipped, so only rows from mismatched days are shuffled.
    """
    diff = signed_difference(counted(source), counted(backup))
    by_day = summarize_changes(diff, event_date()).drop("checksum")
    daily_summary = materialize(
        by_day.toDF("event_date", "source_rows", "backup_rows", "is_balanced")
    )
    source_count = col("source_rows")
    backup_count = col("backup_rows")
    mismatched_days = collect_distinct_days(
        daily_summary.filter(
            ~col("is_balanced") & (source_count > 0) & (backup_count > 0)
        ),
        "event_date",
    )
    extra_rows = consolidate_counts(
        filter_by_days(diff, "event_timestamp", mismatched_days)
    ).filter(col(COPIES) < 0)
    extra_by_day = extra_rows.groupBy(event_date()).agg(
        F.sum(-col(COPIES)).alias("surplus")
    )
    comparison = daily_summary.join(extra_by_day, "event_date", "left")

    extra_count = when(source_count == 0, backup_count).otherwise(zeroifnull("surplus"))
    status = (
        when(source_count != backup_count, "count_differs")
        .when(extra_count > 0, "content_differs")
        .otherwise("ok")
    )
    return comparison.select(
        "event_date",
        source_count,
        backup_count,
        (source_count - backup_count + extra_count).alias("missing_rows"),
        extra_count.alias("extra_rows"),
        status.alias("status"),
    )


def compare_daily_totals(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return daily row counts and revenue for two snapshots of an event table."""
    side_filters = {"before": col(COPIES) > 0, "after": col(COPIES) < 0}
    by_day = signed_difference(counted(before), counted(after)).groupBy(event_date())
    return by_day.agg(
        *[
            count_if(condition).alias(f"rows_{side}")
            for side, condition in side_filters.items()
        ],
        *[
            sum_or_zero(when(condition, revenue())).alias(f"revenue_{side}")
            for side, condition in side_filters.items()
        ],
    )


def get_or_seed_backups(warehouse: Warehouse, data_dir: str) -> BackupSet:
    """Return the warehouse's backups, seeding silver and its backup from `data_dir` if they are missing."""
    warehouse.seeded("silver", SILVER_TABLE, data_dir)
    warehouse.seeded("backup", SILVER_TABLE, data_dir, "silver_backup")
    return BackupSet(warehouse)


def backup_verify_content(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Report which days differ between silver and its backup, even when their row counts match."""
    backup = get_or_seed_backups(Warehouse(spark, warehouse), data_dir).backups[
        SILVER_TABLE
    ]
    return compare_by_day(backup.source.read(), backup.entries())


def backup_sync_changes(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Sync the stale silver backup and return the inserts and deletes that were written."""
    backup = get_or_seed_backups(Warehouse(spark, warehouse), data_dir).backups[
        SILVER_TABLE
    ]
    stale_version = backup.ledger.version()
    backup.sync()
    changes = backup.changes_since(stale_version)
    change_type = when(col(COPIES) > 0, "insert").otherwise("delete")
    return changes.select(
        *data_columns(changes),
        change_type.alias("change_type"),
        F.abs(COPIES).alias("copies"),
    )


def backup_restore(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Restore every table that has a backup and return silver's daily totals before and after the restore."""
    backups = get_or_seed_backups(Warehouse(spark, warehouse), data_dir)
    silver = backups.backups[SILVER_TABLE].source
    columns = ("event_timestamp", "quantity", "unit_price")
    before = silver.read().select(*columns)
    backups.restore()
    return compare_daily_totals(before, silver.read().select(*columns))
