"""Reports on the current state of stored tables: backup status and file pruning efficiency."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, max_by, when, zeroifnull

from clickstrata.bronze.reports import WATCHED_PRODUCTS
from clickstrata.catalog.records import CatalogRecords
from clickstrata.functions.money import rate


def backup_states(records: CatalogRecords) -> DataFrame:
    """Return each silver and gold table's backup row count, last sync time and number of commits since that sync."""
    join_keys = ["catalog_name", "table_name"]
    row_counts_df = (
        records.files_in_use().groupBy("table_id").agg(F.sum("row_count").alias("rows"))
    )
    last_sync_df = records.history.groupBy("table_id").agg(
        max_by("committed_at", "commit_version").alias("last_sync")
    )
    backups_df = (
        records.tables.filter(col("schema_name") == "backup")
        .groupBy(*join_keys)
        .agg(F.max("table_id").alias("table_id"))
        .join(row_counts_df, "table_id", "left")
        .join(last_sync_df, "table_id", "left")
        .select(*join_keys, zeroifnull("rows").alias("backup_rows"), "last_sync")
    )
    sources_df = records.tables.filter(col("schema_name").isin("silver", "gold")).join(
        backups_df, join_keys, "left"
    )
    status_df = sources_df.select(
        "table_id",
        "catalog_name",
        col("schema_name").alias("layer"),
        "table_name",
        col("backup_rows").isNotNull().alias("has_backup"),
        "backup_rows",
        "last_sync",
    )
    commits_behind = when(
        col("last_sync").isNotNull(), count_if(col("committed_at") > col("last_sync"))
    )
    return (
        status_df.join(records.history, "table_id", "left")
        .groupBy(*status_df.columns)
        .agg(commits_behind.alias("commits_behind"))
    )


def may_hold(min_value: Column, max_value: Column, values: Sequence[str]) -> Column:
    """Check whether a file's min/max range could contain any of the values. True if either bound is null."""
    stats_missing = min_value.isNull() | max_value.isNull()
    return reduce(
        or_,
        [lit(value).between(min_value, max_value) for value in values],
        stats_missing,
    )


def pruned_percent() -> Column:
    """Compute pruned_pct: `files_pruned` as a percentage of `files_read + files_pruned`, or 0 if there are no files."""
    pruned_ratio = rate(col("files_pruned"), col("files_read") + col("files_pruned"))
    return (pruned_ratio * 100).cast("decimal(5,2)").alias("pruned_pct")


def may_contain(
    records: CatalogRecords, product_ids: Sequence[str] = WATCHED_PRODUCTS
) -> DataFrame:
    """Return the files and bytes that a filter on `product_ids` would scan and prune in each table."""
    is_read = may_hold(col("min_product_id"), col("max_product_id"), product_ids)
    scans_df = (
        records.files_in_use()
        .groupBy("table_id")
        .agg(
            count_if(is_read).alias("files_read"),
            count_if(~is_read).alias("files_pruned"),
            F.sum(when(is_read, col("size_bytes"))).alias("bytes_scanned"),
            F.sum(when(~is_read, col("size_bytes"))).alias("bytes_pruned"),
        )
    )
    return (
        records.tables.select("table_id")
        .join(scans_df, "table_id", "left")
        .fillna(0)
        .select("*", pruned_percent())
    )


def backup_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List which tables are backed up, and how far each backup is behind."""
    return backup_states(CatalogRecords.read(spark, data_dir))


def scan_pruning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each table a filter on the watched products must scan."""
    return may_contain(CatalogRecords.read(spark, data_dir))
