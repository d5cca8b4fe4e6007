"""Tests for catalog reports on warehouses created by this library."""

from __future__ import annotations

import pytest

from clickstrata.backup.backup_set import BackupSet
from clickstrata.catalog.inventory import backup_list, scan_pruning_report
from clickstrata.catalog.versions import rollback_plan, table_version_history
from clickstrata.silver.table import silver_table
from tests.support import event, frame, collect_sorted_tuples


def test_reports_reflect_appends_backup_and_rollbacks(spark, warehouse):
    silver = silver_table(warehouse)
    silver.append(frame(spark, "silver_events", [event(product_id="PROD_10")]))
    BackupSet(warehouse).create()
    silver.append(frame(spark, "silver_events", [event(product_id="PROD_9")]))
    silver.roll_back(0)
    silver.roll_back(1)

    history_df = table_version_history(spark, warehouse.root).filter(
        "full_table_name = 'warehouse.silver.silver_events'"
    )
    version_stats = collect_sorted_tuples(
        history_df, "commit_version", "files_added", "files_removed", "live_rows"
    )
    assert version_stats == [(0, 1, 0, 1), (1, 1, 0, 2), (2, 0, 1, 1), (3, 1, 0, 2)]
    assert collect_sorted_tuples(
        backup_list(spark, warehouse.root), "backup_rows", "commits_behind"
    ) == [(1, 3)]
    assert collect_sorted_tuples(
        scan_pruning_report(spark, warehouse.root), "files_read", "files_pruned"
    ) == [(1, 0), (1, 1)]
    plans_df = rollback_plan(spark, warehouse.root).filter("target_kind = 'version'")
    assert collect_sorted_tuples(plans_df, "rows_dropped") == [(0,), (1,)]
    assert silver.version() == 3


def test_version_history_raises_without_catalog_records_or_tables(spark, tmp_path):
    with pytest.raises(LookupError):
        table_version_history(spark, str(tmp_path))
