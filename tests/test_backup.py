"""Tests for creating, verifying, syncing, restoring and streaming backups."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, lit

from clickstrata.backup.backup_set import BackupSet
from clickstrata.backup.ledger import Backup, BackupMismatch, read_pruned_by_days
from clickstrata.catalog.inventory import backup_list
from clickstrata.operators.multiset import COPIES
from clickstrata.privacy.publish import register_reader_views
from clickstrata.silver.table import SILVER_TABLE, silver_table
from clickstrata.sources.tables import Table
from tests.support import (
    assert_same_rows,
    time_at,
    crash_before_commit,
    event,
    frame,
    metered,
    collect_sorted_tuples,
)


def events(spark, event_ids: str) -> DataFrame:
    return frame(
        spark, "silver_events", [event(event_id=event_id) for event_id in event_ids]
    )


def concat_event_ids(df: DataFrame) -> str:
    return "".join(event_id for (event_id,) in collect_sorted_tuples(df, "event_id"))


@pytest.fixture
def backups(spark, warehouse) -> BackupSet:
    """Return a BackupSet for a warehouse with silver events a, a and b, and no gold tables."""
    silver_table(warehouse).append(events(spark, "aab"))
    return BackupSet(warehouse)


@pytest.fixture
def backup(backups) -> Backup:
    return backups.backups[SILVER_TABLE]


def test_missing_sources_and_backups_are_reported_and_skipped(backups):
    assert list(backups.restore().values()) == ["no_backup"] * 3
    assert list(backups.create().values()) == ["created", "no_source", "no_source"]
    assert list(backups.create().values()) == ["skipped", "no_source", "no_source"]
    listing = collect_sorted_tuples(
        backups.listing(), "layer", "has_backup", "backup_rows"
    )
    assert listing == [
        ("gold", False, None),
        ("gold", False, None),
        ("silver", True, 3),
    ]


@pytest.mark.parametrize(
    ("ids", "dropped", "result"),
    [
        ("xyz", [], "ok"),
        ("ab", [], "rows_differ"),
        ("aab", ["quantity"], "schema_differs"),
        ("a", ["quantity"], "both_differ"),
    ],
)
def test_run_verifies_row_count_and_schema_then_syncs(
    spark, backups, backup, ids, dropped, result
):
    backups.create()
    backup.source.replace(events(spark, ids).drop(*dropped))
    report_df = backups.run().filter("layer = 'silver'")
    assert collect_sorted_tuples(
        report_df, "rows_before_sync", "verify_result", "rows_after_sync"
    ) == [(3, result, len(ids))]
    assert_same_rows(backup.rows(), backup.source.read())


def test_run_scans_unchanged_source_and_backup_once(spark, backups):
    backups.create()
    with metered(spark) as row_counts:
        backups.run()
    assert row_counts["read"] == 3 + 3


@pytest.mark.parametrize("step", [BackupSet.run, BackupSet.sync])
@pytest.mark.parametrize("is_by_day", [True, False])
def test_initial_backup_scans_source_and_backup_once(spark, warehouse, step, is_by_day):
    edge_case_rows = [
        {},
        {},
        event(user_id=None),
        event(event_id="", unit_price=float("nan")),
        event(time=time_at(days=1)),
    ]
    source = (
        silver_table(warehouse)
        if is_by_day
        else warehouse.table("silver", SILVER_TABLE)
    )
    source.append(
        frame(spark, "silver_events", edge_case_rows).withColumn(
            "sent.hash", array("quantity")
        )
    )
    backups = BackupSet(warehouse)
    with metered(spark) as row_counts:
        step(backups)
    assert row_counts["read"] == 5 + 5
    assert_same_rows(backups.backups[SILVER_TABLE].rows(), source.read())


@pytest.mark.parametrize("ids", ["", "aab"])
@pytest.mark.parametrize("columns", ["*", "event_id"])
def test_initial_run_reports_backup_row_count(spark, warehouse, ids, columns):
    warehouse.table("silver", SILVER_TABLE).append(events(spark, ids).select(columns))
    report_df = (
        BackupSet(warehouse)
        .run()
        .filter("layer = 'silver'")
        .drop("table_name", "layer", "previous_sync")
    )
    assert collect_sorted_tuples(report_df) == [
        ("created", len(ids), len(ids), "ok", len(ids))
    ]


@pytest.mark.parametrize(
    ("damage", "copied_rows"),
    [
        (lambda df: df.filter("event_id = 'a'"), 2),
        (lambda df: df.withColumn("quantity", lit(7)), 3),
    ],
    ids=["lost", "altered"],
)
def test_run_repairs_backup_corrupted_on_write(
    backups, backup, monkeypatch, damage, copied_rows
):
    original_replace = Table.replace
    # Simulate data corruption during the write.
    monkeypatch.setattr(
        Table,
        "replace",
        lambda table, df, *args, **kwargs: original_replace(
            table, damage(df), *args, **kwargs
        ),
    )
    report_df = backups.run().filter("layer = 'silver'")
    assert collect_sorted_tuples(
        report_df, "source_rows", "rows_before_sync", "rows_after_sync"
    ) == [(3, copied_rows, 3)]
    assert_same_rows(backup.rows(), backup.source.read())


def test_run_reads_appended_rows_only_to_compare_copy_and_verify(
    spark, backups, backup
):
    backups.create()
    backup.source.append(events(spark, "c").withColumn("device", lit("phone")))
    with metered(spark) as row_counts:
        report_df = backups.run().filter("layer = 'silver'")
    assert row_counts["read"] == (4 + 3) + 1 + 1
    assert collect_sorted_tuples(
        report_df, "rows_before_sync", "verify_result", "rows_after_sync"
    ) == [(3, "both_differ", 4)]
    assert_same_rows(backup.rows(), backup.source.read())


def test_sync_verification_reads_only_newly_written_rows(spark, backup):
    backup.sync()
    backup.source.replace(events(spark, "aac"))
    with metered(spark) as row_counts:
        backup.sync()
    assert row_counts["read"] == 2 * (3 + 3) + 2


@pytest.mark.parametrize(
    "damage",
    [lambda df: df.limit(0), lambda df: df.withColumn("quantity", lit(7))],
    ids=["lost", "altered"],
)
def test_sync_raises_on_corrupted_ledger_write(spark, backup, monkeypatch, damage):
    backup.sync()
    backup.source.replace(events(spark, "aac"))
    original_record = backup._record
    # Simulate data corruption during the write.
    monkeypatch.setattr(
        backup,
        "_record",
        lambda entries_df, synced: original_record(damage(entries_df), synced),
    )
    with pytest.raises(BackupMismatch):
        backup.sync()


@pytest.mark.parametrize("replaced", ["source", "ledger"])
def test_stale_comparison_is_ignored(spark, backup, replaced):
    backup.sync()
    comparison = backup.compare()
    getattr(backup, replaced).replace(events(spark, "x"))
    assert backup.source_row_count(comparison) + backup.row_count(comparison) == 3 + 1
    assert backup.sync(comparison) == backup.source.read().count()
    assert_same_rows(backup.rows(), backup.source.read())


def test_run_row_counts_handle_duplicates_nulls_deletes_and_empty_source(
    spark, backups, backup
):
    edge_case_rows = [
        {},
        {},
        event(user_id=None),
        event(event_id="", unit_price=float("nan")),
        event(event_timestamp=None),
    ]
    backups.create()
    previous_count = 3
    for rows in (edge_case_rows, edge_case_rows[1:], [], [], edge_case_rows):
        backup.source.replace(frame(spark, "silver_events", rows))
        report_df = backups.run().filter("layer = 'silver'")
        assert collect_sorted_tuples(
            report_df, "source_rows", "rows_before_sync", "rows_after_sync"
        ) == [(len(rows), previous_count, len(rows))]
        assert_same_rows(backup.rows(), backup.source.read())
        previous_count = len(rows)


def test_sync_is_incremental_and_preserves_earlier_versions(spark, backup):
    backup.sync()
    backup.source.append(events(spark, "acc").withColumn("device", lit("phone")))
    backup.source.update(
        lambda df: df.filter("event_id = 'b'"), lambda df: df.filter("event_id != 'b'")
    )
    with crash_before_commit(backup.ledger):
        backup.sync()
    assert concat_event_ids(backup.rows()) == "aab"

    for _ in range(2):
        backup.sync()
    assert backup.ledger.version() == 1
    assert collect_sorted_tuples(backup.changes_since(0), "event_id", COPIES) == [
        ("a", 1),
        ("b", -1),
        ("c", 2),
    ]
    assert_same_rows(backup.rows(), backup.source.read())
    assert concat_event_ids(backup.rows(0)) == "aab"


def test_sync_after_compaction_writes_no_rows(spark, backup):
    backup.source.append(events(spark, "c"))
    backup.sync()
    earlier_files = backup.ledger.read().inputFiles()
    backup.source.compact()
    assert backup.sync() == 4
    assert (
        backup.ledger.read().inputFiles() == earlier_files
        and backup.synced_version() == 2
    )


def test_deleted_rows_are_excluded_from_view_and_listing_with_partition_pruning(
    spark, warehouse, backup
):
    backup.source.append(
        frame(spark, "silver_events", [event(time=time_at(days=1), event_id="c")])
    )
    backup.sync()
    backup.source.update(
        lambda df: df.filter("event_id = 'b'"), lambda df: df.filter("event_id != 'b'")
    )
    backup.sync()

    register_reader_views(warehouse)
    assert concat_event_ids(spark.table("backup_silver_events")) == "aac"
    assert collect_sorted_tuples(backup_list(spark, warehouse.root), "backup_rows") == [
        (3,)
    ]
    assert (
        len(
            read_pruned_by_days(
                backup.ledger, backup.ledger.commit(), ["2025-01-01"]
            ).inputFiles()
        )
        == 2
    )


def test_sync_repairs_corrupted_backup(spark, backup):
    backup.sync()
    backup.ledger.replace(events(spark, "abx"))
    backup.sync()
    assert concat_event_ids(backup.rows()) == "aab"


def test_sync_and_restore_round_trip_edge_case_rows(warehouse, awkward_dir):
    source = warehouse.seeded("silver", SILVER_TABLE, awkward_dir)
    backup = Backup(
        source, warehouse.seeded("backup", SILVER_TABLE, awkward_dir, "silver_backup")
    )
    backup.sync()
    source.replace(source.read().limit(1).select("event_id"))
    backup.restore()
    assert_same_rows(source.read(), source.read(0))


def test_restore_recreates_missing_table_with_its_partitioning(
    backups, backup, tmp_path
):
    backups.create()
    Path(backup.source.path).rename(tmp_path / "out of reach")
    for _ in range(2):
        assert backups.restore(SILVER_TABLE) == {SILVER_TABLE: "restored"}
    assert concat_event_ids(backup.source.read(days=["2025-01-01"])) == "aab"
    assert backup.ledger.version() == 0


def test_streaming_backup_is_exactly_once_across_restarts_and_syncs(
    spark, backups, backup
):
    def stream_while_appending(event_ids: str) -> None:
        assert backups.start_streams() == {SILVER_TABLE: "started"}
        try:
            assert backups.start_streams() == {SILVER_TABLE: "already_active"}
            assert list(backups.stream_status()) == [SILVER_TABLE]
            backup.source.append(events(spark, event_ids))
            (query,) = spark.streams.active
            assert query.name == "backup_stream_silver_events"
            query.processAllAvailable()
        finally:
            assert backups.stop_streams() == [SILVER_TABLE]

    stream_while_appending("c")
    backup.source.append(events(spark, "d"))
    stream_while_appending("e")
    backup.source.append(events(spark, "f"))
    backup.source.compact()
    stream_while_appending("g")
    assert concat_event_ids(backup.rows()) == "aabcdefg"
    assert backups.stream_status() == {}
