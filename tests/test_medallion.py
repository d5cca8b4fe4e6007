"""End-to-end tests for the medallion pipeline, from landing folder to gold, including failure recovery."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from clickstrata.backup.backup_set import BackupSet
from clickstrata.bronze.ingest import ingest_landing_folder
from clickstrata.catalog.scans import scan_report
from clickstrata.catalog.views import describe_tables
from clickstrata.definitions import definition
from clickstrata.gold.channels import channel_metrics
from clickstrata.medallion.chain import Medallion, medallion_daily_runs
from clickstrata.medallion.recovery import (
    replay_quarantine_to_gold,
    restore_and_catch_up,
)
from clickstrata.medallion.reload import reload_users
from clickstrata.privacy.erasure import user_erasure
from clickstrata.silver.batch import silver_batch_rebuild, silver_merge_backlog
from clickstrata.silver.cleanse import cleanse
from clickstrata.silver.quality import quarantine_table, silver_quarantine
from clickstrata.sources.datasets import read_table
from clickstrata.sources.landing import stream_landing_folder
from clickstrata.streaming import deliveries
from tests.support import (
    assert_same_rows,
    time_at,
    change,
    crash_after_commit,
    crash_before_commit,
    make_event_line,
    frame,
    write_landing_file,
    run_sql,
    collect_sorted_tuples,
    user,
)


@pytest.fixture
def users(spark) -> DataFrame:
    return frame(spark, "dim_users", [user()])


def assert_silver_and_gold_match(pipeline: Medallion, event_ids: str) -> None:
    """Assert that silver has exactly these events, once each, and both gold tables match a full recompute."""
    assert collect_sorted_tuples(pipeline.silver.read(), "event_id") == list(
        zip(event_ids)
    )
    for gold in (pipeline.user_days, pipeline.product_days):
        assert_same_rows(
            gold.metrics(), gold.definition.metrics(pipeline.silver.read())
        )


def test_failed_stage_blocks_downstream_stages_until_next_run(
    warehouse, landing, users
):
    pipeline = Medallion(warehouse, bronze="raw", silver="clean", gold="served")
    write_landing_file(landing / "1.json", make_event_line("a"), make_event_line("a"))
    with crash_before_commit(pipeline.silver):
        pipeline.run(str(landing), users)
    assert warehouse.table_names() == [("raw", "bronze_events")]

    write_landing_file(
        landing / "2.json", make_event_line("a"), make_event_line("b", device="phone")
    )
    with crash_before_commit(pipeline.product_days.table):
        pipeline.run(str(landing), users)
    for _ in range(2):
        pipeline.run(str(landing), users)

    assert collect_sorted_tuples(pipeline.silver.read(), "event_id", "device") == [
        ("a", None),
        ("b", "phone"),
    ]
    for gold in (pipeline.user_days, pipeline.product_days):
        assert collect_sorted_tuples(gold.metrics(), "view_count", "total_revenue") == [
            (2, 20)
        ]


def test_interrupted_multi_commit_ingest_reaches_silver_as_one_batch(
    spark, warehouse, landing, users, monkeypatch
):
    monkeypatch.setattr(deliveries, "VERSIONS_PER_DELIVERY", 1)
    pipeline = Medallion(warehouse)
    per_file_stream = stream_landing_folder(spark, str(landing), delivery_bytes=1)
    write_landing_file(
        landing / "1.json", make_event_line("a", 0), make_event_line("b", 60)
    )
    write_landing_file(
        landing / "2.json", make_event_line("c", 0), make_event_line("d", 60)
    )
    with crash_after_commit(pipeline.bronze):
        pipeline.run_on_lines(per_file_stream, users)
    pipeline.run_on_lines(per_file_stream, users)
    assert (pipeline.bronze.version(), pipeline.silver.version()) == (1, 0)
    assert_silver_and_gold_match(pipeline, "abcd")


def test_daily_runs_resume_after_crash_and_ingest_new_lines(
    spark, warehouse, awkward_dir
):
    pipeline = Medallion(warehouse)
    archive = read_table(spark, awkward_dir, "landing_lines")
    with crash_before_commit(pipeline.silver):
        pipeline.run_by_day(
            archive.filter(archive.landed_at < time_at(days=2)),
            read_table(spark, awkward_dir, "dim_users"),
        )
    expected = run_sql(
        definition("medallion/product_metrics_after_daily_runs"), awkward_dir
    )
    assert_same_rows(medallion_daily_runs(spark, awkward_dir, warehouse.root), expected)
    assert pipeline.bronze.version() == 2


def test_pipeline_reprocesses_missing_events_after_restore(warehouse, landing, users):
    pipeline = Medallion(warehouse)
    backups = BackupSet(warehouse)
    write_landing_file(landing / "1.json", make_event_line("a"))
    pipeline.run(str(landing), users)
    backups.create()
    write_landing_file(
        landing / "2.json",
        make_event_line("a"),
        make_event_line("b", 1),
        make_event_line("c", 60),
    )
    pipeline.run(str(landing), users)

    backups.restore()
    assert collect_sorted_tuples(pipeline.user_days.metrics(), "total_events") == [(1,)]
    pipeline.run(str(landing), users)
    assert collect_sorted_tuples(pipeline.silver.read(), "event_id") == [
        ("a",),
        ("b",),
        ("c",),
    ]
    assert collect_sorted_tuples(pipeline.user_days.metrics(), "total_events") == [(3,)]


def test_ingest_and_cleanse_run_continuously(warehouse, landing, users):
    pipeline = Medallion(warehouse)
    write_landing_file(landing / "1.json", make_event_line("a"))
    pipeline.run(str(landing), users)
    streams = [
        ingest_landing_folder(str(landing), pipeline.bronze, continuous=True),
        cleanse(pipeline.bronze, users, pipeline.silver, continuous=True),
    ]
    try:
        write_landing_file(
            landing / ".incomplete",
            make_event_line("a"),
            make_event_line("b", device="phone"),
        )
        (landing / ".incomplete").rename(landing / "2.json")
        for stream in streams:
            stream.processAllAvailable()
    finally:
        for stream in streams:
            stream.stop()
    assert collect_sorted_tuples(pipeline.silver.read(), "event_id", "device") == [
        ("a", None),
        ("b", "phone"),
    ]


def test_interrupted_user_reload_resumes_and_records_changes_once(
    spark, warehouse, landing, users
):
    pipeline = Medallion(warehouse)
    change_feed = warehouse.table("bronze", "user_changes")
    reload_users(users, warehouse)
    write_landing_file(landing / "1.json", make_event_line("a"))
    pipeline.run(str(landing), users)

    updated_users = frame(spark, "dim_users", [user(full_name="Zoe")])
    for failing_table in (change_feed, pipeline.silver):
        with crash_before_commit(failing_table):
            reload_users(updated_users, warehouse)
    reload_users(updated_users, warehouse)
    assert collect_sorted_tuples(
        change_feed.read(), "_commit_version", "full_name"
    ) == [(1, "Ann Lee"), (1, "Zoe")]
    assert collect_sorted_tuples(pipeline.silver.read(), "full_name") == [("Z***",)]
    assert collect_sorted_tuples(spark.table("published.dim_users"), "full_name") == [
        ("Z***",)
    ]


def test_restore_recovers_lost_tables_and_dedup_state_of_invalid_rows(
    warehouse, landing, users, tmp_path
):
    pipeline = Medallion(warehouse)
    backups = BackupSet(warehouse)
    write_landing_file(
        landing / "1.json", make_event_line("a"), make_event_line("x", quantity="0")
    )
    pipeline.run(str(landing), users)
    backups.create()
    write_landing_file(
        landing / "2.json", make_event_line("x", 1), make_event_line("b", 1)
    )
    pipeline.run(str(landing), users)

    for schema in ("silver", "gold"):
        Path(warehouse.root, schema).rename(tmp_path / f"{schema} out of reach")
    with crash_before_commit(pipeline.user_days.table):
        restore_and_catch_up(pipeline, backups, users)
    assert collect_sorted_tuples(
        restore_and_catch_up(pipeline, backups, users),
        "restored_events",
        "redone_events",
    ) == [(1, 1)]
    pipeline.run(str(landing), users)
    assert_silver_and_gold_match(pipeline, "ab")


@pytest.mark.parametrize("job", [silver_batch_rebuild, silver_merge_backlog])
def test_pipeline_resumes_after_batch_job_without_duplicates(
    spark, warehouse, landing, users, job
):
    pipeline = Medallion(warehouse)
    warehouse.table("bronze", "dim_users").append(users)
    write_landing_file(landing / "1.json", make_event_line("a"))
    pipeline.run(str(landing), users)
    write_landing_file(landing / "2.json", make_event_line("b", 1))
    ingest_landing_folder(str(landing), pipeline.bronze)

    job(spark, warehouse.root, warehouse.root)
    write_landing_file(
        landing / "3.json",
        make_event_line("a"),
        make_event_line("b", 1),
        make_event_line("c", 2),
    )
    pipeline.run(str(landing), users)
    assert_silver_and_gold_match(pipeline, "abc")
    assert collect_sorted_tuples(pipeline.silver.read(), "full_name") == [("A***",)] * 3


@pytest.mark.parametrize("layer", ["silver", "gold"])
def test_pipeline_reprocesses_rolled_back_data(warehouse, landing, users, layer):
    pipeline = Medallion(warehouse)
    for day, event_id in enumerate("ab"):
        write_landing_file(
            landing / f"{day}.json", make_event_line(event_id, day * 1440)
        )
        pipeline.run(str(landing), users)
    (pipeline.silver if layer == "silver" else pipeline.user_days.table).roll_back(0)
    pipeline.run(str(landing), users)
    assert_silver_and_gold_match(pipeline, "ab")


def test_pipeline_does_not_reintroduce_erased_user_data(
    spark, warehouse, landing, users
):
    pipeline = Medallion(warehouse)
    backups = BackupSet(warehouse)
    write_landing_file(
        landing / "1.json", make_event_line("a"), make_event_line("x", user_id="gone")
    )
    pipeline.run(str(landing), users)
    backups.create()
    write_landing_file(
        landing / "2.json",
        make_event_line("b", 1),
        make_event_line("y", 1, user_id="gone"),
    )
    ingest_landing_folder(str(landing), pipeline.bronze)

    warehouse.table("bronze", "user_changes").append(
        frame(spark, "user_changes", [change("delete", 1, "gone")])
    )
    assert collect_sorted_tuples(
        user_erasure(spark, warehouse.root, warehouse.root), "bronze_rows", "rows_left"
    ) == [(2, 0)]
    pipeline.run(str(landing), users)
    backups.sync()
    assert_silver_and_gold_match(pipeline, "ab")
    ledgers = [
        backups.backups[name].ledger
        for name in ("silver_events", "gold_daily_user_metrics")
    ]
    assert all(
        table.read().filter("user_id = 'gone'").isEmpty()
        for table in (pipeline.bronze, *ledgers)
    )

    write_landing_file(landing / "3.json", make_event_line("c", 2, user_id="gone"))
    pipeline.run(str(landing), users)
    assert_silver_and_gold_match(pipeline, "abc")


def test_interrupted_quarantine_replay_is_idempotent_and_leaves_only_rejected_rows(
    spark, warehouse, landing, users
):
    pipeline = Medallion(warehouse)
    quarantine = quarantine_table(warehouse)
    raw_events = [
        ("a", 0, "10"),
        ("b", 3, "$1,5"),
        ("b", 2, "2,5"),
        ("a", 0, "$1"),
        ("x", 0, "$ 1"),
    ]
    write_landing_file(
        landing / "1.json",
        *[
            make_event_line(event_id, minute, unit_price=price)
            for event_id, minute, price in raw_events
        ],
    )
    pipeline.run(str(landing), users)
    silver_quarantine(spark, warehouse.root, warehouse.root)
    with crash_before_commit(quarantine):
        replay_quarantine_to_gold(pipeline, quarantine, users)
    replay_quarantine_to_gold(pipeline, quarantine, users)

    versions = pipeline.silver.version(), quarantine.version()
    outcomes = replay_quarantine_to_gold(pipeline, quarantine, users)
    assert collect_sorted_tuples(outcomes, "failed_rules", "outcome") == [
        ("valid_unit_price", "rejected")
    ]
    assert versions == (pipeline.silver.version(), quarantine.version())
    assert collect_sorted_tuples(quarantine.read(), "unit_price") == [("$ 1",)]
    write_landing_file(landing / "2.json", make_event_line("b", 2))
    pipeline.run(str(landing), users)
    assert_silver_and_gold_match(pipeline, "ab")
    assert collect_sorted_tuples(pipeline.silver.read(), "unit_price", "full_name") == [
        (2.5, "A***"),
        (10, "A***"),
    ]


def test_published_tables_refresh_each_run_with_new_columns_and_masked_pii(
    spark, warehouse, landing, users
):
    pipeline = Medallion(warehouse, "raw", "clean", "served", publishes=True)
    warehouse.table("raw", "dim_users").append(users)
    write_landing_file(landing / "1.json", make_event_line("a"))
    pipeline.run(str(landing), users)
    # Synthetic email addresses that simulate PII leaked by a client.
    write_landing_file(
        landing / "2.json",
        make_event_line("b", 1440, email="ann@shop.example", EMAIL="bob@shop.example"),
    )
    for _ in range(2):
        pipeline.run(str(landing), users)
        table_details = describe_tables(spark, pipeline.published_names(), ["quality"])
        assert [row[1::2] for row in table_details.collect()] == [
            (2, None),
            (1, None),
            (2, "silver"),
            *[(2, "gold")] * 2,
        ]

    masked = [(None, None), ("an***@shop.example", '{"EMAIL":"bo***@shop.example"}')]
    assert (
        collect_sorted_tuples(
            spark.table("raw.bronze_clickstream_events"), "email", "_rescued_data"
        )
        == masked
    )
    assert (
        collect_sorted_tuples(
            spark.table("clean.silver_clickstream"), "sent_email", "_rescued_data"
        )
        == masked
    )
    assert collect_sorted_tuples(spark.table("raw.dim_users"), "full_name") == [
        ("A***",)
    ]
    single_day_query = (
        "SELECT * FROM served.gold_daily_user_metrics WHERE event_date = '2025-01-02';"
    )
    assert collect_sorted_tuples(
        scan_report(spark, {"day": single_day_query}),
        "result_rows",
        "files_read",
        "files_pruned",
    ) == [(1, 1, 1)]


def test_channel_metrics_use_labels_from_all_duplicates_and_ignore_malformed_fields(
    warehouse, landing, users
):
    pipeline = Medallion(warehouse)
    first_line = make_event_line(
        "a",
        Device="x",
        device=7,
        campaign={"name": "spring"},
        tags=["new", "new", 1, ["deep"]],
    )
    malformed_line = make_event_line("b", campaign=["name"], tags="sale")
    write_landing_file(
        landing / "1.json",
        first_line,
        make_event_line("a", Device="x", tags=[""]),
        malformed_line,
    )
    pipeline.run(str(landing), users)
    channels = channel_metrics(pipeline.silver.read(), pipeline.bronze.read())
    metrics = collect_sorted_tuples(
        channels, "channel_kind", "channel_value", "event_count"
    )
    labels_by_kind = {
        "campaign": [None, "spring"],
        "device": [None, "7"],
        "tag": [None, "", "new"],
    }
    assert metrics == [
        (kind, label, 1) for kind, labels in labels_by_kind.items() for label in labels
    ]
