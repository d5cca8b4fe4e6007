"""Tests that published PII is masked and that erasure removes all of a user's data."""

from __future__ import annotations

from pathlib import Path

from clickstrata.backup.ledger import Backup
from clickstrata.columns import USER_ATTRIBUTES
from clickstrata.definitions import definition
from clickstrata.functions.masks import mask_rescued_data
from clickstrata.privacy.erasure import deleted_users, erase_users, user_erasure
from clickstrata.privacy.publish import (
    current_export_path,
    export_events,
    publish_users,
    read_export,
)
from clickstrata.silver.table import silver_table
from tests.support import (
    assert_same_rows,
    time_at,
    change,
    crash_before_commit,
    event,
    frame,
    run_sql,
    collect_sorted_tuples,
    user,
)


def test_republishing_replaces_table_and_registers_mask_functions(spark, warehouse):
    for user_id in ("former", "current"):
        publish_users(
            frame(spark, "dim_users", [user(user_id)]), warehouse, "for_readers"
        )
    published = spark.sql(
        "SELECT user_id, email, for_readers.mask_user_id(user_id) FROM for_readers.dim_users"
    )
    assert collect_sorted_tuples(published) == [
        ("current", "an***@shop.example", "USR_***nt")
    ]


def test_export_masks_pii_and_replaces_previous_export(spark, tmp_path):
    user_row = user("USR_4711")
    for day in (0, 1):
        events = frame(
            spark,
            "silver_events",
            [event(time=time_at(days=day, microseconds=1), user_id="USR_4711")],
        )
        export_events(events, frame(spark, "dim_users", [user_row]), str(tmp_path))

    (export_file,) = Path(current_export_path(spark, str(tmp_path))).glob("*/*.json")
    assert export_file.parent.name == "event_date=2025-01-02"
    assert not any(
        user_row[column] in export_file.read_text()
        for column in ("user_id", *USER_ATTRIBUTES)
    )
    assert collect_sorted_tuples(
        read_export(spark, str(tmp_path)), "event_timestamp"
    ) == [(time_at(days=1, microseconds=1),)]


def test_mask_rescued_data_preserves_other_content(spark):
    # Synthetic PII leaks, plus an intentionally truncated JSON line.
    nested_prefix = '{"a":' + "[" * 500 + "]" * 500
    expected = {
        nested_prefix
        + ',"email":"ann@shop.example"}': nested_prefix
        + ',"email":"an***@shop.example"}',
        '{"EMAIL":"old@shop.example","EMAIL":"ann@shop.example","n":1.50}': '{"EMAIL":"an***@shop.example","n":1.50}',
        '{"e\\u006dail":"no at sign","ip_address":4}': '{"email":"***","ip_address":4}',
        '{ "note" : "email" }': '{ "note" : "email" }',
        '{"email":"cut': '{"email":"cut',
        None: None,
    }
    bronze = frame(
        spark,
        "bronze_events",
        [{"id": text, "_rescued_data": text} for text in expected],
    )
    assert (
        dict(collect_sorted_tuples(mask_rescued_data(bronze), "id", "_rescued_data"))
        == expected
    )


def test_interrupted_erasure_resumes_and_preserves_other_rows(
    spark, warehouse, awkward_dir
):
    with crash_before_commit(warehouse.seeded("silver", "silver_events", awkward_dir)):
        user_erasure(spark, awkward_dir, warehouse.root)
    erased = user_erasure(spark, awkward_dir, warehouse.root)

    assert_same_rows(erased, run_sql(definition("privacy/erased_rows"), awkward_dir))
    for schema, name in [
        ("bronze", "bronze_events"),
        ("silver", "silver_events"),
        ("backup", "silver_events"),
    ]:
        before = warehouse.table(schema, name).read(0)
        after = warehouse.table(schema, name).read()
        assert_same_rows(
            after, before.join(erased, "user_id", "left_anti").select(*before.columns)
        )


def test_backup_sync_does_not_reintroduce_erased_rows(spark, warehouse):
    backup = Backup(silver_table(warehouse), warehouse.table("backup", "events"))
    backup.source.append(
        frame(
            spark, "silver_events", [event(user_id="gone"), event(time=time_at(days=1))]
        )
    )
    backup.sync()
    users_to_erase = deleted_users(
        frame(spark, "user_changes", [change("delete", 1, "gone")])
    )
    erase_users(
        users_to_erase,
        {"silver": backup.source, "backup": backup.ledger},
        warehouse.table("privacy", "erasures"),
    )
    backup.sync()
    assert collect_sorted_tuples(backup.ledger.read(), "user_id") == [("u",)]
