"""Tests for the bronze-to-silver stream across runs and for the batch jobs that write silver."""

from __future__ import annotations

from collections.abc import Callable

import pytest
from pyspark.sql.functions import col, lit, struct, udf

from clickstrata.catalog.views import create_schema, publish_table
from clickstrata.columns import USER_ATTRIBUTES
from clickstrata.definitions import definition
from clickstrata.silver.batch import merge_backlog, refresh_user_attributes
from clickstrata.silver.cleanse import cleanse, cleanse_delivery, read_dedup_state
from clickstrata.silver.compaction import compact_days
from clickstrata.silver.quality import split_by_rules
from clickstrata.silver.table import (
    ENRICHED_EVENT_COLUMNS,
    silver_table,
    with_masked_attributes,
)
from clickstrata.silver.versions import silver_versioned_rollback
from clickstrata.sources.datasets import read_table
from clickstrata.sources.tables import Table
from clickstrata.streaming.deliveries import MicroBatch
from tests.support import (
    assert_files_in_key_order,
    assert_same_rows,
    time_at,
    make_bronze_event,
    crash_before_commit,
    event,
    frame,
    metered,
    run_sql,
    session_settings,
    collect_sorted_tuples,
    user,
    write_data,
)


@pytest.fixture
def silver(warehouse) -> Table:
    return silver_table(warehouse)


@pytest.fixture
def arrive(spark, warehouse, silver) -> Callable[..., None]:
    """Return a function that appends rows to bronze and then runs the cleansing stream."""

    def append_and_cleanse(*rows: dict) -> None:
        bronze = warehouse.table("bronze", "events")
        bronze.append(frame(spark, "bronze_events", rows))
        cleanse(bronze, frame(spark, "dim_users", [user()]), silver)

    return append_and_cleanse


def test_watermark_and_dedup_state_persist_across_runs_until_ids_expire(arrive, silver):
    arrive(make_bronze_event("a", 10))
    arrive(
        make_bronze_event("late", 5, 1),
        make_bronze_event("a", 11, 1),
        make_bronze_event("b", 20, 1),
    )
    assert collect_sorted_tuples(read_dedup_state(silver), "event_id") == [("b",)]
    arrive(make_bronze_event("a", 16, 2), make_bronze_event("b", 16, 2))
    expected = [
        ("a", time_at(minutes=10)),
        ("a", time_at(minutes=16)),
        ("b", time_at(minutes=20)),
    ]
    assert (
        collect_sorted_tuples(silver.read(), "event_id", "event_timestamp") == expected
    )


def test_quality_rules_apply_after_deduplication(arrive, silver):
    arrive(
        make_bronze_event("a", 0, quantity="-5"),
        make_bronze_event("a", 1),
        make_bronze_event("b", None),
        make_bronze_event("", 0),
    )
    assert collect_sorted_tuples(silver.read(), "event_id") == [("",)]
    counts = silver.commit().figures["rules"]
    assert [name for name, count in counts.items() if count["failed"]] == [
        "valid_quantity",
        "valid_event_timestamp",
    ]
    assert [count["passed"] + count["failed"] for count in counts.values()] == [3] * 6


def test_silver_rows_preserve_lineage_and_mask_user_attributes(arrive, silver):
    arrive(make_bronze_event("a", 0), make_bronze_event("b", 0, user_id="stranger"))
    assert collect_sorted_tuples(
        silver.read().filter("processing_timestamp IS NOT NULL"),
        "_source_file",
        *USER_ATTRIBUTES,
    ) == [
        ("file_0", None, None, None, None),
        ("file_0", "A***", "an***@shop.example", "****-****-****-1234", "10.XXX.XXX.3"),
    ]


def test_incremental_runs_with_crash_match_single_run(
    spark, warehouse, silver, awkward_dir
):
    backlog = read_table(spark, awkward_dir, "bronze_events")
    users = read_table(spark, awkward_dir, "dim_users")
    bronze = warehouse.table("bronze", "events")
    ingested_at = col("_ingested_at")
    bronze.append(backlog.filter(ingested_at < time_at(minutes=10)))
    cleanse(bronze, users, silver)
    bronze.append(
        backlog.filter(ingested_at.between(time_at(minutes=10), time_at(minutes=20)))
    )
    with crash_before_commit(silver):
        cleanse(bronze, users, silver)
    bronze.append(backlog.filter(ingested_at > time_at(minutes=20)))
    cleanse(bronze, users, silver)

    expected = run_sql(definition("silver/cleansed_events"), awkward_dir)
    assert_same_rows(silver.read().select(*ENRICHED_EVENT_COLUMNS), expected)


def test_backlog_merge_is_append_only_and_idempotent(spark, silver):
    silver.append(frame(spark, "silver_events", [event(event_id="old")] * 2))
    existing_files = set(silver.read().inputFiles())
    backlog = frame(
        spark,
        "bronze_events",
        [
            make_bronze_event("old", 9000),
            make_bronze_event("new", 0),
            make_bronze_event("new", 1),
        ],
    )
    with crash_before_commit(silver):
        merge_backlog(backlog, silver)
    for _ in range(2):
        merge_backlog(backlog, silver)
    assert collect_sorted_tuples(silver.read(), "event_id") == [
        ("new",),
        ("old",),
        ("old",),
    ]
    assert existing_files < set(silver.read().inputFiles())


def test_refresh_updates_only_rows_whose_masked_attributes_differ(
    spark, arrive, silver
):
    arrive(make_bronze_event("a", 0), make_bronze_event("b", 0, user_id="newcomer"))
    reloaded_users = frame(
        spark, "dim_users", [user(full_name="Abe"), user("newcomer", full_name="Zoe")]
    )
    assert collect_sorted_tuples(
        refresh_user_attributes(silver, reloaded_users), "event_id", "full_name"
    ) == [("b", "Z***")]
    assert collect_sorted_tuples(silver.read(), "event_id", "full_name") == [
        ("a", "A***"),
        ("b", "Z***"),
    ]
    assert refresh_user_attributes(silver, reloaded_users).isEmpty()


@pytest.mark.parametrize(("broadcast_limit", "shuffles"), [("8k", 0), ("-1", 1)])
def test_refresh_from_large_dimension_shuffles_events_at_most_once(
    spark, tmp_path, broadcast_limit, shuffles
):
    user_ids = [f"u{i}" for i in range(2000)]
    data_dir = write_data(
        tmp_path / "data",
        silver_events=[event(user_id=user_id) for user_id in user_ids * 20],
        dim_users=[user(user_id) for user_id in user_ids],
        users_reload=[user(user_id) for user_id in user_ids[3:]],
    )
    events = read_table(spark, data_dir, "silver_events")
    reloaded_users = read_table(spark, data_dir, "users_reload")
    silver = Table(spark, str(tmp_path / "silver"))
    silver.replace(
        with_masked_attributes(events, read_table(spark, data_dir, "dim_users"))
    )
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ), metered(spark) as row_counts:
        assert (
            len(collect_sorted_tuples(refresh_user_attributes(silver, reloaded_users)))
            == 3 * 20
        )
    assert row_counts["shuffled"] // events.count() == shuffles


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "reload",
    [
        [
            user("same"),
            user("mixed"),
            user("hot", email=None),
            user("new"),
            user("", full_name=""),
            user(None),
        ],
        [user("same"), user("same"), user("mixed"), user("mixed", full_name="Zoe")],
        [],
    ],
    ids=["nulls", "repeated ids", "no users"],
)
def test_refresh_matches_full_recompute_on_edge_cases(spark, silver, reload):
    user_ids = ["same", "mixed", "gone", "new", "unknown", "", None, *["hot"] * 200]
    events = frame(
        spark, "silver_events", [event(user_id=user_id) for user_id in user_ids]
    )
    users = frame(
        spark,
        "dim_users",
        [user(user_id) for user_id in ("same", "mixed", "gone", "", "hot")],
    )
    silver.append(with_masked_attributes(events, users))
    extra_events = frame(
        spark, "silver_events", [event(user_id="mixed"), event(user_id=None)]
    )
    silver.append(extra_events.withColumn("full_name", lit("X***")))

    stored_events = silver.read()
    reloaded_users = frame(spark, "users_reload", reload)
    attributes = struct(*USER_ATTRIBUTES)
    expected = with_masked_attributes(
        stored_events.withColumn("before", attributes).drop(*USER_ATTRIBUTES),
        reloaded_users,
    )
    changed_events = refresh_user_attributes(silver, reloaded_users)
    assert_same_rows(
        changed_events, expected.filter(col("before") != attributes).drop("before")
    )
    assert_same_rows(silver.read(), expected.select(*stored_events.columns))


@pytest.mark.usefixtures("as_if_large")
def test_refresh_rewrites_only_stale_partitions_and_returns_only_new_changes(
    spark, warehouse, silver
):
    def refresh(**full_names: str) -> list[tuple]:
        user_rows = [
            user(user_id, full_name=full_names.get(user_id, "Ann")) for user_id in "abc"
        ]
        return collect_sorted_tuples(
            refresh_user_attributes(silver, frame(spark, "users_reload", user_rows)),
            "user_id",
            "full_name",
        )

    events = [
        event(time=time_at(days=day), user_id=user_id)
        for day, user_id in enumerate("abc")
    ]
    enriched_events = with_masked_attributes(
        frame(spark, "silver_events", events),
        frame(spark, "dim_users", map(user, "abc")),
    )
    silver.append(enriched_events.limit(0))
    assert refresh() == [] and silver.version() == 0
    silver.append(enriched_events)
    unchanged_files = silver.read(days=["2025-01-03"]).inputFiles()

    assert refresh(a="Zoe") == [("a", "Z***")]
    assert refresh(a="Zoe", b="Bo") == [("b", "B***")]
    assert refresh(a="Zoe", b="Bo") == [] and silver.version() == 3
    assert silver.read(days=["2025-01-03"]).inputFiles() == unchanged_files
    create_schema(warehouse, "refreshed")
    publish_table(silver, "refreshed", "events")
    assert (
        spark.table("refreshed.events").columns
        == silver.read().columns
        == enriched_events.columns
    )


def test_union_of_accepted_and_quarantined_rows_matches_input(
    spark, warehouse, awkward_dir
):
    bronze = read_table(spark, awkward_dir, "bronze_events")
    accepted = warehouse.table("silver", "accepted")
    quarantine = warehouse.table("silver", "quarantine")
    split_by_rules(bronze, accepted, quarantine)
    assert_same_rows(
        accepted.read().union(quarantine.read().drop("failed_rules")), bronze
    )


def test_rollback_without_target_adds_no_version(spark, tmp_path):
    data_dir = write_data(tmp_path, silver_events=[event(time=time_at(seconds=1))])
    assert collect_sorted_tuples(
        silver_versioned_rollback(spark, data_dir), "operation_name"
    ) == [("APPEND",)]


def test_micro_batch_is_evaluated_once(spark, silver):
    read_count = spark.sparkContext.accumulator(0)
    counting_udf = udf(lambda text: read_count.add(1) or text, useArrow=False)
    events = frame(
        spark, "bronze_events", [make_bronze_event("a", 0), make_bronze_event("b", 1)]
    )
    batch = MicroBatch(events.withColumn("event_id", counting_udf("event_id")), 0)
    cleanse_delivery(batch, silver, frame(spark, "dim_users", [user()]))
    assert read_count.value == silver.read().count() == 2


@pytest.mark.usefixtures("as_if_large")
def test_silver_files_are_in_key_order(spark, silver, awkward_dir):
    silver.append(read_table(spark, awkward_dir, "silver_events"))
    assert_files_in_key_order(silver, "user_id", "event_timestamp")


def test_compaction_rewrites_only_fragmented_partitions_and_is_idempotent(
    spark, silver
):
    for run in range(3):
        timestamps = (
            [time_at(seconds=second) for second in range(40)]
            + [time_at(days=1)] * (run < 2)
            + [time_at(days=2)]
        )
        processed_at = time_at(days=3 + run)
        rows = [
            event(
                time=ts, user_id=f"u{ts.second % 7}", processing_timestamp=processed_at
            )
            for ts in timestamps
        ]
        silver.append(frame(spark, "silver_events", rows))
    unchanged_files = silver.read(days=["2025-01-02"]).inputFiles()
    bytes_by_day = dict(
        collect_sorted_tuples(compact_days(silver), "event_date", "bytes_before")
    )
    with crash_before_commit(silver):
        compact_days(silver, min_runs=3)

    report = compact_days(
        silver, min_runs=3, target_bytes=bytes_by_day[time_at(days=2).date()]
    )
    metric_columns = (
        "row_count",
        "run_count",
        "is_compacted",
        "files_before",
        "files_after",
    )
    assert collect_sorted_tuples(report, *metric_columns) == [
        (2, 2, False, 2, 2),
        (3, 3, True, 3, 1),
        (120, 3, True, 3, 2),
    ]
    assert_same_rows(silver.read(), silver.read(2))
    assert_files_in_key_order(silver, "user_id", "event_timestamp")
    assert (
        silver.read(days=["2025-01-02"]).inputFiles() == unchanged_files
        and silver.read_appended(2, 3).isEmpty()
    )
    assert (
        compact_days(silver, min_runs=3).filter("is_compacted").isEmpty()
        and silver.version() == 3
    )
