"""Tests for writing and refreshing the gold tables."""

from __future__ import annotations

import re

import pytest

from clickstrata.gold.tables import (
    GOLD_DEFINITIONS,
    PRODUCT_METRICS,
    USER_METRICS,
    GoldTable,
)
from clickstrata.plans.measure import measure
from clickstrata.silver.table import silver_table
from clickstrata.sources.datasets import read_table
from tests.support import (
    assert_files_in_key_order,
    assert_same_rows,
    time_at,
    event,
    frame,
    get_physical_plan,
    collect_sorted_tuples,
)


def test_quality_rules_drop_null_keys_but_only_report_negative_revenue(
    spark, warehouse
):
    gold = GoldTable(USER_METRICS, warehouse)
    events = [
        event(),
        event(user_id=None),
        event(time=None),
        event(user_id="refunded", quantity=-1),
    ]
    commit = gold.recompute(frame(spark, "silver_events", events))
    assert list(commit.figures["rules"].values()) == [{"passed": 3, "failed": 1}] * 3
    processed_df = gold.table.read().filter("processed_at IS NOT NULL")
    assert collect_sorted_tuples(processed_df, "user_id", "total_revenue") == [
        ("refunded", -10),
        ("u", 10),
    ]


def test_refresh_rewrites_only_partitions_with_new_rows_and_is_idempotent(
    spark, warehouse
):
    gold = GoldTable(PRODUCT_METRICS, warehouse)
    initial_events = [event(), event(time=time_at(days=1))]
    gold.refresh(frame(spark, "silver_events", initial_events))
    unchanged_files = gold.table.read(days=["2025-01-02"]).inputFiles()

    silver_df = frame(
        spark,
        "silver_events",
        [*initial_events, event("purchase", processing_timestamp=time_at(days=9))],
    )
    for _ in range(2):
        gold.refresh(silver_df)
    assert_same_rows(gold.metrics(), PRODUCT_METRICS.metrics(silver_df))
    assert gold.table.read(days=["2025-01-02"]).inputFiles() == unchanged_files
    assert gold.table.version() == 1


@pytest.mark.parametrize(
    "definition", GOLD_DEFINITIONS, ids=lambda definition: definition.name
)
def test_silver_appends_and_rollbacks_propagate_to_gold(spark, warehouse, definition):
    silver = silver_table(warehouse)
    gold = GoldTable(definition, warehouse)

    def sync_and_verify_gold() -> None:
        gold.follow(silver)
        assert_same_rows(gold.metrics(), definition.metrics(silver.read()))

    silver.append(frame(spark, "silver_events", [event(), event(time=time_at(days=1))]))
    sync_and_verify_gold()
    silver.append(
        frame(spark, "silver_events", [event("purchase"), event(time=time_at(days=2))])
    )
    sync_and_verify_gold()
    silver.roll_back(0)
    sync_and_verify_gold()


@pytest.mark.usefixtures("as_if_large")
def test_gold_files_are_sorted_by_key_and_date_filter_prunes_partitions(
    spark, warehouse, awkward_dir
):
    gold = GoldTable(USER_METRICS, warehouse)
    gold.recompute(read_table(spark, awkward_dir, "silver_events"))
    gold.table.replace_days(gold.table.read(days=["2025-01-02"]), ["2025-01-02"])
    assert_files_in_key_order(gold.table, "user_id")

    single_day_df = gold.table.read().filter("event_date = '2025-01-01'")
    assert re.search(
        r"PartitionFilters: .*2025-01-01", get_physical_plan(single_day_df)
    )
    scan_metrics = measure(single_day_df)
    assert (
        scan_metrics.files_read
        == len(gold.table.read(days=["2025-01-01"]).inputFiles())
        and scan_metrics.files_pruned > 0
    )
