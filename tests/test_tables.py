"""Tests for versioned tables and scratch storage."""

from __future__ import annotations

from datetime import datetime, timezone
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, lit

from clickstrata.operators.rules import Rule
from clickstrata.plans.measure import measure
from clickstrata.sources.layout import Layout
from clickstrata.sources.scratch import CHECKPOINT_SETTING, materialize, releasing_steps
from clickstrata.sources.tables import Table
from tests.support import (
    time_at,
    crash_before_commit,
    event,
    frame,
    session_settings,
    collect_sorted_tuples,
    write_data,
)


@pytest.fixture
def table(warehouse) -> Table:
    return warehouse.table("main", "numbers")


@pytest.fixture
def by_day(spark, warehouse) -> Table:
    """A table partitioned by day, with events a and b one microsecond apart across midnight."""
    table = warehouse.table("main", "events", Layout(day_of="event_timestamp"))
    table.append(
        frame(
            spark,
            "silver_events",
            [event(time=time_at(microseconds=-1), event_id="a"), event(event_id="b")],
        )
    )
    return table


def test_rollback_adds_version_and_keeps_all_versions_readable(spark, table):
    table.append(spark.range(2))
    restore_time = datetime.now(timezone.utc)
    table.replace(table.read().select((col("id") + 10).alias("id")))
    table.roll_back(table.version_at(restore_time))

    assert [collect_sorted_tuples(table.read(version)) for version in range(3)] == [
        [(0,), (1,)],
        [(10,), (11,)],
        [(0,), (1,)],
    ]
    assert collect_sorted_tuples(table.history(), "version", "operation") == [
        (0, "APPEND"),
        (1, "OVERWRITE"),
        (2, "RESTORE"),
    ]


def test_missing_version_raises_lookup_error(spark, table):
    with pytest.raises(LookupError):
        table.read()
    table.append(spark.range(1))
    with pytest.raises(LookupError):
        table.read(1)
    with pytest.raises(LookupError):
        table.version_at(time_at())


def test_uncommitted_write_is_not_visible(spark, table):
    table.append(spark.range(2), notes={"progress": 1})
    with crash_before_commit(table):
        table.append(spark.range(5), notes={"progress": 2})
    assert (table.read().count(), table.note("progress")) == (2, 1)


def test_append_allows_new_columns_but_rejects_type_changes(spark, table):
    table.append(spark.range(1))
    table.append(spark.range(1, 2).withColumn("label", lit("new")))
    assert collect_sorted_tuples(table.read()) == [(0, None), (1, "new")]
    with pytest.raises(TypeError):
        table.append(spark.range(1).withColumn("label", lit(1)))


def test_rules_drop_or_count_violations_and_treat_null_as_failure(spark, table):
    rules = [
        Rule("positive", "nullifzero(id) > 0"),
        Rule("small", "id < 2", drops=False),
    ]
    commit = table.with_layout(Layout(["id"])).append(spark.range(5), rules=rules)
    assert commit.figures["rules"] == {
        "positive": {"passed": 4, "failed": 1},
        "small": {"passed": 2, "failed": 3},
    }
    assert table.read().count() == 4


def test_replace_days_leaves_other_partitions_unchanged(spark, by_day):
    other_day_files = by_day.read(days=["2024-12-31"]).inputFiles()
    by_day.replace_days(
        frame(spark, "silver_events", [event(event_id="c")]), ["2025-01-01"]
    )
    assert collect_sorted_tuples(by_day.read(), "event_id") == [("a",), ("c",)]
    assert by_day.read(days=["2024-12-31"]).inputFiles() == other_day_files


def test_timestamp_filter_prunes_files_regardless_of_session_timestamp_type(
    spark, by_day
):
    with session_settings(spark, {"spark.sql.parquet.outputTimestampType": "INT96"}):
        by_day.replace(by_day.read())
        assert spark.conf.get("spark.sql.parquet.outputTimestampType") == "INT96"
    metrics = measure(by_day.read().filter(col("event_timestamp") >= time_at()))
    assert (metrics.result_rows, metrics.files_read, metrics.files_pruned) == (1, 1, 1)


def test_update_rewrites_only_affected_files(by_day):
    other_day_files = by_day.read(days=["2024-12-31"]).inputFiles()
    for _ in range(2):
        by_day.update(
            lambda df: df.filter("event_id = 'b'"),
            lambda df: df.filter("event_id != 'b'"),
        )
    assert by_day.read().inputFiles() == other_day_files
    assert by_day.version() == 1


def test_compaction_preserves_rows_and_is_not_treated_as_append(spark, by_day):
    by_day.append(frame(spark, "silver_events", [event(event_id="c")]))
    assert by_day.compact() == ["2025-01-01"]
    assert collect_sorted_tuples(by_day.read()) == collect_sorted_tuples(by_day.read(1))
    assert len(by_day.read().inputFiles()) == 2
    assert collect_sorted_tuples(by_day.read_appended(0, 2), "event_id") == [("c",)]


def test_update_does_not_modify_seed_files(warehouse, tmp_path):
    data_dir = write_data(tmp_path / "data", silver_events=[event()])
    original_bytes = Path(data_dir, "silver_events.parquet").read_bytes()
    table = warehouse.seeded("silver", "silver_events", data_dir)
    table.update(lambda df: df, lambda df: df.limit(0))
    assert table.read().isEmpty()
    assert Path(data_dir, "silver_events.parquet").read_bytes() == original_bytes


def test_materialized_steps_stay_in_checkpoint_dir_until_released(spark):
    with releasing_steps():
        path = Path(urlparse(materialize(spark.range(3)).inputFiles()[0]).path)
        assert path.exists() and path.is_relative_to(spark.conf.get(CHECKPOINT_SETTING))
    assert not path.exists()
