"""Tests that streaming jobs match batch results regardless of micro-batch boundaries or crashes."""

from __future__ import annotations

import random
from collections.abc import Callable
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from clickstrata.definitions import definition
from clickstrata.medallion.chain import Medallion
from clickstrata.silver.table import ENRICHED_EVENT_COLUMNS
from clickstrata.sources.datasets import read_table
from clickstrata.sources.landing import stream_landing_folder
from clickstrata.sources.tables import Table
from clickstrata.streaming.abandoned_carts import (
    cart_alerts_table,
    standing_alerts,
    watch_carts,
)
from clickstrata.streaming.bursts import burst_alerts_table, watch_bursts
from clickstrata.streaming.gold_upsert import (
    current_user_metrics,
    live_user_metrics_table,
    maintain_user_metrics,
    stream_gold_upsert,
)
from clickstrata.streaming.landing_monitor import monitor_landing, monitor_table
from clickstrata.streaming.live_events import live_events_table, maintain_live_events
from clickstrata.streaming.product_windows import (
    current_windows,
    maintain_product_windows,
    product_windows_table,
)
from clickstrata.streaming.users_replica import (
    current_replica,
    maintain_replica,
    replica_table,
)
from clickstrata.streaming.view_cart_pairs import maintain_pairs, pairs_table
from clickstrata.streaming.visits import current_visits, maintain_visits, visits_table
from tests.support import (
    assert_same_rows,
    time_at,
    change,
    crash_after_commit,
    crash_before_commit,
    event,
    make_event_line,
    frame,
    write_landing_file,
    run_sql,
    collect_sorted_tuples,
    user,
)

# Maps each SQL definition to its (source dataset, target table factory, streaming job, result reader).
STREAMS = {
    "gold/daily_user_metrics": (
        "silver_events",
        live_user_metrics_table,
        maintain_user_metrics,
        current_user_metrics,
    ),
    "streaming/abandoned_carts": (
        "silver_events",
        cart_alerts_table,
        watch_carts,
        standing_alerts,
    ),
    "streaming/bursts": ("silver_events", burst_alerts_table, watch_bursts, Table.read),
    "streaming/product_windows": (
        "silver_events",
        product_windows_table,
        maintain_product_windows,
        current_windows,
    ),
    "streaming/visits": (
        "silver_events",
        visits_table,
        maintain_visits,
        current_visits,
    ),
    "streaming/view_cart_pairs": (
        "silver_events",
        pairs_table,
        maintain_pairs,
        Table.read,
    ),
    "streaming/file_health": (
        "landing_lines",
        monitor_table,
        monitor_landing,
        Table.read,
    ),
}


def run_shuffled_batches(
    source_file: str,
    input_dir: Path,
    target: Table,
    job: Callable[[DataFrame, Table], object],
) -> None:
    """Run the job on three shuffled batches, crashing after the first commits and before the second commits."""
    rows = pq.read_table(source_file)
    spark = target.spark
    shuffled_indices = random.Random(3).sample(range(len(rows)), len(rows))
    stream_df = spark.readStream.schema(spark.read.parquet(source_file).schema).parquet(
        str(input_dir)
    )

    pq.write_table(rows.take(shuffled_indices[0::3]), input_dir / "0.parquet")
    with crash_after_commit(target):
        job(stream_df, target)
    pq.write_table(rows.take(shuffled_indices[1::3]), input_dir / "1.parquet")
    with crash_before_commit(target):
        job(stream_df, target)
    pq.write_table(rows.take(shuffled_indices[2::3]), input_dir / "2.parquet")
    job(stream_df, target)


def run_batches(
    target: Table, job: Callable[[Table, Table], object], *batches: list[dict]
) -> None:
    """Append each batch of silver rows to a source table, running the job after each append."""
    source = target.companion("source")
    for rows in batches:
        source.append(frame(target.spark, "silver_events", rows))
        job(source, target)


@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_batch_result_despite_shuffled_input_and_crashes(
    warehouse, landing, awkward_dir, name
):
    source, get_table, job, read_result = STREAMS[name]
    run_shuffled_batches(
        f"{awkward_dir}/{source}.parquet", landing, get_table(warehouse), job
    )
    assert_same_rows(
        read_result(get_table(warehouse)), run_sql(definition(name), awkward_dir)
    )


def test_replica_handles_out_of_order_changes(spark, warehouse, landing, awkward_dir):
    replica = replica_table(warehouse, read_table(spark, awkward_dir, "dim_users"))
    run_shuffled_batches(
        f"{awkward_dir}/user_changes.parquet", landing, replica, maintain_replica
    )
    assert_same_rows(
        current_replica(replica),
        run_sql(definition("streaming/users_replica"), awkward_dir),
    )


def test_restarted_job_processes_only_new_files(
    spark, warehouse, awkward_dir, tmp_path
):
    rows = pq.read_table(f"{awkward_dir}/silver_events.parquet")
    input_dir = tmp_path / "silver_events.parquet"
    input_dir.mkdir()
    for batch_id, batch in enumerate([rows[:500], rows[500:]]):
        pq.write_table(batch, input_dir / f"{batch_id}.parquet")
        metrics_df = stream_gold_upsert(spark, str(tmp_path), warehouse.root)
    assert_same_rows(
        metrics_df, run_sql(definition("gold/daily_user_metrics"), awkward_dir)
    )
    assert live_user_metrics_table(warehouse).version() == 1


def test_cart_alerts_fire_once_based_on_global_event_time(warehouse):
    alerts = cart_alerts_table(warehouse)
    run_batches(
        alerts,
        watch_carts,
        [event("cart"), event(time=time_at(hours=24), user_id="other")],
    )
    assert alerts.read().isEmpty()
    run_batches(
        alerts,
        watch_carts,
        [event(time=time_at(days=5), user_id="other")],
        [
            event("cart"),
            event("purchase", time_at(hours=24)),
            event("cart", product_id="late"),
        ],
        [event("purchase"), event("cart", product_id="late", quantity=2)],
        [event("cart", product_id="late")],
    )
    expected = [
        ("late", "alert", 10),
        ("late", "correction", 20),
        ("p", "alert", 10),
        ("p", "retraction", 10),
    ]
    assert (
        collect_sorted_tuples(alerts.read(), "product_id", "entry", "cart_value")
        == expected
    )
    assert collect_sorted_tuples(
        standing_alerts(alerts), "product_id", "cart_value"
    ) == [("late", 20)]


def test_single_row_batch_rewrites_only_one_replica_file(spark, warehouse):
    replica = replica_table(
        warehouse, frame(spark, "dim_users", [user(f"u{i}") for i in range(200)])
    )
    original_files = set(replica.read().inputFiles())
    change_feed = warehouse.table("bronze", "user_changes")
    change_feed.append(frame(spark, "user_changes", [change("delete", 1, "u7")]))
    maintain_replica(change_feed, replica)
    assert (
        len(original_files) > 20
        and len(original_files - set(replica.read().inputFiles())) == 1
    )
    assert (
        collect_sorted_tuples(replica.read().filter("is_deleted"), "user_id")
        == [("u7",)]
        and replica.read().count() == 200
    )


@pytest.mark.parametrize("files_per_run", [1, 2])
def test_live_events_are_independent_of_files_per_run(
    spark, warehouse, landing, files_per_run
):
    live_table = live_events_table(warehouse)
    users_df = frame(spark, "dim_users", [user()])
    for run, events in enumerate(
        [[("a", 10)], [("the longer line", 21), ("a", 14)], [("a", 17)]]
    ):
        for part in range(files_per_run):
            write_landing_file(
                landing / f"{run}_{part}.json",
                *[make_event_line(*event) for event in events[part::files_per_run]],
            )
        maintain_live_events(
            stream_landing_folder(spark, str(landing)), users_df, live_table
        )
    assert collect_sorted_tuples(
        live_table.read().filter("event_id = 'a'"), "event_timestamp"
    ) == [(time_at(minutes=10),), (time_at(minutes=17),)]


def test_detects_burst_across_midnight_and_batch_boundaries(warehouse):
    alerts = burst_alerts_table(warehouse)
    run_batches(
        alerts,
        watch_bursts,
        [event(time=time_at(seconds=1))] * 5,
        [event(time=time_at(seconds=-58))] * 5,
    )
    assert collect_sorted_tuples(
        alerts.read(), "first_burst_time", "burst_rows", "peak_load"
    ) == [(time_at(seconds=1), 5, 10)]


def test_late_event_merges_visits_spanning_multiple_days(warehouse):
    visits = visits_table(warehouse)
    long_visit_events = [
        event(time=time_at(minutes=minute)) for minute in range(60, 6001, 30)
    ]
    run_batches(
        visits,
        maintain_visits,
        [event(), *long_visit_events],
        [event(time=time_at(minutes=30))],
    )
    assert collect_sorted_tuples(
        visits.read(), "visit_start", "visit_end", "event_count"
    ) == [(time_at(), time_at(minutes=6000), 201)]


def test_silver_keeps_same_events_as_native_spark_watermark(spark, warehouse, landing):
    pipeline = Medallion(warehouse)
    live_table = live_events_table(warehouse)
    users_df = frame(spark, "dim_users", [user()])
    batches = [
        [("a", 10), ("a", 10), ("old", -99)],
        [("late", 5), ("a", 11), ("b", 30)],
        [("a", 26), ("b", 26), ("old", 27)],
    ]
    for batch_id, batch in enumerate(batches):
        write_landing_file(
            landing / f"{batch_id}.json",
            *[make_event_line(event_id, minute) for event_id, minute in batch],
            "not JSON",
        )
        pipeline.run(str(landing), users_df)
        maintain_live_events(
            stream_landing_folder(spark, str(landing)), users_df, live_table
        )
    assert live_table.read().count() == 5
    assert_same_rows(
        *(
            table.read().select(*ENRICHED_EVENT_COLUMNS)
            for table in (live_table, pipeline.silver)
        )
    )


def test_live_events_keep_deduplication_state_on_batch_replay(
    spark, warehouse, landing
):
    live_table = live_events_table(warehouse)
    users_df = frame(spark, "dim_users", [user()])
    lines_df = stream_landing_folder(spark, str(landing))
    write_landing_file(landing / "1.json", make_event_line("a"))
    with crash_after_commit(live_table):
        maintain_live_events(lines_df, users_df, live_table)
    write_landing_file(landing / "2.json", make_event_line("a"), make_event_line("b"))
    maintain_live_events(lines_df, users_df, live_table)
    assert collect_sorted_tuples(live_table.read(), "event_id") == [("a",), ("b",)]
