"""Tests for landing folder ingestion and the bronze rewrite and reporting jobs."""

from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction
from itertools import pairwise

import pytest

from clickstrata.bronze import schema
from clickstrata.bronze.ingest import ingest_landing_folder
from clickstrata.bronze.layout import bronze_clustered_rewrite
from clickstrata.bronze.reports import product_purchases, user_spend
from clickstrata.bronze.rescue import repair_table
from clickstrata.bronze.validation import query_validation_run
from clickstrata.columns import LINEAGE_COLUMNS, PAYLOAD_COLUMNS
from clickstrata.sources.datasets import read_table
from clickstrata.sources.tables import Table
from tests.support import (
    assert_same_rows,
    time_at,
    make_bronze_event,
    crash_before_commit,
    make_event_line,
    frame,
    write_landing_file,
    collect_dicts,
    collect_sorted_tuples,
    user,
    write_data,
)


@pytest.fixture
def bronze(warehouse) -> Table:
    return warehouse.table("bronze", schema.BRONZE_TABLE)


def test_files_are_ingested_exactly_once_despite_crash(bronze, landing):
    write_landing_file(landing / "first.json", make_event_line("a"), "", "  ")
    ingest_landing_folder(str(landing), bronze)
    write_landing_file(
        landing / "batch_2.json" / "part-0.json",
        make_event_line("b"),
        make_event_line("b"),
    )
    with crash_before_commit(bronze):
        ingest_landing_folder(str(landing), bronze)
    for _ in range(2):
        ingest_landing_folder(str(landing), bronze)

    rows = collect_sorted_tuples(
        bronze.read(), "event_id", "_source_file", "_ingested_at"
    )
    assert [
        (event_id, path.rpartition("landing/")[2]) for event_id, path, _ in rows
    ] == [
        ("a", "first.json"),
        *[("b", "batch_2.json/part-0.json")] * 2,
    ]
    assert rows[0][2] < rows[1][2] == rows[2][2]


def test_ingest_evolves_schema_and_rescues_nonconforming_data(bronze, landing):
    write_landing_file(landing / "1.json", make_event_line("a"))
    ingest_landing_folder(str(landing), bronze)
    write_landing_file(landing / "2.json", make_event_line("b", device="phone"))
    ingest_landing_folder(str(landing), bronze)
    # The second line is intentionally truncated.
    write_landing_file(
        landing / "3.json", make_event_line("c", Device=1.5), '{"event_id":"d'
    )
    ingest_landing_folder(str(landing), bronze)

    assert collect_sorted_tuples(
        bronze.read(), "event_id", "device", "_rescued_data"
    ) == [
        (None, None, '{"event_id":"d'),
        ("a", None, None),
        ("b", "phone", None),
        ("c", None, '{"Device":1.5}'),
    ]


def test_schema_evolution_has_no_column_limit(bronze, landing):
    write_landing_file(
        landing / "1.json",
        make_event_line("a", **{f"field_{index:04}": index for index in range(4100)}),
    )
    ingest_landing_folder(str(landing), bronze)
    assert collect_sorted_tuples(bronze.read(), "field_4099", "_rescued_data") == [
        ("4099", None)
    ]


def test_empty_landing_folder_creates_empty_table_with_retention_properties(
    bronze, landing
):
    ingest_landing_folder(str(landing), bronze)
    assert bronze.read().columns == [*PAYLOAD_COLUMNS, *LINEAGE_COLUMNS]
    assert (
        bronze.note("history_retention_days"),
        bronze.note("deleted_file_retention_days"),
    ) == (60, 14)


def test_ingest_starts_from_inferred_schema(
    spark, warehouse, bronze, landing, tmp_path
):
    line = {
        "source_file": "f",
        "line_no": 1,
        "landed_at": time_at(),
        "raw_line": make_event_line("a", coupon=None),
    }
    schema.landing_schema_inference(
        spark, write_data(tmp_path / "data", landing_lines=[line]), warehouse.root
    )
    ingest_landing_folder(str(landing), bronze)
    assert "coupon" in bronze.read().columns


def test_repair_preserves_rows_and_lineage_and_is_idempotent(warehouse, awkward_dir):
    bronze = warehouse.seeded("bronze", schema.BRONZE_TABLE, awkward_dir)
    repaired_count = repair_table(bronze).count()
    assert bronze.read().exceptAll(bronze.read(0)).count() == repaired_count > 0
    assert collect_sorted_tuples(
        bronze.read(), *LINEAGE_COLUMNS
    ) == collect_sorted_tuples(bronze.read(0), *LINEAGE_COLUMNS)
    assert repair_table(bronze).isEmpty()


def test_clustered_rewrite_preserves_rows_and_numbers_files_in_key_order(
    spark, warehouse, bronze, awkward_dir
):
    layout_rows = collect_sorted_tuples(
        bronze_clustered_rewrite(spark, awkward_dir, warehouse.root)
    )
    original_df = read_table(spark, awkward_dir, "bronze_events")
    assert_same_rows(bronze.read(), original_df)
    assert {row[:2]: row[2] for row in layout_rows} == Counter(
        collect_sorted_tuples(original_df, "product_id", "event_type")
    )

    file_ranges = [row[3:] for row in layout_rows]
    assert (
        file_ranges[0][0] == 1
        and file_ranges[-1][1] == bronze.companion("files").read().count() > 1
    )
    assert all(first <= last for first, last in file_ranges)
    assert all(
        first - previous_last in (0, 1)
        for (_, previous_last), (first, _) in pairwise(file_ranges)
    )


def test_hot_key_is_split_into_files_of_similar_size(
    spark, warehouse, bronze, tmp_path
):
    rows = [
        make_bronze_event(
            f"e{index}", 0, product_id="hot" if index % 4 else f"p{index}"
        )
        for index in range(1000)
    ]
    bronze_clustered_rewrite(
        spark, write_data(tmp_path / "data", bronze_events=rows), warehouse.root
    )
    row_counts = [
        count
        for (count,) in collect_sorted_tuples(
            bronze.companion("files").read(), "row_count"
        )
    ]
    assert len(row_counts) == 4 and max(row_counts) < 1.5 * min(row_counts)


def test_query_validation_reports_file_pruning_metrics(spark, warehouse, bronze):
    for product_id in ("PROD_1", "PROD_25", "PROD_7", "PROD_8"):
        rows = [
            make_bronze_event("e", 0, product_id=product_id, event_type="purchase")
        ] * 10
        bronze.append(frame(spark, "bronze_events", rows).coalesce(1))
    warehouse.table("bronze", "dim_users").append(
        frame(spark, "dim_users", [user()]).coalesce(1)
    )

    product_metrics, spend_metrics = collect_dicts(
        query_validation_run(spark, warehouse.root)
    )
    metric_names = (
        "files_read",
        "files_pruned",
        "pruned_pct",
        "rows_scanned",
        "disk_spill_bytes",
    )
    assert [product_metrics[name] for name in metric_names] == [1, 3, 75, 10, 0]
    assert [spend_metrics[name] for name in metric_names] == [5, 0, 0, 41, 0]
    assert (
        0 < product_metrics["bytes_scanned"] < spend_metrics["bytes_scanned"]
        and spend_metrics["seconds"] > 0
    )


def test_sums_and_means_are_exact_for_prices_of_any_magnitude(spark):
    rng = random.Random(1)
    price_groups = [
        ["1000000000.01", "5.06"],
        ["1e17", "5.10", "-1e17"],
        ["1E+300", " -0.005 ", "-1e300"],
        ["0", "-0.00"],
    ]
    price_groups += [
        ["0.005", "-1e-300"],
        ["0.0049999999999999999999999"],
        ["1.7e308"],
        ["+.5", "7.", "1e-999999999"],
    ]
    for _ in range(60):
        scale = rng.choice([0, 3, 30])
        price_groups.append(
            [
                f"{rng.randint(-(10**20), 10**20)}e{rng.randint(-scale, scale) - 18}"
                for _ in range(4)
            ]
        )
    rows = [
        make_bronze_event(
            "e",
            0,
            user_id=f"{key:02}",
            product_id=f"{key:02}",
            event_type="purchase",
            unit_price=price,
        )
        for key, prices in enumerate(price_groups)
        for price in prices
    ]

    def round_to_cents(amount: Fraction) -> float:
        return float(
            (1 if amount > 0 else -1)
            * Fraction(int(abs(amount) * 100 + Fraction(1, 2)), 100)
        )

    totals = [
        Fraction(sum(Fraction(price) for price in prices if float(price)))
        for prices in price_groups
    ]
    bronze_df = frame(spark, "bronze_events", rows)
    keys = [f"{key:02}" for key in range(len(price_groups))]
    users_df = frame(spark, "dim_users", map(user, keys))
    spend = collect_sorted_tuples(
        user_spend(bronze_df, users_df), "user_id", "total_user_events", "total_spend"
    )
    assert spend == [
        (key, len(prices), round_to_cents(total))
        for key, prices, total in zip(keys, price_groups, totals)
    ]
    means = collect_sorted_tuples(
        product_purchases(bronze_df, keys), "product_id", "total_qty", "avg_unit_price"
    )
    assert means == [
        (key, len(prices), round_to_cents(total / len(prices)))
        for key, prices, total in zip(keys, price_groups, totals)
    ]
