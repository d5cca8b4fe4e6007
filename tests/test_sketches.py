"""Tests that compare sketch-based estimates with exact results."""

from __future__ import annotations

import math
import random
from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, length, lit, trunc, when

from clickstrata.definitions import expand_includes
from clickstrata.functions.events import event_date, is_event_type
from clickstrata.jobs import all_jobs
from clickstrata.sketches.distinct import (
    daily_summaries,
    period_audiences,
    product_reach,
)
from clickstrata.sketches.heavy_keys import find_heavy_hitters
from clickstrata.sketches.quantiles import ingest_delays, purchase_value_quantiles
from tests.support import (
    assert_same_rows,
    time_at,
    make_bronze_event,
    event,
    frame,
    run_sql,
    collect_sorted_tuples,
)

# Reference SQL for a subset of each job's columns. The small sample is within sketch capacity, so these match exactly.
EXACT_COLUMNS = {
    "approx_product_daily_reach": """
        SELECT event_date, product_id, count(DISTINCT user_id) AS approx_users,
               count(DISTINCT session_id) AS approx_sessions
        FROM (${gold/priced_events}) GROUP BY ALL""",
    "approx_period_audience": """
        SELECT period_kind, count(*) AS event_count, count(DISTINCT user_id) AS approx_users,
               count(DISTINCT user_id) FILTER (event_type = 'purchase') AS approx_buyers
        FROM (SELECT *, unnest(['day', 'week', 'month', 'all']) AS period_kind FROM silver_events)
        GROUP BY period_kind, date_trunc(replace(period_kind, 'all', 'millennium'), event_timestamp)""",
    "approx_purchase_value_quantiles": """
        SELECT product_id, count(*) AS purchase_count, quantile_disc(revenue, 0.5) AS p50, max(revenue) AS max_value
        FROM (${gold/priced_events}) WHERE event_type = 'purchase' AND revenue IS NOT NULL GROUP BY ALL""",
    "approx_ingest_delay": """
        SELECT _ingested_at, count(*) AS timed_rows, count(*) FILTER (event_timestamp > _ingested_at) AS future_rows
        FROM (${bronze/typed_events}) WHERE event_timestamp IS NOT NULL GROUP BY ALL""",
    "approx_heavy_keys": """
        SELECT column_name, key_value
        FROM (UNPIVOT bronze_events ON event_id, user_id, session_id, product_id INTO NAME column_name VALUE key_value)
        GROUP BY ALL HAVING count(*) >= 0.0075 * (SELECT count(*) FROM bronze_events)""",
}


@pytest.fixture
def crowd(spark) -> DataFrame:
    """Three days of events across month and week boundaries, with users beyond sketch capacity and empty/null IDs."""
    return spark.range(300_000).selectExpr(
        "TIMESTAMP '2024-11-30 23:59:59Z' + INTERVAL 24 HOURS * (id % 3) AS event_timestamp",
        "if(id < 9, 'rare', 'common') AS product_id",
        "if(id < 9, '', cast(id % 130003 AS string)) AS user_id",
        "if(id < 9, NULL, cast(id AS string)) AS session_id",
        "if(id % 3 > 0 AND id % 2 = 0, 'purchase', 'view') AS event_type",
    )


def assert_close_counts(approx_df: DataFrame, exact_df: DataFrame) -> None:
    """Assert that the last two columns match within 5% and all other columns match exactly."""
    for actual, expected in zip(
        collect_sorted_tuples(approx_df), collect_sorted_tuples(exact_df), strict=True
    ):
        assert actual[:-2] == expected[:-2]
        assert actual[-2:] == pytest.approx(expected[-2:], rel=0.05)


def is_near_rank(estimate: object, sorted_values: list, quantile: float) -> bool:
    """Return whether the estimate is an input value with a rank error of at most 0.5% for the quantile."""
    first_rank = bisect_left(sorted_values, estimate) + 1
    last_rank = bisect_right(sorted_values, estimate)
    min_rank = math.floor((quantile - 0.005) * len(sorted_values))
    max_rank = math.ceil((quantile + 0.005) * len(sorted_values))
    return max(first_rank, min_rank) <= min(last_rank, max_rank)


def test_product_reach_is_within_tolerance_and_ignores_duplicates(crowd):
    exact_df = crowd.groupBy(event_date(), "product_id").agg(
        F.count("*"), count_distinct("user_id"), count_distinct("session_id")
    )
    assert_close_counts(product_reach(crowd), exact_df)
    with_duplicates_df = product_reach(crowd.union(crowd).repartition(3))
    assert collect_sorted_tuples(
        with_duplicates_df.drop("event_count")
    ) == collect_sorted_tuples(product_reach(crowd).drop("event_count"))


def test_period_audiences_roll_up_from_compact_daily_sketches(crowd):
    summaries_df = daily_summaries(crowd)
    assert summaries_df.agg(F.max(length("users"))).first()[0] < 2**18
    period_starts = {
        "day": event_date(),
        "week": trunc(event_date(), "week"),
        "month": trunc(event_date(), "month"),
        "all": lit("2024-11-30").cast("date"),
    }
    periods_df = crowd.withColumns(period_starts).unpivot(
        ["user_id", "event_type"], list(period_starts), "kind", "start"
    )
    exact_df = periods_df.groupBy("kind", "start").agg(
        F.count("*"),
        count_distinct("user_id"),
        count_distinct(when(is_event_type("purchase"), col("user_id"))),
    )
    assert_close_counts(period_audiences(summaries_df), exact_df)


def test_purchase_quantiles_are_input_values_within_rank_tolerance(spark):
    rng = random.Random(1)
    prices = [float(int(rng.paretovariate(1) * 10)) for _ in range(20_000)]
    excluded_events = [
        event("purchase", product_id="unpriced", unit_price=math.inf),
        event("PURCHASE", unit_price=1e9),
    ]
    silver_df = frame(
        spark,
        "silver_events",
        [event("purchase", unit_price=price) for price in prices] + excluded_events,
    )

    ((_, count, min_value, *estimates, max_value),) = collect_sorted_tuples(
        purchase_value_quantiles(silver_df.repartition(4))
    )
    assert (count, min_value, max_value) == (len(prices), min(prices), max(prices))
    assert all(
        is_near_rank(value, sorted(prices), quantile)
        for value, quantile in zip(estimates, (0.5, 0.9, 0.99))
    )


def test_ingest_delays_round_down_and_skip_invalid_timestamps(spark):
    ingest_minute = 24 * 60
    regular_events = [
        make_bronze_event("e", ingest_minute - minutes) for minutes in range(-100, 5000)
    ]
    edge_cases = [
        make_bronze_event("e", None, 1),
        make_bronze_event("e", ingest_minute + 120.001, 2),
        make_bronze_event("e", None, 2),
    ]
    regular_stats, future_stats = collect_sorted_tuples(
        ingest_delays(
            frame(spark, "bronze_events", regular_events + edge_cases).repartition(4)
        )
    )

    assert future_stats == (time_at(days=1, hours=2), 1, 1, -1, -1, -1)
    assert regular_stats[:3] == (time_at(days=1), 5100, 100)
    delays = [60 * minutes for minutes in range(-100, 5000)]
    assert all(
        is_near_rank(value, delays, quantile)
        for value, quantile in zip(regular_stats[3:], (0.5, 0.95, 0.99))
    )


def test_finds_only_heavy_hitters_in_high_cardinality_columns(spark):
    key_expr = """CASE WHEN id % 100 = 0 THEN 'one percent' WHEN id % 250 = 1 THEN 'light' WHEN id % 10 = 2 THEN ''
                  WHEN id % 10 != 3 THEN cast(id AS string) END AS key"""
    df = spark.range(200_000).selectExpr(
        key_expr, "cast(id AS string) AS unique", "cast(NULL AS string) AS absent"
    )
    heavy_hitters_df = find_heavy_hitters(df, df.columns)
    assert collect_sorted_tuples(heavy_hitters_df.drop("approx_rows")) == [
        ("key", "", 200_000),
        ("key", "one percent", 200_000),
    ]
    assert [row[2] for row in collect_sorted_tuples(heavy_hitters_df)] == pytest.approx(
        [20_000, 2000], abs=1000
    )


@pytest.mark.parametrize("job", EXACT_COLUMNS)
def test_jobs_are_exact_on_small_sample_including_stored_sketches(
    spark, data_root, job
):
    expected = run_sql(expand_includes(EXACT_COLUMNS[job]), data_root / "sf0.01")
    assert_same_rows(
        all_jobs()[job](spark, str(data_root / "sf0.01")).select(
            *expected.column_names
        ),
        expected,
    )
