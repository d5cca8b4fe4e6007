"""Physical plan checks for performance problems that small datasets would not reveal."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame

from clickstrata.analytics.products import weekly_cube
from clickstrata.bronze.reports import product_purchase_report
from clickstrata.gold.metrics import product_daily_metrics
from clickstrata.operators.days import filter_by_days
from clickstrata.operators.groups import top_n_per_group
from clickstrata.operators.skew import SALT
from clickstrata.silver.batch import deduplicate_events
from clickstrata.silver.table import with_masked_attributes
from clickstrata.sources.datasets import read_table
from tests.support import get_physical_plan


@pytest.fixture
def silver(spark, awkward_dir) -> DataFrame:
    return read_table(spark, awkward_dir, "silver_events")


def test_product_report_pushes_down_filters_and_prunes_columns(spark, awkward_dir):
    plan = get_physical_plan(product_purchase_report(spark, awkward_dir))
    assert (
        "In(product_id, [PROD_10,PROD_25,PROD_50])" in plan
        and "EqualTo(event_type,purchase)" in plan
    )
    assert re.search("ReadSchema: (.*)", plan)[1].count(":") == 5


def test_gold_scans_silver_once_and_pushes_down_date_filter(silver):
    plan = get_physical_plan(
        product_daily_metrics(filter_by_days(silver, "event_timestamp", ["2025-01-01"]))
    )
    (columns,) = re.findall("ReadSchema: (.*)", plan)
    assert "event_id" not in columns and "GreaterThanOrEqual(event_timestamp" in plan


def test_dedup_and_top_n_reduce_rows_before_shuffle(spark, awkward_dir, silver):
    assert "partial_min" in get_physical_plan(
        deduplicate_events(read_table(spark, awkward_dir, "bronze_events"))
    )
    assert "row_number(), 3, Partial" in get_physical_plan(
        top_n_per_group(silver, ["user_id"], ["event_id"], 3, "rank")
    )


def test_cube_aggregates_over_users_before_expand(silver):
    expand_inputs = re.findall(
        r"\) Expand\nInput \[\d+\]: (.*)", get_physical_plan(weekly_cube(silver))
    )
    assert expand_inputs and not any("user_id" in columns for columns in expand_inputs)


def test_small_dimension_uses_broadcast_join(spark, awkward_dir, silver):
    assert "BroadcastHashJoin" in get_physical_plan(
        with_masked_attributes(silver, read_table(spark, awkward_dir, "dim_users"))
    )


@pytest.mark.usefixtures("as_if_large")
def test_large_dimension_uses_salted_join(spark, awkward_dir, silver):
    plan = get_physical_plan(
        with_masked_attributes(silver, read_table(spark, awkward_dir, "dim_users"))
    )
    assert "Broadcast" not in plan and re.search(
        rf"hashpartitioning\(user_id#\d+, {SALT}", plan
    )
