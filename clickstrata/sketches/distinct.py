"""Approximate distinct counts using theta sketches.

A theta sketch keeps the k smallest hashes. It is exact up to k values and merges without further loss of
accuracy. Unlike Spark's HyperLogLog sketch, it gives the same estimate regardless of row order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    lit,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    trunc,
    when,
    xxhash64,
)

from clickstrata.functions.events import event_date, is_event_type
from clickstrata.sources.datasets import read_table
from clickstrata.sources.warehouse import Warehouse

# Precision is log2(k). The relative standard error is 1 / sqrt(k): 1.1% for reach and 0.8% for audiences.
REACH_PRECISION = 13
AUDIENCE_PRECISION = 14


def distinct_sketch(value: Column, precision: int) -> Column:
    """Aggregate non-null values into a theta sketch, hashing them first because the sketch skips empty strings."""
    return theta_sketch_agg(when(value.isNotNull(), xxhash64(value)), precision)


def product_reach(silver: DataFrame) -> DataFrame:
    """Count events and estimate distinct users and sessions per day and product."""
    return silver.groupBy(event_date(), "product_id").agg(
        count("*").alias("event_count"),
        theta_sketch_estimate(distinct_sketch(col("user_id"), REACH_PRECISION)).alias(
            "approx_users"
        ),
        theta_sketch_estimate(
            distinct_sketch(col("session_id"), REACH_PRECISION)
        ).alias("approx_sessions"),
    )


def daily_summaries(silver: DataFrame) -> DataFrame:
    """Return one row per day with its event count and sketches of users and buyers, each at most 128 KB."""
    return silver.groupBy(event_date()).agg(
        count("*").alias("event_count"),
        distinct_sketch(col("user_id"), AUDIENCE_PRECISION).alias("users"),
        distinct_sketch(
            when(is_event_type("purchase"), col("user_id")), AUDIENCE_PRECISION
        ).alias("buyers"),
    )


def period_audiences(summaries: DataFrame) -> DataFrame:
    """Estimate distinct users and buyers per day, week, month and over all time, using only `daily_summaries`."""
    starts = {
        "day": col("event_date"),
        "week": trunc("event_date", "week"),
        "month": trunc("event_date", "month"),
        "all": lit(None).cast("date"),
    }
    periods = [
        struct(lit(grain).alias("period_kind"), start.alias("start"))
        for grain, start in starts.items()
    ]
    by_period = summaries.select("*", inline(array(*periods))).groupBy(
        "period_kind", "start"
    )
    return by_period.agg(
        coalesce("start", F.min("event_date")).alias("period_start"),
        F.sum("event_count").alias("event_count"),
        *[
            theta_sketch_estimate(
                theta_union_agg(sketch_column, AUDIENCE_PRECISION)
            ).alias(f"approx_{sketch_column}")
            for sketch_column in ("users", "buyers")
        ],
    ).drop("start")


def approx_product_daily_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each product's daily reach, as a cheaper alternative to the gold table's two exact distinct counts."""
    return product_reach(read_table(spark, data_dir, "silver_events"))


def approx_period_audience(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Store daily sketches and roll them up into longer periods without rescanning events."""
    summaries = Warehouse(spark, warehouse).table("gold", "daily_audience")
    summaries.replace(daily_summaries(read_table(spark, data_dir, "silver_events")))
    return period_audiences(summaries.read())
