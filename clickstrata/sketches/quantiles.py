"""Approximate quantiles from mergeable summaries. Each is an actual value from its group, within 0.1% rank error."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    percentile_approx,
    timestamp_micros,
    unix_micros,
    unix_seconds,
)

from clickstrata.columns import INGESTED_AT
from clickstrata.functions.convert import to_instant
from clickstrata.functions.events import is_event_type, revenue
from clickstrata.sources.datasets import read_table

RANK_ACCURACY = 1000


def quantiles(column: str, probabilities: Mapping[str, float]) -> list[Column]:
    """Return a named quantile aggregate for each entry in `probabilities`, all computed from one summary."""
    estimates = percentile_approx(column, list(probabilities.values()), RANK_ACCURACY)
    return [estimates[index].alias(name) for index, name in enumerate(probabilities)]


def purchase_value_quantiles(silver: DataFrame) -> DataFrame:
    """Return the count, min, max, p50, p90 and p99 of purchase values per product."""
    values = silver.filter(is_event_type("purchase")).select(
        "product_id", revenue().alias("value")
    )
    product_stats = values.groupBy("product_id").agg(
        count("value").alias("purchase_count"),
        F.min("value").alias("min_value"),
        *quantiles("value", {"p50": 0.5, "p90": 0.9, "p99": 0.99}),
        F.max("value").alias("max_value"),
    )
    return product_stats.filter(col("purchase_count") > 0)


def ingest_delays(bronze: DataFrame) -> DataFrame:
    """Summarize event-to-ingestion latency per ingest batch in whole seconds. Clock skew can make it negative."""
    delay_micros = unix_micros(INGESTED_AT) - unix_micros(to_instant("event_timestamp"))
    # Treat the difference as an epoch timestamp to floor it to seconds using integer arithmetic.
    delays = bronze.select(
        INGESTED_AT, unix_seconds(timestamp_micros(delay_micros)).alias("delay")
    )
    batch_stats = delays.groupBy(INGESTED_AT).agg(
        count("delay").alias("timed_rows"),
        count_if(col("delay") < 0).alias("future_rows"),
        *quantiles(
            "delay", {"p50_seconds": 0.5, "p95_seconds": 0.95, "p99_seconds": 0.99}
        ),
    )
    return batch_stats.filter(col("timed_rows") > 0)


def approx_purchase_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of purchase value for every product."""
    return purchase_value_quantiles(read_table(spark, data_dir, "silver_events"))


def approx_ingest_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data freshness for each ingest batch."""
    return ingest_delays(read_table(spark, data_dir, "bronze_events"))
