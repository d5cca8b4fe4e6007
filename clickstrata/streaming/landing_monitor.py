"""Monitor the data quality of landed files before their lines reach silver."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, when
from pyspark.sql.streaming import StreamingQuery

from clickstrata.functions.text import is_blank
from clickstrata.operators.groups import merge_totals
from clickstrata.operators.rules import passes_drop_rules
from clickstrata.silver.table import SILVER_RULES
from clickstrata.sources.datasets import stream_table
from clickstrata.sources.landing import with_typed_event
from clickstrata.sources.tables import Table
from clickstrata.sources.warehouse import Warehouse
from clickstrata.streaming.deliveries import MicroBatch, process_micro_batches
from clickstrata.streaming.state import bucketed_layout, merge_into_buckets

LINE_CLASSES = ("blank", "broken", "invalid", "valid")

# Flag a file when more than one in this many of its non-blank lines is malformed or invalid.
TOLERATED_ONE_IN = 10


def classify_lines(lines: DataFrame) -> DataFrame:
    """Return the `source_file` and `line_class` of each line."""
    line_class = (
        when(is_blank("raw_line"), "blank")
        .when(col("texts").isNull(), "broken")
        .when(passes_drop_rules(SILVER_RULES), "valid")
        .otherwise("invalid")
    )
    return with_typed_event(lines).select("source_file", line_class.alias("line_class"))


def count_lines(delivery: MicroBatch, monitor: Table) -> None:
    """Merge a micro-batch's line counts into the monitor table, which has one row per file."""
    classified = classify_lines(delivery.rows)
    counts = classified.groupBy("source_file").agg(
        count("*").alias("line_count"),
        *[
            count_if(col("line_class") == name).alias(f"{name}_lines")
            for name in LINE_CLASSES
        ],
    )
    error_count = col("broken_lines") + col("invalid_lines")
    needs_attention = error_count * TOLERATED_ONE_IN > error_count + col("valid_lines")

    def merge_and_flag(partial_counts: DataFrame) -> DataFrame:
        return merge_totals(partial_counts, ["source_file"]).withColumn(
            "needs_attention", needs_attention
        )

    merge_into_buckets(
        monitor,
        bucketed_layout(monitor.spark, "source_file"),
        counts,
        merge_and_flag,
        delivery,
    )


def monitor_table(warehouse: Warehouse) -> Table:
    """Return the target table for `monitor_landing`."""
    return warehouse.table("bronze", "landing_monitor")


def monitor_landing(
    lines: DataFrame, monitor: Table, continuous: bool = False
) -> StreamingQuery | None:
    """Incrementally update `monitor` from a stream with `source_file` and `raw_line` columns."""
    return process_micro_batches(
        lines.select("source_file", "raw_line"),
        monitor,
        count_lines,
        continuous=continuous,
    )


def stream_landing_monitor(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Flag landed files in which over 10% of the non-blank lines are malformed or fail the silver quality rules."""
    monitor = monitor_table(Warehouse(spark, warehouse))
    monitor_landing(stream_table(spark, data_dir, "landing_lines"), monitor)
    return monitor.read()
