"""Data quality audits of raw bronze data by column, source file and event ID."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    length,
    lit,
    struct,
    when,
)

from clickstrata.columns import (
    EVENT_COLUMNS,
    INGESTED_AT,
    PAYLOAD_COLUMNS,
    RESCUED_DATA,
    SOURCE_FILE,
)
from clickstrata.functions.convert import is_unparseable, to_instant
from clickstrata.functions.times import add_duration
from clickstrata.operators.skew import lookup_join
from clickstrata.silver.admission import WATERMARK_DELAY
from clickstrata.sources.datasets import read_table
from clickstrata.sources.literals import create_literal_df
from clickstrata.sources.scratch import materialize


def profile_columns(bronze: DataFrame) -> DataFrame:
    """Profile each payload column: missing and unparseable values, cardinality and most frequent value.

    A single scan counts the distinct values of all columns, so parsing is attempted only once per distinct value.
    """
    value, row_count = col("value"), col("rows")
    unpivoted = bronze.unpivot([], list(PAYLOAD_COLUMNS), "column_name", "value")
    value_counts = unpivoted.groupBy("column_name", "value").agg(
        count("*").alias("rows")
    )
    zero_counts = create_literal_df(
        bronze.sparkSession,
        [{"column_name": name, "rows": 0} for name in PAYLOAD_COLUMNS],
        "column_name string, value string, rows bigint",
    )
    conditions = {
        "null_count": value.isNull(),
        "empty_count": value == "",
        "unreadable_count": is_unparseable(col("column_name"), value),
    }
    most_frequent = F.min(
        when(value.isNotNull(), struct((-row_count).alias("negated_rows"), value))
    )
    return (
        value_counts.unionByName(zero_counts)
        .groupBy("column_name")
        .agg(
            F.sum(row_count).alias("row_count"),
            *[
                F.sum(when(condition, row_count).otherwise(0)).alias(name)
                for name, condition in conditions.items()
            ],
            count(value).alias("distinct_count"),
            F.max(length(value)).alias("max_length"),
            most_frequent["value"].alias("top_value"),
            coalesce(-most_frequent["negated_rows"], lit(0)).alias("top_count"),
        )
    )


def file_lineage(bronze: DataFrame) -> DataFrame:
    """Summarize each source file: ingestion time, contents and the number of events not seen in an earlier file."""
    parsed = bronze.withColumn("event_timestamp", to_instant("event_timestamp"))
    load_stats = parsed.groupBy(SOURCE_FILE, INGESTED_AT).agg(
        count("*").alias("rows"),
        count(RESCUED_DATA).alias("rescued"),
        F.min("event_timestamp").alias("first"),
        F.max("event_timestamp").alias("last"),
    )
    file_stats = materialize(
        load_stats.groupBy(SOURCE_FILE).agg(
            F.sum("rows").alias("row_count"),
            F.sum("rescued").alias("rescued_rows"),
            count("*").alias("ingest_runs"),
            F.min(INGESTED_AT).alias("first_ingested_at"),
            F.min("first").alias("first_event_time"),
            F.max("last").alias("last_event_time"),
        )
    )
    file_events = (
        bronze.filter(col("event_id").isNotNull())
        .select(SOURCE_FILE, "event_id")
        .distinct()
    )
    with_ingest_time = lookup_join(
        file_events,
        file_stats.select(SOURCE_FILE, "first_ingested_at"),
        [SOURCE_FILE],
        sample_from=bronze,
    )
    earliest_file = F.min(struct("first_ingested_at", SOURCE_FILE))[SOURCE_FILE]
    first_seen = with_ingest_time.groupBy("event_id").agg(
        earliest_file.alias(SOURCE_FILE)
    )
    return (
        file_stats.join(
            file_events.groupBy(SOURCE_FILE).agg(count("*").alias("distinct_events")),
            SOURCE_FILE,
            "left",
        )
        .join(
            first_seen.groupBy(SOURCE_FILE).agg(count("*").alias("new_events")),
            SOURCE_FILE,
            "left",
        )
        .fillna(0, ["distinct_events", "new_events"])
    )


def duplicate_events(bronze: DataFrame) -> DataFrame:
    """Report each duplicated event ID with its number of variants and its event time range.

    Duplicate IDs are found first from the event_id column alone, so only their rows are compared in full.
    """
    events_with_id = bronze.filter(col("event_id").isNotNull())
    duplicate_ids = (
        events_with_id.groupBy("event_id")
        .count()
        .filter(col("count") > 1)
        .select("event_id")
    )
    duplicates = lookup_join(
        events_with_id, materialize(duplicate_ids), ["event_id"], "left_semi"
    )
    report = duplicates.groupBy("event_id").agg(
        count("*").alias("copies"),
        count_distinct(struct(*EVENT_COLUMNS[1:])).alias("variants"),
        count_distinct(SOURCE_FILE).alias("source_files"),
        count_distinct(INGESTED_AT).alias("ingest_runs"),
        F.min(to_instant("event_timestamp")).alias("first_event_time"),
        F.max(to_instant("event_timestamp")).alias("last_event_time"),
    )
    exceeds_watermark = col("last_event_time") > add_duration(
        "first_event_time", WATERMARK_DELAY
    )
    return report.withColumn(
        "beyond_watermark", coalesce(exceeds_watermark, lit(False))
    )


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the nine bronze payload columns to find data quality issues that cleansing must handle."""
    return profile_columns(read_table(spark, data_dir, "bronze_events"))


def bronze_file_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit every ingested file to find those that were loaded more than once or contain no new events."""
    return file_lineage(read_table(spark, data_dir, "bronze_events"))


def duplicate_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate events, distinguishing redeliveries, conflicting records and duplicates beyond the watermark."""
    return duplicate_events(read_table(spark, data_dir, "bronze_events"))
